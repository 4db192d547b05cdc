"""Jobs whose results are checked against brute-force computations on the small tables."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.operators import quality
from verdant.plans import daily_jobs, decision_jobs, quality_jobs, run_jobs
from verdant.plans.context import Tables
from verdant.storage import work_folder
from verdant.store import Store

RUN1 = dt.datetime(2025, 4, 20, 6)
RUN2 = dt.datetime(2025, 4, 21, 6)


def test_upsert_daily_job(spark, small_dir):
    root = work_folder(spark, "test-upsert-daily")
    out = run_jobs.upsert_daily(spark, small_dir, root, RUN1).collect()
    t = Tables(spark, small_dir)
    stored = {(r.park_id, r.forecast_date): r for r in t.load("weather_forecast").collect()}
    batch = {(r.park_id, r.forecast_date): r for r in t.known_clean.collect()}
    got = {(r.park_id, r.forecast_date): r for r in out}
    assert len(got) == len(out) and set(got) == set(stored) | set(batch)
    top = max(r.forecast_id for r in stored.values())
    new_ids = sorted(got[k].forecast_id for k in set(batch) - set(stored))
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    for key, row in got.items():
        if key in batch:
            assert row.created_at == RUN1
            assert all(row[m] == batch[key][m] for m in METRIC_NAMES)
        else:
            assert row.asDict() == stored[key].asDict()
        if key in stored:
            assert row.forecast_id == stored[key].forecast_id
    again = run_jobs.upsert_daily(spark, small_dir, root, RUN2).drop("created_at").collect()
    assert sorted(again) == sorted(spark.createDataFrame(out).drop("created_at").collect())


def test_upsert_schedule_job(spark, small_dir):
    root = work_folder(spark, "test-upsert-schedule")
    out = run_jobs.upsert_schedule(spark, small_dir, root, RUN1).collect()
    t = Tables(spark, small_dir)
    stored = t.load("maintenance_schedule").collect()
    batch = {(r.park_id, r.task_id, r.schedule_date): r for r in t.decisions().collect()}
    key = lambda r: (r.park_id, r.task_id, r.schedule_date)
    kept = [r for r in stored if key(r) not in batch]
    smallest = {}
    for r in stored:
        if key(r) in batch:
            smallest[key(r)] = min(smallest.get(key(r), r.schedule_id), r.schedule_id)
    fixed = lambda r: (r.schedule_id, r.park_id, r.task_id, r.schedule_date, r.recommendation, r.reason)
    expected_old = Counter(fixed(r) for r in kept)
    got_old = Counter(fixed(r) for r in out if key(r) not in batch)
    assert got_old == expected_old
    batch_rows = [r for r in out if key(r) in batch]
    assert len(batch_rows) == len(batch)
    top = max(r.schedule_id for r in stored)
    for r in batch_rows:
        b = batch[key(r)]
        assert (r.recommendation, r.reason, r.created_at) == (b.recommendation, b.reason, RUN1)
        assert r.schedule_id == smallest[key(r)] if key(r) in smallest else r.schedule_id > top
    assert len({r.schedule_id for r in batch_rows}) == len(batch_rows)


def test_positional_ids_follow_file_order(spark, small_dir):
    out = quality_jobs.positional_ids(spark, small_dir).collect()
    for kind, table, id_col in (("site", "park_sites", "park_id"), ("task", "maintenance_tasks", "task_id")):
        file_order = pq.read_table(os.path.join(small_dir, f"{table}.parquet")).column(id_col).to_pylist()
        ids = {r.source_id: r.position_id for r in out if r.kind == kind}
        assert [ids[i] for i in file_order] == list(range(1, len(file_order) + 1))


def test_approx_median_rank_is_close(spark, small_dir):
    t = Tables(spark, small_dir)
    approx = {r.metric: r for r in daily_jobs.approx_median_impute(spark, small_dir).collect()}
    exact = {r.metric: r for r in daily_jobs.impute_median(spark, small_dir).collect()}
    rows = t.rollup.collect()
    for m in METRIC_NAMES:
        assert approx[m].null_count == exact[m].null_count
        values = sorted(r[m] for r in rows if r[m] is not None)
        n = len(values)
        v = approx[m].fill_value
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - (n + 1) / 2) for r in ranks) <= max(0.001 * n, 1)


def test_approx_statistics_close_to_exact(spark, small_dir):
    exact = {r.stage: r for r in daily_jobs.run_statistics(spark, small_dir).collect()}
    approx = {r.stage: r for r in daily_jobs.approx_run_statistics(spark, small_dir).collect()}
    for stage, row in exact.items():
        assert approx[stage].rows == row.rows
        assert abs(approx[stage].sites - row.sites) <= 0.05 * row.sites


def test_approx_fill_changes_only_filled_decisions(spark, small_dir):
    exact = daily_jobs.impute_median(spark, small_dir).collect()
    approx = daily_jobs.approx_median_impute(spark, small_dir).collect()
    a = decision_jobs.build_schedule(spark, small_dir)
    b = decision_jobs.build_schedule_approx_fill(spark, small_dir)
    assert a.count() == b.count()
    if sorted(exact) == sorted(approx):
        assert sorted(a.collect()) == sorted(b.collect())


def test_empty_payloads_stop_before_any_write(spark, small_dir):
    store = Store(spark, work_folder(spark, "test-empty-run"))
    payloads = spark.read.parquet(f"{small_dir}/forecast_payloads.parquet").limit(0)
    with pytest.raises(quality.QualityError):
        run_jobs.extract_to_checkpoint(spark, payloads, spark.read.parquet(f"{small_dir}/park_sites.parquet"), store)
    assert not store.exists("checkpoint") and not store.exists("quarantine")


def test_orphan_daily_row_stops_the_load_before_writes(spark, small_dir):
    store = Store(spark, work_folder(spark, "test-orphans"))
    store.create_tables(reset=True)
    daily = spark.createDataFrame([(987654321, dt.date(2025, 3, 1), 50.0, 0.2, 0.1, 0.0)],
                                  "park_id bigint, forecast_date date, " + ", ".join(f"{m} double" for m in METRIC_NAMES))
    sites = spark.read.parquet(f"{small_dir}/park_sites.parquet")
    tasks = spark.read.parquet(f"{small_dir}/maintenance_tasks.parquet")
    with pytest.raises(quality.QualityError, match="987654321"):
        run_jobs.load_daily(store, daily, sites, tasks, "fail")
    assert store.read("weather_forecast").count() == 0 and store.read("maintenance_schedule").count() == 0


def test_reconciliation_mismatch_names_both_counts(spark):
    expected = spark.createDataFrame([("weather_forecast", 5, 3, 8)], "table_name string, retained bigint, batch bigint, "
                                                                     "expected bigint")
    with pytest.raises(quality.QualityError, match="stored 7, expected 8"):
        quality.fail_on_mismatch(expected, {"weather_forecast": 7})
    quality.fail_on_mismatch(expected, {"weather_forecast": 8})


def test_forecast_run_is_idempotent_and_resumes_from_checkpoint(spark, small_dir):
    root = work_folder(spark, "test-forecast-run")
    first = run_jobs.forecast_run(spark, small_dir, root, run_time=RUN1).collect()
    store = Store(spark, root)
    tables = {n: sorted(store.read(n).drop("created_at").collect()) for n in ("weather_forecast", "maintenance_schedule")}
    second = run_jobs.forecast_run(spark, small_dir, root, resume=True, run_time=RUN2).collect()
    assert sorted(first) == sorted(second)
    for n, rows in tables.items():
        assert sorted(store.read(n).drop("created_at").collect()) == rows
    assert store.read("maintenance_schedule").filter(F.col("created_at") == F.lit(RUN2)).count() == len(first)


def test_empty_payloads_leave_no_folder_behind(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    for name in ("park_sites", "maintenance_tasks", "weather_forecast", "maintenance_schedule"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    for name in ("forecast_payloads", "daily_checkpoint"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    with pytest.raises(quality.QualityError):
        run_jobs.forecast_run(spark, base, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
    kept = run_jobs.open_store(spark, base, str(tmp_path / "kept")).counts()
    with pytest.raises(quality.QualityError):
        run_jobs.load_from_checkpoint(spark, base, str(tmp_path / "kept"), reset=True)
    assert Store(spark, str(tmp_path / "kept")).counts() == kept and min(kept.values()) > 0


def test_all_missing_ids_are_reported(spark, tmp_path):
    child, parent = spark.range(50).toDF("park_id"), spark.range(3).toDF("park_id")
    report = quality.foreign_key_report([("fine", parent, child, "park_id"), ("site", child, parent, "park_id")])
    with pytest.raises(quality.QualityError, match="'site' failed; 47 missing ids"):
        quality.fail_on_first(report, str(tmp_path / "ids"))
    assert {r.missing_id for r in spark.read.parquet(str(tmp_path / "ids")).collect()} == set(range(3, 50))


def test_append_keeps_every_stored_decision(spark, small_dir):
    root = work_folder(spark, "test-append")
    stored = Counter(spark.read.parquet(f"{small_dir}/maintenance_schedule.parquet").collect())
    once = run_jobs.append_schedule(spark, small_dir, root, RUN1).collect()
    added = Counter(once) - stored
    assert not stored - Counter(once) and added.total() == Tables(spark, small_dir).decisions().count()
    assert min(r.schedule_id for r in added) > max(r.schedule_id for r in stored)
    assert len({r.schedule_id for r in added}) == added.total()
    twice = run_jobs.append_schedule(spark, small_dir, root, RUN2).collect()
    assert len(twice) == len(once) + added.total() and not Counter(once) - Counter(twice)


def test_archive_run_decides_in_the_units_of_the_rules(spark, tmp_path, caplog):
    base, day = str(tmp_path / "tables"), dt.date(2025, 3, 1)
    rule = '{"skip_if": [{"field": "soil_temperature_0cm", "operator": "lt", "value": 41, "reason": "cold"}],' \
           ' "require": [{"field": "precipitation", "operator": "gte", "value": 1, "reason": "rain"}]}'
    values = "soil_moisture_0_to_1cm array<double>, soil_temperature_0cm array<double>, precipitation_sum array<double>, " \
             "temperature_2m_max array<double>, temperature_2m_min array<double>, et0_fao_evapotranspiration array<double>"
    frames = {
        "park_sites": ([(1, "A", "38", "-85", None, None, None), (5, "B", "38", "-85", None, None, None)], "park_id long, name string, latitude string, "
                       "longitude string, location string, area_size string, park_type string"),
        "maintenance_tasks": ([(1, "Mow", None, None, None, rule)], "task_id int, task_name string, category string, "
                              "description string, frequency_days string, weather_constraints string"),
        "weather_forecast": ([], "forecast_id long, park_id long, forecast_date date, soil_temperature_0cm double, "
                             "soil_moisture_0_to_1cm double, evapotranspiration double, precipitation double, created_at timestamp"),
        "maintenance_schedule": ([], "schedule_id long, park_id long, task_id int, schedule_date date, recommendation string, "
                                 "reason string, created_at timestamp"),
        "archive_payloads": ([(i, park, day, day, RUN1, (["2025-03-01", "2025-03-02", "2025-03-03", "2025-03-09"], [0.2] * 4,
                               [4.0, 6.0, 6.0, 6.0], [30.0, 25.0, None, 30.0], [9.0] * 4, [1.0] * 4, [2.0] * 4))
                              for i, park in enumerate((1, 99))],
                             "payload_id long, park_id long, start_date date, end_date date, fetched_at timestamp, "
                             f"daily struct<{('time array<string>, ' + values).replace(' array', ':array')}>"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    for _ in range(2):
        caplog.clear()
        rows = run_jobs.archive_observation_run(spark, base, day, dt.date(2025, 3, 4), str(tmp_path / "store")).collect()
        assert {r.schedule_date.day: (r.recommendation, r.reason) for r in rows} == {
            1: ("skipped", "cold"), 2: ("skipped", "Requirement not met: rain"),
            3: ("recommended", "All weather conditions are favorable.")}
    store = Store(spark, str(tmp_path / "store"))
    assert [store.read(n).count() for n in ("daily_observation", "maintenance_schedule", "decision_audit")] == [3, 3, 3]
    # One site lacks a day, the other has none at all.
    gaps = {r.park_id: [d.day for d in r.missing_dates] for r in spark.read.parquet(store.path("reports/missing_archive_days")).collect()}
    assert gaps == {1: [4], 5: [1, 2, 3, 4]}
    warnings = sorted(r.getMessage() for r in caplog.records if "no archive data" in r.getMessage())
    assert warnings[0] == "site 1 has no archive data for 2025-03-04" and len(warnings) == 2


def test_first_half_from_json_files_equals_the_table(spark, small_dir, tmp_path):
    """One line is broken for the test."""
    spark.read.parquet(f"{small_dir}/forecast_payloads.parquet").write.json(str(tmp_path / "landing"))
    (tmp_path / "landing" / "broken.json").write_text('{"payload_id": 1, "hourly')
    root = str(tmp_path / "store")
    from_files = run_jobs.extract_transform_run(spark, small_dir, root, str(tmp_path / "landing")).collect()
    assert sorted(from_files, key=repr) == sorted(run_jobs.extract_transform_run(spark, small_dir).collect(), key=repr)
    assert spark.read.parquet(Store(spark, root).quarantine_path("malformed_forecast_payloads")).count() == 1
