"""Visit plans, rule impact, forecasts in hindsight, and loads from seed files and landed payloads."""

import datetime as dt
from collections import Counter

import pytest

from helpers import DAILY_SCHEMA, D, daily_rows, rule, task_table
from verdant.config import METRIC_NAMES
from verdant.operators import hindsight, rules as rule_ops, visits
from verdant.plans import run_jobs
from verdant.storage import work_folder
from verdant.store import Store

PAYLOAD_SCHEMA = ("payload_id bigint, park_id bigint, park_name string, requested_at timestamp, status_code int, "
                  "hourly struct<time:bigint,time_end:bigint,interval:int,variables:array<array<double>>>")
SITE_SCHEMA = "park_id bigint, name string, latitude string, longitude string, location string, area_size string, " \
              "park_type string"


def payload(payload_id, start, hours, temperature, requested=1, park_id=7, status=200):
    """An hourly payload from ``start`` (UTC) with the given temperature and fixed other values."""
    t0 = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    values = [[temperature] * hours, [0.2] * hours, [0.01] * hours, [0.0] * hours]
    return (payload_id, park_id, None, dt.datetime(2025, 3, requested), status, (t0, t0 + hours * 3600, 3600, values))


def test_visits_keep_the_recurrence(spark):
    day = lambda n: dt.date(2025, 3, n)
    decisions = [(7, 1, day(n), "recommended") for n in (9, 1, 2, 4, 5)] + [(7, 1, day(3), "deferred")]
    decisions += [(7, task, day(1), "recommended") for task in (2, 3, 4)]
    df = spark.createDataFrame(decisions, "park_id bigint, task_id int, schedule_date date, recommendation string")
    tasks = spark.createDataFrame([(1, 2), (2, None), (3, 0), (4, 30)], "task_id int, frequency_days int")
    assert sorted(map(tuple, visits.plan_visits(df, tasks).collect()), key=lambda r: r[:3]) == [
        (7, 1, 1, day(1), None), (7, 1, 2, day(4), 1), (7, 1, 3, day(9), 3), (7, 4, 1, day(1), None)]


def test_rule_impact_counts(spark):
    wet = rule("precipitation", "gt", 0.5)
    tasks = task_table(spark, [
        {"skip_if": [wet, wet], "defer_if_upcoming": [dict(wet, lookahead_hours=48)]},
        {"skip_if": [rule("precipitation", "gt", 9)]},
    ])
    daily = daily_rows(spark, {1: {"precipitation": 1.0}})
    impact = rule_ops.rule_impact(daily, tasks, rule_ops.flatten_rules(tasks)).collect()
    # The wet day fires both equal rules; the two days before it are deferred by the look-ahead alone.
    assert sorted(map(tuple, impact)) == [(1, 1, 0, 1, 1, 0), (1, 1, 1, 1, 0, 0), (1, 4, 0, 2, 2, 2), (2, 1, 0, 0, 0, 0)]


def test_forecast_days_are_whole_local_days(spark):
    # 05:00 UTC is midnight in New York before the clock change of 9 March, which has 23 hours.
    rows = [payload(1, dt.datetime(2025, 3, 8, 5), 47, 50.0), payload(2, dt.datetime(2025, 3, 8, 6), 46, 500.0)]
    days = hindsight.forecast_days(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()
    got = sorted((r.payload_id, r.forecast_date.day, r.lead_days, r.evapotranspiration) for r in days)
    assert got == [(1, 8, 0, 0.24), (1, 9, 1, 0.23), (2, 9, 1, 0.23)]
    assert max(r.soil_temperature_0cm for r in days) < 500


def test_forecast_errors_and_agreement(spark):
    shape = "payload_id bigint, park_id bigint, forecast_date date, lead_days int, " + ", ".join(
        f"{m} double" for m in METRIC_NAMES)
    next_day = D + dt.timedelta(days=1)
    forecast = spark.createDataFrame([
        (1, 7, D, 0, 61.0, None, 0.1, 0.0), (1, 7, next_day, 1, 60.0, None, 0.1, 2.0),
        (2, 7, D, 0, 57.0, None, 0.1, 2.0), (3, 8, D, 0, 57.0, 0.1, 0.1, 2.0)], shape)
    observed = spark.createDataFrame([(7, D, 60.0, 0.2, 0.1, 0.0), (7, next_day, 60.0, 0.2, 0.1, 2.0)], DAILY_SCHEMA)
    errors = {(r.metric, r.lead_days): tuple(r)[2:] for r in hindsight.forecast_errors(forecast, observed).collect()}
    assert errors["soil_temperature_0cm", 0] == pytest.approx((2, -1.0, 2.0, 5**0.5))
    assert errors["soil_temperature_0cm", 1] == (1, 0.0, 0.0, 0.0)
    assert not any(metric == "soil_moisture_0_to_1cm" for metric, _ in errors)

    tasks = task_table(spark, [{"skip_if": [rule("precipitation", "gt", 1)]},
                               {"defer_if_upcoming": [rule("precipitation", "gt", 1, lookahead_hours=24)]}])
    out = hindsight.decision_agreement(forecast, observed, tasks, rule_ops.RuleOptions(True, True)).collect()
    # Payload 2 lacks the next day, so it can't see the rain that defers the second task.
    assert sorted(map(tuple, out)) == [(1, 0, 2, 1, 0, 1), (1, 1, 1, 1, 0, 0), (2, 0, 2, 1, 1, 0), (2, 1, 1, 1, 0, 0)]


def _landed(spark, rows):
    base = work_folder(spark, "test-landed")
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).write.parquet(f"{base}/forecast_payloads.parquet")
    spark.createDataFrame([(7, "A", "38", "-85", None, None, None)], SITE_SCHEMA).write.parquet(
        f"{base}/park_sites.parquet")
    task_table(spark, [{"skip_if": [rule("soil_temperature_0cm", "gt", 55)]}, None]).write.parquet(
        f"{base}/maintenance_tasks.parquet")
    return base


def test_rebuild_takes_the_newest_fetch(spark):
    start = dt.datetime(2025, 3, 3, 5)
    late = payload(2, start + dt.timedelta(hours=30), 10, 60.0, requested=2)
    rows = [payload(1, start, 48, 50.0), late, late, payload(3, start, 48, 90.0, requested=3, status=500)]
    base, root = _landed(spark, rows), work_folder(spark, "test-rebuild")
    for _ in range(2):
        out = run_jobs.rebuild_from_landings(spark, base, root).collect()
        assert sorted((r.forecast_date.day, r.soil_temperature_0cm, r.payload_id) for r in out) == [(3, 50.0, 1), (4, 60.0, 2)]
        store = Store(spark, root)
        assert sorted(r.forecast_id for r in store.read("weather_forecast").collect()) == [1, 2]
        decided = store.read("maintenance_schedule").collect()
        assert Counter((r.task_id, r.recommendation) for r in decided) == {
            (1, "recommended"): 1, (1, "skipped"): 1, (2, "recommended"): 2}
    rejected = spark.read.parquet(store.quarantine_path("payloads")).collect()
    assert [(r.payload_id, r.reason) for r in rejected] == [(3, "failed")]


def test_rebuild_without_payloads_writes_nothing(spark):
    base, root = _landed(spark, [payload(1, dt.datetime(2025, 3, 3), 4, 50.0, status=500)]), work_folder(spark, "test-none")
    with pytest.raises(Exception, match="accepted forecast payloads"):
        run_jobs.rebuild_from_landings(spark, base, root)
    assert not Store(spark, root).exists("")


def test_seed_files_keep_cells_and_positions(spark, tmp_path):
    rules = '{"skip_if": [{"field": "precipitation", "operator": "gt", "value": 1, "reason": "a ""wet"" day"}]}'
    rules = rules.replace('""', '\\"')
    quoted = lambda *cells: ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    sites, tasks = tmp_path / "sites.csv", tmp_path / "tasks.csv"
    sites.write_bytes("\n".join([
        "name,latitude,longitude,location,area_size,park_type", quoted(' A "b", c\\', "38", "-85", "x\r\ny\nz", "12.9", " "),
        quoted("dropped", "north", "-85", "", "", ""), "Plain,1.5,2,,,Plaza"]).encode())
    # The columns stand in another order here.
    tasks.write_bytes("\n".join(["category,task_name,description,frequency_days,weather_constraints",
                                 quoted("turf", "Mow", "", "7", rules), "turf,Edge,,,{"]).encode())
    root = work_folder(spark, "test-seed")
    expected = [
        ("maintenance_task", 1, "Mow", "turf", None, 7, None, None, rules),
        ("maintenance_task", 2, "Edge", "turf", None, None, None, None),
        ("park", 1, 'A "b", c\\', None, "x\r\ny\nz", 12, 38.0, -85.0, None),
        ("park", 3, "Plain", "Plaza", None, None, 1.5, 2.0, None),
    ]
    for reset in (False, False, True):
        out = sorted(map(tuple, run_jobs.setup_from_seed_files(spark, str(sites), str(tasks), root, reset).collect()),
                     key=lambda r: r[:2])
        assert [r[:len(e)] for r, e in zip(out, expected)] == expected and len(out) == 4
    dropped = spark.read.parquet(Store(spark, root).quarantine_path("seed_sites")).collect()
    assert [(r.park_id, r.name) for r in dropped] == [(2, "dropped")]
