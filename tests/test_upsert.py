"""Keyed upserts into the date-partitioned stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verdant.operators import upsert
from verdant.store import SCHEMAS, Store
from verdant.storage import work_folder

RUN1 = dt.datetime(2025, 3, 20, 6, 0)
RUN2 = dt.datetime(2025, 3, 21, 6, 0)
OLD = dt.datetime(2025, 1, 1)


def _store(spark, buckets=None):
    store = Store(spark, work_folder(spark, "test-store"), buckets)
    store.create_tables(reset=True)
    return store


def test_daily_upsert_keeps_ids_and_touches_only_batch_dates(spark):
    store = _store(spark)
    day = lambda n: dt.date(2025, 3, n)
    stored = spark.createDataFrame([
        (10, 1, day(1), 1.0, 0.1, 0.0, 0.0, OLD),
        (11, 1, day(2), 2.0, 0.2, 0.0, 0.0, OLD),
        (12, 1, day(3), 3.0, 0.3, 0.0, 0.0, OLD),
    ], SCHEMAS["weather_forecast"])
    store.write("weather_forecast", stored)
    batch = spark.createDataFrame([(1, day(3), 30.0, None, 0.5, 0.5), (1, day(4), 40.0, 0.4, 0.0, 0.0)],
                                  "park_id bigint, forecast_date date, soil_temperature_0cm double, "
                                  "soil_moisture_0_to_1cm double, evapotranspiration double, precipitation double")
    upsert.upsert_daily(store, batch, RUN1)
    rows = {r.forecast_date: r for r in store.read("weather_forecast").collect()}
    assert len(rows) == 4
    assert rows[day(3)].forecast_id == 12 and rows[day(3)].soil_temperature_0cm == 30.0
    assert rows[day(3)].soil_moisture_0_to_1cm is None and rows[day(3)].created_at == RUN1
    assert rows[day(4)].forecast_id == 13 and rows[day(1)].created_at == OLD
    upsert.upsert_daily(store, batch, RUN2)
    again = {r.forecast_date: r for r in store.read("weather_forecast").collect()}
    strip = lambda r: r.asDict() | {"created_at": None}
    assert {k: strip(v) for k, v in again.items()} == {k: strip(v) for k, v in rows.items()}
    assert again[day(4)].created_at == RUN2 and again[day(1)].created_at == OLD


def test_schedule_upsert_replaces_repeated_keys_with_one_row(spark):
    store = _store(spark)
    d = dt.date(2025, 3, 5)
    stored = spark.createDataFrame([
        (5, 1, 1, d, "skipped", "old", OLD),
        (3, 1, 1, d, "maybe", "old", OLD),
        (7, 1, 2, d, "Recommended", None, OLD),
        (8, 2, 1, dt.date(2025, 3, 6), "deferred", "keep", OLD),
    ], SCHEMAS["maintenance_schedule"])
    store.write("maintenance_schedule", stored)
    batch = spark.createDataFrame([(1, 1, d, "recommended", "fine"), (3, 1, d, "deferred", "rain")],
                                  "park_id bigint, task_id int, schedule_date date, recommendation string, "
                                  "reason string")
    upsert.upsert_schedule(store, batch, RUN1)
    rows = sorted(store.read("maintenance_schedule").drop("created_at").collect())
    assert [tuple(r) for r in rows] == [
        (3, 1, 1, d, "recommended", "fine"),
        (7, 1, 2, d, "Recommended", None),
        (8, 2, 1, dt.date(2025, 3, 6), "deferred", "keep"),
        (9, 3, 1, d, "deferred", "rain"),
    ]


def test_tasks_upsert_by_name_keeps_first_id(spark):
    schema = SCHEMAS["maintenance_task"]
    stored = spark.createDataFrame([], schema)
    incoming = spark.createDataFrame([(1, "Mow", "a", None, 7, "{}"), (2, "Rake", "b", None, 3, "{}"),
                                      (5, "Mow", "c", "later", None, "{}")], schema)
    once = upsert.upsert_tasks_by_name(stored, incoming)
    rows = {r.task_name: r for r in once.collect()}
    assert rows["Mow"].task_id == 1 and rows["Mow"].category == "c" and rows["Mow"].frequency_days is None
    twice = upsert.upsert_tasks_by_name(once, incoming)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_reset_empties_tables(spark):
    store = _store(spark)
    store.write("weather_forecast", spark.createDataFrame(
        [(1, 1, dt.date(2025, 3, 1), 1.0, 0.1, 0.0, 0.0, OLD)], SCHEMAS["weather_forecast"]))
    assert store.read("weather_forecast").count() == 1
    store.create_tables(reset=False)
    assert store.read("weather_forecast").count() == 1
    store.create_tables(reset=True)
    assert store.read("weather_forecast").count() == 0
    assert store.read("maintenance_schedule").filter(F.lit(True)).count() == 0


def test_bucketed_store_upserts_like_a_plain_one(spark):
    day = dt.date(2025, 3, 1)
    stored = spark.createDataFrame([(100 + i, i, day, float(i), 0.1, 0.0, 0.0, OLD) for i in range(40)],
                                   SCHEMAS["weather_forecast"])
    batch = spark.createDataFrame([(i, day, 99.0, 0.2, 0.1, 0.1) for i in range(0, 60, 3)],
                                  "park_id bigint, forecast_date date, soil_temperature_0cm double, "
                                  "soil_moisture_0_to_1cm double, evapotranspiration double, precipitation double")
    results = []
    for buckets in (1, 8):
        store = _store(spark, buckets)
        store.write("weather_forecast", stored)
        upsert.upsert_daily(store, batch, RUN1)
        results.append(sorted(store.read("weather_forecast").collect()))
        assert Store(spark, store.root, 3).site_buckets == buckets
    assert results[0] == results[1] and len(results[0]) == 46


DAILY_BATCH = "park_id bigint, forecast_date date, soil_temperature_0cm double, soil_moisture_0_to_1cm double, " \
              "evapotranspiration double, precipitation double"


def test_loads_read_only_the_dates_they_touch(spark, tmp_path):
    """Files of another date are made unreadable for the test; loads must not notice."""
    store = Store(spark, str(tmp_path / "store"), 2)
    store.create_tables(reset=True)
    day = lambda n: dt.date(2025, 3, n)
    upsert.upsert_daily(store, spark.createDataFrame([(i, day(d), 1.0, 0.1, 0.0, 0.0) for i in range(9) for d in (1, 2)], DAILY_BATCH))
    upsert.upsert_schedule(store, spark.createDataFrame([(i, 1, day(d), "skipped", "x") for i in range(9) for d in (1, 2)],
                           "park_id bigint, task_id int, schedule_date date, recommendation string, reason string"))
    broken = [*(tmp_path / "store").glob("weather_forecast/forecast_date=2025-03-01/*/*.parquet"),
              *(tmp_path / "store").glob("maintenance_schedule/schedule_date=2025-03-01/*/*.parquet")]
    assert len(broken) >= 4
    for path in broken:
        path.write_bytes(b"unreadable")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    daily = upsert.upsert_daily(store, spark.createDataFrame([(i, day(2), 5.0, 0.1, 0.0, 0.0) for i in range(5, 12)], DAILY_BATCH))
    assert daily == upsert.LoadCounts("weather_forecast", 14, 7, 21)
    tasks = upsert.upsert_schedule(store, spark.createDataFrame([(i, 1, day(3), "deferred", "y") for i in range(4)],
                                   "park_id bigint, task_id int, schedule_date date, recommendation string, reason string"))
    assert tasks == upsert.LoadCounts("maintenance_schedule", 18, 4, 22)
    ids = [r.forecast_id for r in store.read("weather_forecast").filter(F.col("forecast_date") == F.lit(day(2))).collect()]
    assert len(set(ids)) == 12 and max(ids) == 21
    with pytest.raises(Exception):
        store.read("weather_forecast").groupBy("park_id").count().collect()


def test_counts_are_right_when_stored_keys_repeat(spark):
    store, d = _store(spark), dt.date(2025, 3, 5)
    rows = [(i, i % 4, 1, d, "maybe", None, OLD) for i in range(1, 13)]
    store.write("maintenance_schedule", spark.createDataFrame(rows, SCHEMAS["maintenance_schedule"]))
    batch = spark.createDataFrame([(1, 1, d, "recommended", "fine"), (9, 1, d, "deferred", "rain")],
                                  "park_id bigint, task_id int, schedule_date date, recommendation string, reason string")
    assert upsert.upsert_schedule(store, batch, RUN1) == upsert.LoadCounts("maintenance_schedule", 9, 2, 11)
    assert upsert.upsert_schedule(store, batch, RUN2) == upsert.LoadCounts("maintenance_schedule", 9, 2, 11)
    assert store.totals("maintenance_schedule").largest_id == 13


def test_totals_are_counted_again_after_a_load_that_stopped(spark):
    store, day = _store(spark), dt.date(2025, 3, 1)
    upsert.upsert_daily(store, spark.createDataFrame([(1, day, 1.0, 0.1, 0.0, 0.0)], DAILY_BATCH))
    kept = store.totals("weather_forecast")
    # What a load leaves that stops while it replaces partitions.
    store.keep_totals("weather_forecast", None)
    assert store.totals("weather_forecast") == kept
