"""Rollup to local days and the fill, clip and de-duplication repairs."""

import datetime as dt

from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.functions.dates import hours_in_local_day
from verdant.operators import cleaning, rollup

READING_SCHEMA = "reading_id bigint, park_id bigint, park_name string, reading_ts timestamp, " + ", ".join(
    f"{m} double" for m in METRIC_NAMES)
DAILY_SCHEMA = "park_id bigint, park_name string, forecast_date date, " + ", ".join(f"{m} double" for m in METRIC_NAMES)


def hourly(start_utc, hours, values=(50.0, 0.2, 0.01, 0.0), park_id=1, name="North Lawn"):
    return [(i, park_id, name, start_utc + dt.timedelta(hours=i), *values) for i in range(hours)]


def test_clock_change_days_have_23_and_25_readings(spark):
    # Local midnight of 2024-03-10 and 2024-11-03 in New York, as UTC instants.
    spring = hourly(dt.datetime(2024, 3, 10, 5), 23)
    autumn = [(1000 + i, *r[1:]) for i, r in enumerate(hourly(dt.datetime(2024, 11, 3, 4), 25))]
    df = spark.createDataFrame(spring + autumn, READING_SCHEMA)
    days = {r.forecast_date: r for r in rollup.daily_rollup(df).collect()}
    assert set(days) == {dt.date(2024, 3, 10), dt.date(2024, 11, 3)}
    assert abs(days[dt.date(2024, 3, 10)].evapotranspiration - 0.23) < 1e-9
    assert abs(days[dt.date(2024, 11, 3)].evapotranspiration - 0.25) < 1e-9
    lengths = spark.createDataFrame([(dt.date(2024, 3, 10),), (dt.date(2024, 11, 3),), (dt.date(2024, 6, 1),)],
                                    "d date").select(hours_in_local_day("d").alias("h")).collect()
    assert [r.h for r in lengths] == [23, 25, 24]


def test_all_null_day_gives_null_means_and_zero_sums(spark):
    rows = hourly(dt.datetime(2024, 6, 1, 4), 24, values=(None, float("nan"), None, float("nan")))
    out = rollup.daily_rollup(spark.createDataFrame(rows, READING_SCHEMA)).first()
    assert out.soil_temperature_0cm is None and out.soil_moisture_0_to_1cm is None
    assert out.evapotranspiration == 0.0 and out.precipitation == 0.0


def test_null_keys_are_dropped_and_names_kept_as_sent(spark):
    rows = [(1, 1, " North Lawn", dt.datetime(2024, 6, 1, 12), 50.0, 0.2, 0.1, 0.0),
            (2, 1, "North Lawn", dt.datetime(2024, 6, 1, 13), 50.0, 0.2, 0.1, 0.0),
            (3, None, "North Lawn", dt.datetime(2024, 6, 1, 13), 50.0, 0.2, 0.1, 0.0),
            (4, 1, None, dt.datetime(2024, 6, 1, 13), 50.0, 0.2, 0.1, 0.0),
            (5, 1, "North Lawn", None, 50.0, 0.2, 0.1, 0.0)]
    out = rollup.daily_rollup(spark.createDataFrame(rows, READING_SCHEMA))
    assert sorted(r.park_name for r in out.collect()) == [" North Lawn", "North Lawn"]


def test_redelivered_readings_count_once(spark):
    rows = hourly(dt.datetime(2024, 6, 1, 4), 3)
    df = spark.createDataFrame(rows + rows[:1], READING_SCHEMA)
    out = rollup.daily_rollup(rollup.distinct_readings(df)).first()
    assert abs(out.evapotranspiration - 0.03) < 1e-9


def _daily(spark, moisture):
    rows = [(i, "Site", dt.date(2024, 6, 1), 50.0, m, 0.1, 0.0) for i, m in enumerate(moisture)]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_median_fill_then_clip(spark):
    daily = _daily(spark, [0.1, 0.2, 0.4, 5.0, None])
    fills = cleaning.median_fill_values(daily)
    assert abs(fills["soil_moisture_0_to_1cm"] - 0.3) < 1e-12
    out = {r.park_id: r.soil_moisture_0_to_1cm for r in cleaning.clip(cleaning.impute(daily, fills)).collect()}
    assert abs(out[4] - 0.3) < 1e-12 and out[3] == 1.0


def test_fill_happens_before_clipping(spark):
    daily = _daily(spark, [0.5, 5.0, None])
    fills = cleaning.median_fill_values(daily)
    assert fills["soil_moisture_0_to_1cm"] == 2.75
    out = {r.park_id: r.soil_moisture_0_to_1cm for r in cleaning.clip(cleaning.impute(daily, fills)).collect()}
    assert out[2] == 1.0


def test_exact_median_matches_spark_median_on_many_values(spark):
    df = spark.range(0, 20001).select((F.col("id") * 7 % 1013 / 3.0).alias("x"), (F.col("id") % 17).cast("double").alias("y"))
    from verdant.operators.median import exact_medians
    ours = exact_medians(df, ["x", "y"], accuracy=100)
    ref = df.agg(F.median("x").alias("x"), F.median("y").alias("y")).first()
    assert abs(ours["x"] - ref["x"]) < 1e-12 and abs(ours["y"] - ref["y"]) < 1e-12


def test_exact_median_narrows_until_the_gathered_values_are_few(spark):
    df = spark.range(0, 30001).select(
        (F.sin(F.col("id")) * 1000).alias("x"),
        F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 101).cast("double")).alias("y"),
        (F.col("id") * 0.5).alias("z"),
    )
    from verdant.operators.median import exact_medians

    ours = exact_medians(df, ["x", "y", "z"], accuracy=50, max_gather=40)
    ref = df.agg(*[F.median(c).alias(c) for c in ("x", "y", "z")]).first()
    for c in ("x", "y", "z"):
        assert abs(ours[c] - ref[c]) < 1e-9


def test_all_null_metric_has_no_fill(spark):
    fills = cleaning.median_fill_values(_daily(spark, [None, None]))
    assert fills["soil_moisture_0_to_1cm"] is None


def test_dedupe_keeps_greatest_name_and_flags_all_members(spark):
    rows = [(1, "Alpha", dt.date(2024, 6, 1), 50.0, 0.1, 0.1, 0.0),
            (1, "Beta", dt.date(2024, 6, 1), 51.0, 0.2, 0.1, 0.0),
            (1, "Ärea", dt.date(2024, 6, 1), 52.0, 0.3, 0.1, 0.0),
            (1, "Alpha", dt.date(2024, 6, 2), 53.0, 0.4, 0.1, 0.0)]
    daily = spark.createDataFrame(rows, DAILY_SCHEMA)
    kept = cleaning.keep_greatest_name(daily).collect()
    assert len(kept) == 2
    assert [r.park_name for r in kept if r.forecast_date == dt.date(2024, 6, 1)] == ["Ärea"]
    flags = cleaning.duplicate_groups(daily).collect()
    assert len(flags) == 3 and sum(r.keep for r in flags) == 1 and all(r.group_size == 3 for r in flags)


def test_clip_counts_ignore_nulls(spark):
    rows = [(1, "S", dt.date(2024, 6, 1), 999.9, -0.5, 2.0, None)]
    counts = {r.metric: (r.below_count, r.above_count)
              for r in cleaning.clip_counts(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    assert counts == {"soil_temperature_0cm": (0, 1), "soil_moisture_0_to_1cm": (1, 0),
                      "evapotranspiration": (0, 1), "precipitation": (0, 0)}


def test_readings_are_shuffled_once(spark, small_dir):
    """By site, day and station; what follows are sums."""
    readings = spark.read.parquet(f"{small_dir}/hourly_readings.parquet")
    plan = rollup.rollup_deliveries(readings)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2 and "station_id" in moved[1] and "station_id" not in moved[0]


def test_deliveries_roll_up_like_distinct_readings(spark, small_dir):
    readings = spark.read.parquet(f"{small_dir}/hourly_readings.parquet")
    counted = rollup.rollup_deliveries(readings)
    plain = rollup.daily_rollup(rollup.distinct_readings(readings))
    near = lambda df: sorted((*r[:3], *[v if v is None else round(v, 6) for v in r[3:]]) for r in df.collect())
    assert near(rollup.whole_days(counted)) == near(plain)
    assert counted.agg(F.sum("readings")).first()[0] == readings.select("reading_id").distinct().count()


def test_columns_that_do_not_narrow_are_sorted(spark, monkeypatch):
    from verdant.operators import median

    monkeypatch.setattr(median, "MAX_PASSES", 1)
    df = spark.range(2001).selectExpr("cast((id * 7919) % 2001 as double) / 8 AS a", "if(id % 2 = 0, cast(id as double), null) AS b",
                                      "if(id < 1000, 5.0D, cast(id as double)) AS c")
    assert median.exact_medians(df, ["a", "b", "c"], accuracy=20, max_gather=3) == {"a": 125.0, "b": 1000.0, "c": 1000.0}
