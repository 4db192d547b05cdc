"""Jobs over the daily table built from the landed hourly feed.

Each job takes a Spark session and the folder holding the deployment's
tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.dates import hours_in_local_day, local_date
from verdant.operators import cleaning, rollup as rollup_ops
from verdant.plans.context import Tables


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly readings to one row per site, sent name and local day."""
    readings = Tables(spark, base).load("hourly_readings")
    return rollup_ops.whole_days(rollup_ops.rollup_deliveries(readings))


def clean_daily(spark: SparkSession, base: str) -> DataFrame:
    """The run's daily table: rollup, median fill, clip, one row per site and day."""
    t = Tables(spark, base)
    return t.clean


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Per metric: nulls of the rollup and the exact median that fills them."""
    t = Tables(spark, base)
    return cleaning.fill_report(spark, t.rollup, t.fills)


def approx_median_impute(spark: SparkSession, base: str) -> DataFrame:
    """As impute_median with an approximate median (exact null counts)."""
    t = Tables(spark, base, approximate_median=True)
    return cleaning.fill_report(spark, t.rollup, t.fills)


def clip_to_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per metric: filled values strictly below / above the valid range."""
    t = Tables(spark, base)
    return cleaning.clip_counts(cleaning.impute(t.rollup, t.fills))


def find_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Members of repeated (site, day) groups after fill and clip, and which one is kept."""
    t = Tables(spark, base)
    return cleaning.duplicate_groups(cleaning.clip(cleaning.impute(t.rollup, t.fills)))


def hourly_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per site and local day: readings, distinct hours and the day's true length."""
    t = Tables(spark, base)
    r = t.readings.filter(F.col("park_id").isNotNull() & F.col("reading_ts").isNotNull())
    daily = r.groupBy(F.col("park_id").cast("bigint").alias("park_id"),
                      local_date("reading_ts").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("reading_ts").cast("int").alias("distinct_hours"),
    )
    return daily.withColumn("expected_hours", hours_in_local_day("forecast_date"))


def run_statistics(spark: SparkSession, base: str, approximate: bool = False) -> DataFrame:
    """Rows and distinct sites at each stage: readings, rollup, clean table, decisions.

    Readings are not read again for their counts; the rollup carries them.
    """
    t = Tables(spark, base)
    each = F.count(F.lit(1))
    stages = [
        ("readings", t.rollup_counts, F.coalesce(F.sum("readings"), F.lit(0))),
        ("daily", t.rollup, each),
        ("clean_daily", t.clean, each),
        ("decisions", t.decisions(), each),
    ]
    sites = F.approx_count_distinct("park_id", 0.01) if approximate else F.count_distinct("park_id")
    return reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("stage"), rows.cast("bigint").alias("rows"), sites.cast("bigint").alias("sites"))
        for name, df, rows in stages])


def approx_run_statistics(spark: SparkSession, base: str) -> DataFrame:
    """run_statistics with approximate distinct site counts (HyperLogLog++)."""
    return run_statistics(spark, base, approximate=True)
