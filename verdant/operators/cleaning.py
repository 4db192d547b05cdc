"""Data-quality repairs of the daily table: fill, clip, de-duplicate.

The order is fixed: the median fill sees out-of-range and repeated rows,
clipping sees filled values, and de-duplication runs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.config import METRICS, METRIC_NAMES
from verdant.operators.median import approx_medians, exact_medians

SITE_DAY = ("park_id", "forecast_date")


def null_counts(daily: DataFrame) -> dict[str, int]:
    row = daily.agg(*[F.count_if(F.col(m).isNull()).alias(m) for m in METRIC_NAMES]).first()
    return {m: int(row[m]) for m in METRIC_NAMES}


def median_fill_values(daily: DataFrame, approximate: bool = False) -> dict[str, float | None]:
    """Per metric, the median of its non-null values (exact unless asked otherwise)."""
    cols = list(METRIC_NAMES)
    return approx_medians(daily, cols) if approximate else exact_medians(daily, cols)


def fill_report(spark: SparkSession, daily: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """metric, null_count, fill_value: one row per metric."""
    counts = null_counts(daily)
    rows = [(m, counts[m], fills.get(m)) for m in METRIC_NAMES]
    return spark.createDataFrame(rows, "metric string, null_count bigint, fill_value double")


def impute(daily: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each metric with its fill value (a null fill leaves them)."""
    return daily.withColumns(
        {m: F.coalesce(F.col(m), F.lit(fills.get(m)).cast("double")) for m in METRIC_NAMES}
    )


def clip(daily: DataFrame) -> DataFrame:
    """Clamp each metric to its valid range; null stays null."""
    out = {}
    for m in METRICS:
        c = F.col(m.name)
        out[m.name] = F.when(c < m.low, F.lit(m.low)).when(c > m.high, F.lit(m.high)).otherwise(c)
    return daily.withColumns(out)


def clip_counts(daily: DataFrame) -> DataFrame:
    """metric, below_count, above_count of values strictly outside the valid range.

    One pass over the table; the four-row result is built with ``stack``.
    """
    aggs = []
    for m in METRICS:
        c = F.col(m.name)
        aggs += [F.count_if(c < m.low).alias(f"{m.name}__below"), F.count_if(c > m.high).alias(f"{m.name}__above")]
    wide = daily.agg(*aggs)
    args = ", ".join(f"'{m.name}', `{m.name}__below`, `{m.name}__above`" for m in METRICS)
    return wide.selectExpr(f"stack({len(METRICS)}, {args}) as (metric, below_count, above_count)")


def keep_greatest_name(daily: DataFrame) -> DataFrame:
    """One row per (park_id, forecast_date): the one with the greatest park_name.

    ``max`` of a struct led by the name picks that row whole. The rows are
    hash-partitioned by site first: a site has at most one row per sent
    name and day, so no partition outgrows its days, and the same
    partitioning then serves the per-site windows of rule evaluation
    without a second exchange.
    """
    picked = daily.repartition("park_id").groupBy(*SITE_DAY).agg(
        F.max(F.struct("park_name", *METRIC_NAMES)).alias("_row")
    )
    return picked.select(*SITE_DAY, "_row.park_name", *[f"_row.{m}" for m in METRIC_NAMES])


def duplicate_groups(daily: DataFrame) -> DataFrame:
    """Every member of a repeated (park_id, forecast_date) group.

    ``group_size`` is the group's row count; ``keep`` marks the member that
    :func:`keep_greatest_name` keeps. Groups are at most one row per sent
    name and day, so the window partitions stay small.
    """
    w = Window.partitionBy(*SITE_DAY)
    return (
        daily.select(*SITE_DAY, "park_name")
        .withColumn("group_size", F.count(F.lit(1)).over(w))
        .filter(F.col("group_size") > 1)
        .withColumn("keep", F.col("park_name") == F.max("park_name").over(w))
        .select(*SITE_DAY, "park_name", F.col("group_size").cast("bigint"), "keep")
    )


def clean_daily(daily: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Rollup rows -> median fill -> clip -> one row per site and day."""
    return keep_greatest_name(clip(impute(daily, fills)))
