"""Hourly readings to local calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import LOCAL_TIME_ZONE, METRIC_NAMES, METRICS, ROUND_DIGITS
from verdant.functions.dates import local_date

DAILY_KEY = ("park_id", "park_name", "forecast_date")


def nan_to_null(c: str) -> F.Column:
    """NaN and null both mean a missing value."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def distinct_readings(readings: DataFrame, id_column: str = "reading_id") -> DataFrame:
    """Count a re-delivered reading once: rows sharing ``id_column`` are exact copies.

    This shuffles the readings by their id, which spreads evenly however
    skewed the sites are.
    """
    return readings.dropDuplicates([id_column])


def daily_rollup(readings: DataFrame, tz: str = LOCAL_TIME_ZONE, ts_column: str = "reading_ts") -> DataFrame:
    """One row per (park_id, park_name, local date) with two means and two sums.

    Readings with a null site, name or time are dropped; NaN counts as null.
    Means skip nulls and are null when nothing is left; sums of nothing are
    0.0. Values are rounded to ``ROUND_DIGITS`` decimals. The aggregate is
    partial (map-side), so a hot site costs one partial row per task and day.
    """
    clean = readings.dropna(subset=["park_id", "park_name", ts_column]).select(*_dated_values(ts_column, tz))
    return clean.groupBy(*DAILY_KEY).agg(*_day_values())


def rollup_deliveries(readings: DataFrame, id_column: str = "reading_id", source: str = "station_id",
                      tz: str = LOCAL_TIME_ZONE, ts_column: str = "reading_ts") -> DataFrame:
    """:func:`daily_rollup` of readings that may have been delivered repeatedly, and their number in ``readings``.

    Rows that share ``id_column`` are exact copies, so they meet where the
    readings of one site, ``source`` and UTC day are gathered. They are
    counted once there, and only sums move on: readings are shuffled once,
    and a hot site is spread over its sources and days. Groups without a site, name or time are kept, for counts;
    :func:`whole_days` leaves them out.
    """
    gathered = (readings.select(id_column, source, "park_id", "park_name", ts_column, *[m.name for m in METRICS])
                .withColumn("_utc_day", F.floor(F.unix_seconds(ts_column) / 86_400))
                .repartition("park_id", source, "_utc_day"))
    # All but the metrics are keys; copies agree in them.
    once = gathered.dropDuplicates(["park_id", source, "_utc_day", id_column, "park_name", ts_column])
    return once.select(*_dated_values(ts_column, tz)).groupBy(*DAILY_KEY).agg(*_day_values(), F.count(F.lit(1)).alias("readings"))


def rollup_dated(readings: DataFrame) -> DataFrame:
    """:func:`daily_rollup` of readings that have a site, a name and their local date as ``forecast_date``.

    Rows that agree in all but the metrics are copies and count once. They
    meet where the readings of a site and day are gathered, which is the only
    shuffle; a site with many readings is spread over its days.
    """
    keys = [c for c in readings.columns if c not in METRIC_NAMES]
    once = readings.repartition("park_id", "forecast_date").dropDuplicates(keys)
    return once.select(*DAILY_KEY, *[nan_to_null(m).alias(m) for m in METRIC_NAMES]).groupBy(*DAILY_KEY).agg(*_day_values())


def whole_days(rollup: DataFrame) -> DataFrame:
    """The daily rollup proper: groups with a site, a name and a date."""
    return rollup.dropna(subset=list(DAILY_KEY)).drop("readings")


def _dated_values(ts_column: str, tz: str) -> list[F.Column]:
    """The keys and metrics of a reading; NaN counts as null."""
    return [F.col("park_id").cast("bigint").alias("park_id"), F.col("park_name"),
            local_date(ts_column, tz).alias("forecast_date"), *[nan_to_null(m.name).alias(m.name) for m in METRICS]]


def payload_days(readings: DataFrame, tz: str = LOCAL_TIME_ZONE) -> DataFrame:
    """One row per (payload_id, park_id, local date) of payload readings, whatever site name was sent."""
    days = readings.withColumn("forecast_date", local_date("reading_ts", tz))
    return days.groupBy("payload_id", "park_id", "forecast_date").agg(*_day_values())


def _day_values() -> list[F.Column]:
    """The day's value of each metric: a mean that skips nulls, or a sum that is 0.0 for nothing."""
    values = {m.name: F.avg(m.name) if m.daily == "mean" else F.coalesce(F.sum(m.name), F.lit(0.0)) for m in METRICS}
    return [F.round(v, ROUND_DIGITS).alias(name) for name, v in values.items()]
