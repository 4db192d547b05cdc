"""Landed forecast payloads: shape checks and expansion to hourly readings.

A payload holds one site's forecast as a half-open time axis
``[time, time_end)`` in steps of ``interval`` seconds and one value array
per metric, matched to the axis by position. Expansion is a generator
over each payload row; nothing is shuffled except the de-duplication of
re-delivered payload rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES

PAYLOAD_SCHEMA = (
    "payload_id bigint, park_id bigint, park_name string, requested_at timestamp, status_code int, "
    "hourly struct<time:bigint, time_end:bigint, interval:int, variables:array<array<double>>>"
)


def distinct_payloads(raw: DataFrame) -> DataFrame:
    """Count a re-delivered payload once: rows sharing ``payload_id`` are copies."""
    return raw.dropDuplicates(["payload_id"])


def _steps() -> Column:
    h = F.col("hourly")
    return F.try_divide(h["time_end"] - h["time"], h["interval"])


def reject_reason(known: Column) -> Column:
    """First reason a payload is rejected, or null when it is accepted.

    ``known`` is true when the payload's site is in the typed registry.
    """
    h = F.col("hourly")
    span = h["time_end"] - h["time"]
    n = span.cast("bigint") / h["interval"]
    bad_axis = F.coalesce(
        (h["interval"] <= 0) | (span <= 0) | (F.try_mod(span, h["interval"]) != 0), F.lit(True)
    )
    variables = h["variables"]
    wrong_length = F.exists(variables, lambda a: F.coalesce(F.size(a) != n, F.lit(True)))
    return (
        F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), F.lit("failed"))
        .when(h.isNull(), F.lit("no_hourly"))
        .when(bad_axis, F.lit("bad_axis"))
        .when(F.coalesce(F.size(variables) != len(METRIC_NAMES), F.lit(True)), F.lit("wrong_variable_count"))
        .when(wrong_length, F.lit("wrong_length"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_site"))
    )


def classify_payloads(payloads: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Payloads with a ``reason`` column: null for accepted ones.

    ``known_ids`` is the one-column set of known site ids; it is joined on
    ``park_id`` and the planner picks the join by its size.
    """
    marked = known_ids.select("park_id", F.lit(True).alias("_known"))
    return payloads.join(marked, "park_id", "left").withColumn("reason", reject_reason(F.col("_known"))).drop(
        "_known"
    )


def rejected_payloads(classified: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """payload_id, park_id and reason of every rejected payload, and its ``carried`` columns."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "payload_id", F.col("park_id").cast("bigint").alias("park_id"), "reason", *carried
    )


def payload_to_readings(accepted: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One reading per accepted payload and time position; NaN becomes null.

    ``reading_ts`` is ``time + i * interval`` seconds as a UTC instant, and
    metric ``j`` is element ``i`` of array ``j``. ``carried`` names further
    columns of the payload that its readings keep.
    """
    h = F.col("hourly")
    zipped = F.arrays_zip(*[h["variables"][j].alias(m) for j, m in enumerate(METRIC_NAMES)])
    exploded = accepted.select(
        "payload_id", "park_id", "park_name", *carried, h["time"].alias("_t0"), h["interval"].alias("_step"),
        F.posexplode(zipped).alias("_i", "_v"),
    )
    return exploded.select(
        "payload_id",
        F.col("park_id").cast("bigint").alias("park_id"),
        "park_name",
        F.timestamp_seconds(F.col("_t0") + F.col("_i") * F.col("_step")).alias("reading_ts"),
        *[F.nanvl(F.col("_v")[m], F.lit(None).cast("double")).alias(m) for m in METRIC_NAMES],
        *carried,
    )
