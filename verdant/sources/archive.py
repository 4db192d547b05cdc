"""Daily archive payloads: one observation row per site and date.

Archive values are daily, in °C and mm, and come several days per payload.
Payloads may overlap; for a repeated (site, date) the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import ROUND_DIGITS
from verdant.operators.rollup import nan_to_null

MM_PER_INCH = 25.4

# The six daily variables of an archive payload, in payload order.
ARCHIVE_VARIABLES = (
    "soil_moisture_0_to_1cm",
    "soil_temperature_0cm",
    "precipitation_sum",
    "temperature_2m_max",
    "temperature_2m_min",
    "et0_fao_evapotranspiration",
)

ARCHIVE_SCHEMA = (
    "payload_id bigint, park_id bigint, start_date date, end_date date, fetched_at timestamp, "
    f"daily struct<time:array<string>, {', '.join(f'{v}:array<double>' for v in ARCHIVE_VARIABLES)}>"
)


def _reject_reason() -> F.Column:
    d = F.col("daily")
    n = F.size(d["time"])
    reason = F.when(d.isNull(), F.lit("no_daily")).when(d["time"].isNull(), F.lit("missing:time"))
    for v in ARCHIVE_VARIABLES:
        reason = reason.when(d[v].isNull(), F.lit(f"missing:{v}"))
    for v in ARCHIVE_VARIABLES:
        reason = reason.when(F.size(d[v]) != n, F.lit(f"length:{v}"))
    return reason


def rejected_archive_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, park_id and the missing or short variable of each rejected payload."""
    return payloads.select("payload_id", "park_id", _reject_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def archive_observations(payloads: DataFrame) -> DataFrame:
    """One row per (park_id, observation_date) of the accepted payloads.

    The latest ``fetched_at`` wins, then the greatest ``payload_id``; the
    choice is a partial ``max`` over a struct, so each key costs one
    candidate per task in the shuffle.
    """
    d = F.col("daily")
    accepted = payloads.filter(_reject_reason().isNull())
    zipped = F.arrays_zip(d["time"].alias("time"), *[d[v].alias(v) for v in ARCHIVE_VARIABLES])
    rows = accepted.select("payload_id", "park_id", "fetched_at", F.inline(zipped)).select(
        F.col("park_id").cast("bigint").alias("park_id"),
        F.try_to_date("time", "yyyy-MM-dd").alias("observation_date"),
        "fetched_at",
        "payload_id",
        *ARCHIVE_VARIABLES,
    )
    picked = rows.groupBy("park_id", "observation_date").agg(
        F.max(F.struct("fetched_at", "payload_id", *ARCHIVE_VARIABLES)).alias("_o")
    )
    return picked.select(
        "park_id", "observation_date", *[f"_o.{v}" for v in ARCHIVE_VARIABLES], F.col("_o.payload_id")
    )


def daily_values(observations: DataFrame) -> DataFrame:
    """Observations as daily rows in the rules' units: °F and inches. NaN becomes null."""
    values = {
        "soil_temperature_0cm": nan_to_null("soil_temperature_0cm") * 9 / 5 + 32,
        "soil_moisture_0_to_1cm": nan_to_null("soil_moisture_0_to_1cm"),
        "evapotranspiration": nan_to_null("et0_fao_evapotranspiration") / MM_PER_INCH,
        "precipitation": nan_to_null("precipitation_sum") / MM_PER_INCH,
    }
    return observations.select("park_id", F.col("observation_date").alias("forecast_date"),
                               *[F.round(v, ROUND_DIGITS).alias(m) for m, v in values.items()])


def irrigation_needed(min_et0_mm: float = 2.0, max_rain_mm: float = 3.0) -> F.Column:
    """Whether a day needs irrigation: ET0 at least 2 mm and rain under 3 mm.

    SQL three-valued logic: a missing value gives null unless the other
    comparison is already false.
    """
    return (F.col("et0_fao_evapotranspiration") >= min_et0_mm) & (F.col("precipitation_sum") < max_rain_mm)


def irrigation_flag(observations: DataFrame) -> DataFrame:
    """(park_id, observation_date, irrigation_needed) of each observation day."""
    return observations.select("park_id", "observation_date", irrigation_needed().alias("irrigation_needed"))
