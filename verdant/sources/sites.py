"""Site registry: typed dimension from landed text, and the set of known sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.text import is_decimal_text, parse_decimal, parse_truncated_int, strip_text

SITE_COLUMNS = ("park_id", "name", "location", "area_size", "park_type", "latitude", "longitude")


def _coordinates_parse() -> F.Column:
    return F.coalesce(is_decimal_text("latitude") & is_decimal_text("longitude"), F.lit(False))


def scan_sites(raw: DataFrame) -> DataFrame:
    """Typed site dimension: text trimmed, numbers coerced, bad coordinates dropped.

    A site whose latitude or longitude is not a plain decimal number is left
    out (see :func:`rejected_sites`). ``area_size`` is truncated to an int and
    is null when it does not parse; negative areas are kept.
    """
    return raw.filter(_coordinates_parse()).select(
        F.col("park_id").cast("bigint").alias("park_id"),
        strip_text("name").alias("name"),
        strip_text("location").alias("location"),
        parse_truncated_int("area_size").alias("area_size"),
        strip_text("park_type").alias("park_type"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
    )


def rejected_sites(raw: DataFrame) -> DataFrame:
    """Sites dropped by :func:`scan_sites`, with their names and raw coordinates."""
    return raw.filter(~_coordinates_parse()).select(
        F.col("park_id").cast("bigint").alias("park_id"),
        strip_text("name").alias("name"),
        "latitude",
        "longitude",
        F.lit("coordinates_do_not_parse").alias("reason"),
    )


def known_site_ids(raw: DataFrame) -> DataFrame:
    """Ids of sites in the typed dimension (distinct, one column ``park_id``)."""
    return raw.filter(_coordinates_parse()).select(F.col("park_id").cast("bigint").alias("park_id")).distinct()
