"""Row identities: ids from file order and ids recovered from the daily rows.

File order is not a property of a DataFrame, so it is captured at the scan
from the hidden ``_metadata`` columns (file path and row index within the
file) and turned into consecutive ids by :func:`with_position`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.text import strip_text
from verdant.operators.ordering import with_position


def with_file_order(scan: DataFrame) -> DataFrame:
    """The rows of a Parquet scan with ``_file`` and ``_row`` (position within the file)."""
    return scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def positional_ids(scan: DataFrame, name: str = "position_id") -> DataFrame:
    """1-based ids in source-file order (by file path, then row within the file)."""
    ordered = with_position(with_file_order(scan), [F.col("_file"), F.col("_row")], name)
    return ordered.drop("_file", "_row")


def recover_site_ids(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Match sites to the ids on daily rows by trimmed name; number the rest after the largest id.

    The lookup is the distinct ``(park_id, trimmed park_name)`` pairs of the
    daily rows. A site may match several ids, and repeated site names each
    match. A site matching nothing gets ``M + r``: ``M`` is the largest
    lookup id (0 without lookup rows) and ``r`` its rank by ``park_id``
    among the unmatched sites.
    """
    lookup = daily.select(F.col("park_id").alias("recovered_id"), strip_text("park_name").alias("name")).distinct()
    matched = sites.select("park_id", "name").join(lookup, "name").select(
        "park_id", "name", F.col("recovered_id").cast("bigint"), F.lit(True).alias("matched")
    )
    unmatched = sites.select("park_id", "name").join(lookup.select("name").distinct(), "name", "left_anti")
    ranked = with_position(unmatched, [F.col("park_id")], "_rank")
    # The largest lookup id is a single value, read once.
    largest = lookup.agg(F.coalesce(F.max("recovered_id"), F.lit(0)).cast("bigint").alias("m"))
    placeholders = ranked.withColumn("_m", F.lit(largest.first()["m"])).select(
        "park_id", "name", (F.col("_m") + F.col("_rank")).cast("bigint").alias("recovered_id"),
        F.lit(False).alias("matched"),
    )
    return matched.unionByName(placeholders)
