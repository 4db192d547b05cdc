"""Report order as data: a 1-based position column that needs no single task.

A window ``row_number()`` without a partition pulls every row into one
task. Here the rows are range-partitioned and sorted on the order keys,
each row takes its index within its partition, and a table with one row
per partition (its size bounded by the partition count) turns partition
sizes into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.storage import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "row_pos", kind: str = "int") -> DataFrame:
    """``df`` with ``name``: the 1-based rank of each row in ``order`` (ties in input order).

    The order keys should make the order total (end with a unique key).
    """
    sorted_rows = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's index within the partition in the lower 33.
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(kind))
        .drop("_part", "_seq", "_offset")
    )


def page(df: DataFrame, order: list[Column], page_index: int, page_size: int, name: str = "page_pos") -> DataFrame:
    """Rows ``page_index * page_size + 1`` to ``(page_index + 1) * page_size`` in ``order``.

    Spark plans ``orderBy().offset().limit()`` as a top-k: each task keeps
    at most one page's worth of rows beyond the offset, so the whole set is
    never sorted in one place. ``name`` is the rank within the page.
    """
    top = df.orderBy(*order).offset(page_index * page_size).limit(page_size)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
