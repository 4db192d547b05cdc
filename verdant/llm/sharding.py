"""Reproducible shuffle of a table into shards whose sizes differ by one row at most.

Rows get global numbers 0..n-1. A keyed Feistel permutation of that range
gives each row its position in the shuffled order, so shard and slot are
arithmetic on the row number: any row's place can be computed without the
others, and no data is sorted by a random key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row numbers are counted within this many hash buckets; it bounds the table of bucket offsets.
NUMBERING_BUCKETS = 1 << 14
# Halves of the Feistel network that are mixed in turn.
ROUNDS = 6
# Applications of the permutation after which a value that is still outside its range is an error. The range
# outside is at most the square root of the whole, so a second application is already rare.
MAX_WALK = 64


def _feistel(x: Column, n: Column, seed: int) -> Column:
    """A permutation of 0..a*b-1, where a and b are near the square root of ``n`` and a*b >= n."""
    a = F.greatest(F.ceil(F.sqrt(n.cast("double"))), F.lit(1))
    b = F.greatest(F.ceil(n / a), F.lit(1))
    left, right = F.floor(x / b), x % b
    for i in range(ROUNDS):
        if i % 2:
            right = (right + F.pmod(F.xxhash64(left, F.lit(seed + i)), b)) % b
        else:
            left = (left + F.pmod(F.xxhash64(right, F.lit(seed + i)), a)) % a
    return left * b + right


def permute(df: DataFrame, name: str, x: Column, n: Column, seed: int) -> DataFrame:
    """Add ``name``: the place of ``x`` in a seeded permutation of 0..n-1.

    Values that land outside the range walk on along their cycle until they
    are inside, which keeps the mapping one to one.
    """
    once = df.withColumn(name, _feistel(x, n, seed))
    y = F.col(name)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), y,
                         lambda v, _: F.when(v < n, v).otherwise(_feistel(v, n, seed)))
    walked = once.withColumn(name, F.when(y < n, y).otherwise(walked))
    return walked.withColumn(name, F.when(y < n, y).otherwise(
        F.raise_error(F.lit("permutation left its range")).cast("long")))


def number_rows(df: DataFrame, order: list[str], number: str, total: str, buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Add a gapless row number from 0 and the number of rows.

    The number depends on the rows alone, not on how they are partitioned.
    Rows are spread by a hash of all their columns, so a repeated key makes
    no large group; only rows that are equal in every column stay together,
    and it makes no difference which of those gets which number.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets)).cast("int")
    counts = df.select(bucket.alias("__bucket")).groupBy("__bucket").agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per bucket, so both the single task and the broadcast are bounded by ``buckets``.
    starts = counts.select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"),
                           F.sum("__rows").over(everything).alias(total))
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    within = Window.partitionBy("__bucket").orderBy(*[F.col(f"`{c}`") for c in order], content)
    return (df.withColumn("__bucket", bucket)
            .withColumn("__rank", F.row_number().over(within).cast("long") - 1)
            .join(F.broadcast(starts), "__bucket")
            .withColumn(number, F.col("__start") + F.col("__rank"))
            .drop("__bucket", "__rank", "__start"))


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard), replacing columns of those names.

    Every row is placed: null and repeated keys, null and empty texts
    included. An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    numbered = number_rows(df, order, "__number", "__total")
    placed = permute(numbered, "__position", F.col("__number"), F.col("__total"), seed)
    return (placed.withColumn("shard", (F.col("__position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__position") / shards).cast("long"))
            .drop("__number", "__total", "__position"))
