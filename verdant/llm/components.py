"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node it reaches.

    Alternating star contraction: each round ties the larger neighbours of a
    node, then the smaller ones, to the smallest node around it, until only
    stars are left. A hub's links stay spread over tasks, because minima are
    aggregated first and joined back as a stored table. Nodes that occur in no
    link between two different nodes have no row.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .filter("hi != lo").distinct())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        ends = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = materialize(ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = ends.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        tied = large.join(lowest, "hi")
        edges = materialize(tied.select("hi", F.col("m").alias("lo"))
                            .union(tied.filter("lo != m").select("lo", "m")).distinct())
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.sum(F.xxhash64("lo", "hi") % 1_000_003)).first())
