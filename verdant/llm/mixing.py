"""Mix the sources of a corpus so that each contributes a target number of words.

Words are dealt in blocks of equal length. Sainte-Laguë apportionment gives
each source an integer number of blocks for every shard of the mix: the seats
go to the highest quotients target / (2 k - 1). A source's documents lie in a
seeded order on a line of words, and the source's blocks are taken from the
start of that line, passing over it again when the target exceeds the source.
A target of one full pass or more always covers the whole line, also where
whole blocks end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import word_count
from verdant.storage import materialize

# A source's words are summed in this many hash cells, so that a large source is spread over many tasks.
CELLS = 1024
# The smallest source that has words is cut into this many blocks, which bounds the rounding error of every source.
BLOCKS_IN_SMALLEST = 128
# No document is used more often than this.
MAX_PASSES = 2
# Columns that a mix adds.
ADDED = ("size", "source_size", "target", "taken", "copies", "first_shard")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: ``weights`` in turn over the sources by code point, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def capped_targets(sources: DataFrame, share: float, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: ``share`` of all words split by weight, none above ``max_passes`` times its source.

    Excess is shared again by weight. Sources reach their cap in the order of
    cap per weight, so one ordered pass finds the level at which the others end.
    """
    cap = F.col("source_size") * float(max_passes)
    order = Window.orderBy("__ratio", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * float(share)
    left = budget - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = (sources.withColumn("__cap", cap).withColumn("__ratio", F.col("__cap") / F.col("weight"))
              .withColumn("__level", left / F.greatest(weight_left, F.col("weight"))))
    level = F.min(F.when(F.col("__ratio") > F.col("__level"), F.struct("__ratio", "__level"))).over(everything)
    return (ranked.withColumn("__final", level["__level"])
            .withColumn("target", F.when(F.col("__final").isNull(), F.col("__cap"))
                        .otherwise(F.least("__cap", F.col("__final") * F.col("weight"))))
            .drop("__cap", "__ratio", "__level", "__final"))


def whole_corpus_targets(sources: DataFrame, flatness: float = 0.5, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: small sources are repeated, and no source falls below one full pass.

    Targets follow the size to the power ``flatness``, scaled so that the
    largest source is used exactly once.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.pow(F.col("source_size").cast("double"), F.lit(flatness))
    level = F.max(F.when(weight > 0, F.col("source_size") / weight)).over(everything)
    target = F.least(F.col("source_size") * float(max_passes), F.greatest(weight * level, F.col("source_size")))
    return sources.withColumn("target", F.coalesce(target, F.lit(0.0)))


def shard_quotas(sources: DataFrame, shards: int) -> DataFrame:
    """Add ``block`` (its words) and ``quotas``: the source's blocks in shards 0..h together, for each h.

    Sainte-Laguë never takes a seat back when the house grows, so differences
    of successive entries are the integer quotas of single shards. Rounding
    target / divisor gives all but a few seats, at most one for every two
    sources; only those are dealt by comparing quotients.
    """
    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("source_size") > 0, F.col("source_size"))).over(everything)
    sized = (sources.withColumn("block", F.greatest(F.lit(1), F.floor(smallest / BLOCKS_IN_SMALLEST)).cast("long"))
             .withColumn("__all", F.sum("target").over(everything))
             .withColumn("__sources", F.count("*").over(everything)))
    houses = (sized.filter("target > 0")
              .withColumn("__shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
              .withColumn("__seats", F.round(F.round(F.col("__all") / F.col("block")) * F.col("__shard") / shards))
              .withColumn("__base", F.floor(F.col("target") * F.col("__seats") / F.col("__all") + 0.5)))
    house = Window.partitionBy("__shard")
    short = houses.withColumn("__short", F.col("__seats") - F.sum("__base").over(house))
    reach = F.ceil(F.col("target") / F.col("__all") * F.col("__sources") / 2) + 1
    steps = (short.withColumn("__step", F.explode(F.sequence(F.lit(0), reach)))
             .withColumn("__seat", F.when(F.col("__short") > 0, F.col("__base") + F.col("__step"))
                         .otherwise(F.col("__base") - F.col("__step") + 1)))
    quotient = F.when((F.col("__step") > 0) & (F.col("__seat") > 0), F.col("target") / (2 * F.col("__seat") - 1))
    best = F.when(F.col("__short") > 0, -quotient).otherwise(quotient)
    ranked = steps.withColumn("__rank", F.row_number().over(
        house.orderBy(best.asc_nulls_last(), F.col("source").asc_nulls_last())))
    moved = F.sum(F.when(quotient.isNotNull() & (F.col("__rank") <= F.abs("__short")), F.signum("__short"))
                  .otherwise(0.0))
    seats = (ranked.groupBy("source", "__shard").agg((F.first("__base") + moved).cast("long").alias("__quota"))
             .groupBy("source").agg(F.transform(F.array_sort(F.collect_list(F.struct("__shard", "__quota"))),
                                                lambda s: s["__quota"]).alias("quotas")))
    sized = sized.drop("__all", "__sources")
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    return (sized.alias("s").join(seats.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source")), "left")
            .select("s.*", F.coalesce("q.quotas", none).alias("quotas")))


def mix_sources(docs: DataFrame, targets, shards: int = 8, seed: int = 0, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add to each document what the mix takes of it.

    ``docs`` has doc_id, source and text. ``targets`` turns a table of
    (source, source_size) into one with ``target`` as well. Added columns
    (existing ones of these names are replaced): size, source_size, target,
    ``taken`` (words taken, repeats counted), ``copies`` (the same as whole
    documents, by seeded rounding) and ``first_shard`` (the shard that takes
    the document first; null if none does). Null sources are a source of
    their own; null and empty texts have no words and are kept once, unless
    their source gives nothing at all.
    """
    sized = docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
    sized = sized.withColumn("__cell", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(CELLS)).cast("int"))
    cells = materialize(sized.groupBy("source", "__cell").agg(F.sum("size").alias("__words")))
    totals = cells.groupBy("source").agg(F.sum("__words").alias("source_size"))
    plan = materialize(shard_quotas(targets(totals), shards))
    before = Window.partitionBy("source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "__cell", F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__start"))
    starts = (starts.alias("c").join(plan.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")))
              .select(F.col("c.source").alias("__source"), F.col("c.__cell").alias("__c"), "__start", "source_size",
                      "target", F.col("block").alias("__block"), F.col("quotas").alias("__quotas")))
    order = Window.partitionBy("source", "__cell").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = sized.withColumn("__inside", F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    rows = placed.join(starts, placed["source"].eqNullSafe(starts["__source"]) & (placed["__cell"] == starts["__c"]))
    return _take(rows, shards, seed, max_passes).drop("__cell", "__inside", "__source", "__c", "__start", "__block",
                                                      "__quotas")


def _take(rows: DataFrame, shards: int, seed: int, max_passes: int) -> DataFrame:
    """Words, whole copies and first shard of documents whose place on their source's line is known."""
    start = F.col("__start") + F.col("__inside")
    words = F.least(F.element_at("__quotas", shards) * F.col("__block"), F.col("source_size") * max_passes)
    # Whole blocks may end shortly before the source does.
    full = F.col("target") >= F.col("source_size")
    words = F.when(full, F.greatest(words, F.col("source_size"))).otherwise(words)
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), words - passes * F.col("source_size") - start))
    taken = (passes * F.col("size") + rest).cast("long")
    chance: Column = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + chance)).otherwise(
        F.when((F.col("target") > 0) | (F.col("source_size") == 0), 1).otherwise(0))
    shard = F.size(F.filter("__quotas", lambda q: q * F.col("__block") <= start))
    shard = F.when(full, F.least(shard, F.lit(shards - 1))).otherwise(shard)
    return (rows.withColumn("taken", taken).withColumn("copies", copies.cast("int"))
            .withColumn("first_shard", F.when((F.col("taken") > 0) & (shard < shards), shard)))
