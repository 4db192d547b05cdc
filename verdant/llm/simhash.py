"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set when over half of a document's word shingles have
it set in their hash. Documents whose fingerprints differ in few bits are
linked. Cut into distance + 3 blocks, two such fingerprints agree in at least
three whole blocks, so it is enough to compare fingerprints that share three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.text import lower_words
from verdant.storage import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Blocks that a pair within the distance is sure to share, and that make up one key.
SHARED_BLOCKS = 3
# Fingerprints of one key that are compared in one go. A larger group is cut into parts, and each pair of parts is
# compared on its own.
PART = 2048
# Shingles hashed at a time.
SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 without words. Shorter texts are one shingle."""
    words = lower_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    counts, total = np.zeros(BITS, np.int64), len(words) - shingle_words + 1
    for at in range(0, total, SLICE):
        part = words[at:at + SLICE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document of ``docs`` (doc_id, text); the 64 bits are a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in b.column("text")], np.uint64)
            yield pa.record_batch([b.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _block_keys(fingerprint: Column, max_distance: int) -> Column:
    """One key for each choice of blocks: its number and the bits of its blocks."""
    count = max_distance + SHARED_BLOCKS
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, SHARED_BLOCKS)):
        mask = np.uint64(sum(chosen)).astype(np.int64)
        keys.append(F.struct(F.lit(i).cast("short").alias("choice"), fingerprint.bitwiseAND(F.lit(int(mask))).alias("bits")))
    return F.array(*keys)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct ``fingerprint``) within the distance, directly or in steps.

    A group of n close fingerprints gives up to n - 1 links for each key, never all pairs.
    """
    keyed = prints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_distance)).alias("k"))
    keyed = keyed.select("fingerprint", "k.choice", "k.bits")
    large = materialize(keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > PART))
    parts = F.coalesce(F.ceil(F.col("n") / PART), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    pair = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                       lambda other: F.least(own, other) * parts + F.greatest(own, other))
    spread = (keyed.join(large, ["choice", "bits"], "left")
              .select("choice", "bits", F.explode(pair).alias("pair"), "fingerprint"))
    dealt = spread.repartition("choice", "bits", "pair").sortWithinPartitions("choice", "bits", "pair")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            table = np.stack([np.asarray(c, np.int64) for c in b.columns])
            table = table if rest is None else np.concatenate([rest, table], axis=1)
            if not table.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (table[:3, 1:] != table[:3, :-1]).any(0)])
            rest = table[:, starts[-1]:]
            yield _spanning_links(table[3], starts, max_distance)
        if rest is not None:
            yield _spanning_links(np.r_[rest[3]], np.array([0, rest.shape[1]]), max_distance)

    return dealt.mapInArrow(run, "a long, b long").distinct()


def _spanning_links(prints: np.ndarray, starts: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links of the groups between consecutive ``starts``: a chain through each set of connected fingerprints."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    sizes = np.diff(starts)
    for at, size in zip(starts[:-1][sizes > 1], sizes[sizes > 1]):
        left = prints[at:at + size]
        while left.size > 1:
            found, left, i = [left[:1]], left[1:], 0
            reached = list(found[0])
            while i < len(reached) and left.size:
                near = np.bitwise_count((left ^ reached[i]).view(np.uint64)) <= max_distance
                i += 1
                if near.any():
                    found.append(left[near])
                    reached.extend(found[-1])
                    left = left[~near]
            if len(reached) > 1:
                chain = np.sort(np.concatenate(found))
                a.append(chain[:-1])
                b.append(chain[1:])
    return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included. Null and empty texts have fingerprint 0 and are linked like
    any other; null ids are reached but never the smallest, so a component
    without other ids has a null one.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    ids = materialize(_lowest_of_each(first, max_distance).select("fingerprint", F.col("lowest").alias("component_id")))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _lowest_of_each(first: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, component, lowest) for ``first`` (distinct fingerprint, first_id).

    ``component`` is the smallest fingerprint that links reach, ``lowest`` the smallest first_id among them.
    """
    members = materialize(connected_components(near_links(first.select("fingerprint"), max_distance))
                          .withColumnRenamed("node", "fingerprint"))
    # The smallest node of a component has no row of its own.
    everyone = members.select("fingerprint", "component").union(
        members.select("component", "component").distinct())
    lowest = materialize(everyone.join(first, "fingerprint").groupBy("component").agg(F.min("first_id").alias("lowest")))
    reached = materialize(everyone.join(lowest, "component").select("fingerprint", "component", "lowest"))
    return first.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("lowest", "first_id").alias("lowest"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest id stays, null ids last.

    Ids may be null or repeated: documents are told apart by id and text, so each component keeps exactly one row.
    """
    # The id column carries id and text hash through the fingerprints.
    text_hash = F.xxhash64("text")
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                                 text_hash.alias("hash")).alias("doc_id"), "text")
    first = materialize(fingerprints(named, shingle_words).groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    kept = _lowest_of_each(first, max_distance).select(
        F.col("lowest.id").alias("__id"), F.col("lowest.hash").alias("__kept")).distinct()
    hashed = docs.withColumn("__hash", text_hash)
    return (hashed.join(kept, hashed["doc_id"].eqNullSafe(kept["__id"]) & (hashed["__hash"] == kept["__kept"]), "left_semi")
            .dropDuplicates(["doc_id", "__hash"]).drop("__hash"))
