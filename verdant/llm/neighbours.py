"""Nearest vectors by inner product, found through binary codes.

Vectors are turned by rotations learned on a sample and cut to their signs.
Codes are split into bytes and each byte position is an index of its own. Two
codes within a Hamming radius agree in at least one byte to within the radius
divided by the number of bytes, so probing every byte retrieves them all; the
retrieved vectors are then ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Signs from this many learned rotations make one code.
ROTATIONS = 4
ROTATION_STEPS = 30
# Vectors that rotations and radius are learned from at most, and those of them that serve as trial queries.
SAMPLE = 4096
TRIALS = 256
# Share of true neighbours in the sample whose codes lie within the radius.
COVERAGE = 0.98
# Vectors that one task holds, queries that it holds, and queries that it compares at a time. A vector is sent once for
# each block of queries.
VECTOR_BLOCK = 4096
QUERY_BLOCK = 1 << 16
QUERY_STEP = 512
_VALUES = np.arange(256, dtype=np.uint8)
BYTE_DISTANCE = np.bitwise_count(_VALUES[:, None] ^ _VALUES)


@dataclass
class CodeIndex:
    """Learned rotations, the radius to search and the largest length of a vector."""

    rotation: np.ndarray
    radius: int
    longest: float

    def codes(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as bytes. One more coordinate evens out the vectors' lengths, so that angles rank like inner products."""
        squares = (x * x).sum(1)
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - squares, 0))
        return np.packbits(np.c_[x, rest] @ self.rotation > 0, axis=1)


def learn(sample: np.ndarray, longest: float, k: int, seed: int = 0) -> CodeIndex:
    """Rotations that bring the sample's vectors close to their signs, and the radius that covers its neighbours."""
    rng = np.random.default_rng(seed)
    x = np.c_[sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))]
    turns = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0]
        for _ in range(ROTATION_STEPS):
            u, _, v = np.linalg.svd(np.sign(x @ turn).T @ x)
            turn = (u @ v).T
        turns.append(turn)
    index = CodeIndex(np.hstack(turns), 0, longest)
    queries = sample[:TRIALS]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    top = np.argsort(-near, axis=1, kind="stable")[:, :max(1, min(k, len(sample) - 1))]
    away = hamming(index.codes(queries, True), index.codes(sample))
    index.radius = int(np.quantile(np.take_along_axis(away, top, 1), COVERAGE))
    return index


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of every code of ``a`` to every code of ``b``."""
    total = np.zeros((len(a), len(b)), np.int16)
    for x, y in zip(a.T, b.T):
        total += np.bitwise_count(x[:, None] ^ y)
    return total


def _retrieve(queries: np.ndarray, codes: np.ndarray, radius: int, k: int) -> Iterator[np.ndarray]:
    """For each query the codes within ``radius``, or the ``k`` nearest where fewer are."""
    close = BYTE_DISTANCE <= radius // codes.shape[1]
    hit = np.zeros((len(queries), len(codes)), bool)
    for q, c in zip(queries.T, codes.T):
        hit |= close[q][:, c]
    for q, row in zip(queries, hit):
        found = np.flatnonzero(row)
        found = found[np.bitwise_count(codes[found] ^ q).sum(1, dtype=np.int64) <= radius]
        if found.size < k:
            away = np.bitwise_count(codes ^ q).sum(1, dtype=np.int64)
            found = np.argsort(away, kind="stable")[:k]
        yield found


def nearest(vectors: DataFrame, queries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest found among ``vectors`` for each of ``queries``.

    Both have vec_id and embedding. The score is the inner product in double
    precision; ties go to the smaller vec_id, and a query never finds its own
    id. Vectors that are null, zero, hold a null or non-finite component, or
    have another length than most take no part. Rows that share an id count as
    one vector, the smallest. Every vector is indexed; only the rotations and
    the radius come from a sample.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v))
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", values.alias("x")).filter(whole & F.exists("embedding", lambda v: v != 0))

    def of_length(df: DataFrame, d: int) -> DataFrame:
        return usable(df).filter(F.size("x") == d).groupBy("vec_id").agg(F.min("x").alias("x"))

    lengths = (vectors.select(F.size("embedding").alias("d"), norm.alias("norm")).filter(whole & (F.col("norm") > 0))
               .groupBy("d").agg(F.count("*").alias("n"), F.max("norm").alias("longest"))
               .orderBy(F.desc("n"), "d").first())
    shape = "query_id long, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = of_length(vectors, lengths.d)
    sample = clean.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE).collect()
    index = vectors.sparkSession.sparkContext.broadcast(
        learn(np.array([r.x for r in sample]), lengths.longest, k, seed))
    asked = of_length(queries, lengths.d)
    blocks = -(-lengths.n // VECTOR_BLOCK)
    parts = -(-asked.count() // QUERY_BLOCK) or 1

    def cells(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", "x"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        q_ids, q = _matrix(left)
        ids, x = _matrix(right)
        out: list[tuple] = []
        if len(q) and len(x):
            codes, asked_codes = index.value.codes(x), index.value.codes(q, True)
            steps = (_retrieve(asked_codes[at:at + QUERY_STEP], codes, index.value.radius, k + 1)
                     for at in range(0, len(q), QUERY_STEP))
            for one, v, found in zip(q_ids, q, chain.from_iterable(steps)):
                found = found[ids[found] != one]
                score = np.einsum("ij,j->i", x[found], v)
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(best.size, one), ids[found][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    found = (cells(asked, "part", parts, "block", blocks).groupBy("part", "block")
             .cogroup(cells(clean, "block", blocks, "part", parts).groupBy("part", "block")).applyInArrow(search, shape))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    x = table.column("x").combine_chunks()
    x = x if isinstance(x, pa.Array) else x.chunk(0)
    return table.column("vec_id").to_numpy(), x.flatten().to_numpy().reshape(table.num_rows, -1)
