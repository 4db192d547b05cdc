"""Compress vectors to one byte for each of their parts.

Vectors are scaled to integers and cut into equal parts. Each part position
has a codebook, and a part is stored as the number of the nearest entry.
Codebooks are learned in rounds: Spark sums the parts of every entry, and the
entry moves to their mean.

The nearest entry is found by cell. Space is cut into boxes, and for each box
that parts fall into, the entries that can be nearest somewhere in it are
remembered: all but those that stay farther away than the farthest that some
other entry can get. Only these are compared with a part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.tables import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Edge of a cell in scaled units.
CELL = 32
# Cells that a task remembers for each part position. A full memory starts anew.
REMEMBERED = 1 << 16
# Parts that are compared at a time.
BATCH = 4096
# Scaled components are held to this size, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


@dataclass
class Codebook:
    """Integer entries of one part position."""

    entries: np.ndarray

    def __post_init__(self):
        self.cells: dict[bytes, np.ndarray] = {}

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the lowest of equals, and its squared distance for each row of ``x``."""
        chosen, away = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
        for at in range(0, len(x), BATCH):
            rows = x[at:at + BATCH]
            lists = self._candidates(rows)
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            first = np.cumsum(sizes) - sizes
            entry = np.concatenate(lists)
            gap = np.repeat(rows, sizes, axis=0) - self.entries[entry]
            squares = np.einsum("ij,ij->i", gap, gap)
            least = np.minimum.reduceat(squares, first)
            # Candidates ascend, so the first that reaches the minimum is the lowest.
            hits = np.flatnonzero(squares == np.repeat(least, sizes))
            chosen[at:at + BATCH] = entry[hits[np.searchsorted(hits, first)]]
            away[at:at + BATCH] = least
        return chosen, away

    def _candidates(self, rows: np.ndarray) -> list[np.ndarray]:
        corners = rows // CELL
        keys = [c.tobytes() for c in corners]
        new = {key: i for i, key in enumerate(keys) if key not in self.cells}
        if len(self.cells) + len(new) > REMEMBERED:
            self.cells = {}
            new = {key: i for i, key in enumerate(keys)}
        if new:
            centres = corners[list(new.values())] * CELL + (CELL - 1) / 2
            self.cells.update(zip(new, self._not_dominated(centres)))
        return [self.cells[key] for key in keys]

    def _not_dominated(self, centres: np.ndarray) -> Iterator[np.ndarray]:
        """Entries that may be nearest somewhere in the cell around each centre.

        No point of a cell is farther from its centre than half its diagonal, so distances to an entry differ from the
        centre's by that at most.
        """
        middle = self.entries.mean(0)
        c, x = centres - middle, self.entries - middle
        away = np.sqrt(np.maximum((c * c).sum(1)[:, None] - 2 * c @ x.T + (x * x).sum(1), 0))
        diagonal = (CELL - 1) * np.sqrt(centres.shape[1])
        # One unit more outweighs rounding, also for the largest components.
        reach = away.min(1) + diagonal + 1 + away.max(1) * 1e-7
        return map(np.flatnonzero, away <= reach[:, None])


def _scaled(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of integers."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return np.clip(x, -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` (vec_id, embedding, ...) that can be coded, and the first codebook of each part position.

    Codebooks start as the parts of the vectors with the smallest ids. Vectors
    that are null or hold a null or non-finite component are left out, and
    those whose length differs from the first one's or can't be cut evenly.
    """
    whole = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    even = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    clean = vectors.filter(whole & even)
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = clean.select("vec_id", "embedding").orderBy(*order).limit(1).collect()
    if not first:
        return clean.limit(0), []
    clean = clean.filter(F.size("embedding") == len(first[0].embedding))
    start = clean.select("vec_id", "embedding").orderBy(*order).limit(entries).select("embedding").toArrow()
    x = _scaled(start.column("embedding").combine_chunks())
    return clean, np.split(x, parts, axis=1)


def _sums(clean: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(part, entry, n, totals): number and componentwise sums of the parts nearest to each entry that has any."""
    shared, width = clean.sparkSession.sparkContext.broadcast(books), books[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in shared.value]
        n = np.zeros((len(codebooks), len(codebooks[0].entries)), np.int64)
        totals = np.zeros((*n.shape, width), np.int64)
        for b in batches:
            for p, x in enumerate(np.split(_scaled(b.column("embedding")), len(codebooks), axis=1)):
                chosen, _ = codebooks[p].nearest(x)
                n[p] += np.bincount(chosen, minlength=n.shape[1])
                np.add.at(totals[p], chosen, x)
        part, entry = np.nonzero(n)
        rows = totals[part, entry]
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(list(rows), pa.list_(pa.int64()))],
                              ["part", "entry", "n", "totals"])

    partial = clean.select("embedding").mapInArrow(run, "part long, entry long, n long, totals array<long>")
    return partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("totals")[i]) for i in range(width)]).alias("totals"))


def learn(clean: DataFrame, books: list[np.ndarray], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks after ``rounds`` of moving each entry to the mean of its parts, rounded down. Unused entries stay."""
    for _ in range(rounds):
        books = [b.copy() for b in books]
        # One row for each entry of a codebook at most.
        for r in _sums(clean, books).collect():
            books[r.part][r.entry] = np.array(r.totals) // r.n
    return books


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, group: str, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """(vec_id, ``group``, code, error) of every usable row of ``vectors``, and the codebooks.

    ``code`` has one byte for each part; ``error`` is the squared distance in
    scaled units. Components of more than 2^17 count as that. :func:`usable_vectors`
    says which rows are left out. Repeated rows have a row each.
    """
    clean, books = usable_vectors(vectors.select("vec_id", group, "embedding"), parts)
    kinds = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", group))
    shape = f"{kinds}, code binary, error long"
    if not books:
        return clean.sparkSession.createDataFrame([], shape), []
    clean = stored(clean, "vectors")
    books = learn(clean, books, rounds)
    shared = clean.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in shared.value]
        for b in batches:
            found = [c.nearest(x) for c, x in zip(codebooks, np.split(_scaled(b.column("embedding")), parts, axis=1))]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([b.column("vec_id"), b.column(group), pa.array(map(bytes, codes), pa.binary()),
                                   pa.array(sum(away for _, away in found))], ["vec_id", group, "code", "error"])

    return clean.mapInArrow(run, shape), books
