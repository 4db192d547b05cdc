"""Find benchmark texts in documents, edits included.

Texts are compared in lower case with single spaces. An item of m characters
within e edits of a region shares at least m - q + 1 - e q of its q-grams with
it, on diagonals that differ by e at most. Shared q-grams are counted in
diagonal bands of width 2 e that overlap by half, so one band holds them all;
only bands that reach the bound are aligned. Items too short to have such
q-grams left after an edit are searched for as they are, at word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
# Edits allowed per character of an item.
EDIT_RATE = 0.1
# Items below this many characters must occur as they are.
EXACT_BELOW = 24
# Characters of items that are searched for in one pass over the documents; more items take more passes.
PASS_CHARS = 2_000_000
# Characters of documents that are scanned at a time, unless one document alone is longer.
SCAN_CHARS = 4_000_000
FILTER_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of Q = 8 characters, doubled up from single ones."""
    h, power = codes.astype(np.uint64), int(MULTIPLIER)
    for step in (1, 2, 4):
        h = h[:-step] * np.uint64(power) + h[step:]
        power = power * power % (1 << 64)
    return h * MULTIPLIER


@dataclass
class ItemIndex:
    """The q-grams of the items, sorted by hash, each with its item and offset; and short items by their text."""

    ids: list
    codes: list[np.ndarray]
    budgets: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    known: np.ndarray
    short: ahocorasick.Automaton | None

    @classmethod
    def build(cls, items: list[tuple], edit_rate: float = EDIT_RATE) -> ItemIndex:
        texts = [(i, normalize(t)) for i, t in items]
        same: dict[str, list] = {}
        for i, t in texts:
            if 0 < len(t) < EXACT_BELOW:
                same.setdefault(t, []).append(i)
        short = ahocorasick.Automaton() if same else None
        for t, ids in same.items():
            short.add_word(t, (len(t), ids))
        if short:
            short.make_automaton()
        kept = [(i, _codes(t)) for i, t in texts if len(t) >= EXACT_BELOW]
        sizes = np.array([len(c) for _, c in kept], np.int64)
        # A budget must leave at least one q-gram that the edits can't destroy.
        budgets = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
        least = sizes - Q + 1 - budgets * Q
        grams = [_grams(c) for _, c in kept]
        flat = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        item = np.repeat(np.arange(len(kept)), [len(g) for g in grams]) if grams else np.empty(0, np.int64)
        offset = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, np.int64)
        # Half of the bound is spent on leaving out each item's commonest q-grams: a region that shares ``least`` of
        # all shares at least the rest of the others. That spares most chance hits and loses no region.
        _, kind, count = np.unique(flat, return_inverse=True, return_counts=True)
        by_count = np.lexsort((-count[kind], item))
        place = np.empty(len(flat), np.int64)
        place[by_count] = np.arange(len(flat)) - np.searchsorted(item, item[by_count])
        rare = place >= (least // 2)[item]
        least = least - least // 2
        flat, item, offset = flat[rare], item[rare], offset[rare]
        order = np.argsort(flat, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[flat >> np.uint64(64 - FILTER_BITS)] = True
        return cls([i for i, _ in kept], [c for _, c in kept], budgets, least, flat[order],
                   item[order], offset[order], known, short)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, int, int]]:
        """(text, item id, start, end, edits) of every region of the normalized texts that is within an item's budget."""
        batch, size = [], 0
        for i, text in enumerate(texts):
            text = normalize(text)
            if self.short:
                yield from ((i, *found) for found in self._find_short(text))
            codes = _codes(text)
            if size and size + len(codes) > SCAN_CHARS:
                yield from self._scan(batch)
                batch, size = [], 0
            batch.append((i, codes))
            size += len(codes)
        if batch and self.ids:
            yield from self._scan(batch)

    def _find_short(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """(item id, start, end, 0) wherever a short item stands between word boundaries."""
        for last, (length, ids) in self.short.iter(text):
            start, end = last + 1 - length, last + 1
            if not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum():
                yield from ((i, start, end, 0) for i in ids)

    def _scan(self, batch: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, object, int, int, int]]:
        gap = np.zeros(Q, np.uint32)
        starts = np.cumsum([0] + [len(c) + Q for _, c in batch])
        buffer = np.concatenate([x for _, c in batch for x in (c, gap)])
        if not self.ids or len(buffer) < Q:
            return
        h = _grams(buffer)
        at = np.flatnonzero(self.known[h >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.grams, h[at], side) for side in ("left", "right"))
        count = last - first
        posting = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        item, offset, at = self.item[posting], self.offset[posting], np.repeat(at, count)
        text = np.searchsorted(starts, at, "right") - 1
        width = np.maximum(self.budgets[item], 1)
        # A diagonal may begin before the buffer, hence the shift.
        shift = 2 * max(map(len, self.codes))
        band = (at - offset + shift) // width
        bands = int(band.max(initial=0)) + 1
        key = (text * len(self.ids) + item) * bands + band
        key = np.concatenate([key, key - 1])
        order = np.argsort(key, kind="stable")
        key, places = key[order], np.tile(offset, 2)[order]
        edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if key.size else np.array([0])
        full = np.flatnonzero(np.diff(edge) >= self.least[key[edge[:-1]] // bands % len(self.ids)])
        found: dict[tuple[int, int], list] = {}
        for a, b in zip(edge[full], edge[full + 1]):
            pair, k = divmod(int(key[a]), bands)
            t, i = divmod(pair, len(self.ids))
            if len(np.unique(places[a:b])) < self.least[i]:
                continue
            e = int(self.budgets[i])
            low = k * max(e, 1) - shift - int(starts[t]) - e
            region = batch[t][1][max(low, 0):max(0, low + len(self.codes[i]) + 4 * max(e, 1))]
            start, end, edits = align(self.codes[i], region)
            if edits <= e:
                found.setdefault((t, i), []).append((edits, start + max(low, 0), end + max(low, 0)))
        for (t, i), regions in found.items():
            kept: list[tuple[int, int, int]] = []
            for edits, start, end in sorted(regions):
                if all(end <= s or start >= x for _, s, x in kept):
                    kept.append((edits, start, end))
            yield from ((batch[t][0], self.ids[i], start, end, edits) for edits, start, end in kept)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """(start, end, edits) of the part of ``region`` that is closest to the whole of ``item``.

    The region is a band's width longer than the item, so this is a banded
    alignment; free at both ends of the region.
    """
    same = region.tobytes().find(item.tobytes())
    if same >= 0 and same % item.itemsize == 0:
        return same // item.itemsize, same // item.itemsize + len(item), 0
    n = len(region)
    steps = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), steps.copy()
    for i, c in enumerate(item, 1):
        # Cost and start in one number, so that minima carry the start along.
        best = np.minimum(np.r_[n + 2, (cost[:-1] + (region != c)) * (n + 2) + start[:-1]],
                          (cost + 1) * (n + 2) + start)
        best[0] = i * (n + 2)
        best = np.minimum.accumulate(best - steps * (n + 2)) + steps * (n + 2)
        cost, start = best // (n + 2), best % (n + 2)
    end = int(np.argmin(cost))
    return int(start[end]), end, int(cost[end])


def item_passes(items: DataFrame, pass_chars: int = PASS_CHARS) -> Iterator[ItemIndex]:
    """Indexes over all ``items`` (item_id, text), each of about ``pass_chars`` characters."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(total // pass_chars) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        rows = items.filter(part == k).select("item_id", "text").collect()
        yield ItemIndex.build(sorted((tuple(r) for r in rows), key=repr))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each region of ``docs`` that repeats a benchmark item.

    Offsets count characters of the normalized text. Items below 24 characters
    must occur unchanged and as whole words. Null and empty texts have no
    regions and are never found; equal items each have their own row. Without
    items the result is empty.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id"))]
    shape = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits int"
    found = None
    for index in item_passes(items):
        part = docs.select("doc_id", "text").mapInArrow(_leak_rows(docs.sparkSession.sparkContext.broadcast(index)), shape)
        found = part if found is None else found.union(part)
    return found


def _leak_rows(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hits = list(index.value.search(b.column("text").to_pylist()))
            if not hits:
                continue
            rows, items, start, end, edits = zip(*hits)
            yield pa.record_batch(
                [b.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                ["doc_id", "item_id", "start", "end", "edits"])
    return run


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item; nothing is shuffled."""
    for index in item_passes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                leaked = {hit[0] for hit in shared.value.search(b.column("text").to_pylist())}
                yield b.filter(pa.array([i not in leaked for i in range(b.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
