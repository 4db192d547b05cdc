"""A probabilistic suffix tree over words that gives texts their log probability.

The root holds each word's share of the training corpus. A node below it is a
context of up to three preceding words, kept only if the words that follow it
are distributed differently from what its own suffix predicts. A word is
scored in the state of the longest suffix of its past that has a node.

Contexts and the words after them need a fixed number of occurrences, so the
tree grows with the corpus. It is a distributed table of word runs. Each run
has a gain, and a text's log probability is the sum of the gains of all runs
in it. The most frequent runs, a bounded number, are looked up in memory; all
others are joined in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from verdant.llm.tables import stored, stored_meanwhile

# Ends every text and stands before its first word. The byte occurs in no UTF-8 text.
END = b"\xff"
# Runs that are looked up in memory, the most frequent ones.
COMMON_RUNS = 1 << 21
# Occurrences of a context, and of a word after it.
LEAST_CONTEXT = 20
LEAST_FOLLOWER = 2
DEPTH = 3
# Nats per word by which a context must differ from its suffix.
LEAST_DIVERGENCE = 0.02
# Taken off each count of a word after a context, for words that were not seen there.
DISCOUNT = 0.75
# Bytes of text that a task hashes at a time, and runs that it counts before it passes them on.
CHUNK = 1 << 19
RUNS = 1 << 21
# Words of the corpus for each group of runs that is counted at once.
GROUP = 1 << 21
# Runs are counted in so many turns, each for a share of the groups, and texts are scored in so many, each for a share of
# the texts. Only one turn's runs are on disk at a time.
COUNT_TURNS = 2
SCORE_TURNS = 4
# Factors that join the bytes of a word, the hashes of a run's words, and that spread a word's bits.
BYTE_FACTOR, FACTOR, SPREAD = map(np.uint64, (0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))
# Takes FACTOR out of a product again.
UNFACTOR = np.uint64(pow(int(FACTOR), -1, 1 << 64))
# Bits of a hash that find its place in a filter.
FILTER_BITS = 27

_SPACES = [0x20, *range(0x09, 0x0E)]
# What each byte adds to its word's hash: A-Z count as a-z, white space as nothing.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] += np.uint64(32)
_VALUES[_SPACES] = 0
_POWERS = np.cumprod(np.full(1 << 16, BYTE_FACTOR))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of ``text``, A-Z in lower case."""
    values = _VALUES[np.frombuffer(text, np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.empty(0, np.uint64)
    values = values[starts[0]:]
    starts -= starts[0]
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    h = np.add.reduceat(values * _POWERS[place & (len(_POWERS) - 1)], starts)
    h = (h ^ h >> np.uint64(32)) * SPREAD
    return h ^ h >> np.uint64(29)


_END_HASH = word_hashes(END)[0]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (row of the first, hashes of their words and ends, where each text stops among those)."""
    first, size, held = 0, 0, []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist(), 1):
        held += [text or b"", END]
        size += len(held[-2])
        if size >= CHUNK or row == len(texts):
            hashes = word_hashes(b" ".join(held))
            yield first, hashes, np.flatnonzero(hashes == _END_HASH) + 1
            first, size, held = row, 0, []


def runs(hashes: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of 1 to ``longest`` words that end at each word, and the words each has before it in its text.

    The first entry of each array is the end that stands before the first text.
    """
    single = np.r_[_END_HASH, hashes]
    at = np.arange(len(single))
    ends = np.maximum.accumulate(np.where(single == _END_HASH, at, 0))
    found = [single]
    for _ in range(1, longest):
        found.append(np.r_[np.uint64(0), found[-1][:-1]] * FACTOR + single)
    return [x.view(np.int64) for x in found], at - np.r_[0, ends[:-1]]


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, n) for every word, by its hash, and the end of ``docs`` (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: list[np.ndarray]) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        held = [np.empty(0, np.uint64)]
        for b in batches:
            for _, hashes, _ in _chunks(b.column("text")):
                held.append(hashes)
                if sum(map(len, held)) >= RUNS:
                    yield rows(held)
                    held = [np.empty(0, np.uint64)]
        yield rows(held)

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _first_place(half: np.ndarray) -> np.ndarray:
    """The first of the two bits that stand for a key in a filter, given the key's upper half."""
    return half >> np.uint32(32 - FILTER_BITS)


def _second_place(half: np.ndarray) -> np.ndarray:
    """The second one, in the same 64th of the filter."""
    part = np.uint32(FILTER_BITS - 6)
    return half >> np.uint32(26) << part | half * np.uint32(0x9E3779B1) >> np.uint32(32) - part


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for all of ``keys`` (key) and few others. Its size is fixed; a full one only spares no work."""
    part = FILTER_BITS - 6

    def set_bits(places: pa.Table) -> pa.Table:
        bits = np.zeros(1 << part, bool)
        half = _lists(places, "key")[0].view(np.uint32)
        for place in (_first_place(half), _second_place(half)):
            bits[place & np.uint32((1 << part) - 1)] = True
        return pa.table({"part": places["group"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    half = F.shiftright("key", 32).cast("int").alias("key")
    out = np.zeros((1 << 6, 1 << part - 3), np.uint8)
    found = _dealt(keys.select(half), lambda x: (x.view(np.uint32) >> np.uint32(26)).astype(np.uint8)).groupBy("group").applyInArrow(
        set_bits, "part int, bits binary").toArrow()
    for at, bits in zip(found["part"].to_pylist(), found["bits"]):
        out[at] = np.frombuffer(bits.as_buffer(), np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    def is_set(place: np.ndarray) -> np.ndarray:
        return (bits[place >> np.uint32(3)] >> (place & np.uint32(7)).astype(np.uint8) & np.uint8(1)).astype(bool)

    half = (keys.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    passed = is_set(_first_place(half))
    at = np.flatnonzero(passed)
    passed[at] = is_set(_second_place(half[at]))
    return passed


def _group(keys: np.ndarray, groups: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> np.uint64(20)) % np.uint64(groups)).astype(np.min_scalar_type(groups))


def _deal(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group, with the group's part of each column as a list in the given order."""
    order = np.argsort(group, kind="stable")
    ids, starts = np.unique(group[order], return_index=True)
    offsets = pa.array(np.r_[starts, len(group)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in columns.values()]
    return pa.record_batch([pa.array(ids.astype(np.int32)), *lists], ["group", *columns])


def _dealt(rows: DataFrame, group: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` (key and other numbers) as :func:`_deal` gathers them by the ``group`` of their key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deal(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            columns = {name: x.to_numpy() for name, x in zip(held[0].schema.names, pa.Table.from_batches(held).columns)}
            return _deal(group(columns["key"]), columns)

        held = []
        for b in batches:
            held.append(b)
            if sum(map(len, held)) >= RUNS:
                yield deal(held)
                held = []
        if held:
            yield deal(held)

    return rows.mapInArrow(run, "group int, " + ", ".join(f"{name} array<{kind}>" for name, kind in rows.dtypes))


def _lists(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """What the rows of ``table`` hold in their lists, joined."""
    return [np.asarray(pc.list_flatten(table[name])) for name in names]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where each distinct one starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _followers(docs: DataFrame, below: DataFrame, filters: list[Broadcast], depth: int, groups: int, split: pa.Table,
               turn: int) -> DataFrame:
    """Runs of a context of ``depth`` words and a word after it: context, word, n and lower, dealt by context.

    ``lower`` is the log probability of the run without its first word, its suffix. ``below`` has all runs that are one
    word shorter and occur often enough, ``filters`` find its contexts and its runs; a run can't occur more often than
    its parts, so others are passed over. Runs are counted in the group of their suffix, where ``lower`` is at hand.
    Those of a suffix or context in ``split`` go to all groups. Only every COUNT_TURNS-th group is counted, from ``turn`` on.
    """
    contexts, suffixes = filters
    far = np.prod(np.full(depth, FACTOR))
    common, common_logp = split["key"].to_numpy(), split["logp"].to_numpy()

    def group_of(suffix: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _group(np.where(np.isin(suffix, common), first, suffix), groups)

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        suffix, word, first = np.concatenate(held, axis=1)
        order, new = _distinct(suffix + first * far)
        n, at = np.diff(new, append=len(order)).astype(np.int32), order[new]
        # Equal suffixes stay together, which makes them small when they are sent.
        by_suffix = np.argsort(suffix[at])
        n, at = n[by_suffix], at[by_suffix]
        suffix, word, first = (x[at].view(np.int64) for x in (suffix, word, first))
        columns = {"suffix": suffix, "first": first, "n": n} | ({"word": word} if depth > 1 else {})
        return _deal(group_of(suffix, first), columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for _, hashes, _ in _chunks(b.column("text")):
                found, before = runs(hashes, depth)
                at = np.flatnonzero(before >= depth)
                at = at[_passes(contexts.value, found[depth - 1][at - 1])]
                at = at[group_of(found[depth - 1][at], found[0][at - depth]) % COUNT_TURNS == turn]
                at = at[_passes(suffixes.value, found[depth - 1][at])]
                held.append(np.stack([found[depth - 1][at], found[0][at], found[0][at - depth]]).view(np.uint64))
                size += at.size
                if size >= RUNS:
                    yield count(held)
                    held, size = [], 0
        if size:
            yield count(held)

    def add_up(counted: pa.Table, lower: pa.Table) -> pa.Table:
        suffix, first, n = _lists(counted, "suffix", "first", "n")
        word = _lists(counted, "word")[0] if depth > 1 else suffix
        key = suffix.view(np.uint64) + first.view(np.uint64) * far
        order, new = _distinct(key)
        n = np.add.reduceat(n[order], new, dtype=np.int64) if len(new) else n.astype(np.int64)
        often = n >= LEAST_FOLLOWER
        at, n = order[new][often], n[often]
        keys, logp = (np.r_[x, y] for x, y in zip(_lists(lower, "key", "logp"), (common, common_logp)))
        ordered = np.argsort(keys)
        place, known = _find(keys[ordered], suffix[at])
        at, n, logp = at[known], n[known], logp[ordered][place[known]]
        context, word = ((key[at] - word[at].view(np.uint64)) * UNFACTOR).view(np.int64), word[at]
        by_context = np.argsort(context)
        context, word, n, logp = (x[by_context] for x in (context, word, n, logp))
        group = _group(np.where(np.isin(context, common), word, context), groups)
        return pa.Table.from_batches([_deal(group, {"context": context, "word": word, "n": n, "lower": logp})])

    counted = docs.select("text").mapInArrow(run, "group int, suffix array<long>, first array<long>, n array<int>"
                                             + (", word array<long>" if depth > 1 else ""))
    here = F.shiftrightunsigned("key", 20) % groups % COUNT_TURNS == turn
    lower = _dealt(below.filter(here).select("key", "logp"), lambda key: _group(key, groups))
    return counted.groupBy("group").cogroup(lower.groupBy("group")).applyInArrow(
        add_up, "group int, context array<long>, word array<long>, n array<long>, lower array<double>")


def _weights(n: np.ndarray, lower: np.ndarray, total: np.ndarray, rest: np.ndarray) -> list[np.ndarray]:
    """What each run adds to the sums that tell how far its context differs from its suffix; first, its probability."""
    q = np.exp(lower)
    p = (n - DISCOUNT) / total + rest * q
    return [p, q, p * (np.log(p) - lower), np.ones(len(n))]


def _split_sums(followers: DataFrame, split: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``rest`` and the sums of :func:`_weights` for the contexts in ``split``, whose runs are in all groups."""
    keys, total = split["key"].to_numpy(), split["n"].to_numpy()

    def sums(weigh: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]], width: int) -> np.ndarray:
        names = [f"x{i}" for i in range(width)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((width, len(keys)))
            for b in batches:
                context, n, lower = _lists(b, "context", "n", "lower")
                at, hit = _find(keys, context)
                at = at[hit]
                out += [np.bincount(at, x, len(keys)) for x in weigh(at, n[hit], lower[hit])]
            yield pa.record_batch([pa.array(np.arange(len(keys))), *map(pa.array, out)], ["at", *names])

        found = (followers.select("context", "n", "lower").mapInArrow(run, "at long, " + ", ".join(f"{x} double" for x in names))
                 .groupBy("at").agg(*(F.sum(x).alias(x) for x in names)).orderBy("at").toArrow())
        return np.stack([found[x].to_numpy() for x in names]) if len(found) else np.zeros((width, len(keys)))

    if not len(keys):
        return np.zeros(0), np.zeros((4, 0))
    rest = 1 - sums(lambda at, n, lower: [n - DISCOUNT], 1)[0] / total
    return rest, sums(lambda at, n, lower: _weights(n, lower, total[at], rest[at]), 4)


def _add_level(followers: DataFrame, below: DataFrame, groups: int, split: pa.Table) -> DataFrame:
    """(key, n, logp, gain, backoff) of the next level's runs, and of the contexts below it that become nodes.

    ``logp`` is the last word's log probability after the others, in the longest state so far; a context has none.
    """
    common, common_n = split["key"].to_numpy(), split["n"].to_numpy()
    common_rest, common_sums = _split_sums(followers, split)

    def settle(runs_of: pa.Table, contexts: pa.Table) -> pa.Table:
        context, word, n, lower = _lists(runs_of, "context", "word", "n", "lower")
        keys, total = _lists(contexts, "key", "n")
        elsewhere = ~np.isin(common, keys)
        here = np.r_[np.ones(len(keys), bool), np.zeros(elsewhere.sum(), bool)]
        keys, total = np.r_[keys, common[elsewhere]], np.r_[total, common_n[elsewhere]]
        order = np.argsort(keys)
        keys, total, here = keys[order], total[order], here[order]
        at, known = _find(keys, context)
        at, context, word, n, lower = (x[known] for x in (at, context, word, n, lower))
        # What the discount takes from each count goes to what the suffix predicts.
        rest, is_common = 1 - np.bincount(at, n - DISCOUNT, len(keys)) / total, np.searchsorted(keys, common)
        rest[is_common] = common_rest
        weights = _weights(n, lower, total[at], rest[at])
        sums = np.stack([np.bincount(at, x, len(keys)) for x in weights])
        sums[:, is_common] = common_sums
        p, q = np.maximum(1 - sums[:2], 1e-12)
        # Chance alone makes a context diverge by about its kinds of followers over its count.
        node = sums[2] + p * np.log(p / q) - sums[3] / total >= LEAST_DIVERGENCE
        in_node, logp = node[at], np.log(weights[0])
        backoff = np.log(np.where(node, rest, 1))
        gain = pa.array(((logp - lower - backoff[at]) / np.log(10)).astype(np.float32), mask=~in_node)
        key = (context.view(np.uint64) * FACTOR + word.view(np.uint64)).view(np.int64)
        new = node & here
        return pa.concat_tables([
            pa.table({"key": key, "n": n, "logp": np.where(in_node, logp, lower), "gain": gain,
                      "backoff": pa.nulls(len(key), pa.float64())}),
            pa.table({"key": keys[new], "n": total[new], "logp": pa.nulls(new.sum(), pa.float64()),
                      "gain": pa.nulls(new.sum(), pa.float32()), "backoff": backoff[new] / np.log(10)})])

    contexts = _dealt(below.filter(F.col("n") >= LEAST_CONTEXT).select("key", "n"), lambda key: _group(key, groups))
    return followers.groupBy("group").cogroup(contexts.groupBy("group")).applyInArrow(
        settle, "key long, n long, logp double, gain float, backoff double")


def _grow(docs: DataFrame, counts: DataFrame, totals: Row) -> DataFrame:
    """The tree's parts as :func:`learn` returns them, where a run can have a row as a run and one as a context."""
    share = F.log((F.col("n") + 1) / F.lit(float(totals.n + totals.distinct + 1)))
    level, none = counts.select("key", "n", share.alias("logp")), F.lit(0.0)
    parts = [level.select("key", "n", (F.col("logp") / np.log(10)).alias("base"), none.alias("gain"), none.alias("backoff"))]
    groups = 8 + totals.n // GROUP
    for depth in range(1, DEPTH + 1):
        below = level.filter(F.col("n") >= LEAST_FOLLOWER)
        filters = [docs.sparkSession.sparkContext.broadcast(_filter(x)) for x in (
            below.filter(F.col("n") >= LEAST_CONTEXT), below)]
        # Runs that would fill much of a group, at most two for each.
        split = below.filter(F.col("n") >= GROUP // 2).select("key", "n", "logp").orderBy("key").toArrow()
        turns = (_followers(docs, below, filters, depth, groups, split, turn) for turn in range(COUNT_TURNS))
        with stored_meanwhile(turns, "followers") as followers:
            for x in filters:
                x.destroy()
            added = stored(_add_level(followers, below, groups, split), "level")
        level = added.filter("logp is not null").select("key", "n", "logp")
        parts.append(added.filter("gain is not null or backoff is not null").select(
            "key", "n", F.lit(None).cast("double").alias("base"), F.coalesce(F.col("gain").cast("double"), none).alias("gain"),
            F.coalesce("backoff", none).alias("backoff")))
    return reduce(DataFrame.union, parts)


def learn(docs: DataFrame, counts: DataFrame, totals: Row) -> DataFrame:
    """Grow the tree from ``docs`` (text), level by level: (key, n, base, gain, backoff) of every run that has one.

    ``counts``: see :func:`word_counts`. ``totals``: n, all words and ends; distinct, their kinds. ``base`` is a single
    word's log10 probability, null for longer runs. ``gain`` is what the run adds to its last word's, ``backoff`` what
    it adds to the next word's.
    """
    return _grow(docs, counts, totals).groupBy("key").agg(
        F.max("n").alias("n"), F.max("base").alias("base"), F.sum("gain").alias("gain"), F.sum("backoff").alias("backoff"))


def _look_up(scored: DataFrame, rare: DataFrame, groups: int, kind: str) -> DataFrame:
    """Join runs to the texts that wait for them, and add up each text: doc_id (a ``kind``), n_tokens, known, base and gain.

    ``scored`` has a row for each batch of texts, with lists of what is known of them, and one for each group of other
    runs in them: the ``keys``, each with the ``steps`` from one run's text to the next one's. ``rare`` (key, base, gain,
    backoff) has the runs; a key may have several rows. What a group finds goes back to its batch in one row.
    """
    lists = {"doc_id": kind, "n_tokens": "long", "at": "int", "known": "long", "base": "double", "gain": "double"}
    sums = ("known", "base", "gain")

    def find(wanted: pa.Table, tree: pa.Table) -> pa.Table:
        texts = wanted.filter(pc.is_valid(wanted["n_tokens"])).select(["batch", "doc_id", "n_tokens", *sums])
        wanted = wanted.filter(pc.is_valid(wanted["keys"]))
        (key, step), (keys, base, gain, backoff) = _lists(wanted, "keys", "steps"), _lists(tree, "key", "base", "gain", "backoff")
        # Each list of steps begins anew.
        sizes = np.asarray(pc.list_value_length(wanted["keys"])).astype(np.int64)
        text, starts = np.cumsum(step, dtype=np.int64), np.cumsum(sizes) - sizes
        text -= np.repeat(np.r_[0, text][starts], sizes)
        text += np.repeat(np.arange(len(sizes)) << 32, sizes)
        order, new = _distinct(keys)
        # A single word's log probability is below zero, and a longer run has none.
        values = [np.add.reduceat(x[order], new) if len(new) else x for x in ((base < 0).astype(float), base, gain + backoff)]
        at, hit = _find(keys[order][new], key)
        at, text = at[hit], text[hit]
        new = np.flatnonzero(np.r_[True, text[1:] != text[:-1]][:len(text)])
        known, base, gain = (np.add.reduceat(x[at], new) if len(new) else np.zeros(0) for x in values)
        offsets = pa.array(np.searchsorted(text[new], np.arange(len(sizes) + 1) << 32).astype(np.int32))
        found = {"at": (text[new] & 0xFFFFFFFF).astype(np.int32), "known": known.astype(np.int64), "base": base, "gain": gain}
        more = pa.table({"batch": wanted["batch"]} | {name: pa.ListArray.from_arrays(offsets, pa.array(x)) for name, x in found.items()})
        return pa.concat_tables([texts, more], promote_options="default").select(["batch", *lists])

    def add_up(parts: pa.Table) -> pa.Table:
        is_texts = pc.is_valid(parts["n_tokens"])
        texts, more = parts.filter(is_texts), parts.filter(pc.invert(is_texts))
        at, *found = _lists(more, "at", *sums)
        known, base, gain = (x + np.bincount(at, y, len(x)) for x, y in zip(_lists(texts, *sums), found))
        return pa.table({"doc_id": pc.list_flatten(texts["doc_id"]), "n_tokens": pc.list_flatten(texts["n_tokens"]),
                         "known": known.astype(np.int64), "base": base, "gain": gain})

    tree = _dealt(rare, lambda key: _group(key, groups))
    return scored.groupBy("group").cogroup(tree.groupBy("group")).applyInArrow(
        find, "batch long, " + ", ".join(f"{name} array<{x}>" for name, x in lists.items())).groupBy("batch").applyInArrow(
            add_up, ", ".join(f"{name} {x}" for name, x in lists.items() if name != "at"))


def _common_count(tree: DataFrame) -> float:
    """The count from which on at most COMMON_RUNS rows of ``tree`` (n) remain, on a scale of eighths of a doubling."""
    steps = tree.groupBy(F.floor(F.log2("n") * 8).alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, float("inf")
    for r in steps:
        held += r["count"]
        if held > COMMON_RUNS:
            break
        least = 2 ** (r.step / 8)
    return least


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a tree learned from ``training`` (text).

    Returns doc_id, n_tokens (words and the end), n_known (those that occur in
    training), train_tokens, base_score (log10 probability by single words with
    one added to each count) and score (log10 probability by the tree). Null
    and empty texts are just an end. Without training texts, nothing is known.
    """
    counts = stored(word_counts(training), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    # Every run but one at a text's end has a next word, and an end begins the next text: both parts always count.
    parts = _grow(training, counts, totals)
    tree = parts.select("key", "n", "base", "gain", "backoff")
    # A little less, so that rounding can't part a count from its own step.
    is_common = F.col("n") >= _common_count(tree) * (1 - 1e-9)
    table = tree.filter(is_common).select("key", "base", (F.col("gain") + F.col("backoff")).alias("gain")).toArrow()
    keys, place = np.unique(table["key"].to_numpy(), return_inverse=True)
    base, gain = (np.bincount(place, table[x].fill_null(0.0).to_numpy(), len(keys)) for x in ("base", "gain"))
    # Gains are learned in single precision.
    rare = tree.filter(~is_common).select("key", F.coalesce("base", F.lit(0.0)).alias("base"), F.col("gain").cast("float").alias("gain"), "backoff")
    share = docs.sparkSession.sparkContext.broadcast
    common = share((keys, base, gain))
    filters = share((_filter(tree.filter(is_common)), _filter(rare), _filter(parts.filter("backoff != 0"))))
    kind = docs.schema["doc_id"].dataType.simpleString()

    groups = 8 + totals.n // (2 * GROUP)
    schema = (f"group int, batch long, doc_id array<{kind}>, n_tokens array<long>, known array<long>, base array<double>, "
              "gain array<double>, keys array<long>, steps array<int>")
    names = ["group", "batch", "doc_id", "n_tokens", "known", "base", "gain", "keys", "steps"]

    def deal(batch: int, texts: list[pa.Table], others: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.RecordBatch]:
        """Runs to look up by their group; the texts go along in a row of their own."""
        key, text = map(np.concatenate, zip(*others))
        group = _group(key, groups)
        order = np.argsort(group, kind="stable")
        key, text, group = key[order], text[order], group[order]
        steps = np.diff(text, prepend=0)
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
        steps[starts] = text[starts]
        dealt = pa.Table.from_batches([_deal(group, {"keys": key, "steps": steps.astype(np.int32)})])
        dealt = dealt.append_column("batch", pa.array(np.full(len(dealt), batch)))
        table = pa.concat_tables(texts).combine_chunks()
        lists = {"group": pa.array([batch % groups], pa.int32()), "batch": pa.array([batch])} | {
            name: pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(table[name].chunks))
            for name in table.column_names}
        return pa.concat_tables([pa.table(lists), dealt], promote_options="default").select(names).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, base, gain = common.value
        texts, waiting = [], []
        for b in batches:
            for first, hashes, stops in _chunks(b.column("text")):
                found, before = runs(hashes, DEPTH + 1)
                sums, rows, others = np.zeros((3, len(stops))), [], []
                text = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
                # A run is in the tree only as a context or after one; single words always are.
                after = np.ones(len(hashes), bool)
                for length, run_keys in enumerate(found, 1):
                    context = _passes(filters.value[2], run_keys) if length <= DEPTH else np.zeros(len(run_keys), bool)
                    at = np.flatnonzero((after | context[1:]) & (before[1:] >= length - 1))
                    after = context[:-1]
                    # In order, lookups stay close together in memory.
                    at = at[np.argsort(run_keys[1:][at])]
                    key, row = run_keys[1:][at], text[at]
                    maybe = np.flatnonzero(_passes(filters.value[0], key))
                    place = np.minimum(np.searchsorted(keys, key[maybe]), max(len(keys) - 1, 0))
                    hit = keys[place] == key[maybe] if len(keys) else np.zeros(len(maybe), bool)
                    place, hit = place[hit], maybe[hit]
                    for total, x in zip(sums, (base[place] < 0, base[place], gain[place])):
                        total += np.bincount(row[hit], x, len(stops))
                    other = _passes(filters.value[1], key)
                    other[hit] = False
                    rows.append(row[other])
                    others.append(key[other])
                row, other = np.concatenate(rows), np.concatenate(others)
                order = np.argsort(row, kind="stable")
                if not texts:
                    batch = b.column("row")[first].as_py()
                waiting.append((other[order], sum(map(len, texts)) + row[order]))
                texts.append(pa.table({
                    "doc_id": b.column("doc_id").slice(first, len(stops)), "n_tokens": np.diff(stops, prepend=0),
                    "known": sums[0].astype(np.int64), "base": sums[1], "gain": sums[2]}))
                if sum(len(key) for key, _ in waiting) >= RUNS // 2:
                    yield from deal(batch, texts, waiting)
                    texts, waiting = [], []
        if texts:
            yield from deal(batch, texts, waiting)

    def score(turn: int) -> DataFrame:
        texts = docs.filter(F.pmod(F.xxhash64("text"), F.lit(SCORE_TURNS)) == turn)
        scored = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, schema)
        # Common runs are left out, so no key is hot here.
        return stored(_look_up(scored, rare, groups, kind), "scores")

    scored = reduce(DataFrame.union, map(score, range(SCORE_TURNS)))
    common.destroy()
    filters.destroy()
    unseen = (F.col("n_tokens") - F.col("known")) * F.lit(float(-np.log10(totals.n + totals.distinct + 1)))
    base = F.col("base") + unseen
    return scored.select("doc_id", "n_tokens", F.col("known").alias("n_known"), F.lit(totals.n).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain")).alias("score"))
