"""Allow and block rules on the hosts and paths of web pages.

A host with its labels reversed, as in ``net.example.www.``, starts with the
reversed host of every rule that covers it, so a rule is an interval of sorted
keys. Pages and rules are cut into the same ranges of keys and swept in order
with a stack of the rules whose interval is open. A host with very many pages
is cut like any other, because the path and the page's id are part of the order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import lower_ascii

# Verdict on pages that no rule fits.
DEFAULT_VERDICT = "allow"
# Sampled keys for each range, and the characters of a key that ranges are cut by.
SAMPLES = 40
CUT_CHARS = 256


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. A rule fits its host and all its
    subdomains where the page's path starts with the rule's; the longest rule
    wins, then the one with the longer host; of contrary
    rules for the same host and path, the verdict that sorts first. ``rule`` is its host and path;
    null where none fits. Rows of ``rules`` with a null are ignored.
    """
    spark = pages.sparkSession
    keyed = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("key", F.concat(host_key(F.col("host")), "path"))
             .withColumn("salt", F.xxhash64("page_id")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(keyed, ranges)
    names = ["key", "page_id", "host", "path", "verdict"]
    kind = pages.schema["page_id"].dataType.simpleString()
    shape = f"range int, key string, page_id {kind}, host string, path string, verdict string"

    def to_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [bisect_right(cuts, (k[:CUT_CHARS], s)) for k, s in zip(*_lists(b, "key", "salt"))]
            yield _with_range(b.select(names), at)

    def to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of the rule for each range that its interval meets."""
        for b in batches:
            met = [(i, r) for i, (k,) in enumerate(zip(*_lists(b, "key")))
                   for r in range(bisect_left(cuts, (k[:CUT_CHARS],)),
                                  bisect_right(cuts, (k[:CUT_CHARS] + chr(0x10FFFF),)) + 1)]
            yield _with_range(b.select(names).take(pa.array([i for i, _ in met], pa.int64())), [r for _, r in met])

    placed = keyed.withColumn("verdict", F.lit(None).cast("string")).mapInArrow(to_range, shape)
    usable = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").dropna()
    copies = (usable.withColumn("key", host_key(F.col("host"))).withColumn("page_id", F.lit(None).cast(kind))
              .mapInArrow(to_ranges, shape))
    dealt = (placed.union(copies).repartitionById(ranges, F.col("range"))
             .sortWithinPartitions("key", F.col("verdict").isNull(), "verdict"))
    return dealt.drop("range").mapInArrow(
        lambda batches: _sweep(batches, default), f"page_id {kind}, host string, path string, rule string, verdict string")


def _cuts(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Bounds between ranges of about equal size, from a sample whose size is set by the number of ranges."""
    total = keyed.count()
    share = min(1.0, SAMPLES * ranges / max(total, 1))
    sample = sorted(tuple(r) for r in keyed.select(F.left("key", F.lit(CUT_CHARS)), "salt").sample(share, 0).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def _lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    return [batch.column(n).to_pylist() for n in names]


def _with_range(batch: pa.RecordBatch, at: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(at, pa.int32()), *batch.columns], ["range", *batch.schema.names])


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Go through sorted keys, rules before pages, with a stack of the open rules.

    An entry is the key of a host, its rules as {path: (host, verdict)} and the lengths of their paths.
    """
    stack: list[tuple[str, dict, set]] = []
    for b in batches:
        rows, judged = [], []
        for i, (key, host, path, verdict) in enumerate(zip(*_lists(b, "key", "host", "path", "verdict"))):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1].setdefault(path, (host, verdict))
                stack[-1][2].add(len(path))
                continue
            fits = [(len(found[0]) + size, len(found[0]), found[0] + path[:size], found[1])
                    for _, paths, sizes in stack for size in sizes
                    if len(path) >= size and (found := paths.get(path[:size]))]
            rows.append(i)
            judged.append(max(fits)[2:] if fits else (None, default))
        kept = b.select(["page_id", "host", "path"]).take(pa.array(rows, pa.int64()))
        rule, verdicts = zip(*judged) if judged else ((), ())
        yield pa.record_batch([*kept.columns, pa.array(rule, pa.string()), pa.array(verdicts, pa.string())],
                              ["page_id", "host", "path", "rule", "verdict"])
