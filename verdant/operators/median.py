"""Exact and approximate medians of many columns without gathering a column.

Spark's exact ``median`` keeps every value of a group in one task.
``exact_medians`` instead brackets the middle ranks with a quantile sketch,
counts the values below, at and above the bracket ends, and narrows the
bracket with further sketches over the values inside it until at most
``MAX_GATHER`` values remain; only those are gathered. Every pass is an
ordinary partial aggregate, and the gathered set has a fixed bound
whatever the table size. If a sketch's rank bound fails, the bracket is
widened to the whole value range and narrowing continues. A column that many
passes don't narrow is sorted over all tasks instead, so the result is always
exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.ordering import with_position

SKETCH_ACCURACY = 10_000
# Most values gathered to finish one column's median.
MAX_GATHER = 50_000
# Narrowing passes before a column is sorted instead (only reached when very many distinct values share a tiny range).
MAX_PASSES = 8


def _middle_ranks(n: int) -> tuple[int, int]:
    """1-based ranks whose values average to the median of ``n`` values."""
    return (n + 1) // 2, n // 2 + 1


def _bracket_counts(df: DataFrame, brackets: dict[str, tuple[float, float]]) -> dict:
    aggs = []
    for i, (c, (lo, hi)) in enumerate(brackets.items()):
        col = F.col(c)
        aggs += [
            F.count_if(col < lo).alias(f"lt_lo_{i}"),
            F.count_if(col <= lo).alias(f"le_lo_{i}"),
            F.count_if(col < hi).alias(f"lt_hi_{i}"),
            F.count_if(col <= hi).alias(f"le_hi_{i}"),
        ]
    row = df.agg(*aggs).first()
    return {c: (row[f"lt_lo_{i}"], row[f"le_lo_{i}"], row[f"lt_hi_{i}"], row[f"le_hi_{i}"])
            for i, c in enumerate(brackets)}


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = SKETCH_ACCURACY,
                  max_gather: int = MAX_GATHER) -> dict[str, float | None]:
    """Exact median of the non-null values of each column (null when none)."""
    result: dict[str, float | None] = {c: None for c in columns}
    if not columns:
        return result
    eps = 2.0 / accuracy
    first = df.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.min(c).alias(f"min_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"max_{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(c, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias(f"q_{i}")
          for i, c in enumerate(columns)],
    ).first()
    sizes = {c: first[f"n_{i}"] for i, c in enumerate(columns) if first[f"n_{i}"]}
    full = {c: (first[f"min_{i}"], first[f"max_{i}"]) for i, c in enumerate(columns)}
    brackets = {c: tuple(first[f"q_{i}"]) for i, c in enumerate(columns) if c in sizes}
    passes = 0
    stubborn = []
    while brackets:
        passes += 1
        counts = _bracket_counts(df, brackets)
        gather, narrow = {}, {}
        for c, (lo, hi) in brackets.items():
            lt_lo, le_lo, lt_hi, le_hi = counts[c]
            r1, r2 = _middle_ranks(sizes[c])
            if not (lt_lo < r1 and le_hi >= r2):
                if passes >= MAX_PASSES:
                    stubborn.append(c)
                else:
                    # The sketch's bound failed; restart from the whole range.
                    brackets[c] = full[c]
                    narrow[c] = None
                continue
            inside = lt_hi - le_lo
            if inside <= max_gather:
                gather[c] = (lo, hi, le_lo, lt_hi)
            elif passes >= MAX_PASSES:
                stubborn.append(c)
            else:
                # Ranks of the middle values among the values strictly inside.
                narrow[c] = ((r1 - le_lo) / inside, (r2 - le_lo) / inside)
        if gather:
            lists = df.agg(*[
                F.array_sort(F.collect_list(F.when((F.col(c) > lo) & (F.col(c) < hi), F.col(c)))).alias(f"g_{i}")
                for i, (c, (lo, hi, _, _)) in enumerate(gather.items())
            ]).first()
            for i, (c, (lo, hi, le_lo, lt_hi)) in enumerate(gather.items()):
                values = lists[f"g_{i}"]

                def value_at(r: int) -> float:
                    if r <= le_lo:
                        return lo
                    if r > lt_hi:
                        return hi
                    return values[r - le_lo - 1]

                r1, r2 = _middle_ranks(sizes[c])
                a, b = value_at(r1), value_at(r2)
                result[c] = a + (b - a) * 0.5
                del brackets[c]
        for c in stubborn:
            brackets.pop(c, None)
        targets = {c: q for c, q in narrow.items() if q is not None}
        if targets:
            rows = df.agg(*[
                F.percentile_approx(
                    F.when((F.col(c) > brackets[c][0]) & (F.col(c) < brackets[c][1]), F.col(c)),
                    [max(0.0, q1 - eps), min(1.0, q2 + eps)], accuracy,
                ).alias(f"q_{i}")
                for i, (c, (q1, q2)) in enumerate(targets.items())
            ]).first()
            for i, c in enumerate(targets):
                lo, hi = rows[f"q_{i}"]
                old_lo, old_hi = brackets[c]
                # Stay inside the old bracket: its ends are exact rank markers.
                brackets[c] = (max(lo, old_lo), min(hi, old_hi))
    for c in stubborn:
        result[c] = _sorted_median(df, c, sizes[c])
    return result


def _sorted_median(df: DataFrame, column: str, n: int) -> float:
    """The median of a column's ``n`` values by their places in a distributed sort; two values reach the driver."""
    value = F.col(column).cast("double").alias("v")
    placed = with_position(df.select(value).dropna(), [F.col("v")], "at", "bigint")
    found = [r["v"] for r in placed.filter(F.col("at").isin(*_middle_ranks(n))).orderBy("at").collect()]
    return found[0] + (found[-1] - found[0]) * 0.5


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Approximate median of each column, one pass; a value of the column whose
    rank is within ``n / accuracy`` of the middle rank."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"q_{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"q_{i}"] for i, c in enumerate(columns)}
