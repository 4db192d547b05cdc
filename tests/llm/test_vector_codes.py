"""Vector codes against a plain search over all entries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """(codes, errors, codebooks) of rows in the order of their ids."""
    x = [[int(np.floor(1024 * float(v))) for v in row] for row in vectors]
    width = len(x[0]) // parts
    cut = [[row[p * width:(p + 1) * width] for row in x] for p in range(parts)]
    books = [c[:entries] for c in cut]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(e, v)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut[p]:
                members.setdefault(nearest(books[p], v)[1], []).append(v)
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    found = [[nearest(books[p], cut[p][i]) for p in range(parts)] for i in range(len(x))]
    return [bytes(i for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


def test_codes_errors_and_codebooks(spark):
    """Clustered, tied, repeated and large vectors; 300 of them, so that not all are entries at first."""
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(12, 8))[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.05).astype(np.float32)
    x[40:60], x[70], x[71] = x[5], 90_000, -90_000
    codes, errors, books = plain_codes(x, 4, 256, 4)
    rows = [(i, v.tolist(), i % 3, "mine") for i, v in enumerate(x)]
    odd = [(900, None, 1, "a"), (901, [1.0] * 7 + [None], 1, "a"), (902, [1.0] * 7 + [float("nan")], 1, "a"),
           (903, [float("inf")] * 8, None, "a"), (904, [1.0] * 4, None, "a"), (905, [], None, "a")]
    coded, found = vector_codes.compress(spark.createDataFrame(odd + rows, SCHEMA).repartition(5), "label")
    got = sorted(coded.collect())
    assert [(r.vec_id, r.label, bytes(r.code), r.error) for r in got] == [(i, i % 3, codes[i], errors[i]) for i in range(300)]
    assert [b.tolist() for b in found] == books


@pytest.mark.parametrize("spread", [3, 60, 2000])
def test_cells_keep_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    book = vector_codes.Codebook(rng.integers(-spread, spread, (256, 16)))
    x = rng.integers(-spread, spread, (5000, 16))
    chosen, away = book.nearest(x)
    full = ((x[:, None] - book.entries) ** 2).sum(2)
    assert (chosen == full.argmin(1)).all() and (away == full.min(1)).all()


def test_tables_without_usable_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "")], SCHEMA), "label")
    assert coded.count() == 0 and books == []
    coded, _ = vector_codes.compress(spark.createDataFrame([(None, [0.5] * 8, None, "")], SCHEMA), "label")
    assert coded.select(F.hex("code"), "error").collect() == [("00000000", 0)]
