"""The hash tree against a plain one built row by row."""

import hashlib

from pyspark.sql import functions as F

from verdant.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_digest(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each node the other nodes of its runs on the way up."""
    others, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes)))
            others[i] += [nodes[j] for j in run if j != at]
            place[i] = at // 8
        nodes = [h(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], others


def proven(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int, at int")
    digest = merkle.record_digest(*[F.col(c) for c in ("doc_id", "lang", "text")])
    return merkle.prove_rows(docs, "lang", ["doc_id"], digest)


def test_every_row_has_the_proof_of_a_plain_tree(spark):
    """Groups of one leaf, of a full run, of more than a stored level holds; null and repeated ids; equal rows."""
    sizes = {None: 1, "": 8, "de": 9, "en": 1300, "fr": 65, "ß": 2}
    rows = [(None if i == 3 else i // 2 if lang == "fr" else i, lang, None if i % 5 == 1 else f"Text {i % 9} é", 7, 8)
            for lang, n in sizes.items() for i in range(n)]
    rows += [rows[20]] * 30
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(((r[0] is not None, r[0] or 0), plain_digest(*r[:3])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *plain_tree([d for _, d in sorted(groups[g])])) for g in order}
    root, upper = plain_tree([trees[g][1] for g in order])
    expected = sorted((repr(g), d, trees[g][1], root, others + upper[i])
                      for i, g in enumerate(order) for (_, d), others in zip(trees[g][0], trees[g][2]))
    df = proven(spark, rows)
    assert df.columns == ["doc_id", "lang", "text", "at", "leaf", "subroot", "root", "proof"]
    got = df.withColumn("again", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted((repr(r.lang), r.leaf, r.subroot, r.root, [o for s in r.proof for o in s.others]) for r in got) == expected
    assert all(r["again"] == root != r.forged and r["at"] == 8 for r in got)


def test_small_tables(spark):
    assert proven(spark, []).count() == 0
    only = proven(spark, [(None, None, None, 0, 0)]).first()
    assert only.leaf == only.subroot == only.root == plain_digest(None, None, None) and only.proof == []


def test_very_long_text(spark):
    long = "Ä b" * 400_000
    rows = {r.doc_id: r for r in proven(spark, [(1, "de", long, 0, 0), (2, "de", "", 0, 0)]).collect()}
    assert rows[1].leaf == plain_digest(1, "de", long)
    assert rows[2].root == h(rows[1].leaf, rows[2].leaf)
