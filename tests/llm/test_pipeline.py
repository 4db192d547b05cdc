"""All five stages over documents made up for the test."""

import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vit", "nam") for c in ("", "s", "ta", "de")]


def test_stages_keep_the_documents_own_columns(spark, tmp_path):
    """Columns named like those that the stages use, one null id, one exact copy, one junk text and one leaked item."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(40, 90))) + "." for _ in range(120)]
    leak = "What is the name of the river that runs behind the old mill?"
    texts = prose + [prose[3]] + [f"{prose[4]} {leak} {prose[5]}"] + ["$$ ## 1 1 1 " * 9] * 40
    rows = [(None if i == 7 else i, t, "xx", f"s{i % 3}", len(t), 9000 + i, i * 0.5, f"c{i}") for i, t in enumerate(texts)]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, size int, Target double, "
                                "copies string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 122), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    out = corpus_pipeline.run(spark, base)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "Target", "copies", "shard", "slot"]
    kept = {tuple(r)[:8] for r in out.collect()}
    assert kept == set(rows[:120])
