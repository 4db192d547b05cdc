"""Models and encoders: round trips, exact parts against plain code, and held-out results."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import neighbours, quality, suffix_model, token_files
from verdant.storage import checkpoint_root

DOCS = "doc_id long, text string"


def test_language_model_beats_single_words(spark):
    rng = random.Random(4)
    tongues = [[f"{t}{i}" for i in range(60)] for t in "abc"]
    texts = [" ".join(tongues[i % 3][int(60 * rng.random() ** 4)] for _ in range(rng.randrange(5, 80))) for i in range(240)]
    texts += [None, "", "Unseen\twords here"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    train = docs.filter((F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 242))
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 and i < 242 for w in t)
    rows = {r.doc_id: r for r in suffix_model.score_texts(docs, train).collect()}
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in t)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), counts.total())
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = [rows[i] for i in range(0, 240, 4)]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_language_model_is_a_distribution(spark):
    """In every state, the probabilities of all words and of one unseen word sum to one."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choice("abcde" if i % 2 else "vwxyz") for _ in range(50)))
                                  for i in range(60)], DOCS)
    counts = suffix_model.word_counts(docs).cache()
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    tree = {r.key: r for r in suffix_model.learn(docs, counts, totals).collect()}
    unseen = np.log10(1 / (totals.n + totals.distinct + 1))

    def part(words, column):
        key = int(suffix_model.runs(suffix_model.word_hashes(b" ".join(words)), len(words))[0][-1][-1])
        return tree[key][column] if key in tree else 0

    letters, states = [c.encode() for c in "abcdevwxyz"], 0
    pasts = [[w] for w in [*letters, suffix_model.END]]
    pasts += [list(p) for n in (2, 3) for p in itertools.product(letters[3:7], repeat=n)]
    for past in pasts:
        suffixes = [past[i:] for i in range(len(past))]
        states += part(past, "backoff") != 0
        backoff = sum(part(s, "backoff") for s in suffixes)
        logs = [unseen + backoff]
        for w in [*letters, suffix_model.END]:
            logs.append(part([w], "base") + backoff + sum(part([*s, w], "gain") for s in suffixes))
        assert sum(10**x for x in logs) == pytest.approx(1)
    assert states > 5


def test_language_model_keeps_what_it_learned_in_a_larger_corpus(spark):
    """Three words decide the next one; other texts around them must not push them out of the tree."""
    rng = random.Random(9)
    phrases = [f"{a} {b} {c} {a}{b}{c}" for a in "ab" for b in "cd" for c in "ef"]
    texts = [" ".join(rng.choice(phrases) for _ in range(10)) for _ in range(60)]
    noise = [" ".join(f"w{rng.randrange(3000)}" for _ in range(1000)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    larger = docs.union(spark.createDataFrame(list(enumerate(noise)), DOCS))
    for training in (docs, larger):
        r = suffix_model.score_texts(docs, training).agg(F.sum("score").alias("score"), F.sum("n_tokens").alias("n")).first()
        # Each phrase is one choice of eight.
        assert r.score / r.n > 1.5 * math.log10(1 / 8) / 4


def test_language_model_looks_up_rare_runs_without_storing_them(spark, monkeypatch):
    """With next to nothing in memory, scores are the same, and the runs of each text are not written to disk."""
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(4000 * rng.random() ** 2)}" for _ in range(200))) for i in range(300)], DOCS)
    root = checkpoint_root(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)
    scores, written = [], []
    for common in (suffix_model.COMMON_RUNS, 8):
        monkeypatch.setattr(suffix_model, "COMMON_RUNS", common)
        before = size()
        rows = suffix_model.score_texts(docs, docs.filter("doc_id % 5 > 0")).orderBy("doc_id").collect()
        scores.append([x for r in rows for x in r])
        written.append(size() - before)
    assert scores[1] == pytest.approx(scores[0])
    assert written[1] - written[0] < 300 * 200


def test_language_model_keeps_one_turn_of_runs_on_disk(spark, monkeypatch):
    """Counted runs are removed once their level is settled, and scores don't depend on the number of turns."""
    rng = random.Random(13)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(900 * rng.random() ** 2)}" for _ in range(150))) for i in range(200)], DOCS)
    followers = lambda: {d for d in os.listdir(checkpoint_root(spark).removeprefix("file:")) if "followers" in d}
    before, scores = followers(), []
    monkeypatch.setattr(suffix_model, "COMMON_RUNS", 8)
    for turns in (1, 3):
        monkeypatch.setattr(suffix_model, "COUNT_TURNS", turns, raising=False)
        monkeypatch.setattr(suffix_model, "SCORE_TURNS", turns, raising=False)
        rows = suffix_model.score_texts(docs, docs.filter("doc_id % 5 > 0")).orderBy("doc_id").collect()
        scores.append([x for r in rows for x in r])
    assert scores[1] == pytest.approx(scores[0])
    assert followers() == before


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    rows = suffix_model.score_texts(docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("klmnprst") + rng.choice("aeiou") + rng.choice("klmnprst") + rng.choice("aeiou")
    good = [i % 3 > 0 for i in range(450)]
    texts = [" ".join(word() if g else word() + rng.choice([" |", "$$$"]) for _ in range(rng.randrange(10, 60))) for g in good]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 5] + [(902, 1), (901, None)],
                                   "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(scores) == 452 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= quality.THRESHOLD) == good[i] for i in range(0, 450, 5)]) > 0.95
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s >= quality.THRESHOLD}
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).first().score == pytest.approx(0.5)


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    x[500:520] = 4 * x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [math.nan] * 16), (1060, [None] * 16), (1080, [1.0] * 3), (1100, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    recall = []
    for q, found in got.items():
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        recall.append(len(set(best) & {i for i, _ in found}) / 10)
        assert len(found) == 10 and all(s == pytest.approx(scores[i]) for i, s in found)
    assert np.mean(recall) >= 0.9
    assert [i for i, _ in got[500]] == list(range(501, 511))
    few = vectors.filter("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, few, 10).count() == 6
    assert neighbours.nearest(vectors.filter("vec_id >= 1000"), vectors, 10).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        data = f.read()
    texts = ["The cat, it's 3.14!!, ok.", None, "", "  two  spaces\n\tand\x1cmore ", "ΟΔΟΣ, İx. <|endoftext|>, <|ENDOFTEXT|>",
             "é É, ß. x_. a²,b", "long " * 5000]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)][::-1], DOCS)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), data, 2)
    tokenizer, start = Tokenizer.from_buffer(data), 0
    stored = {r.doc_id: r.tokens for r in spark.read.orc(str(tmp_path / "tokens")).collect()}
    for r in token_files.token_index(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r.doc_id // 3] or "", add_special_tokens=False).ids + [2]
        assert stored[r.doc_id] == ids
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_ids_of_odd_texts(spark, tmp_path):
    """Random texts of capital İ, marks, accents and odd white space; repeated and null ids; places in the files."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(8)
    pieces = ["İ", "i", "I", "ı", ".", ",", "̇", "́", " ", "\n", "\t", " ", " ", "\x85", "Σ", "ς", "ß", "a", "_", "9", "-"]
    rows = [(rng.choice([None, 1, 2, 3]), "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for _ in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with open(path, "rb") as f:
        token_files.write_token_files(docs, str(tmp_path / "out"), f.read(), 2)
    found = token_files.token_index(spark, str(tmp_path / "out")).collect()
    expected = {}
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        expected.setdefault((doc_id, len(ids), zlib.crc32(ids.tobytes())), []).append(1)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter({k: len(v) for k, v in expected.items()})
    # The ids of all files in turn, cut at the starts, are those of the rows.
    files = sorted(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-"))
    line = [t for p in files for r in spark.read.orc(str(p)).orderBy("place").collect() for t in r.tokens]
    for r in found:
        ids = np.array(line[r.start:r.start + r.n_tokens], "<u4")
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert sorted(r.start for r in found)[0] == 0 and len({r.start for r in found}) == 600


def test_token_files_of_an_empty_table_and_single_look_ups(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        tokenizer = f.read()
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer, 2)
    assert token_files.token_index(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "some"), tokenizer, 2)
    one = spark.read.orc(str(tmp_path / "some")).filter("doc_id = 77")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,77)]" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 1


def test_repeated_vectors_give_no_repeated_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows + rows[:20] * 3, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 10 = 0"), 5).collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(by_query) == [0, 10, 20, 30] and all(len(v) == len(set(v)) == 5 for v in by_query.values())


def test_quality_with_repeated_and_without_documents(spark):
    docs = spark.createDataFrame([(1, "good words here")] * 30 + [(2, "x x x"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.score(docs, quality.fit(docs, labels)).count() == 32
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0
