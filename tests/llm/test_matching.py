"""Near duplicates, URL rules, benchmark leaks and licences against plain searches."""

import random

import numpy as np
import pytest
import xxhash

from verdant.llm import decontamination, licenses, simhash, url_rules
from verdant.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "ra", "vo", "x", "é")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """{row: rows it reaches} over fingerprints within three bits."""
    left, groups = set(range(len(prints))), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= 3}
            left -= near
            todo += near
        groups |= dict.fromkeys(group, group)
    return groups


def test_near_duplicates_reach_the_smallest_id(spark):
    rng = random.Random(1)
    base = [prose(rng, 300) for _ in range(12)]
    texts = base + [t + " extra" for t in base] + [t.upper() for t in base[:3]] + [None, "", "one", "One", "a b"]
    texts += [base[0].replace(" ", "  ", i) for i in range(20)]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint int")
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_components(prints)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for i, (doc_id, p) in enumerate(zip(ids, prints)):
        assert rows[doc_id].fingerprint % (1 << 64) == p
        assert rows[doc_id].component_id == min(ids[j] for j in groups[i])
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs.union(docs.limit(3))).collect()}
    assert kept == {min(ids[j] for j in g) for g in groups.values()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_stays_with_null_and_repeated_ids(spark):
    rng = random.Random(8)
    base = [prose(rng, 300) for _ in range(6)]
    rows = [(None, t) for t in base[:3]] + [(5, t) for t in base[2:]] + [(None, base[0]), (5, base[5]), (7, base[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()), key=repr)
    assert kept == sorted([(None, t) for t in base[:2]] + [(5, t) for t in base[2:]], key=repr)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 8)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        prints.add(rng.choice(sorted(prints)[:10]) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = sorted(prints)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    for i, group in plain_components(prints).items():
        assert found.get(signed[i], signed[i]) == min(signed[j] for j in group)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), (None, "/", "block")]
    urls = {"http://x.example.net/en/1?q": ("example.net/en/", "allow"), "HTTP://EXAMPLE.NET/de/": ("net/", "block"),
            "http://a.example.net/en/xyz": ("a.example.net/en/x", "block"), "http://example.net": (None, "allow"),
            "http://badexample.com/de/1": (None, "allow"), "s://example.com/de/": ("example.com/de/", "block"),
            "http://org/fr/a://b": ("org/fr/", "allow"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
            "http://net:80/": (None, "allow"), "x\n://net/\n": ("net/", "block")}
    big = 1 << 60
    pages = spark.createDataFrame([(big + i, u, "k") for i, u in enumerate(urls)] + [(5, "http://b.net/", "k")] * 90,
                                  "page_id long, url string, key string")
    rows = url_rules.judge_pages(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    found = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert len(rows) == len(urls) + 90 and found.pop(5) == ("net/", "block")
    assert found == {big + i: expected for i, expected in enumerate(urls.values())}
    assert url_rules.judge_pages(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def edits(a, b):
    """Fewest edits between ``a`` and any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (10, 14, 30, 60)] + ["short", None, ""]
    texts, expected = [], set()
    for d in range(60):
        item = rng.randrange(4)
        copy = list(items[item].upper() if d % 3 else items[item])
        for _ in range(rng.randrange(len(copy) // 6)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "q", "zz"])
        texts.append(f"{prose(rng, d % 4 * 30)}\n{''.join(copy)}  {prose(rng, 20)}" if d % 5 else prose(rng, 100))
    texts += [None, "", items[1]]
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:4]):
            if edits(item, decontamination.normalize(text)) <= min(len(item) // 10, (len(item) - 8) // 8):
                expected.add((d, i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 10
    clean = {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels, score", [
    ("mit or apache-2.0", {"mit", "apache-2.0"}, 1.0), ("mit and (gpl-2.0 or mit)", {"mit", "gpl-2.0"}, 1.0),
    ("gpl-2.0 with classpath-exception and mit */", {"gpl-2.0", "mit"}, 0.3), ("mit or", None, 0), ("(mit", None, 0),
    (") mit", None, 0), ("", None, 0), ("and", None, 0)])
def test_license_expressions(text, labels, score):
    assert licenses.evaluate(text) == (None if labels is None else (labels, score))


def test_license_scan(spark):
    texts = ["x Under the MIT License. Under-the-MIT license", "CC BY-NC 4.0", None, "", "under the mit licenses",
             "/* SPDX-License-Identifier: (MIT OR GPL-2.0) */"]
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(r.n_words, [tuple(p) for p in r.places], r.labels) for r in
            licenses.scan_licenses(docs, phrases).orderBy("doc_id").collect()]
    assert rows == [(9, [(1, "mit"), (5, "mit")], ["mit"]), (5, [(0, "cc-by-nc")], ["cc-by-nc"]), (0, [], []), (0, [], []),
                    (4, [], []), (8, [], ["gpl-2.0", "mit"])]


def test_short_benchmark_items(spark):
    """Found unchanged and as whole words, whatever their length; equal items each have a row."""
    items = spark.createDataFrame([(1, "Blue  Whale"), (2, "42"), (3, "blue whale"), (4, "  "), (5, None), (6, "tide pool?")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "A blue whale, 42 m."), (2, "blue whales 142"), (3, "Tide\npool? BLUE WHALE"), (4, None)],
                                 "doc_id long, text string")
    found = sorted(map(tuple, decontamination.find_leaks(docs, items).collect()))
    assert found == [(1, 1, 2, 12, 0), (1, 2, 14, 16, 0), (1, 3, 2, 12, 0), (3, 1, 11, 21, 0), (3, 3, 11, 21, 0), (3, 6, 0, 10, 0)]
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).collect()] == [2, 4]


def test_url_rules_match_a_plain_search(spark):
    """Random rules and addresses, with contrary rules for one host and path and keys of more than 256 characters."""
    rng = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "net", "xa.com", "x" * 300 + ".net"]
    paths = ["/", "/a", "/a/b", "/" + "y" * 300]
    rules = sorted({(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(25)})
    urls = [f"http://{rng.choice(['', 'w.', 'b.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'c', '?q', '#f'])}"
            for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_pages(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 400
    for r in got:
        fits = [(len(h), len(p), h + p, v) for h, p, v in rules
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        if not fits:
            assert r.rule is None
            continue
        best = max(fits)[:2]
        assert r.rule == max(fits)[2] and r.verdict in {f[3] for f in fits if f[:2] == best}
