"""Licences that documents name, as notices in words or as SPDX tags.

One Aho-Corasick automaton looks for all notice phrases and for the tag in a
document's words. The expression behind a tag is read from the text itself and
evaluated by a shunting-yard parser: ``AND`` needs all its licences, ``OR``
leaves the choice, so the freest one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# A word is a run of ASCII letters and digits and of any character beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)")
TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")

# Notice phrases and the label each one gives.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons": "cc",
    "all rights reserved": "reserved",
}
# How freely text under a licence can be used, by the start of its label; the longest start counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9, "cc-by-sa": 0.6,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "cc": 0.5, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
# Freedom of a licence without an entry, and of a text that names none.
UNKNOWN = 0.5


def freedom(label: str) -> float:
    return FREEDOM.get(max((k for k in FREEDOM if label.startswith(k)), key=len, default=""), UNKNOWN)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licence names and freedom of an expression in lower case; null if it is malformed."""
    output: list[tuple[set[str], float]] = []
    operators: list[str] = []
    rank = {"or": 1, "and": 2, "with": 3}

    def apply() -> None:
        operator, (b, y), (a, x) = operators.pop(), output.pop(), output.pop()
        # An exception behind WITH only adds permissions to its licence.
        output.append((a, x) if operator == "with" else (a | b, max(x, y) if operator == "or" else min(x, y)))

    operand = False  # whether the token before ended an operand
    try:
        for token in TOKEN.findall(expression):
            if token in rank:
                if not operand:
                    return None
                while operators and rank.get(operators[-1], 0) >= rank[token]:
                    apply()
                operators.append(token)
                operand = False
            elif token == ")":
                if not operand:
                    return None
                while operators[-1] != "(":
                    apply()
                operators.pop()
            elif operand:
                break  # words behind the expression, as in a comment that goes on
            elif token == "(":
                operators.append(token)
            else:
                output.append(({token}, freedom(token)))
                operand = True
        while operators:
            if operators[-1] == "(":
                return None
            apply()
    except IndexError:
        return None
    return output[0] if operand and len(output) == 1 else None


@dataclass
class Scan:
    n_words: int
    places: list[tuple[int, str]]  # start word and label of each base phrase
    labels: set[str]
    score: float


class Scanner:
    """Finds ``phrases`` (words: label) beside the notices and tags of this module."""

    def __init__(self, phrases: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for words in {TAG, *NOTICES, *phrases}:
            self.automaton.add_word(f" {words} ", (words, NOTICES.get(words), phrases.get(words)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> Scan:
        lower = (text or "").translate(LOWER)
        words = WORD.findall(lower)
        joined = f" {' '.join(words)} "
        places: list[tuple[int, str]] = []
        notices: dict[int, tuple[int, str]] = {}  # of notices that start at one place, the longest counts
        tagged, word, at = False, 0, 0
        for end, (phrase, notice, base) in self.automaton.iter(joined):
            start = end - len(phrase) - 1
            word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            if base:
                places.append((word, base))
            if base or notice:
                notices[start] = max(notices.get(start, (0, "")), (len(phrase), base or notice))
            tagged |= phrase == TAG
        labels = {n for _, n in notices.values()}
        scores = [freedom(n) for n in labels]
        for names, score in filter(None, map(evaluate, TAGGED.findall(lower) if tagged else [])):
            labels |= names
            scores.append(score)
        return Scan(len(words), places, labels | {n for _, n in places}, min(scores, default=UNKNOWN))


LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def scan_licenses(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text).

    n_words; ``places`` of ``phrases`` as (word, label), words counted from 0;
    ``labels`` found by any means, sorted; and ``score``, from 0 (reserved) to 1
    (free): the strictest licence named, or 0.5 where none is. Null and empty
    texts have no words and name none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for b in batches:
            found = [scanner.scan(t.as_py()) for t in b.column("text")]
            yield pa.record_batch(
                [b.column("doc_id"), pa.array([x.n_words for x in found], pa.int64()),
                 pa.array([[{"word": w, "label": n} for w, n in x.places] for x in found], places),
                 pa.array([sorted(x.labels) for x in found], pa.list_(pa.string())),
                 pa.array([x.score for x in found], pa.float64())], ["doc_id", "n_words", "places", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, places array<struct<word:long,label:string>>, labels array<string>, score double")
