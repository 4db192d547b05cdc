"""Quality scores for documents, learned from labelled ones.

Words get vectors by random indexing: each word has a fixed sparse random
vector, and its meaning is the sum of those of its neighbours over the whole
corpus. A document is the mean of its words' vectors. A network with one
hidden layer turns that into a probability, which a temperature calibrates on
labelled documents that the network has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words and runs of symbols. Words share this many slots by hash, which bounds the model whatever the vocabulary.
TOKEN = re.compile(r"\w+|[^\w\s]+")
SLOTS = 1 << 13
DIMENSIONS = 32
NONZERO = 4
# Labelled documents that the network is fitted on at most, chosen by hash.
MAX_LABELLED = 20_000
# Documents that score below this are rejected.
THRESHOLD = 0.3
HIDDEN = 32
EPOCHS = 60
# Tokens whose contexts are summed in one go, and entries of the cache of slots.
CHUNK = 1 << 20


class _Slots(dict):
    """Slot of each token by hash, remembered for a bounded number of tokens."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CHUNK:
            self.clear()
        slot = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass")) % (SLOTS - 1) + 1
        return slot

    def of(self, text: str | None) -> np.ndarray:
        """The slots of a text's tokens; slot 0 stands for a token that was one of the two before it."""
        found = np.fromiter(map(self.__getitem__, TOKEN.findall(text or "")), np.int16)
        again = np.zeros(len(found), bool)
        for back in (1, 2):
            again[back:] |= found[back:] == found[:-back]
        found[again] = 0
        return found


def index_vectors(seed: int = 0) -> np.ndarray:
    """A sparse vector of ones and minus ones for each slot."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((SLOTS, DIMENSIONS), np.int32)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (SLOTS, 1)), axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice([-1, 1], (SLOTS, NONZERO)), axis=1)
    return vectors


def word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """The vectors of all slots from the contexts in every text of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, slots, sums = index_vectors(seed), _Slots(), np.zeros((SLOTS, DIMENSIONS), np.int64)
        places = np.nonzero(index)[1].reshape(SLOTS, NONZERO)
        signs = np.take_along_axis(index, places, axis=1).astype(float)

        def add(words: np.ndarray, neighbours: np.ndarray) -> None:
            cells = words.astype(np.int64) * DIMENSIONS
            for place, sign in zip(places.T, signs.T):
                found = np.bincount(cells + place[neighbours], sign[neighbours], SLOTS * DIMENSIONS)
                sums[:] += found.astype(np.int64).reshape(SLOTS, DIMENSIONS)

        def flush(texts: list[np.ndarray]) -> None:
            left = np.concatenate([t[:-1] for t in texts])
            right = np.concatenate([t[1:] for t in texts])
            if left.size:
                add(left, right)
                add(right, left)

        held, size = [np.empty(0, np.int16)], 0
        for b in batches:
            for text in b.column("text"):
                held.append(slots.of(text.as_py()))
                size += held[-1].size
                if size >= CHUNK:
                    flush(held)
                    held, size = [np.empty(0, np.int16)], 0
        flush(held)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                              ["slot", "v"])

    partial = docs.select("text").mapInArrow(run, "slot int, v array<long>")
    rows = partial.groupBy("slot").agg(F.array(*[F.sum(F.col("v")[i]) for i in range(DIMENSIONS)]).alias("v")).collect()
    contexts = np.zeros((SLOTS, DIMENSIONS))
    for r in rows:
        contexts[r.slot] = r.v
    length = np.linalg.norm(contexts, axis=1, keepdims=True)
    return (contexts / np.maximum(length, 1) + index_vectors(seed) / np.sqrt(NONZERO)).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, the network's weights and its temperature."""

    words: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def pool(words: np.ndarray, texts: list[str | None], slots: _Slots) -> np.ndarray:
    """The mean word vector of each text; zeros without words."""
    rows = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        found = slots.of(text)
        if found.size:
            # Counting first keeps the work small for long texts.
            counts = np.bincount(found, minlength=1)
            used = np.flatnonzero(counts)
            rows[i] = counts[used] @ words[used] / found.size
    return rows


def train(features: np.ndarray, labels: np.ndarray, words: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest.

    Without rows of both labels, scores are the share of label 1 (one half without any rows).
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if labels.size else 0.5
    sizes = [(DIMENSIONS, HIDDEN), (HIDDEN,), (HIDDEN,), ()]
    layers = [rng.normal(0, 0.3 / np.sqrt(max(s[0], 1)), s) if len(s) == 2 else np.zeros(s) for s in sizes]
    layers[3] = np.array(np.log(share / (1 - share)))
    spread = features.std(0) if len(features) else np.ones(DIMENSIONS)
    model = QualityModel(words, layers, features.mean(0) if len(features) else np.zeros(DIMENSIONS),
                         np.maximum(spread, 1e-6))
    if len(set(labels.tolist())) < 2:
        return model
    layers[2] = rng.normal(0, 0.3, HIDDEN)
    order = rng.permutation(len(labels))
    kept, fitted = order[::5], np.delete(order, np.s_[::5])
    x, y = (features - model.centre) / model.scale, labels.astype(float)
    first, second, step = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 128)):
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for i, g in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum())):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - 0.005 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    logits = model.logits(features[kept])
    losses = {t: np.logaddexp(0, np.where(y[kept] > 0, -1, 1) * logits / t).mean() for t in np.geomspace(0.5, 8, 30)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 0) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Word vectors come from every document. The network uses at most
    ``max_labelled`` labels, those with the smallest hash; null ones and those
    of unknown documents are left out.
    """
    words = word_vectors(docs, seed)
    shared = docs.sparkSession.sparkContext.broadcast(words)
    chosen = (labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for b in batches:
            rows = pool(shared.value, b.column("text").to_pylist(), slots)
            yield pa.record_batch([b.column("doc_id"), b.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))],
                                  ["doc_id", "quality", "x"])

    # ``chosen`` has max_labelled rows of two numbers at most. Documents that share an id give one row.
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(run, f"doc_id {kind}, quality int, x array<double>")
            .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("x").alias("x")))
    found = sorted((r.quality, r.x) for r in rows.collect())
    return train(np.array([x for _, x in found]).reshape(-1, DIMENSIONS), np.array([q for q, _ in found]), words, seed)


def _scorer(docs: DataFrame, model: QualityModel) -> Callable[[], Callable[[pa.RecordBatch], np.ndarray]]:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.RecordBatch], np.ndarray]:
        slots = _Slots()
        return lambda b: shared.value.score(pool(shared.value.words, b.column("text").to_pylist(), slots))
    return start


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts get the score of a text without words."""
    start = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = start()
        for b in batches:
            yield pa.record_batch([b.column("doc_id"), pa.array(scores(b))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; nothing is shuffled."""
    start = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = start()
        for b in batches:
            yield b.filter(pa.array(scores(b) >= threshold))

    return docs.mapInArrow(run, docs.schema)
