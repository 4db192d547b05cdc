"""Token ids of documents in ORC files.

Files hold consecutive ranges of document ids in order. ORC stores the ids in
runs of packed integers, splits files into stripes that are read in parallel,
and keeps row indexes and Bloom filters on the document id, so a look-up of
single documents skips the rest.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm.tables import stored

ORC_OPTIONS = {"compression": "lz4", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20)}
# Distinct words whose ids a worker remembers.
CACHE_WORDS = 1 << 20
# A full stop or comma behind a letter or digit; set apart, it leaves fewer distinct words. A capital İ ends in a dot of
# its own in lower case, which the tokenizer takes together with the mark.
MARK = re.compile(r"[.,](?<=[^\W_İ].)")
# Texts with these are left in their case: special tokens, and letters whose lower case depends on their place.
KEEP_CASE = ("<|", "Σ", "İ")


class WordEncoder(dict):
    """Encodes texts word by word and remembers words.

    Only for tokenizers that drop white space and letter case, never join
    characters across white space, and take a run of letters and the mark
    behind it apart; then a text's ids are those of its words in turn.
    """

    def __init__(self, data: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(data)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if word.isascii() and word.isalpha() and word.islower():
            # Letters from a to z are one piece for the model as they are.
            ids = [t.id for t in self.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers. White space other than blanks and line ends stays in the words."""
        text = text or ""
        if not any(c in text for c in KEEP_CASE):
            text = text.lower()
        return b"".join(map(self.__getitem__, MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _encoder(data: bytes) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(data)


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Write (doc_id, place, tokens) of every row of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. ``end_id`` ends each
    document, so null and empty texts have just that. Null ids come first.
    Rows that share an id may lie in several files; ``place`` is a row's place
    in its own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                ids = [encoder.encode(t.as_py()) + end for t in part.column("text")]
                offsets = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch([part.column("doc_id"), part.column("place"), tokens], ["doc_id", "place", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The second key spreads rows that share an id, or have none, over several ranges.
    order = ["doc_id", "row"]
    ordered = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
               .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
               .select("doc_id", F.monotonically_increasing_id().alias("place"), "text"))
    ordered.mapInArrow(run, f"doc_id {kind}, place long, tokens array<int>").write.options(**ORC_OPTIONS).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` covers
    its ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tokens = b.column("tokens")
            ids, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:z].astype("<u4").tobytes()) for a, z in zip(offsets, offsets[1:])]
            yield pa.record_batch([*(b.column(c) for c in ("doc_id", "file", "place")), pa.array(np.diff(offsets).astype(np.int64)),
                                   pa.array(sums, pa.int64())], ["doc_id", "file", "place", "n_tokens", "ids_crc32"])

    files = spark.read.orc(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    read = stored(files.withColumn("file", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int"))
                  .mapInArrow(run, f"doc_id {kind}, file int, place long, n_tokens long, ids_crc32 long"), "token-index")
    # One row per file: few enough for one task and for a broadcast.
    sizes = read.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (read.join(F.broadcast(starts), "file")
            .select("doc_id", (F.col("before") + inside - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))
