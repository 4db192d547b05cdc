"""The corpus operators applied to a folder of tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import (decontamination, licenses, merkle, mixing, neighbours, page_text, quality, sharding, simhash,
                         suffix_model, token_files, url_rules, vector_codes)
from verdant.llm.tables import stored
from verdant.llm.text import lower_ascii
from verdant.storage import work_folder

SHARDS = 8
# Sources weigh this much in turn, by name, and the mix is this share of all words.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
# Host, path and verdict of the rules for web pages.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))
# Licence notices whose places are reported, and their labels.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
NEIGHBOURS = 20
# Every 20th vector is a query.
QUERY_STEP = 20


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fold that depends on the id's text alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle. Row counts of shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.shard_rows(docs, ["doc_id"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_pages(_read(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every region of a document that repeats a benchmark item, up to small edits."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    def targets(sources: DataFrame) -> DataFrame:
        return mixing.capped_targets(mixing.cyclic_weights(sources, SOURCE_WEIGHTS), MIX_SHARE)

    docs = _read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, targets, SHARDS).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", "taken", "copies",
        "first_shard")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = _read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.fit(docs, _read(spark, folder, "labels").filter(~held_out))
    return quality.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs, held_out = _read(spark, folder, "documents"), F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    return suffix_model.score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors to every 20th one."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files and index what was written.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        tokenizer = f.read()
    path = work_folder(spark, "tokens")
    token_files.write_token_files(_read(spark, folder, "documents"), path, tokenizer, END_ID)
    return token_files.token_index(spark, path)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    found = licenses.scan_licenses(_read(spark, folder, "documents"), LICENSE_PHRASES)
    words = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_texts(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with its own error and that of all vectors with its label."""
    coded, books = vector_codes.compress(_read(spark, folder, "embeddings"), "label")
    coded = stored(coded, "vector-codes")
    largest = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    errors = stored(coded.groupBy(F.col("label").alias("key")).agg(
        F.least(F.sum(F.col("error").cast("decimal(28,0)")), largest).cast("long").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("key"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against a manifest of all of them, after a third of them lost their capital letters."""
    docs = _read(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    digests = docs.select("doc_id", "lang", leaf(F.col("text")).alias("digest"),
                          F.when(fold(F.col("doc_id"), 3) == 0, leaf(lower_ascii(F.col("text")))).alias("altered"))
    # Stored, so that the texts are read and hashed once.
    proven = merkle.prove_rows(stored(digests, "digests"), "lang", ["doc_id"], F.col("digest"))
    siblings = F.flatten(F.transform("proof", lambda step: step["others"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
