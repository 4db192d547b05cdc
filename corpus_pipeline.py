"""Turn raw documents into shuffled training shards, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, in
the columns of ``documents``; the last adds each one's shard and slot. Between
stages the documents are written to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import decontamination, mixing, quality, sharding, simhash
from verdant.llm.tables import stored

SHARDS = 8


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark texts."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice. Every document stays at least once."""
    # Documents may have columns of the names that the mix adds.
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in mixing.ADDED}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own), mixing.whole_corpus_targets, SHARDS)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        [F.col(own.get(c, c)).alias(c) for c in docs.columns])


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return sharding.shard_rows(docs, ["doc_id"], SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark texts", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
