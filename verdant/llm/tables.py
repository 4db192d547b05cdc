"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from verdant.storage import work_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop an execution's shuffle files when it ends, not when the driver next collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back; later steps don't recompute it."""
    path = work_folder(df.sparkSession, purpose)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(parts: Iterable[DataFrame], purpose: str) -> Iterator[DataFrame]:
    """Write ``parts`` one after another to one new folder, as :func:`stored` does, and remove it when the block ends."""
    spark = SparkSession.active()
    path = work_folder(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        with _shuffles_freed(spark):
            for df in parts:
                df.write.mode("append").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
