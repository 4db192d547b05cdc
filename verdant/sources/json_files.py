"""Payloads that land as JSON files, one object on each line, with the columns of the payload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.storage import materialize


def read_payload_files(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """(payloads, malformed): the objects of ``path`` under ``schema``, and lines that are no such object.

    Absent and unknown fields do no harm. A line that does not parse, or whose
    values have other types, is returned as text with the name of its file.
    Lines are split over tasks like any other text.
    """
    rows = spark.read.schema(f"{schema}, _line string").json(path, columnNameOfCorruptRecord="_line")
    # Parsed once; Spark can't select the malformed lines alone from the files.
    parsed = materialize(rows.withColumn("_file", F.input_file_name()))
    malformed = parsed.filter(F.col("_line").isNotNull()).select(F.col("_file").alias("file"), F.col("_line").alias("line"))
    return parsed.filter(F.col("_line").isNull()).drop("_line", "_file"), malformed
