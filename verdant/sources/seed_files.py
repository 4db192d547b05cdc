"""Site and task lists from CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.ordering import with_position

# Cells are quoted and a quote within one is doubled, so commas, quotes, backslashes and line breaks survive.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
SITE_CELLS = ("name", "latitude", "longitude", "location", "area_size", "park_type")
TASK_CELLS = ("task_name", "category", "description", "frequency_days", "weather_constraints")


def read_seed_file(spark: SparkSession, path: str, cells: tuple[str, ...], id_column: str) -> DataFrame:
    """The ``cells`` of a file (or a folder of files in name order) as text, numbered from 1 in file order.

    Columns are matched by the header's names.
    """
    rows = spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False).csv(path)
    # A file with line breaks in cells is read by one task, so these ids rise within it.
    placed = rows.select(*cells, F.col("_metadata.file_path").alias("_file"),
                         F.monotonically_increasing_id().alias("_row"))
    return with_position(placed, [F.col("_file"), F.col("_row")], id_column).drop("_file", "_row")
