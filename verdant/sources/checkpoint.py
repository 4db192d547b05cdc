"""The daily checkpoint: a headed CSV of the cleaned daily table.

Writing overwrites the folder. Reading back comes in two forms: an exact,
typed round trip of what this package wrote (:func:`read_checkpoint`), and
a tolerant parse of checkpoint lines kept as text
(:func:`parse_checkpoint_lines`), which sets aside lines whose site id or
date does not parse instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    strip_text,
)

CHECKPOINT_COLUMNS = ("park_id", "park_name", "forecast_date", *METRIC_NAMES)
CHECKPOINT_SCHEMA = "park_id bigint, park_name string, forecast_date date, " + ", ".join(
    f"{m} double" for m in METRIC_NAMES
)

# CSV options that keep every value as written: quotes are doubled, white
# space at the edges of a value is kept, and quoted values may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_checkpoint(daily: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with the daily table as headed CSV."""
    (
        daily.select(*CHECKPOINT_COLUMNS)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """Read a checkpoint folder back typed; a malformed line stops the read."""
    return spark.read.schema(CHECKPOINT_SCHEMA).options(mode="FAILFAST", **_CSV_OPTIONS).csv(path)


def _line_problem() -> F.Column:
    pid = strip_text("park_id")
    day = strip_text("forecast_date")
    return (
        F.when(F.coalesce(~pid.rlike(INTEGER_PATTERN), F.lit(True)), F.lit("bad_park_id"))
        .when(parse_integer("park_id").isNull(), F.lit("bad_park_id"))
        .when(F.coalesce(~day.rlike(ISO_DATE_PATTERN), F.lit(True)), F.lit("bad_forecast_date"))
        .when(parse_iso_date("forecast_date").isNull(), F.lit("bad_forecast_date"))
    )


def parse_checkpoint_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of checkpoint lines whose site id and date parse.

    Metrics that are empty or do not parse as decimal numbers become null.
    ``line_no`` is kept so that later steps can tell file order.
    """
    return lines.filter(_line_problem().isNull()).select(
        F.col("line_no").cast("bigint").alias("line_no"),
        parse_integer("park_id").alias("park_id"),
        "park_name",
        parse_iso_date("forecast_date").alias("forecast_date"),
        *[parse_decimal(m).alias(m) for m in METRIC_NAMES],
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """line_no and reason of every line whose site id or date does not parse."""
    return lines.select("line_no", _line_problem().alias("reason")).filter(F.col("reason").isNotNull())


def check_types(lines: DataFrame) -> DataFrame:
    """One row per (line_no, column) whose text fails its type; the row is kept elsewhere.

    Site id: not an integer of digits. Date: not a real YYYY-MM-DD date.
    Metric: non-empty text that is not a decimal number (empty is missing).
    ``value`` is the original text.
    """
    checks = [
        F.struct(F.lit("park_id").alias("column_name"), F.col("park_id").alias("value"),
                 parse_integer("park_id").isNull().alias("bad")),
        F.struct(F.lit("forecast_date").alias("column_name"), F.col("forecast_date").alias("value"),
                 parse_iso_date("forecast_date").isNull().alias("bad")),
    ]
    for m in METRIC_NAMES:
        t = strip_text(m)
        checks.append(
            F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value"),
                     F.coalesce((t != "") & ~t.rlike(DECIMAL_PATTERN), F.lit(False)).alias("bad"))
        )
    return (
        lines.select("line_no", F.inline(F.array(*checks)))
        .filter("bad")
        .select(F.col("line_no").cast("bigint").alias("line_no"), "column_name", "value")
    )


def keep_last_line(rows: DataFrame) -> DataFrame:
    """One row per (park_id, forecast_date): the line with the greatest line_no.

    ``max`` of a struct led by ``line_no`` takes that line whole, nulls
    included; the aggregate is partial, so only one candidate per task and
    key is shuffled.
    """
    picked = rows.groupBy("park_id", "forecast_date").agg(F.max(F.struct("line_no", *METRIC_NAMES)).alias("_l"))
    return picked.select("_l.line_no", "park_id", "forecast_date", *[f"_l.{m}" for m in METRIC_NAMES])
