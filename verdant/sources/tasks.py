"""Task list: typed tasks with validated rule documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import EMPTY_RULES_JSON
from verdant.functions.rulejson import rule_document_defect
from verdant.functions.text import parse_truncated_int, strip_text


def scan_tasks(raw: DataFrame) -> DataFrame:
    """Typed tasks; a malformed rule document is replaced by an empty rule set.

    ``rules_valid`` records whether the stored document was kept as given.
    """
    defect = rule_document_defect("weather_constraints")
    return raw.select(
        F.col("task_id").cast("int").alias("task_id"),
        strip_text("task_name").alias("task_name"),
        strip_text("category").alias("category"),
        strip_text("description").alias("description"),
        parse_truncated_int("frequency_days").alias("frequency_days"),
        F.when(defect.isNull(), F.col("weather_constraints"))
        .otherwise(F.lit(EMPTY_RULES_JSON))
        .alias("weather_constraints"),
        defect.isNull().alias("rules_valid"),
    )


def check_rule_json(raw: DataFrame) -> DataFrame:
    """One row per task whose rule document is malformed, with the defect kind."""
    return (
        raw.select(
            F.col("task_id").cast("int").alias("task_id"),
            strip_text("task_name").alias("task_name"),
            rule_document_defect("weather_constraints").alias("defect"),
        )
        .filter(F.col("defect").isNotNull())
    )


def check_proposals(tasks_raw: DataFrame, proposals: DataFrame) -> DataFrame:
    """Proposed rule documents (task_id, weather_constraints) with their ``defect``; null when they can be used.

    Besides those of :func:`check_rule_json`, 'unknown_task' marks a document for a task that does not exist.
    """
    known = tasks_raw.select(F.col("task_id").cast("int").alias("task_id"), F.lit(True).alias("known"))
    defect = F.when(F.col("known").isNull(), F.lit("unknown_task")).otherwise(rule_document_defect("weather_constraints"))
    return proposals.join(known, "task_id", "left").select("task_id", "weather_constraints", defect.alias("defect"))
