"""Which rows of the stored fact tables keep their declared constraints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.config import STATUSES
from verdant.functions.text import strip_text
from verdant.operators.upsert import SCHEDULE_KEY

KEPT, SUPERSEDED = "kept", "superseded"
DAILY_KEY = ["park_id", "forecast_date"]


def plain_status(status: str) -> Column:
    """The status without surrounding white space, A-Z in lower case."""
    return F.translate(strip_text(status), string.ascii_uppercase, string.ascii_lowercase)


def _judge(rows: DataFrame, parents: list[tuple[DataFrame, str, str]], filled: list[str], key: list[str], row_id: str,
           faults: Column) -> DataFrame:
    """Add ``outcome``: the first fault of each row, else whether a newer faultless row has its key.

    ``parents``: tables of known ids, their key and the outcome of rows without one. ``faults`` is null for none.
    The newest row of each key is found by an aggregate, so a key with many rows needs no task of its own.
    """
    empty = F.lit(False)
    for name in filled:
        empty = empty | F.col(name).isNull()
    outcome = F.when(empty, F.lit("null_value"))
    for place, (known, name, fault) in enumerate(parents):
        rows = rows.join(known.select(name, F.lit(True).alias(f"_known{place}")), name, "left")
        outcome = outcome.when(F.col(f"_known{place}").isNull(), F.lit(fault))
    judged = rows.withColumn("outcome", outcome.otherwise(faults)).drop(*[f"_known{i}" for i in range(len(parents))])
    # Nulls come first in the order of structs: a row without a time is the earliest.
    age = F.struct("created_at", row_id)
    newest = judged.filter(F.col("outcome").isNull()).groupBy(*key).agg(F.max(age).alias("_newest"))
    last = F.when(age < F.col("_newest"), F.lit(SUPERSEDED)).otherwise(F.lit(KEPT))
    return judged.join(newest, key, "left").withColumn("outcome", F.coalesce("outcome", last)).drop("_newest")


def judge_daily(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored daily rows with their ``outcome``; ``sites`` holds the known ids (park_id)."""
    return _judge(rows, [(sites, "park_id", "unknown_site")], DAILY_KEY, DAILY_KEY, "forecast_id",
                  F.lit(None).cast("string"))


def judge_schedule(rows: DataFrame, sites: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored decisions with their ``outcome``; those kept have their status in its plain form."""
    bad = F.when(~plain_status("recommendation").isin(*STATUSES), F.lit("bad_status"))
    judged = _judge(rows, [(sites, "park_id", "unknown_site"), (tasks, "task_id", "unknown_task")],
                    [*SCHEDULE_KEY, "recommendation"], list(SCHEDULE_KEY), "schedule_id", bad)
    return judged.withColumn("recommendation", F.when(F.col("outcome") == KEPT, plain_status("recommendation"))
                             .otherwise(F.col("recommendation")))
