"""Data-quality jobs: orphans, constraints, coverage, quarantine, counts and ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import keys, quality
from verdant.operators.upsert import DAILY_KEY, SCHEDULE_KEY
from verdant.plans.context import Tables

CALENDAR_START = dt.date(2025, 2, 24)
CALENDAR_END = dt.date(2025, 4, 13)


def foreign_key_report(t: Tables) -> DataFrame:
    schedule = t.load("maintenance_schedule")
    return quality.foreign_key_report([
        ("daily_site", t.clean, t.known_ids, "park_id"),
        ("schedule_site", schedule, t.known_ids, "park_id"),
        ("schedule_task", schedule, t.tasks_raw, "task_id"),
    ])


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Ids referenced by daily rows and stored decisions that their parent tables lack."""
    return foreign_key_report(Tables(spark, base))


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Declared constraint violations of the stored decision and task tables."""
    t = Tables(spark, base)
    return quality.constraint_report(t.load("maintenance_schedule"), t.tasks_raw)


def sites_without_data(spark: SparkSession, base: str) -> DataFrame:
    """Known sites without any daily row."""
    t = Tables(spark, base)
    return quality.sites_without_data(t.sites, t.clean)


def check_calendar(spark: SparkSession, base: str, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """Expected against actual days per known site, with the missing dates."""
    t = Tables(spark, base)
    return quality.check_calendar(t.clean, t.known_ids, start, end)


def quarantine_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows of unknown sites, set aside instead of failing the load."""
    t = Tables(spark, base)
    return quality.split_known(t.clean, t.known_ids)[1]


def reconcile_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts each stored fact table must have after the keyed load."""
    t = Tables(spark, base)
    return quality.keyed_reconciliation("weather_forecast", t.load("weather_forecast"), t.known_clean,
                                        DAILY_KEY).unionByName(
        quality.keyed_reconciliation("maintenance_schedule", t.load("maintenance_schedule"), t.decisions(),
                                     SCHEDULE_KEY)
    )


def table_census(spark: SparkSession, base: str) -> DataFrame:
    """Labelled row counts of the four stored tables."""
    t = Tables(spark, base)
    return quality.table_census([
        ("park", t.sites),
        ("maintenance_task", t.tasks_raw),
        ("weather_forecast", t.load("weather_forecast")),
        ("maintenance_schedule", t.load("maintenance_schedule")),
    ])


def recover_site_ids(spark: SparkSession, base: str) -> DataFrame:
    """Registry sites matched to daily-row ids by trimmed name, with placeholders for the rest."""
    t = Tables(spark, base)
    return keys.recover_site_ids(t.sites, t.clean)


def positional_ids(spark: SparkSession, base: str) -> DataFrame:
    """Sites and tasks numbered 1, 2, ... in the order of their source files."""
    t = Tables(spark, base)
    sites = keys.positional_ids(t.sites_raw).select(
        F.lit("site").alias("kind"), F.col("park_id").cast("bigint").alias("source_id"), "name", "position_id"
    )
    tasks = keys.positional_ids(t.tasks_raw).select(
        F.lit("task").alias("kind"), F.col("task_id").cast("bigint").alias("source_id"),
        F.col("task_name").alias("name"), "position_id",
    )
    return sites.unionByName(tasks).withColumn("position_id", F.col("position_id").cast("int"))


