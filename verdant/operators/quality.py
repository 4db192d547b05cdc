"""Data-quality checks that return report tables.

Checks never raise by themselves; a run turns a failed report into an
error with :func:`fail_on_first` or :func:`fail_on_mismatch`. Every check
is an aggregate or an anti-join, so none gathers a table in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import STATUSES
from verdant.functions.text import strip_text


class QualityError(RuntimeError):
    """A fatal data-quality check failed; nothing after it was written."""


def missing_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct non-null ``child_key`` values with no row in ``parent`` (one column ``missing_id``)."""
    parent_key = parent_key or child_key
    ids = child.select(F.col(child_key).cast("bigint").alias("missing_id")).dropna().distinct()
    known = parent.select(F.col(parent_key).cast("bigint").alias("missing_id"))
    return ids.join(known, "missing_id", "left_anti")


def foreign_key_report(relations: list[tuple[str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Orphans of each ``(name, child, parent, key)`` relation, numbered in list order."""
    parts = [
        missing_keys(child, parent, key).select(
            F.lit(name).alias("relation"), F.lit(order).cast("int").alias("check_order"), "missing_id"
        )
        for order, (name, child, parent, key) in enumerate(relations, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fail_on_first(report: DataFrame, path: str, named: int = 20) -> None:
    """Raise for the first relation with orphans.

    All missing ids are written to ``path``; the error gives their number, the path and the first ``named`` ids.
    """
    first = report.agg(F.min_by(F.struct("check_order", "relation"), "check_order").alias("o")).first()["o"]
    if first is None:
        return
    report.write.mode("overwrite").parquet(path)
    missing = report.sparkSession.read.parquet(path).filter(F.col("check_order") == first["check_order"])
    ids = ", ".join(str(r["missing_id"]) for r in missing.orderBy("missing_id").limit(named).collect())
    raise QualityError(f"foreign key check '{first['relation']}' failed; {missing.count()} missing ids in {path}: {ids}")


def constraint_report(schedule: DataFrame, tasks_raw: DataFrame) -> DataFrame:
    """Violations of the declared NOT NULL, unique and status-domain constraints; zeros included.

    Unique checks count the rows beyond the first of each repeated key; a
    key with a null part is not compared, as in SQL.
    """
    key = ["park_id", "task_id", "schedule_date"]
    sched_counts = schedule.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in (*key, "recommendation")],
        F.count_if(F.col("recommendation").isNotNull() & ~F.col("recommendation").isin(*STATUSES)).alias(
            "status_domain"
        ),
    )
    sched_dupes = (
        schedule.filter(F.col("park_id").isNotNull() & F.col("task_id").isNotNull() & F.col("schedule_date").isNotNull())
        .groupBy(*key).count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("unique_key"))
    )
    task_counts = tasks_raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in ("task_name", "category", "weather_constraints")]
    )
    task_dupes = (
        tasks_raw.select(strip_text("task_name").alias("name")).filter(F.col("name").isNotNull())
        .groupBy("name").count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("unique_task_name"))
    )

    def long(wide: DataFrame, table: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in wide.columns)
        return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(wide.columns)}, {pairs}) AS (check_name, violations)")

    return long(sched_counts, "maintenance_schedule").unionByName(long(sched_dupes, "maintenance_schedule")).unionByName(
        long(task_counts, "maintenance_tasks")
    ).unionByName(long(task_dupes, "maintenance_tasks"))


def sites_without_data(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Sites with no daily row; they stay in the dimension and get no decisions."""
    return sites.join(daily.select("park_id"), "park_id", "left_anti").select("park_id", "name")


def check_calendar(daily: DataFrame, known_ids: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Expected against actual days per known site over ``[start, end]``, with the missing dates.

    A site's dates in the range are at most ``end - start + 1``, so the
    per-site date set is bounded by the parameters, not by the data.
    """
    in_range = daily.filter(F.col("forecast_date").between(F.lit(start), F.lit(end))).join(
        known_ids, "park_id", "left_semi"
    )
    expected = (end - start).days + 1
    per_site = in_range.groupBy("park_id").agg(F.collect_set("forecast_date").alias("_days"))
    calendar = F.sequence(F.lit(start), F.lit(end))
    return per_site.select(
        "park_id",
        F.lit(expected).cast("int").alias("expected_days"),
        F.size("_days").cast("int").alias("actual_days"),
        F.array_sort(F.array_except(calendar, F.col("_days"))).alias("missing_dates"),
    )


def split_known(daily: DataFrame, known_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of known sites, rows of unknown sites): the load part and the quarantine part."""
    return daily.join(known_ids, "park_id", "left_semi"), daily.join(known_ids, "park_id", "left_anti")


def keyed_reconciliation(name: str, stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Expected stored count after a keyed load: stored rows outside the batch keys plus batch rows.

    Two single-row partial counts are stacked and summed, so no join of
    the two counts is needed.
    """
    retained = stored.join(batch.select(*key).distinct(), key, "left_anti").select(
        F.lit(1).alias("retained"), F.lit(0).alias("batch")
    )
    loaded = batch.select(F.lit(0).alias("retained"), F.lit(1).alias("batch"))
    both = retained.unionByName(loaded).agg(
        F.coalesce(F.sum("retained"), F.lit(0)).cast("bigint").alias("retained"),
        F.coalesce(F.sum("batch"), F.lit(0)).cast("bigint").alias("batch"),
    )
    return both.select(F.lit(name).alias("table_name"), "retained", "batch",
                       (F.col("retained") + F.col("batch")).alias("expected"))


def fail_on_mismatch(expected: DataFrame, actual_counts: dict[str, int]) -> None:
    """Raise when a stored table's count differs from the expected count, naming both."""
    for row in expected.collect():
        got = actual_counts.get(row["table_name"])
        if got is not None:
            check_row_count(row["table_name"], row["retained"], row["batch"], got)


def check_row_count(table: str, retained: int, batch: int, stored: int) -> None:
    """Raise when a table holds other than the rows that a keyed load kept and loaded."""
    if stored != retained + batch:
        raise QualityError(f"row count of {table}: stored {stored}, expected {retained + batch} "
                           f"({retained} retained + {batch} loaded)")


def missing_days(daily: DataFrame, known_ids: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Known sites that lack days of ``[start, end]``, with those dates; also sites without any day."""
    found = check_calendar(daily, known_ids, start, end).select("park_id", "missing_dates")
    every = F.sequence(F.lit(start), F.lit(end))
    return known_ids.select("park_id").join(found, "park_id", "left").select(
        "park_id", F.coalesce("missing_dates", every).alias("missing_dates")).filter(F.size("missing_dates") > 0)


def check_non_empty(df: DataFrame, what: str) -> None:
    """Stop the run before anything is written when ``df`` has no rows."""
    if df.isEmpty():
        raise QualityError(f"{what} is empty; nothing was written")


def table_census(counts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Labelled row counts of several tables in one result."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
