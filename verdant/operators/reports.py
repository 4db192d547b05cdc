"""Report datasets over the stored decision and daily tables.

Every report starts from the star join of decisions to the site and task
dimensions, filtered first so that date ranges reach the Parquet scan.
Statuses are compared as exact text; odd stored statuses count only in
totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import CHART_GUIDES, FAVORABLE_REASON, METRIC_NAMES, STATUSES
from verdant.functions.labels import area_label
from verdant.functions.text import strip_text


def optional_in(column: Column | str, values: Sequence | None) -> Column:
    """``column IN values``, or true when ``values`` is None or empty (no filter)."""
    column = F.col(column) if isinstance(column, str) else column
    if not values:
        return F.lit(True)
    return column.isin(list(values))


def status_counts(column: Column | str = "recommendation") -> list[Column]:
    """total plus one exact-match count per status; zeros on empty input."""
    column = F.col(column) if isinstance(column, str) else column
    return [F.count(F.lit(1)).alias("total")] + [F.count_if(column == s).alias(s) for s in STATUSES]


def status_columns(column: Column | str = "recommendation") -> list[Column]:
    """One exact-match count per status (no total)."""
    return status_counts(column)[1:]


def _dated(schedule: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    facts = schedule
    if start is not None:
        facts = facts.filter(F.col("schedule_date") >= F.lit(start))
    if end is not None:
        facts = facts.filter(F.col("schedule_date") <= F.lit(end))
    return facts


def decision_star(schedule: DataFrame, sites: DataFrame, tasks_raw: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Decisions joined to their site (typed registry) and task; unmatched rows drop.

    The date range, when given, is applied to the fact before the joins.
    Adds park_name, district, park_type, and trimmed task_name and category.
    """
    facts = _dated(schedule, start, end)
    site_cols = sites.select(
        "park_id", F.col("name").alias("park_name"), F.col("location").alias("district"), "park_type"
    )
    task_cols = tasks_raw.select(
        F.col("task_id").cast("int").alias("task_id"),
        strip_text("task_name").alias("task_name"),
        strip_text("category").alias("category"),
    )
    return facts.join(site_cols, "park_id").join(task_cols, "task_id")


def schedule_detail(star: DataFrame, park_ids=None, task_ids=None, statuses=None) -> DataFrame:
    """Decisions under optional site, task and status filters, with their details."""
    return star.filter(
        optional_in("park_id", park_ids) & optional_in("task_id", task_ids) & optional_in("recommendation", statuses)
    ).select(
        "schedule_id", "schedule_date", "park_id", "park_name", "district", "park_type", "task_id", "task_name",
        "category", "recommendation", "reason",
    )


def shown_reason(reason: Column | str = "reason") -> Column:
    """The stored reason, or the favourable text when it is null or empty."""
    reason = F.col(reason) if isinstance(reason, str) else reason
    return F.coalesce(F.nullif(reason, F.lit("")), F.lit(FAVORABLE_REASON))


@dataclass
class TodayReport:
    """The schedule page: the day's rows under the filters, and headline counts without them."""

    rows: DataFrame
    headline: DataFrame


def report_today(star: DataFrame, as_of: dt.date, task_names=None, statuses=None) -> TodayReport:
    day = star.filter(F.col("schedule_date") == F.lit(as_of))
    rows = day.filter(optional_in("task_name", task_names) & optional_in("recommendation", statuses)).select(
        "schedule_id", "park_id", "park_name", "task_name", "category", "recommendation",
        shown_reason().alias("reason_shown"),
    )
    return TodayReport(rows=rows, headline=day.agg(*status_counts()))


@dataclass
class ExplorerReport:
    """The explorer page: detail rows, headline counts and per-day counts of one filtered set."""

    rows: DataFrame
    headline: DataFrame
    by_day: DataFrame


def report_explorer(star: DataFrame, park_ids=None, task_ids=None, statuses=None) -> ExplorerReport:
    filtered = star.filter(
        optional_in("park_id", park_ids) & optional_in("task_id", task_ids) & optional_in("recommendation", statuses)
    )
    rows = filtered.select(
        "schedule_id", "schedule_date", F.col("park_name").alias("park"), F.col("task_name").alias("task"),
        "category", "recommendation", "reason",
    )
    return ExplorerReport(rows=rows, headline=filtered.agg(*status_counts()), by_day=status_by_day(filtered))


def status_by_day(star: DataFrame) -> DataFrame:
    """Date by status counts, zero-filled; dates without decisions give no row."""
    return star.groupBy("schedule_date").agg(*status_columns())


def status_by_task(star: DataFrame) -> DataFrame:
    """Trimmed task name by status counts, zero-filled; tasks sharing a name share a row."""
    return star.groupBy("task_name").agg(*status_columns())


def status_mix(star: DataFrame) -> DataFrame:
    """Count and share of each status; the share's denominator is the three counts' sum."""
    wide = star.agg(*status_columns())
    denominator = sum((F.col(s) for s in STATUSES), F.lit(0))
    parts = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    long = wide.withColumn("_all", denominator).selectExpr(f"stack({len(STATUSES)}, {parts}) as (status, n)", "_all")
    return long.select(
        "status", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("_all") > 0, F.col("n") / F.col("_all")).alias("share"),
    )


def decision_counts(schedule: DataFrame, sites: DataFrame, tasks_raw: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Decision counts (total and per status) by site and task, with the trimmed task name; unmatched ones drop.

    Decisions are counted first, so the joins move one row per site and task.
    """
    counts = _dated(schedule, start, end).groupBy("park_id", "task_id").agg(*status_counts())
    tasks = tasks_raw.select(F.col("task_id").cast("int").alias("task_id"), strip_text("task_name").alias("task_name"))
    return counts.join(sites.select("park_id"), "park_id").join(tasks, "task_id")


def _summed() -> list[Column]:
    """The counts of :func:`decision_counts` added up; zeros on empty input."""
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", *STATUSES)]


def site_status_counts(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site with its share of :func:`decision_counts`, zeros when it has none."""
    by_site = counts.groupBy("park_id").agg(*_summed())
    return sites.join(by_site, "park_id", "left").fillna(0, subset=["total", *STATUSES])


def site_summary(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site with its formatted area and status counts, from :func:`decision_counts`."""
    return site_status_counts(counts, sites).select(
        "park_id", "name", F.col("location").alias("district"), "park_type", area_label().alias("area_label"), *STATUSES)


def report_overview(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Overall, per-task and per-site status counts in one long table, from stored :func:`decision_counts`."""
    no_name = F.lit(None).cast("string").alias("site_name")
    shown = ["total", *STATUSES]
    overall = counts.agg(*_summed()).select(F.lit("all").alias("block"), F.lit("all").alias("label"), no_name, *shown)
    by_task = counts.groupBy("task_name").agg(*_summed()).select(
        F.lit("task").alias("block"), F.col("task_name").alias("label"), no_name, *shown)
    by_site = site_status_counts(counts, sites).select(
        F.lit("site").alias("block"), F.col("park_id").cast("string").alias("label"), F.col("name").alias("site_name"), *shown)
    return overall.unionByName(by_task).unionByName(by_site)


def daily_with_site(daily: DataFrame, sites: DataFrame, park_id: int | None = None,
                    park_name: str | None = None) -> DataFrame:
    """Stored daily rows with their site name, for one site (by any id, 0 included, or by name) or all."""
    rows = daily if park_id is None else daily.filter(F.col("park_id") == F.lit(park_id))
    names = sites.select("park_id", F.col("name").alias("park_name"))
    if park_name is not None:
        names = names.filter(F.col("park_name") == F.lit(park_name))
    return rows.join(names, "park_id").select("park_id", "park_name", "forecast_date", *METRIC_NAMES)


def report_forecast(daily: DataFrame, sites: DataFrame, park_id: int, guides: dict | None = None) -> DataFrame:
    """One site's daily series in long form, each metric beside its chart guide values."""
    guides = CHART_GUIDES if guides is None else guides
    one = daily_with_site(daily, sites, park_id)
    pairs = ", ".join(f"'{m}', `{m}`" for m in METRIC_NAMES)
    long = one.selectExpr("park_id", "park_name", "forecast_date",
                          f"stack({len(METRIC_NAMES)}, {pairs}) as (metric, value)")
    guide_map = F.create_map(
        *[x for m in METRIC_NAMES for x in (F.lit(m), F.array(*[F.lit(float(v)) for v in sorted(guides.get(m, []))]).cast("array<double>"))]
    )
    return long.withColumn("guides", F.element_at(guide_map, F.col("metric")))



def next_recommended_day(star: DataFrame) -> DataFrame:
    """Per (park_id, task_id): the earliest schedule_date whose status is exactly recommended."""
    return star.filter(F.col("recommendation") == F.lit("recommended")).groupBy("park_id", "task_id").agg(
        F.min("schedule_date").alias("next_date")
    )


def recommended_days(star: DataFrame) -> DataFrame:
    """Per (park_id, task_id) with rows in ``star``: its distinct recommended days, ascending, as one list.

    Pairs with no recommended day get an empty list. ``star`` is expected to
    be limited to a date window, which bounds each list by the window's
    length; repeated rows are collapsed by the map-side partial aggregate.
    """
    rec = F.when(F.col("recommendation") == F.lit("recommended"), F.col("schedule_date"))
    return star.filter(F.col("schedule_date").isNotNull()).groupBy("park_id", "task_id").agg(
        F.array_sort(F.collect_set(rec)).alias("recommended_days")
    ).select("park_id", "task_id", "recommended_days", F.size("recommended_days").alias("recommended_count"))


def blocked_streaks(star: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a (park_id, task_id) is deferred or skipped.

    A day is blocked when any of its rows has status exactly deferred or
    skipped; repeated rows of a day count once, rows without a date belong
    to no day, and a day with no blocked row (or no row at all) ends the run. Repeats are collapsed by a
    map-side aggregate first, so the window only ever sorts one row per
    site, task and day. Within a site and task, blocked days minus their
    dense rank is constant along a run of consecutive days, which labels the
    run without a self-join.
    """
    key = ["park_id", "task_id"]
    blocked = F.col("recommendation").isin("deferred", "skipped") & F.col("schedule_date").isNotNull()
    days = star.filter(blocked).groupBy(*key, "schedule_date").agg(
        F.count_if(F.col("recommendation") == F.lit("deferred")).alias("deferred_rows")
    )
    rank = F.dense_rank().over(Window.partitionBy(*key).orderBy("schedule_date"))
    runs = days.withColumn("run", F.date_sub(F.col("schedule_date"), rank.cast("int")))
    return runs.groupBy(*key, "run").agg(
        F.min("schedule_date").alias("start_date"),
        F.max("schedule_date").alias("end_date"),
        F.count_if(F.col("deferred_rows") > 0).alias("deferred_days"),
        F.count_if(F.col("deferred_rows") == 0).alias("skipped_only_days"),
    ).select(
        *key, "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"), "deferred_days", "skipped_only_days",
    )


def decision_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows (repeats included) whose key has a fresh decision with another status or reason."""
    key = ["park_id", "task_id", "schedule_date"]
    new = fresh.select(*key, F.col("recommendation").alias("new_recommendation"), F.col("reason").alias("new_reason"))
    joined = stored.select("schedule_id", *key, F.col("recommendation").alias("old_recommendation"),
                           F.col("reason").alias("old_reason")).join(new, key)
    return joined.filter(
        ~F.col("old_recommendation").eqNullSafe(F.col("new_recommendation"))
        | ~F.col("old_reason").eqNullSafe(F.col("new_reason"))
    )
