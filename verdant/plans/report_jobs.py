"""Report jobs over the stored decision and daily tables.

Each job takes the Spark session, the folder of stored tables and its
report parameters (with the defaults a dashboard opens with) and returns
a DataFrame. Ordered listings carry their order as a position column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import PAGE_SIZE
from verdant.operators import ordering, reports
from verdant.plans.context import Tables
from verdant.storage import materialize

AS_OF = dt.date(2025, 3, 15)
# Days before and after as_of shown on the overview page.
OVERVIEW_HALF_WIDTH = 7
# Days after as_of shown by the explorer by default.
EXPLORER_DAYS = 15
# Days, as_of included, covered by the per-task recommended-day lists.
FORECAST_WINDOW_DAYS = 14


def _star(t: Tables, start: dt.date | None, end: dt.date | None) -> DataFrame:
    return reports.decision_star(t.load("maintenance_schedule"), t.sites, t.tasks_raw, start, end)


def _counts(t: Tables, as_of: dt.date) -> DataFrame:
    return reports.decision_counts(t.load("maintenance_schedule"), t.sites, t.tasks_raw, *_overview_window(as_of))


def _overview_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return as_of - dt.timedelta(days=OVERVIEW_HALF_WIDTH), as_of + dt.timedelta(days=OVERVIEW_HALF_WIDTH)


def schedule_detail(spark: SparkSession, base: str, start: dt.date = dt.date(2025, 3, 8),
                    end: dt.date = dt.date(2025, 3, 22), park_ids=None, task_ids=None, statuses=None) -> DataFrame:
    """Decisions in a date range with site and task details, in report order."""
    t = Tables(spark, base)
    rows = reports.schedule_detail(_star(t, start, end), park_ids, task_ids, statuses)
    return ordering.with_position(rows, [F.col("schedule_date"), F.col("park_name"), F.col("task_name"),
                                         F.col("schedule_id")])


def report_today(spark: SparkSession, base: str, as_of: dt.date = AS_OF, task_names=None, statuses=None) -> DataFrame:
    """One day's decisions with a fallback reason text."""
    t = Tables(spark, base)
    return reports.report_today(_star(t, as_of, as_of), as_of, task_names, statuses).rows


def today_headline(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The schedule page's headline counts for as_of (filters do not apply)."""
    t = Tables(spark, base)
    return reports.report_today(_star(t, as_of, as_of), as_of).headline


def explorer(spark: SparkSession, base: str, start: dt.date = AS_OF, end: dt.date | None = None, park_ids=None,
             task_ids=None, statuses=None) -> reports.ExplorerReport:
    end = end or start + dt.timedelta(days=EXPLORER_DAYS)
    t = Tables(spark, base)
    return reports.report_explorer(_star(t, start, end), park_ids, task_ids, statuses)


def report_explorer(spark: SparkSession, base: str, start: dt.date = AS_OF, end: dt.date | None = None,
                    park_ids=None, task_ids=None, statuses=None) -> DataFrame:
    """Explorer detail rows in report order."""
    rows = explorer(spark, base, start, end, park_ids, task_ids, statuses).rows
    return ordering.with_position(rows, [F.col("schedule_date"), F.col("park"), F.col("task"), F.col("schedule_id")])


def page_records(spark: SparkSession, base: str, page_index: int = 2, status: str = "deferred") -> DataFrame:
    """One page of the explorer table filtered on status, sorted by reason then id."""
    rows = explorer(spark, base).rows.filter(F.col("recommendation") == F.lit(status))
    order = [F.col("reason").asc_nulls_first(), F.col("schedule_id").asc()]
    return ordering.page(rows, order, page_index, PAGE_SIZE)


def status_by_day(spark: SparkSession, base: str, start: dt.date = AS_OF, end: dt.date | None = None) -> DataFrame:
    """Date by status counts over the explorer range."""
    return explorer(spark, base, start, end).by_day


def report_overview(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Overall, per-task and per-site status counts for the days around as_of."""
    t = Tables(spark, base)
    return reports.report_overview(materialize(_counts(t, as_of)), t.sites)


def status_mix(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Count and share of each status in the overview window."""
    t = Tables(spark, base)
    return reports.status_mix(_star(t, *_overview_window(as_of)))


def status_by_task(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Task name by status counts in the overview window."""
    t = Tables(spark, base)
    return reports.status_by_task(_star(t, *_overview_window(as_of)))


def site_summary(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every site with its formatted area and status counts in the overview window."""
    t = Tables(spark, base)
    return reports.site_summary(_counts(t, as_of), t.sites)


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total and per-status counts over the whole stored decision table."""
    t = Tables(spark, base)
    return t.load("maintenance_schedule").agg(*reports.status_counts())


def daily_with_site(spark: SparkSession, base: str, park_id: int | None = None) -> DataFrame:
    """Stored daily rows with their site name, ordered by site and date."""
    t = Tables(spark, base)
    rows = reports.daily_with_site(t.load("weather_forecast"), t.sites, park_id)
    return ordering.with_position(rows, [F.col("park_id"), F.col("forecast_date")])


def report_forecast(spark: SparkSession, base: str, park_id: int = 1) -> DataFrame:
    """One site's four stored daily series beside the chart guide values."""
    t = Tables(spark, base)
    return reports.report_forecast(t.load("weather_forecast"), t.sites, park_id)


def list_sites(spark: SparkSession, base: str) -> DataFrame:
    """All typed site columns ordered by name, then id."""
    t = Tables(spark, base)
    return ordering.with_position(t.sites, [F.col("name"), F.col("park_id")])


def list_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks without their rule documents, ordered by name, then id."""
    t = Tables(spark, base)
    rows = t.tasks.select("task_id", "task_name", "category", "description", "frequency_days")
    return ordering.with_position(rows, [F.col("task_name"), F.col("task_id")])


def default_site(spark: SparkSession, base: str) -> DataFrame:
    """The first site by name (then id): the forecast page's default selection."""
    t = Tables(spark, base)
    return t.sites.orderBy("name", "park_id").limit(1).select("park_id", "name")


def next_recommended_day(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per site and task: the first stored day on or after as_of when the task is recommended."""
    t = Tables(spark, base)
    return reports.next_recommended_day(_star(t, as_of, None))


def task_window_forecast(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                         days: int = FORECAST_WINDOW_DAYS) -> DataFrame:
    """Per site and task: the days from as_of through the next two weeks when the task is recommended, as one list."""
    t = Tables(spark, base)
    return reports.recommended_days(_star(t, as_of, as_of + dt.timedelta(days=days - 1)))


def blocked_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive stored days a task stays deferred or skipped at a site, for planning crews."""
    t = Tables(spark, base)
    return reports.blocked_streaks(_star(t, None, None))


def decision_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stored decisions whose status or reason differs from a fresh run for the same key."""
    t = Tables(spark, base)
    return reports.decision_changes(t.load("maintenance_schedule"), t.decisions())
