"""Jobs over one small set of tables, made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from verdant.config import FAVORABLE_REASON, METRIC_NAMES
from verdant.plans import daily_jobs, decision_jobs, quality_jobs, report_jobs, run_jobs

METRICS = ", ".join(f"{m} double" for m in METRIC_NAMES)
THEN = dt.datetime(2025, 1, 1)
RULES = ('{"skip_if": [{"field": "precipitation", "operator": "gt", "value": 1, "reason": "wet"}], "defer_if_upcoming": '
         '[{"field": "precipitation", "operator": "gt", "value": 1, "reason": "rain", "lookahead_hours": 48}]}')


def day(n):
    return dt.date(2025, 3, n)


def reading(i, park, name, when, *values):
    return (i, park, 7, name, dt.datetime(2025, 3, when, 15 + i % 2), *values, THEN)


TABLES = {
    "park_sites": ("park_id long, name string, latitude string, longitude string, location string, area_size string, park_type string", [
        (1, " Oak ", "38", "-85", "North", " 1200.9", "turf"), (2, "Elm", "38.5", " -85 ", None, None, None),
        (3, "Ash", "north", "-85", None, None, None), (0, "Oak", "1", "2", "South", "-5", "plaza"), (4, "Fir", "1", "2", None, None, None)]),
    "maintenance_tasks": ("task_id int, task_name string, category string, description string, frequency_days string, weather_constraints string", [
        (1, " Mow ", "turf", None, "7", RULES), (2, "Rake", None, "d", "null", "{"), (5, "Mow", "beds", "later", "3.9", None)]),
    "hourly_readings": (f"reading_id long, park_id long, station_id long, park_name string, reading_ts timestamp, {METRICS}, ingested_at timestamp", [
        reading(1, 1, "Oak", 15, 50.0, 0.2, 0.1, 0.0), reading(1, 1, "Oak", 15, 50.0, 0.2, 0.1, 0.0), reading(2, 1, "Oak", 15, 52.0, 0.2, 0.1, 0.5),
        reading(3, 1, "Oak", 16, 50.0, 0.2, 0.1, 2.0), reading(4, 1, "Oak", 18, 50.0, 0.2, 0.1, 0.0), reading(5, 9, "Elm", 15, 60.0, 0.4, 0.2, 0.1)]),
    "weather_forecast": (f"forecast_id long, park_id long, forecast_date date, {METRICS}, created_at timestamp", [
        (10, 1, day(15), 40.0, 0.3, 0.0, 0.0, THEN), (11, 1, day(17), 40.0, 0.3, 0.0, 3.0, THEN), (12, 2, day(15), None, 0.3, 0.0, 0.0, THEN)]),
    "maintenance_schedule": ("schedule_id long, park_id long, task_id int, schedule_date date, recommendation string, reason string, created_at timestamp", [
        (100, 1, 1, day(15), "deferred", "rain", THEN), (101, 1, 1, day(15), "maybe", None, THEN), (102, 2, 2, day(15), "recommended", "", THEN),
        (103, 9, 1, day(15), "skipped", "x", THEN), (104, 1, 99, day(16), None, None, THEN), (105, 1, 2, day(20), "recommended", "ok", THEN)]),
}

WINNERS = {15: ("deferred", "(In 1d) rain"), 16: ("skipped", "wet"), 17: ("skipped", "wet"), 18: ("recommended", FAVORABLE_REASON)}


def decided(*days):
    return {(1, t, day(d), *(WINNERS[d] if t == 1 else ("recommended", FAVORABLE_REASON))) for d in days for t in (1, 2, 5)}


# Job -> (columns to compare, expected rows).
EXPECTED = {
    quality_jobs.check_constraints: ("table_name check_name violations", {
        *[("maintenance_schedule", f"not_null_{c}", int(c == "recommendation")) for c in ("park_id", "task_id", "schedule_date", "recommendation")],
        ("maintenance_schedule", "unique_key", 1), ("maintenance_schedule", "status_domain", 1), ("maintenance_tasks", "not_null_task_name", 0),
        ("maintenance_tasks", "not_null_category", 1), ("maintenance_tasks", "not_null_weather_constraints", 1), ("maintenance_tasks", "unique_task_name", 1)}),
    quality_jobs.table_census: ("table_name row_count", {
        ("park", 4), ("maintenance_task", 3), ("weather_forecast", 3), ("maintenance_schedule", 6)}),
    quality_jobs.sites_without_data: ("park_id name", {(0, "Oak"), (2, "Elm"), (4, "Fir")}),
    quality_jobs.check_calendar: ("park_id expected_days actual_days", {(1, 49, 3)}),
    quality_jobs.recover_site_ids: ("park_id name recovered_id matched", {
        (1, "Oak", 1, True), (0, "Oak", 1, True), (2, "Elm", 9, True), (4, "Fir", 10, False)}),
    quality_jobs.quarantine_orphans: ("park_id park_name forecast_date precipitation", {(9, "Elm", day(15), 0.1)}),
    quality_jobs.reconcile_row_counts: ("table_name retained batch expected", {("weather_forecast", 2, 3, 5), ("maintenance_schedule", 4, 9, 13)}),
    daily_jobs.hourly_coverage: ("park_id forecast_date readings distinct_hours expected_hours", {
        (1, day(15), 2, 2, 24), (1, day(16), 1, 1, 24), (1, day(18), 1, 1, 24), (9, day(15), 1, 1, 24)}),
    daily_jobs.run_statistics: ("stage rows sites", {("readings", 5, 2), ("daily", 4, 2), ("clean_daily", 4, 2), ("decisions", 9, 1)}),
    decision_jobs.rule_hits: ("forecast_date task_id phase position holds", {(day(d), 1, p, 0, d == 16) for d in (15, 16, 18) for p in (1, 4)}),
    decision_jobs.neighbour_days: ("forecast_date offset_days neighbour_date", {
        (day(15), 1, day(16)), (day(16), -1, day(15)), (day(16), 2, day(18)), (day(18), -2, day(16))}),
    decision_jobs.site_task_day_grid: ("park_id schedule_date task_id", {(1, day(d), t) for d in (15, 16, 18) for t in (1, 2, 5)}),
    decision_jobs.build_schedule: ("park_id task_id schedule_date recommendation reason", decided(15, 16, 18)),
    run_jobs.refresh_revised_days: ("park_id task_id schedule_date recommendation reason", decided(15, 16, 17, 18)),
    run_jobs.seed_reference_tables: ("task_id task_name category description frequency_days weather_constraints", {
        (1, "Mow", "beds", "later", 3, None), (2, "Rake", None, "d", None, "{")}),
    report_jobs.schedule_detail: ("schedule_id park_name district task_name category row_pos", {
        (102, "Elm", None, "Rake", None, 1), (100, "Oak", "North", "Mow", "turf", 2), (101, "Oak", "North", "Mow", "turf", 3),
        (105, "Oak", "North", "Rake", None, 4)}),
    report_jobs.report_today: ("schedule_id park_name recommendation reason_shown", {
        (100, "Oak", "deferred", "rain"), (101, "Oak", "maybe", FAVORABLE_REASON), (102, "Elm", "recommended", FAVORABLE_REASON)}),
    report_jobs.today_headline: ("total recommended deferred skipped", {(3, 1, 1, 0)}),
    report_jobs.report_explorer: ("schedule_id park task reason row_pos", {
        (102, "Elm", "Rake", "", 1), (100, "Oak", "Mow", "rain", 2), (101, "Oak", "Mow", None, 3), (105, "Oak", "Rake", "ok", 4)}),
    report_jobs.report_overview: ("block label site_name total recommended deferred skipped", {
        ("all", "all", None, 4, 2, 1, 0), ("task", "Mow", None, 2, 0, 1, 0), ("task", "Rake", None, 2, 2, 0, 0), ("site", "0", "Oak", 0, 0, 0, 0),
        ("site", "1", "Oak", 3, 1, 1, 0), ("site", "2", "Elm", 1, 1, 0, 0), ("site", "4", "Fir", 0, 0, 0, 0)}),
    report_jobs.site_summary: ("park_id name district park_type area_label recommended deferred skipped", {
        (0, "Oak", "South", "plaza", "-5", 0, 0, 0), (1, "Oak", "North", "turf", "1,200", 1, 1, 0), (2, "Elm", None, None, "—", 1, 0, 0),
        (4, "Fir", None, None, "—", 0, 0, 0)}),
    report_jobs.report_forecast: ("forecast_date metric value", {
        (day(d), m, v) for d, rain in ((15, 0.0), (17, 3.0)) for m, v in zip(METRIC_NAMES, (40.0, 0.3, 0.0, rain))}),
    report_jobs.daily_with_site: ("park_id park_name forecast_date row_pos", {(1, "Oak", day(15), 1), (1, "Oak", day(17), 2), (2, "Elm", day(15), 3)}),
    report_jobs.default_site: ("park_id name", {(2, "Elm")}),
    report_jobs.list_sites: ("park_id name area_size row_pos", {(2, "Elm", None, 1), (4, "Fir", None, 2), (0, "Oak", -5, 3), (1, "Oak", 1200, 4)}),
    report_jobs.list_tasks: ("task_id task_name frequency_days row_pos", {(1, "Mow", 7, 1), (5, "Mow", 3, 2), (2, "Rake", None, 3)}),
    report_jobs.decision_changes: ("schedule_id old_recommendation new_reason", {(100, "deferred", "(In 1d) rain"), (101, "maybe", "(In 1d) rain")}),
    report_jobs.next_recommended_day: ("park_id task_id next_date", {(1, 2, day(20)), (2, 2, day(15))}),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda f: f.__name__)
def test_job_gives_the_rows_worked_out_by_hand(spark, base, job):
    columns, expected = EXPECTED[job]
    rows = job(spark, base).select(*columns.split()).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_missing_dates_are_listed(spark, base):
    missing = quality_jobs.check_calendar(spark, base).first().missing_dates
    assert missing == sorted(missing) and len(missing) == 46 and day(17) in missing and day(18) not in missing
