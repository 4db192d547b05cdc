"""Physical plan properties that matter at scale."""

import datetime as dt

from verdant.plans import decision_jobs, report_jobs
from verdant.plans.context import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_product_join_and_no_python(spark, small_dir):
    plan = plan_text(decision_jobs.build_schedule(spark, small_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert "Window" in plan


def test_report_date_range_reaches_the_scan(spark, small_dir):
    t = Tables(spark, small_dir)
    from verdant.operators import reports

    star = reports.decision_star(t.load("maintenance_schedule"), t.sites, t.tasks_raw, dt.date(2025, 3, 8),
                                 dt.date(2025, 3, 22))
    plan = plan_text(star)
    assert "PushedFilters: [IsNotNull(schedule_date), GreaterThanOrEqual(schedule_date" in plan


def test_rollup_reads_only_needed_columns(spark, small_dir):
    from verdant.operators import rollup

    plan = plan_text(rollup.daily_rollup(Tables(spark, small_dir).readings))
    assert "station_id" not in plan and "ingested_at" not in plan


def test_page_is_a_top_k(spark, small_dir):
    plan = plan_text(report_jobs.page_records(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_upsert_reads_only_touched_date_partitions(spark, small_dir):
    from verdant.operators import upsert
    from verdant.plans.run_jobs import open_store
    from verdant.storage import materialize

    store = open_store(spark, small_dir)
    batch = materialize(Tables(spark, small_dir).known_clean.filter("forecast_date between '2025-03-01' and '2025-03-02'"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_text(upsert.touched_partitions(store, "weather_forecast", batch))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line).split("PartitionFilters:")[1]
    assert "forecast_date" in filters and ">= 2025-03-01" in filters and "<= 2025-03-02" in filters


def test_overview_scans_the_decisions_once(spark, small_dir):
    out = report_jobs.report_overview(spark, small_dir)
    assert "maintenance_schedule" not in plan_text(out)
    t = Tables(spark, small_dir)
    from verdant.operators import reports

    counts = plan_text(reports.decision_counts(t.load("maintenance_schedule"), t.sites, t.tasks_raw))
    # Joins stand above the count by site and task.
    assert counts.index("Join") < counts.index("HashAggregate(keys=[park_id") and counts.count("maintenance_schedule") == 1
