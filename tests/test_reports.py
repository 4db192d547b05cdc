"""Report aggregates, labels, ordering and paging."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from verdant.operators import ordering, reports

STAR_SCHEMA = "schedule_id bigint, park_id bigint, task_id int, schedule_date date, recommendation string, " \
              "reason string, task_name string"


def test_status_mix_on_empty_input_has_three_rows_and_null_shares(spark):
    empty = spark.createDataFrame([], STAR_SCHEMA)
    rows = {r.status: (r.n, r.share) for r in reports.status_mix(empty).collect()}
    assert rows == {"recommended": (0, None), "deferred": (0, None), "skipped": (0, None)}
    counts = empty.agg(*reports.status_counts()).first()
    assert tuple(counts) == (0, 0, 0, 0)


def test_odd_statuses_count_only_in_totals(spark):
    d = dt.date(2025, 3, 1)
    star = spark.createDataFrame([
        (1, 1, 1, d, "recommended", "", "Mow"), (2, 1, 1, d, "Recommended", None, "Mow"),
        (3, 1, 2, d, " skipped", None, "Rake"), (4, 1, 2, d, "deferred", "x", "Rake"), (5, 1, 2, d, None, None, "Rake"),
    ], STAR_SCHEMA)
    total = star.agg(*reports.status_counts()).first()
    assert tuple(total) == (5, 1, 1, 0)
    mix = {r.status: (r.n, r.share) for r in reports.status_mix(star).collect()}
    assert mix["recommended"] == (1, 0.5) and mix["skipped"] == (0, 0.0)
    by_task = {r.task_name: tuple(r)[1:] for r in reports.status_by_task(star).collect()}
    assert by_task == {"Mow": (1, 0, 0), "Rake": (0, 1, 0)}
    shown = [r.s for r in star.select(reports.shown_reason().alias("s")).collect()]
    assert shown.count("All weather conditions are favorable.") == 4


def test_sql_with_named_parameters(spark, small_dir):
    from verdant.sources import tables

    out = tables.query(spark, small_dir, "SELECT count(*) AS n FROM maintenance_schedule WHERE schedule_date = :d",
                       {"d": dt.date(2025, 3, 15)}, names=["maintenance_schedule"]).first()
    direct = tables.load(spark, small_dir, "maintenance_schedule").filter(
        F.col("schedule_date") == F.lit(dt.date(2025, 3, 15))).count()
    assert out.n == direct


def test_optional_filters(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert df.filter(reports.optional_in("x", None)).count() == 3
    assert df.filter(reports.optional_in("x", [])).count() == 3
    assert df.filter(reports.optional_in("x", [2, 3])).count() == 2


def test_with_position_equals_row_number_over_many_partitions(spark):
    random.seed(7)
    rows = [(random.randint(0, 50), f"n{random.randint(0, 9)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, id int").repartition(13)
    order = [F.col("a"), F.col("b"), F.col("id")]
    ours = {r.id: r.row_pos for r in ordering.with_position(df, order).collect()}
    ref = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert ours == ref


def test_page_returns_the_requested_slice(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else f"r{i % 7}") for i in range(100)], "id int, reason string")
    order = [F.col("reason").asc_nulls_first(), F.col("id")]
    ref = [r.id for r in df.orderBy(*order).collect()][30:45]
    page = ordering.page(df, order, 2, 15).orderBy("page_pos").collect()
    assert [r.id for r in page] == ref and [r.page_pos for r in page] == list(range(1, 16))


def _streaks_by_hand(rows):
    blocked = {}
    for _, park, task, day, status, _, _ in rows:
        if status in ("deferred", "skipped") and day is not None:
            blocked.setdefault((park, task), {}).setdefault(day, False)
            if status == "deferred":
                blocked[(park, task)][day] = True
    out = set()
    for (park, task), days in blocked.items():
        run = []
        for day in sorted(days):
            if run and day != run[-1] + dt.timedelta(days=1):
                out.add((park, task, run[0], run[-1], len(run), sum(days[d] for d in run)))
                run = []
            run.append(day)
        out.add((park, task, run[0], run[-1], len(run), sum(days[d] for d in run)))
    return {(p, t, s, e, n, dd, n - dd) for p, t, s, e, n, dd in out}


def test_blocked_streaks_match_a_day_by_day_walk(spark):
    rng = random.Random(7)
    d0 = dt.date(2025, 2, 20)
    statuses = ["recommended", "deferred", "skipped", " skipped", "Deferred", None]
    rows, sid = [], 0
    for park in (1, 2, 0):
        for task in (1, 2, 3):
            for k in range(40):
                if rng.random() < 0.15:
                    continue  # a day with no stored row ends a run
                for _ in range(rng.choice([1, 1, 1, 2, 3])):  # repeated rows of one day
                    sid += 1
                    rows.append((sid, park, task, d0 + dt.timedelta(days=k), rng.choice(statuses), None, "T"))
    rows.append((sid + 1, 1, 1, None, "deferred", None, "T"))  # a row without a date belongs to no run
    star = spark.createDataFrame(rows, STAR_SCHEMA).repartition(5)
    got = {tuple(r) for r in reports.blocked_streaks(star).collect()}
    assert got == _streaks_by_hand(rows)
    assert len(got) > 20


def test_blocked_streaks_cross_month_and_year_ends(spark):
    days = [dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 2, 28),
            dt.date(2025, 3, 1)]
    rows = [(i, 5, 1, d, "skipped", None, "T") for i, d in enumerate(days)]
    got = sorted(tuple(r)[2:] for r in reports.blocked_streaks(spark.createDataFrame(rows, STAR_SCHEMA)).collect())
    assert got == [(days[0], days[2], 3, 0, 3), (days[3], days[4], 2, 0, 2)]


def test_recommended_days_are_distinct_sorted_and_empty_when_none(spark):
    d = dt.date(2025, 3, 15)
    rows = [
        (1, 1, 1, d + dt.timedelta(days=3), "recommended", None, "T"),
        (2, 1, 1, d, "recommended", None, "T"),
        (3, 1, 1, d, "recommended", None, "T"),
        (4, 1, 1, d + dt.timedelta(days=1), "deferred", None, "T"),
        (5, 1, 2, d, "skipped", None, "T"),
        (6, 1, 2, d, "Recommended", None, "T"),
        (7, 2, 1, None, "recommended", None, "T"),
    ]
    got = {(r.park_id, r.task_id): (r.recommended_days, r.recommended_count)
           for r in reports.recommended_days(spark.createDataFrame(rows, STAR_SCHEMA)).collect()}
    assert got == {(1, 1): ([d, d + dt.timedelta(days=3)], 2), (1, 2): ([], 0)}
