"""Visit plans: recommended days spaced by each task's recurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.config import RECOMMENDED


def _spaced(days: Column, gap: Column) -> Column:
    """The first of the sorted ``days``, then always the next one at least ``gap`` days later."""
    def visit(chosen: Column, day: Column) -> Column:
        due = F.coalesce(F.date_diff(day, F.try_element_at(chosen, F.lit(-1))) >= gap, F.lit(True))
        return F.when(due, F.concat(chosen, F.array(day))).otherwise(chosen)

    return F.aggregate(days, F.array().cast("array<date>"), visit)


def plan_visits(decisions: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per visit of each site and task, on recommended days only.

    ``tasks`` has task_id and frequency_days; tasks without a recurrence of at
    least a day are driven by events and get no visits. ``days_late`` counts
    the days beyond the recurrence since the visit before; null for the first.
    Only one site's recommended days for one task are gathered at a time.
    """
    recurring = tasks.select("task_id", "frequency_days").filter(F.col("frequency_days") >= 1)
    days = (
        decisions.filter(F.col("recommendation") == RECOMMENDED)
        .join(recurring, "task_id")
        .groupBy("park_id", "task_id", "frequency_days")
        .agg(F.array_sort(F.collect_set("schedule_date")).alias("days"))
    )
    visits = days.withColumn("visits", _spaced(F.col("days"), F.col("frequency_days")))
    placed = visits.select("park_id", "task_id", "frequency_days", "visits",
                           F.posexplode("visits").alias("place", "planned_date"))
    before = F.when(F.col("place") > 0, F.get("visits", F.col("place") - 1))
    return placed.select(
        "park_id", "task_id", (F.col("place") + 1).alias("visit_no"), "planned_date",
        (F.date_diff("planned_date", before) - F.col("frequency_days")).alias("days_late"),
    )
