"""Forecasts held against the weather observed later, by days ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES, RECOMMENDED, ROUND_DIGITS
from verdant.functions.dates import local_date, local_midnight_utc
from verdant.operators import cleaning, rollup, rules as rule_ops
from verdant.sources.payloads import payload_to_readings


def forecast_days(accepted: DataFrame) -> DataFrame:
    """One clipped daily row per accepted payload and local date that it covers whole.

    ``lead_days`` counts from the local date on which the payload's time axis
    starts. Values that are missing stay null.
    """
    def utc(seconds: Column) -> Column:
        return F.convert_timezone(None, F.lit("UTC"), F.timestamp_seconds(seconds))

    axis = accepted.select("payload_id", F.col("hourly.time").alias("first"), F.col("hourly.time_end").alias("end"))
    day = F.col("forecast_date")
    whole = (local_midnight_utc(day) >= utc(F.col("first"))) & (local_midnight_utc(F.date_add(day, 1)) <= utc(F.col("end")))
    days = rollup.payload_days(payload_to_readings(accepted)).join(axis, "payload_id").filter(whole)
    lead = F.date_diff(day, local_date(F.timestamp_seconds("first")))
    return cleaning.clip(days.select("payload_id", "park_id", "forecast_date", lead.alias("lead_days"), *METRIC_NAMES))


def forecast_errors(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Count, bias, mean absolute error and root mean square error per metric and ``lead_days``.

    All metrics are summed in one pass over the joined days.
    """
    seen = observed.select("park_id", "forecast_date", *[F.col(m).alias(f"seen_{m}") for m in METRIC_NAMES])
    errors = forecast.join(seen, ["park_id", "forecast_date"]).select(
        "lead_days", *[(F.col(m) - F.col(f"seen_{m}")).alias(m) for m in METRIC_NAMES])
    sums = errors.groupBy("lead_days").agg(*[
        F.struct(F.lit(m).alias("metric"), F.count(m).alias("pairs"), F.avg(m).alias("mean_error"),
                 F.avg(F.abs(m)).alias("mean_abs_error"), F.sqrt(F.avg(F.col(m) * F.col(m))).alias("rmse")).alias(m)
        for m in METRIC_NAMES])
    return (sums.select("lead_days", F.inline(F.array(*METRIC_NAMES))).filter(F.col("pairs") > 0)
            .select("metric", "lead_days", "pairs", "mean_error", "mean_abs_error", "rmse"))


def correct_forecasts(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """``forecast`` less the mean error that a site's forecasts had on the days before each payload's start.

    Errors are summed per site and day first, so the running sums see one row
    per day however many payloads cover it. They are decimals, whose sums do
    not depend on the order. Without earlier errors a value stays as it is.
    """
    seen = observed.select("park_id", "forecast_date", *[F.col(m).alias(f"seen_{m}") for m in METRIC_NAMES])
    start = F.date_sub("forecast_date", F.col("lead_days"))
    errors = forecast.join(seen, ["park_id", "forecast_date"]).select(
        "park_id", F.unix_date("forecast_date").alias("day"),
        *[(F.col(m) - F.col(f"seen_{m}")).cast("decimal(24,12)").alias(m) for m in METRIC_NAMES])
    days = errors.groupBy("park_id", "day").agg(
        *[F.struct(F.sum(m).alias("total"), F.count(m).alias("pairs")).alias(m) for m in METRIC_NAMES])
    starts = forecast.select("park_id", F.unix_date(start).alias("day"), F.lit(True).alias("starts")).distinct()
    earlier = Window.partitionBy("park_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    means = days.unionByName(starts, allowMissingColumns=True).select("park_id", "day", "starts", *[
        (F.sum(f"{m}.total").over(earlier).cast("double") / F.nullif(F.sum(f"{m}.pairs").over(earlier), F.lit(0))).alias(f"off_{m}")
        for m in METRIC_NAMES]).filter("starts").drop("starts")
    corrected = forecast.withColumn("day", F.unix_date(start)).join(means, ["park_id", "day"]).withColumns(
        {m: F.col(m) - F.coalesce(f"off_{m}", F.lit(0.0)) for m in METRIC_NAMES})
    return cleaning.clip(corrected).select("payload_id", "park_id", "forecast_date", "lead_days",
                                           *[F.round(m, ROUND_DIGITS).alias(m) for m in METRIC_NAMES])


def decision_agreement(forecast: DataFrame, observed: DataFrame, tasks_raw: DataFrame,
                       options: rule_ops.RuleOptions) -> DataFrame:
    """How often decisions from forecasts equal those from observed weather, per task and ``lead_days``.

    ``forecast`` is that of :func:`forecast_days`. Rules that look at other
    days see only those of the same payload.
    """
    rules = rule_ops.flatten_rules(tasks_raw, options)
    # The payload takes the site's place, so that each forms a series of its own.
    series = forecast.select(F.col("payload_id").alias("park_id"), "forecast_date", *METRIC_NAMES)
    planned = rule_ops.evaluate(series, tasks_raw, rules, options).select(
        F.col("park_id").alias("payload_id"), "task_id", F.col("schedule_date").alias("forecast_date"),
        (F.col("recommendation") == RECOMMENDED).alias("go"), "recommendation")
    actual = rule_ops.evaluate(observed, tasks_raw, rules, options).select(
        "park_id", "task_id", F.col("schedule_date").alias("forecast_date"),
        (F.col("recommendation") == RECOMMENDED).alias("went"), F.col("recommendation").alias("actual"))
    placed = planned.join(forecast.select("payload_id", "park_id", "forecast_date", "lead_days"),
                          ["payload_id", "forecast_date"])
    return placed.join(actual, ["park_id", "task_id", "forecast_date"]).groupBy("task_id", "lead_days").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("recommendation") == F.col("actual")).alias("agreed"),
        F.count_if(F.col("go") & ~F.col("went")).alias("false_go"),
        F.count_if(F.col("went") & ~F.col("go")).alias("false_stop"),
    )
