"""Jobs that hold landed forecasts against the archive's observed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import cleaning, hindsight
from verdant.operators.rules import RuleOptions
from verdant.plans.context import Tables, known_only
from verdant.plans.quality_jobs import CALENDAR_END, CALENDAR_START
from verdant.sources import archive
from verdant.storage import materialize


def _forecast_and_observed(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Daily rows of every accepted payload, and those observed at known sites over the archive's season."""
    forecast = hindsight.forecast_days(t.classified_payloads.filter(F.col("reason").isNull()))
    seen = archive.archive_observations(t.load("archive_payloads")).filter(
        F.col("observation_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
    return forecast, cleaning.clip(archive.daily_values(known_only(seen, t.known_ids)))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How far forecasts were off the observed weather, per metric and days ahead."""
    return hindsight.forecast_errors(*_forecast_and_observed(Tables(spark, base)))


def correct_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Every payload's forecast days, corrected by the errors seen at the site before the payload starts."""
    forecast, observed = _forecast_and_observed(Tables(spark, base))
    return hindsight.correct_forecasts(materialize(forecast), observed)


def decision_reliability(spark: SparkSession, base: str) -> DataFrame:
    """How often decisions from forecasts hold against the observed weather, per task and days ahead."""
    t = Tables(spark, base)
    forecast, observed = _forecast_and_observed(t)
    return hindsight.decision_agreement(materialize(forecast), observed, t.tasks_raw,
                                        RuleOptions(day_spans=True, ignore_missing=True))
