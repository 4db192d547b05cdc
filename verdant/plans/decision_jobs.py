"""Jobs that decide, per known site, task and day, what maintenance to do."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import cleaning, gaps, rules as rule_ops, visits
from verdant.operators.rules import RuleOptions
from verdant.plans.context import Tables, known_only
from verdant.sources.tasks import check_proposals
from verdant.storage import materialize

log = logging.getLogger(__name__)


def build_schedule(spark: SparkSession, base: str) -> DataFrame:
    """One decision with its reason per known site, task and day with daily weather."""
    return Tables(spark, base).decisions()


def build_schedule_day_spans(spark: SparkSession, base: str) -> DataFrame:
    """Decisions where lookback_days / lookahead_days override the hour spans."""
    return Tables(spark, base).decisions(RuleOptions(day_spans=True))


def build_schedule_ignore_missing(spark: SparkSession, base: str) -> DataFrame:
    """Decisions without the median fill; rules on missing values are ignored."""
    t = Tables(spark, base)
    unfilled = known_only(cleaning.keep_greatest_name(cleaning.clip(t.rollup)), t.known_ids)
    return t.decisions(RuleOptions(ignore_missing=True), daily=unfilled)


def build_schedule_approx_fill(spark: SparkSession, base: str) -> DataFrame:
    """Decisions when the median fill uses an approximate median."""
    return Tables(spark, base, approximate_median=True).decisions()


def decision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Decisions with the winning rule's phase, position, day offset, field and observed value."""
    return Tables(spark, base).decisions(audit=True)


def flatten_rules(spark: SparkSession, base: str) -> DataFrame:
    """One row per rule of every valid rule document."""
    return Tables(spark, base).rules


def site_task_day_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every daily row of a known site paired with every task."""
    t = Tables(spark, base)
    return rule_ops.site_task_day_grid(t.known_clean, t.tasks_raw)


def rule_hits(spark: SparkSession, base: str) -> DataFrame:
    """Every rule against every known site's daily row on that same day."""
    t = Tables(spark, base)
    return rule_ops.rule_hits(t.known_clean, t.tasks_raw, t.rules)


def rule_impact(spark: SparkSession, base: str) -> DataFrame:
    """How often each rule applies, decides, and alone keeps a task from being recommended."""
    t = Tables(spark, base)
    return rule_ops.rule_impact(t.known_clean, t.tasks_raw, t.rules)


def rule_change_preview(spark: SparkSession, base: str, proposals: DataFrame) -> DataFrame:
    """Which decisions the proposed rule documents (task_id, weather_constraints) would change; nothing is stored.

    Proposals that can't be used are logged with their defect and give no rows.
    """
    t = Tables(spark, base)
    checked = materialize(check_proposals(t.tasks_raw, proposals))
    for row in checked.filter(F.col("defect").isNotNull()).toLocalIterator():
        log.warning("proposed rules of task %s not used: %s", row.task_id, row.defect)
    return rule_ops.change_preview(t.known_clean, t.tasks_raw, checked.filter(F.col("defect").isNull()))


def schedule_uncovered_days(spark: SparkSession, base: str) -> DataFrame:
    """Decisions for the days on which a site has no weather of its own, from the nearest site that has."""
    t = Tables(spark, base)
    own = materialize(t.known_clean)
    return gaps.decide_lent_days(own, materialize(gaps.nearest_sources(own, t.sites)), t.tasks_raw, t.rules)


def work_plan(spark: SparkSession, base: str) -> DataFrame:
    """The visits to plan per site and task: recommended days spaced by the task's recurrence."""
    t = Tables(spark, base)
    return visits.plan_visits(t.decisions(), t.tasks)


def _phase(spark: SparkSession, base: str, phase: int, with_offset: bool) -> DataFrame:
    t = Tables(spark, base)
    out = rule_ops.phase_winners(t.known_clean, t.tasks_raw, t.rules, phase)
    return out if with_offset else out.drop("offset_days")


def rule_skip_if(spark: SparkSession, base: str) -> DataFrame:
    """The first same-day skip rule that holds, per decision."""
    return _phase(spark, base, rule_ops.PHASE_SKIP_IF, False)


def rule_skip_if_recent(spark: SparkSession, base: str) -> DataFrame:
    """The first look-back skip rule that held on a previous calendar day, nearest first."""
    return _phase(spark, base, rule_ops.PHASE_RECENT, True)


def rule_require(spark: SparkSession, base: str) -> DataFrame:
    """The first requirement that does not hold on the day."""
    return _phase(spark, base, rule_ops.PHASE_REQUIRE, False)


def rule_defer_if_upcoming(spark: SparkSession, base: str) -> DataFrame:
    """The first look-ahead defer rule that holds on a coming calendar day; rule order beats distance."""
    return _phase(spark, base, rule_ops.PHASE_DEFER, True)


def neighbour_days(spark: SparkSession, base: str) -> DataFrame:
    """Known site-days paired with the same site's rows within the largest rule span."""
    t = Tables(spark, base)
    return rule_ops.neighbour_days(t.known_clean, rule_ops.max_span_days(t.rules))
