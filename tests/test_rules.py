"""Rule evaluation: hand-derived decisions for one site around day D."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import D, daily_rows, decision_on, rule, task_table
from verdant.config import FAVORABLE_REASON
from verdant.operators import rules as R

MOWING = {
    "skip_if": [rule("soil_moisture_0_to_1cm", "gt", 0.4, "ground soft"), rule("precipitation", "gt", 0.3, "raining"),
                rule("soil_temperature_0cm", "lt", 35, "soil cold")],
    "skip_if_recent": [rule("precipitation", "gt", 0.25, "rained lately", lookback_hours=24)],
    "require": [rule("evapotranspiration", "gte", 0.01, "no growth")],
    "defer_if_upcoming": [rule("precipitation", "gt", 0.3, "rain coming", lookahead_hours=24)],
}
IRRIGATION = {
    "skip_if": [rule("soil_moisture_0_to_1cm", "gt", 0.35, "moist"), rule("precipitation", "gte", 0.2, "rain today"),
                rule("soil_temperature_0cm", "lt", 34, "frost")],
    "skip_if_recent": [rule("precipitation", "gte", 0.2, "recent rain", lookback_hours=24)],
    "require": [rule("evapotranspiration", "gte", 0.05, "low demand"),
                rule("soil_moisture_0_to_1cm", "lt", 0.35, "not dry enough")],
    "defer_if_upcoming": [rule("precipitation", "gte", 0.2, "rain expected", lookahead_hours=24)],
}
FERTILIZING = {
    "skip_if": [rule("soil_moisture_0_to_1cm", "gt", 0.45, "too wet"), rule("precipitation", "gt", 0.2, "leaching"),
                rule("soil_temperature_0cm", "lt", 50, "roots cold")],
    "skip_if_recent": [rule("precipitation", "gt", 0.3, "heavy rain", lookback_hours=12)],
    "require": [rule("soil_moisture_0_to_1cm", "gte", 0.1, "too dry"),
                rule("evapotranspiration", "gte", 0.03, "dormant")],
    "defer_if_upcoming": [rule("precipitation", "gt", 0.15, "rain within two days", lookahead_hours=48)],
}
PLANTING = {
    "skip_if": [rule("soil_moisture_0_to_1cm", "gt", 0.42, "beds wet"), rule("soil_temperature_0cm", "lt", 41, "cold"),
                rule("precipitation", "gt", 0.25, "rain")],
    "skip_if_recent": [rule("precipitation", "gt", 0.5, "downpour", lookback_hours=24)],
    "require": [rule("evapotranspiration", "lte", 0.25, "drying stress"),
                rule("soil_moisture_0_to_1cm", "gte", 0.08, "too dry")],
    "defer_if_upcoming": [rule("precipitation", "gt", 0.4, "storm", lookahead_hours=24),
                          rule("soil_temperature_0cm", "lt", 41, "cold snap", lookahead_hours=48)],
}
PRUNING = {
    "skip_if": [rule("soil_moisture_0_to_1cm", "gt", 0.45, "soft ground"), rule("precipitation", "gt", 0.1, "wet"),
                rule("soil_temperature_0cm", "lt", 32, "frozen")],
    "skip_if_recent": [rule("precipitation", "gt", 0.2, "foliage wet", lookback_hours=6)],
    "require": [rule("soil_temperature_0cm", "gte", 32, "too cold"),
                rule("evapotranspiration", "lte", 0.3, "heat stress")],
    "defer_if_upcoming": [rule("precipitation", "gt", 0.15, "rain soon", lookahead_hours=24),
                          rule("evapotranspiration", "gt", 0.3, "hot spell", lookahead_hours=24)],
}


def decide(spark, docs, **daily_kwargs):
    tasks = task_table(spark, docs)
    return R.evaluate(daily_rows(spark, **daily_kwargs), tasks, R.flatten_rules(tasks))


def test_favourable_day_recommends_every_task(spark):
    out = decide(spark, [MOWING, IRRIGATION, FERTILIZING, PLANTING, PRUNING])
    day = out.filter(F.col("schedule_date") == F.lit(D)).collect()
    assert len(day) == 5
    assert {(r.recommendation, r.reason) for r in day} == {("recommended", FAVORABLE_REASON)}


@pytest.mark.parametrize(
    "doc, changes, absent, expected",
    [
        (MOWING, {0: {"soil_moisture_0_to_1cm": 0.43}}, (), ("skipped", "ground soft")),
        (MOWING, {0: {"soil_moisture_0_to_1cm": 0.40}}, (), ("recommended", FAVORABLE_REASON)),
        (IRRIGATION, {0: {"precipitation": 0.20}}, (), ("skipped", "rain today")),
        (MOWING, {0: {"soil_moisture_0_to_1cm": 0.43, "precipitation": 0.5}}, (), ("skipped", "ground soft")),
        (IRRIGATION, {0: {"soil_moisture_0_to_1cm": 0.35}}, (), ("skipped", "Requirement not met: not dry enough")),
        (MOWING, {-1: {"precipitation": 0.26}, 0: {"evapotranspiration": 0.0}}, (),
         ("skipped", "(Past 1d) rained lately")),
        (MOWING, {0: {"evapotranspiration": 0.0}, 1: {"precipitation": 0.5}}, (),
         ("skipped", "Requirement not met: no growth")),
        (PRUNING, {-1: {"precipitation": 0.21}}, (), ("skipped", "(Past 1d) foliage wet")),
        (MOWING, {-2: {"precipitation": 1.0}}, (-1,), ("recommended", FAVORABLE_REASON)),
        (FERTILIZING, {2: {"precipitation": 0.2}}, (1,), ("deferred", "(In 2d) rain within two days")),
        (PLANTING, {1: {"soil_temperature_0cm": 40.0}, 2: {"soil_temperature_0cm": 40.0}}, (),
         ("deferred", "(In 1d) cold snap")),
        (MOWING, {0: {"evapotranspiration": None}}, (), ("skipped", "Requirement not met: no growth")),
        (MOWING, {0: {"soil_moisture_0_to_1cm": float("nan")}}, (), ("recommended", FAVORABLE_REASON)),
    ],
    ids=["published-example", "gt-strict", "gte-inclusive", "first-rule-wins", "require-neither-side",
         "recent-beats-require", "require-beats-defer", "six-hours-is-a-day", "days-not-rows", "defer-across-gap",
         "nearest-day", "null-fails-require", "nan-never-matches"],
)
def test_golden_case(spark, doc, changes, absent, expected):
    out = decide(spark, [doc], changes=changes, absent=absent)
    assert decision_on(out) == expected


def test_rule_order_beats_distance(spark):
    doc = {"defer_if_upcoming": [rule("precipitation", "gt", 0.1, "wet later", lookahead_hours=48),
                                 rule("soil_temperature_0cm", "lt", 41, "cold tomorrow", lookahead_hours=24)]}
    out = decide(spark, [doc], changes={1: {"soil_temperature_0cm": 40.0}, 2: {"precipitation": 0.2}})
    assert decision_on(out) == ("deferred", "(In 2d) wet later")


def test_unknown_operator_or_field_fails_require_with_default_reason(spark):
    for bad in (rule("precipitation", "between", 0.1), rule("soil_temperature_10cm", "gte", 50)):
        out = decide(spark, [{"require": [bad]}])
        assert decision_on(out) == ("skipped", "Requirement not met: require condition failed")


def test_ceiling_span_eq_and_default_reason(spark):
    doc = {"skip_if_recent": [rule("precipitation", "eq", 1, lookback_hours=25)]}
    out = decide(spark, [doc], changes={-2: {"precipitation": 1.0}})
    assert decision_on(out) == ("skipped", "(Past 2d) Condition met: skip_if_recent")


def test_malformed_document_recommends(spark):
    # A truncated rule document, made up for the test.
    out = decide(spark, ['{"skip_if": [{"field": "soil_moisture_0_to_1cm", "operator": "gt"'],
                 changes={0: {"soil_moisture_0_to_1cm": 0.9}})
    assert decision_on(out) == ("recommended", FAVORABLE_REASON)


def test_first_and_last_days_have_no_history_or_future(spark):
    out = decide(spark, [MOWING], changes={k: {"precipitation": 0.26} for k in range(-2, 3)})
    first = decision_on(out, D - dt.timedelta(days=2))
    last = decision_on(out, D + dt.timedelta(days=2))
    assert first == ("recommended", FAVORABLE_REASON)
    assert last == ("skipped", "(Past 1d) rained lately")


def test_day_spans_option_overrides_hours(spark):
    doc = {"skip_if_recent": [rule("precipitation", "gt", 0.5, "soaked", lookback_hours=24, lookback_days=2)]}
    tasks = task_table(spark, [doc])
    daily = daily_rows(spark, changes={-2: {"precipitation": 1.0}})
    plain = R.evaluate(daily, tasks, R.flatten_rules(tasks))
    spans = R.evaluate(daily, tasks, R.flatten_rules(tasks, R.RuleOptions(day_spans=True)),
                       R.RuleOptions(day_spans=True))
    assert decision_on(plain) == ("recommended", FAVORABLE_REASON)
    assert decision_on(spans) == ("skipped", "(Past 2d) soaked")


def test_ignore_missing_option(spark):
    doc = {"require": [rule("evapotranspiration", "gte", 0.01, "no growth"), rule("soil_temperature_10cm", "gte", 5)]}
    tasks = task_table(spark, [doc])
    daily = daily_rows(spark, changes={0: {"evapotranspiration": None}})
    opts = R.RuleOptions(ignore_missing=True)
    assert decision_on(R.evaluate(daily, tasks, R.flatten_rules(tasks), opts)) == ("recommended", FAVORABLE_REASON)
    assert decision_on(R.evaluate(daily, tasks, R.flatten_rules(tasks))) == ("skipped", "Requirement not met: no growth")


def test_audit_reports_winner(spark):
    tasks = task_table(spark, [MOWING])
    daily = daily_rows(spark, changes={-1: {"precipitation": 0.26}})
    row = R.evaluate(daily, tasks, R.flatten_rules(tasks), audit=True).filter(
        F.col("schedule_date") == F.lit(D)).first()
    assert (row.phase, row.position, row.offset_days, row.rule_field, row.observed) == (2, 0, -1, "precipitation", 0.26)


def test_replicated_pairing_equals_broadcast_pairing(spark):
    docs = [MOWING, IRRIGATION, FERTILIZING, PLANTING, PRUNING]
    tasks = task_table(spark, docs)
    rules = R.flatten_rules(tasks)
    daily = daily_rows(spark, changes={0: {"precipitation": 0.3}, 1: {"soil_moisture_0_to_1cm": 0.5}})
    rows = R.with_neighbours(daily, R.max_span_days(rules))
    sets = R.task_rule_sets(tasks, rules)
    inlined = R.pair_with_tasks(rows, sets)
    replicated = R.pair_with_tasks(rows, sets, broadcast_bytes=0, bucket_bytes=500)
    key = ["park_id", "forecast_date", "task_id"]
    assert sorted(inlined.select(*key).collect()) == sorted(replicated.select(*key).collect())
    assert inlined.count() == 25


def test_flatten_rules_defaults(spark):
    doc = {"skip_if": [rule("precipitation", "gt", 0.2)],
           "skip_if_recent": [{"field": "precipitation", "operator": "gt", "value": 0.2, "lookback_hours": None,
                               "reason": None}],
           "defer_if_upcoming": [rule("precipitation", "gt", 0.2, "", lookahead_hours=49)]}
    rows = {(r.phase, r.position): r for r in R.flatten_rules(task_table(spark, [doc])).collect()}
    assert rows[(1, 0)].reason == "Condition met: skip_if" and rows[(1, 0)].span_days is None
    assert rows[(2, 0)].reason == "Condition met: skip_if_recent" and rows[(2, 0)].span_days == 1
    assert rows[(4, 0)].reason == "" and rows[(4, 0)].span_days == 3


def test_day_spans_option_keeps_hour_spans_without_day_keys(spark):
    doc = {"defer_if_upcoming": [rule("precipitation", "gt", 0.5, "storm", lookahead_hours=48)]}
    tasks = task_table(spark, [doc])
    opts = R.RuleOptions(day_spans=True)
    out = R.evaluate(daily_rows(spark, changes={2: {"precipitation": 1.0}}), tasks, R.flatten_rules(tasks, opts), opts)
    assert decision_on(out) == ("deferred", "(In 2d) storm")


def test_very_long_reasons_and_no_tasks(spark):
    for reason in ("x" * 100_000, 'a "quoted" \\ part ' * 5_000):
        doc = {"skip_if": [rule("precipitation", "gte", 0, reason)]}
        tasks = task_table(spark, [doc, json.dumps(doc) + " {}"])
        flat = R.flatten_rules(tasks).collect()
        assert [(r.task_id, r.reason) for r in flat] == [(1, reason)]
    none = task_table(spark, [{}]).limit(0)
    assert R.evaluate(daily_rows(spark), none, R.flatten_rules(none)).count() == 0


@pytest.mark.parametrize("copies", [1, 450])
def test_reasons_are_returned_as_written(spark, copies):
    """Whatever they look like, and however many rules there are."""
    reasons = ["wet ${spark.app.name} ground", "it's \\ 'cold' \"today\"", "${env:HOME} {{x}} $1 %s", "\\u0041 -- ;", "Regen – später"]
    docs = [{kind: [rule("precipitation", "gte" if kind != "require" else "lt", 0, reason)]}
            for reason in reasons for kind in ("skip_if", "skip_if_recent", "require", "defer_if_upcoming")]
    docs[0]["skip_if"] = docs[0]["skip_if"] * copies
    rows = decide(spark, docs).filter(F.col("schedule_date") == F.lit(D)).orderBy("task_id").collect()
    heads = ["", "(Past 1d) ", "Requirement not met: ", "(In 1d) "]
    assert [r.reason for r in rows] == [heads[i % 4] + reasons[i // 4] for i in range(20)]


def test_rule_sets_stay_out_of_the_plan(spark):
    docs = [{"skip_if": [rule("precipitation", "gt", 0.1 + i, f"reason {i} {j}") for j in range(50)]} for i in range(300)]
    tasks = task_table(spark, docs)
    out = R.evaluate(daily_rows(spark), tasks, R.flatten_rules(tasks))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "reason 7" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert out.count() == 1500
