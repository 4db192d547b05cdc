"""Random rule sets against a plain evaluation, rule by rule and day by day."""

import datetime as dt
import math
import operator
import random

import pytest

from helpers import DAILY_SCHEMA, task_table
from verdant.config import DEFAULT_REASONS, FAVORABLE_REASON, METRIC_NAMES
from verdant.operators import rules as R

FIELDS = [*METRIC_NAMES, "soil_temperature_10cm"]
OPERATORS = ["gt", "gte", "lt", "lte", "eq", "between"]
KINDS = ["skip_if", "skip_if_recent", "require", "defer_if_upcoming"]


def random_docs(rng, n_tasks):
    docs = []
    for _ in range(n_tasks):
        doc = {}
        for kind in rng.sample(KINDS, rng.randint(0, 4)):
            rules = []
            for _ in range(rng.randint(0, 3)):
                r = {"field": rng.choice(FIELDS), "operator": rng.choice(OPERATORS),
                     "value": rng.choice([0.0, 0.1, 0.2, 0.3, 0.5, 40.0, 60.0])}
                if rng.random() < 0.7:
                    # Reason text with quotes and a backslash, made up for the test.
                    r["reason"] = rng.choice(["wet", "it's \\ cold", 'say "no"', "Rain — soon"])
                if kind == "skip_if_recent":
                    r["lookback_hours"] = rng.choice([6, 24, 25, 48, 72, None])
                if kind == "defer_if_upcoming":
                    r["lookahead_hours"] = rng.choice([1, 24, 49, 72])
                rules.append(r)
            doc[kind] = rules
        docs.append(doc)
    return docs


def random_daily(spark, rng, sites=3, days=20):
    rows = []
    start = dt.date(2025, 3, 1)
    for site in range(sites):
        for d in range(days):
            if rng.random() < 0.2:
                continue
            values = [rng.choice([None, 30.0, 40.0, 60.0]), rng.choice([None, 0.1, 0.2, 0.3, 0.5]),
                      rng.choice([None, 0.0, 0.1, 0.3]), rng.choice([0.0, 0.1, 0.2, 0.3, 0.5])]
            rows.append((site, start + dt.timedelta(days=d), *values))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


COMPARE = {"gt": operator.gt, "gte": operator.ge, "lt": operator.lt, "lte": operator.le, "eq": operator.eq}


def plain_decision(days, day, doc, ignore_missing):
    """(recommendation, reason, phase, position, offset, field, value seen) of one day, from the site's ``days``."""
    def seen(r, d):
        return days.get(d, {}).get(r["field"])

    def true(r, d):
        value = seen(r, d)
        return value is not None and r["operator"] in COMPARE and COMPARE[r["operator"]](value, r["value"])

    def span(hours):
        return range(1, max(1, math.ceil((24 if hours is None else hours) / 24)) + 1)

    for phase, kind in enumerate(KINDS, 1):
        for i, r in enumerate(doc.get(kind, [])):
            reason = r.get("reason", DEFAULT_REASONS[kind])
            if kind == "skip_if" and true(r, day):
                return "skipped", reason, phase, i, 0, r["field"], seen(r, day)
            if kind == "require" and not true(r, day) and not (ignore_missing and seen(r, day) is None):
                return "skipped", f"Requirement not met: {reason}", phase, i, 0, r["field"], seen(r, day)
            if kind == "skip_if_recent":
                for k in span(r.get("lookback_hours")):
                    if true(r, day - dt.timedelta(days=k)):
                        return "skipped", f"(Past {k}d) {reason}", phase, i, -k, r["field"], seen(r, day - dt.timedelta(days=k))
            if kind == "defer_if_upcoming":
                for k in span(r.get("lookahead_hours")):
                    if true(r, day + dt.timedelta(days=k)):
                        return "deferred", f"(In {k}d) {reason}", phase, i, k, r["field"], seen(r, day + dt.timedelta(days=k))
    return "recommended", FAVORABLE_REASON, 5, None, None, None, None


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("ignore_missing", [False, True])
def test_decisions_equal_a_plain_evaluation(spark, seed, ignore_missing):
    rng = random.Random(seed)
    docs = random_docs(rng, 12)
    tasks = task_table(spark, docs)
    daily = random_daily(spark, rng)
    sites = {}
    for r in daily.collect():
        sites.setdefault(r.park_id, {})[r.forecast_date] = {m: r[m] for m in METRIC_NAMES}
    opts = R.RuleOptions(ignore_missing=ignore_missing)
    got = {(r.park_id, r.schedule_date, r.task_id): tuple(r)[3:]
           for r in R.evaluate(daily, tasks, R.flatten_rules(tasks), opts, audit=True).collect()}
    assert got == {(site, day, i): plain_decision(days, day, doc, ignore_missing)
                   for site, days in sites.items() for day in days for i, doc in enumerate(docs, 1)}
