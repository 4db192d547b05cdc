"""Builders of small inputs for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES

DAILY_SCHEMA = "park_id bigint, forecast_date date, " + ", ".join(f"{m} double" for m in METRIC_NAMES)
TASK_SCHEMA = "task_id int, task_name string, category string, description string, frequency_days string, " \
              "weather_constraints string"

BASE = {"soil_temperature_0cm": 60.0, "soil_moisture_0_to_1cm": 0.20, "evapotranspiration": 0.10,
        "precipitation": 0.0}
D = dt.date(2025, 3, 10)


def daily_rows(spark, changes=None, absent=(), park_id=7):
    """One site with days D-2..D+2; ``changes`` maps an offset to metric overrides."""
    changes = changes or {}
    rows = []
    for k in range(-2, 3):
        if k in absent:
            continue
        values = dict(BASE, **changes.get(k, {}))
        rows.append((park_id, D + dt.timedelta(days=k), *[values[m] for m in METRIC_NAMES]))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def task_table(spark, docs):
    """Tasks 1..n whose rule documents are ``docs`` (dicts are serialised, strings kept)."""
    rows = []
    for i, doc in enumerate(docs, start=1):
        text = doc if isinstance(doc, str) or doc is None else json.dumps(doc)
        rows.append((i, f"Task {i}", "grounds", None, "7", text))
    return spark.createDataFrame(rows, TASK_SCHEMA)


def rule(field, operator, value, reason=None, **spans):
    r = {"field": field, "operator": operator, "value": value}
    if reason is not None:
        r["reason"] = reason
    r.update(spans)
    return r


def decision_on(df, day=D, task_id=1):
    row = df.filter((F.col("schedule_date") == F.lit(day)) & (F.col("task_id") == task_id)).collect()
    assert len(row) == 1
    return row[0]["recommendation"], row[0]["reason"]
