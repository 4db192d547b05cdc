"""Fixed vocabulary of the engine: metrics, valid ranges, statuses and texts."""

from __future__ import annotations

from dataclasses import dataclass

# Local calendar used to cut readings into days.
LOCAL_TIME_ZONE = "America/New_York"

# Daily values are rounded to this many decimals so that threshold
# comparisons do not depend on floating-point summation order.
ROUND_DIGITS = 9


@dataclass(frozen=True)
class Metric:
    name: str
    daily: str  # "mean" or "sum"
    low: float
    high: float


# The four metrics in payload order, with their daily aggregate and the
# inclusive valid range of the daily value.
METRICS = (
    Metric("soil_temperature_0cm", "mean", -10.0, 130.0),
    Metric("soil_moisture_0_to_1cm", "mean", 0.0, 1.0),
    Metric("evapotranspiration", "sum", 0.0, 1.5),
    Metric("precipitation", "sum", 0.0, 15.0),
)
METRIC_NAMES = tuple(m.name for m in METRICS)

# Decision statuses.
RECOMMENDED = "recommended"
DEFERRED = "deferred"
SKIPPED = "skipped"
STATUSES = (RECOMMENDED, DEFERRED, SKIPPED)

# Rule kinds in evaluation order (phase number = index + 1).
RULE_KINDS = ("skip_if", "skip_if_recent", "require", "defer_if_upcoming")

# Reason used when a rule gives none, per rule kind.
DEFAULT_REASONS = {
    "skip_if": "Condition met: skip_if",
    "skip_if_recent": "Condition met: skip_if_recent",
    "require": "require condition failed",
    "defer_if_upcoming": "Condition met: defer_if_upcoming",
}

# Reason of a decision where no rule fired.
FAVORABLE_REASON = "All weather conditions are favorable."

# Look-back / look-ahead span in hours when a rule does not give one.
DEFAULT_SPAN_HOURS = 24

# Comparison operators a rule may use.
OPERATORS = ("gt", "gte", "lt", "lte", "eq")

# Rule document that replaces a malformed one.
EMPTY_RULES_JSON = '{"skip_if": [], "skip_if_recent": [], "defer_if_upcoming": [], "require": []}'

# Guide values drawn beside each daily series on the forecast chart.
CHART_GUIDES = {
    "soil_temperature_0cm": [41.0],
    "soil_moisture_0_to_1cm": [0.25, 0.40],
    "evapotranspiration": [0.08],
    "precipitation": [0.20],
}

# Rows per page of the explorer table widget.
PAGE_SIZE = 15

# Shown for a site without an area.
MISSING_AREA_LABEL = "—"

# Session setting naming how many site buckets a new store partitions its
# fact tables by (besides the date). One bucket suits small deployments;
# large ones use hundreds, so an incremental load rewrites only the
# (date, bucket) partitions it touches rather than every site's rows of a date.
SITE_BUCKETS_SETTING = "verdant.store.siteBuckets"
DEFAULT_SITE_BUCKETS = 1
