"""Rule evaluation: flattened rules, per-day hits and the winning decision.

Rules are data. Each task's rules are gathered into one ordered array that
is joined to the daily rows (see :func:`pair_with_tasks`), and each site-day
carries the metric values of its neighbouring calendar days, collected by
one range window partitioned by site. A decision is then a single pass of
higher-order functions over the task's rule array. Fields, values and
reasons stay column values throughout, so the plan is the same for one rule
and for a million, and the only shuffle of daily rows is the window's.

Candidate order: phase (1 skip_if, 2 skip_if_recent, 3 require,
4 defer_if_upcoming), then position within the phase's array, then day
offset. The first candidate wins; with none the task is recommended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import (
    DEFAULT_REASONS,
    DEFAULT_SPAN_HOURS,
    DEFERRED,
    FAVORABLE_REASON,
    METRIC_NAMES,
    RECOMMENDED,
    RULE_KINDS,
    SKIPPED,
)
from verdant.functions.rulejson import parse_rule_document, rule_document_defect

PHASE_SKIP_IF, PHASE_RECENT, PHASE_REQUIRE, PHASE_DEFER, PHASE_NONE = 1, 2, 3, 4, 5

# ``metric`` is the field's place among the metrics, null for an unknown field.
RULE_TYPE = ("struct<phase:int,position:int,field:string,operator:string,value:double,reason:string,span_days:int,"
             "metric:int>")
RULES_TYPE = f"array<{RULE_TYPE}>"

# Task rule sets of up to this many bytes are broadcast; larger ones are
# paired with the daily rows by a replicated equi-join.
BROADCAST_BYTES = 32 << 20
# Bytes of rule sets in one bucket of the replicated pairing.
BUCKET_BYTES = 8 << 20


@dataclass(frozen=True)
class RuleOptions:
    """Variants of the evaluation.

    ``day_spans``: a rule's ``lookback_days`` / ``lookahead_days`` overrides
    its hour span. ``ignore_missing``: a require rule on a missing value or
    an unknown field neither fails nor fires.
    """

    day_spans: bool = False
    ignore_missing: bool = False


def _hours_to_days(hours: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(hours, F.lit(float(DEFAULT_SPAN_HOURS))) / 24)).cast("int")


def flatten_rules(tasks_raw: DataFrame, options: RuleOptions = RuleOptions()) -> DataFrame:
    """One row per rule of every valid rule document.

    ``phase`` 1-4 follows :data:`RULE_KINDS`, ``position`` is the 0-based index
    in its array, ``reason`` falls back to the kind's default when absent or
    null, and ``span_days`` (phases 2 and 4 only) is max(1, ceil(hours / 24))
    with 24 hours when the span is absent or null.
    """
    docs = (
        tasks_raw.select(
            F.col("task_id").cast("int").alias("task_id"),
            parse_rule_document("weather_constraints").alias("doc"),
            rule_document_defect("weather_constraints").alias("defect"),
        )
        .filter(F.col("defect").isNull() & F.col("doc").isNotNull())
    )
    kinds = F.array(*[
        F.struct(F.lit(i + 1).alias("phase"), F.try_variant_get(F.col("doc"), f"$.{kind}", "array<variant>").alias("items"))
        for i, kind in enumerate(RULE_KINDS)
    ])
    flat = docs.select("task_id", F.inline(kinds)).select(
        "task_id", "phase", F.posexplode("items").alias("position", "rule")
    )

    rule = F.col("rule")
    hours = F.when(
        F.col("phase") == PHASE_RECENT, F.try_variant_get(rule, "$.lookback_hours", "double")
    ).otherwise(F.try_variant_get(rule, "$.lookahead_hours", "double"))
    span = _hours_to_days(hours)
    if options.day_spans:
        days = F.when(
            F.col("phase") == PHASE_RECENT, F.try_variant_get(rule, "$.lookback_days", "variant")
        ).otherwise(F.try_variant_get(rule, "$.lookahead_days", "variant"))
        day_number = F.when(
            F.schema_of_variant(days).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"),
            F.try_variant_get(days, "$", "double"),
        )
        # greatest() skips nulls, so an absent day span must be tested first.
        span = F.when(day_number.isNotNull(), F.greatest(F.lit(1), F.floor(day_number)).cast("int")).otherwise(span)
    default_reason = F.element_at(
        F.create_map(*[x for i, k in enumerate(RULE_KINDS) for x in (F.lit(i + 1), F.lit(DEFAULT_REASONS[k]))]),
        F.col("phase"),
    )
    return flat.select(
        "task_id",
        F.col("phase").cast("int").alias("phase"),
        F.col("position").cast("int").alias("position"),
        F.try_variant_get(rule, "$.field", "string").alias("field"),
        F.try_variant_get(rule, "$.operator", "string").alias("operator"),
        F.try_variant_get(rule, "$.value", "double").alias("value"),
        F.coalesce(F.try_variant_get(rule, "$.reason", "string"), default_reason).alias("reason"),
        F.when(F.col("phase").isin(PHASE_RECENT, PHASE_DEFER), span).cast("int").alias("span_days"),
    )


# ---------------------------------------------------------------- comparisons

def metric_values() -> Column:
    """The row's metrics as an array in the order of :data:`METRIC_NAMES`; NaN counts as null."""
    return F.array(*[F.nanvl(F.col(m), F.lit(None).cast("double")) for m in METRIC_NAMES])


def compare(actual: Column, operator: Column, threshold: Column) -> Column:
    """Two-valued comparison: false for null values and for an unknown operator."""
    return F.coalesce(
        F.when(operator == "gt", actual > threshold)
        .when(operator == "gte", actual >= threshold)
        .when(operator == "lt", actual < threshold)
        .when(operator == "lte", actual <= threshold)
        .when(operator == "eq", actual == threshold),
        F.lit(False),
    )


def holds(values: Column, rule: Column) -> Column:
    return compare(F.get(values, rule["metric"]), rule["operator"], rule["value"])


# ---------------------------------------------------------------- inputs

def max_span_days(rules: DataFrame) -> int:
    """Largest look-back / look-ahead span of the rules (0 when none)."""
    row = rules.agg(F.max("span_days").alias("k")).first()
    return int(row["k"] or 0)


def task_rule_sets(tasks_raw: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per task with its rules as an array ordered by (phase, position).

    Every task appears, those with no valid rules with an empty array.
    """
    place = F.array_position(F.array(*[F.lit(m) for m in METRIC_NAMES]), F.col("field")).cast("int")
    numbered = rules.withColumn("metric", F.nullif(place, F.lit(0)) - 1)
    grouped = numbered.groupBy("task_id").agg(F.array_sort(F.collect_list(
        F.struct("phase", "position", "field", "operator", "value", "reason", "span_days", "metric"))).alias("rules"))
    task_ids = tasks_raw.select(F.col("task_id").cast("int").alias("task_id"))
    return task_ids.join(grouped, "task_id", "left").select(
        "task_id", F.coalesce(F.col("rules"), F.array().cast(RULES_TYPE)).alias("rules"))


def rule_set_extent(task_sets: DataFrame) -> tuple[int, int]:
    """Bytes of all rule sets, and the largest look-back or look-ahead in days (0 when none)."""
    longest = F.array_max(F.transform("rules", lambda r: r["span_days"]))
    size, span = task_sets.agg(F.sum(F.octet_length(F.to_json("rules")) + 16), F.max(longest)).first()
    return size or 0, span or 0


@dataclass(frozen=True)
class RuleSets:
    """All tasks with their rules, as :func:`task_rule_sets` gives them, and what evaluation has to know about them.

    ``count`` is their number and ``size`` their bytes; ``look_back`` and ``look_ahead`` are the longest spans in days (0 when none).
    """

    tasks: DataFrame
    count: int
    size: int
    look_back: int
    look_ahead: int


def measured(task_sets: DataFrame) -> RuleSets:
    """Measure ``task_sets`` once for many evaluations; they should be materialised."""
    def longest(phase: int) -> Column:
        return F.max(F.array_max(F.transform(F.filter("rules", lambda r: r["phase"] == phase), lambda r: r["span_days"])))

    count, size, back, ahead = task_sets.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json("rules")) + 16),
                                             longest(PHASE_RECENT), longest(PHASE_DEFER)).first()
    return RuleSets(task_sets, count, size or 0, back or 0, ahead or 0)


def pair_with_tasks(rows: DataFrame, task_sets: DataFrame, size: int | None = None, broadcast_bytes: int = BROADCAST_BYTES,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``rows`` once with every row of ``task_sets`` (task_id, rules).

    ``size`` is that of the rule sets in bytes, measured unless given. Small ones are broadcast
    under one bucket, so the daily rows are neither shuffled nor repeated.
    Others are hashed into buckets of about ``bucket_bytes``; each row is
    repeated once per bucket, and both sides are salted so that the join
    spreads over many partitions.
    """
    size = rule_set_extent(task_sets)[0] if size is None else size
    small = size <= broadcast_bytes
    buckets = 1 if small else -(-size // bucket_bytes)
    left = rows.withColumn("_tb", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    right = task_sets.withColumn("_tb", F.pmod(F.xxhash64("task_id"), F.lit(buckets)).cast("int"))
    if small:
        return left.join(F.broadcast(right), "_tb").drop("_tb")
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    left = left.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, ["_tb", "_salt"]).drop("_tb", "_salt")


def with_neighbours(daily: DataFrame, k: int) -> DataFrame:
    """Site-days with their metric values and those of the site's days up to ``k`` calendar days around.

    ``before`` and ``after`` are arrays of structs ``(day, values)``, where
    ``day`` is the epoch day; a missing date simply has no entry. One window,
    partitioned by site and ordered by day; a site has at most one row per
    day, so no partition outgrows its days.
    """
    out = daily.select("park_id", "forecast_date", F.unix_date("forecast_date").alias("day"),
                       metric_values().alias("values"))
    if k <= 0:
        none = F.array().cast("array<struct<day:int,values:array<double>>>")
        return out.withColumns({"before": none, "after": none})
    days = F.collect_list(F.struct("day", "values"))
    site = Window.partitionBy("park_id").orderBy("day")
    return out.withColumns({"before": days.over(site.rangeBetween(-k, -1)), "after": days.over(site.rangeBetween(1, k))})


# ---------------------------------------------------------------- evaluation

def fires(rule: Column, options: RuleOptions = RuleOptions()) -> Column:
    """Whether a rule speaks against the task for the current row of :func:`with_neighbours`."""
    def near(side: str) -> Column:
        return F.exists(side, lambda x: (F.abs(x["day"] - F.col("day")) <= rule["span_days"]) & holds(x["values"], rule))

    fails = ~holds(F.col("values"), rule)
    if options.ignore_missing:
        fails = fails & F.get("values", rule["metric"]).isNotNull()
    return (F.when(rule["phase"] == PHASE_SKIP_IF, holds(F.col("values"), rule))
            .when(rule["phase"] == PHASE_RECENT, near("before"))
            .when(rule["phase"] == PHASE_REQUIRE, fails)
            .when(rule["phase"] == PHASE_DEFER, near("after")))


def nearest_hit(rule: Column) -> Column:
    """For a rule that fires: how many days away the nearest day is that it fires for, and the value seen there."""
    side = F.when(rule["phase"] == PHASE_RECENT, F.col("before")).otherwise(F.col("after"))
    hits = F.transform(F.filter(side, lambda x: holds(x["values"], rule)),
                       lambda x: F.struct(F.abs(x["day"] - F.col("day")).alias("k"), F.get(x["values"], rule["metric"]).alias("v")))
    here = F.struct(F.lit(0).alias("k"), F.get("values", rule["metric"]).alias("v"))
    return F.when(rule["phase"].isin(PHASE_RECENT, PHASE_DEFER), F.array_min(hits)).when(rule["phase"].isNotNull(), here)


def decision_columns() -> list[Column]:
    """recommendation and reason of the winning ``rule`` (null when nothing fired) and its ``hit``."""
    phase, reason, k = F.col("rule.phase"), F.col("rule.reason"), F.col("hit.k").cast("string")
    recommendation = (
        F.when(phase.isNull(), F.lit(RECOMMENDED))
        .when(phase == PHASE_DEFER, F.lit(DEFERRED))
        .otherwise(F.lit(SKIPPED))
    )
    text = (
        F.when(phase.isNull(), F.lit(FAVORABLE_REASON))
        .when(phase == PHASE_SKIP_IF, reason)
        .when(phase == PHASE_RECENT, F.concat(F.lit("(Past "), k, F.lit("d) "), reason))
        .when(phase == PHASE_REQUIRE, F.concat(F.lit("Requirement not met: "), reason))
        .otherwise(F.concat(F.lit("(In "), k, F.lit("d) "), reason))
    )
    return [recommendation.alias("recommendation"), text.alias("reason")]


def with_winner(grid: DataFrame, options: RuleOptions = RuleOptions(), rules: str = "rules") -> DataFrame:
    """Add the first of ``rules`` that fires (``rule``) and where it did (``hit``), as :func:`decision_columns` takes them."""
    first = F.get(F.filter(rules, lambda r: fires(r, options)), 0)
    return grid.withColumn("rule", first).withColumn("hit", nearest_hit(F.col("rule")))


def evaluate(daily: DataFrame, tasks_raw: DataFrame, rules: DataFrame, options: RuleOptions = RuleOptions(),
             audit: bool = False) -> DataFrame:
    """Decisions for every daily row and task.

    ``daily`` holds one row per (park_id, forecast_date) with the four
    metrics; every task of ``tasks_raw`` is decided for every row. ``audit``
    adds the winning rule's phase, position, day offset, field and the value
    it saw.
    """
    return decide(daily, measured(task_rule_sets(tasks_raw, rules)), options, audit)


def decide(daily: DataFrame, sets: RuleSets, options: RuleOptions = RuleOptions(), audit: bool = False) -> DataFrame:
    """:func:`evaluate` with rule sets that are measured already."""
    days = with_neighbours(daily, max(sets.look_back, sets.look_ahead))
    decided = with_winner(pair_with_tasks(days, sets.tasks, sets.size), options)
    phase, k = F.col("rule.phase"), F.col("hit.k")
    trail = [
        F.coalesce(phase, F.lit(PHASE_NONE)).cast("int").alias("phase"),
        F.col("rule.position").alias("position"),
        F.when(phase == PHASE_RECENT, -k).otherwise(k).cast("int").alias("offset_days"),
        F.col("rule.field").alias("rule_field"),
        F.col("hit.v").alias("observed"),
    ]
    return decided.select(
        F.col("park_id").cast("bigint").alias("park_id"), F.col("task_id").cast("int").alias("task_id"),
        F.col("forecast_date").alias("schedule_date"), *decision_columns(), *(trail if audit else []))


def site_task_day_grid(daily: DataFrame, tasks_raw: DataFrame) -> DataFrame:
    """Every daily row paired with every task: the decisions to make."""
    tasks = tasks_raw.select(F.col("task_id").cast("int").alias("task_id"), F.array().cast(RULES_TYPE).alias("rules"))
    rows = daily.select("park_id", F.col("forecast_date").alias("schedule_date"))
    return pair_with_tasks(rows, tasks).select("park_id", "schedule_date", "task_id")


def rule_hits(daily: DataFrame, tasks_raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule against every daily row on that same day: ``holds`` is never null."""
    rows = daily.select("park_id", "forecast_date", metric_values().alias("values"))
    paired = pair_with_tasks(rows, task_rule_sets(tasks_raw, rules))
    hits = F.transform("rules", lambda r: F.struct(r["phase"].alias("phase"), r["position"].alias("position"),
                                                   holds(F.col("values"), r).alias("holds")))
    return paired.select("park_id", "forecast_date", "task_id", F.inline(hits))


def rule_impact(daily: DataFrame, tasks_raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the decisions it applies to, those it decides and those it alone keeps from being recommended.

    Only firing rules are exploded, and their counts are summed within each
    task before the shuffle, which then carries one row per rule.
    """
    key = ["task_id", "phase", "position"]
    sets = task_rule_sets(tasks_raw, rules)
    size, span = rule_set_extent(sets)
    fired = pair_with_tasks(with_neighbours(daily, span), sets, size).select("task_id", F.filter("rules", lambda r: fires(r)).alias("fired"))
    each = fired.select("task_id", F.size("fired").alias("firing"), F.posexplode("fired").alias("place", "rule"))
    counts = each.select("task_id", "rule.phase", "rule.position", "place", "firing").groupBy(*key).agg(
        F.count(F.lit(1)).alias("applies"),
        F.count_if(F.col("place") == 0).alias("wins"),
        F.count_if(F.col("firing") == 1).alias("sole"),
    )
    return rules.select(*key).join(counts, key, "left").na.fill(0, ["applies", "wins", "sole"])


def change_preview(daily: DataFrame, tasks_raw: DataFrame, proposals: DataFrame) -> DataFrame:
    """Decisions counted by their status now and under each task's proposed rule document.

    ``proposals`` (task_id, weather_constraints) holds one valid document for
    each task to preview. Both documents are decided in one pass over the days,
    and counts are summed before the shuffle. ``reworded`` counts the decisions
    whose reason differs.
    """
    now = tasks_raw.join(proposals.select("task_id"), "task_id", "left_semi")
    current = task_rule_sets(now, flatten_rules(now))
    proposed = task_rule_sets(proposals, flatten_rules(proposals))
    extents = [rule_set_extent(current), rule_set_extent(proposed)]
    sets = current.join(proposed.withColumnRenamed("rules", "proposed"), "task_id")
    grid = pair_with_tasks(with_neighbours(daily, max(span for _, span in extents)), sets, sum(size for size, _ in extents))
    old = with_winner(grid).withColumn("current", F.struct(*decision_columns()))
    both = with_winner(old, rules="proposed").select("task_id", "current", F.struct(*decision_columns()).alias("new"))
    return both.groupBy(
        "task_id", F.col("current.recommendation").alias("current_status"), F.col("new.recommendation").alias("proposed_status"),
    ).agg(F.count(F.lit(1)).alias("decisions"),
          F.count_if(~F.col("current.reason").eqNullSafe(F.col("new.reason"))).alias("reworded"))


def phase_winners(daily: DataFrame, tasks_raw: DataFrame, rules: DataFrame, phase: int) -> DataFrame:
    """For one phase alone: the first firing rule of each decision, with its offset and reason.

    Decisions where no rule of the phase fires give no row.
    """
    decided = evaluate(daily, tasks_raw, rules.filter(F.col("phase") == phase), audit=True)
    return decided.filter(F.col("phase") == phase).select(
        "park_id", "task_id", "schedule_date", "position", F.abs("offset_days").cast("int").alias("offset_days"),
        "reason",
    )


def neighbour_days(daily: DataFrame, k: int) -> DataFrame:
    """Each row with the same site's rows up to ``k`` calendar days before and after it.

    The offsets are generated per row and matched by an equi-join on
    (site, date), which spreads evenly over the shuffle however many days a
    site has; missing days simply find no partner.
    """
    keys = daily.select("park_id", "forecast_date")
    offsets = F.array_remove(F.sequence(F.lit(-k), F.lit(k)), 0)
    probes = keys.select("park_id", "forecast_date", F.explode(offsets).alias("offset_days")).withColumn(
        "neighbour_date", F.date_add("forecast_date", F.col("offset_days"))
    )
    targets = keys.select("park_id", F.col("forecast_date").alias("neighbour_date"))
    return probes.join(targets, ["park_id", "neighbour_date"]).select(
        "park_id", "forecast_date", F.col("offset_days").cast("int"), "neighbour_date"
    )
