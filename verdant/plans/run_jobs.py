"""Whole runs: payloads to stored decisions, in two restartable halves.

The first half (:func:`extract_to_checkpoint`) turns landed forecast
payloads into the cleaned daily table and writes it as the daily
checkpoint. The second half (:func:`load_daily`) decides every known site,
task and day and upserts both fact tables. Fatal checks run before the
writes they guard: an empty input stops the run before anything is
written, and orphaned ids stop it before child rows are written. After
the load, stored row counts are reconciled with retained plus loaded rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.operators import cleaning, quality, refresh, repair, rollup as rollup_ops, rules as rule_ops, upsert
from verdant.operators.upsert import SCHEDULE_KEY
from verdant.sources import archive, checkpoint, json_files, payloads, seed_files, sites as site_src, tables, tasks as task_src
from verdant.functions.text import parse_truncated_int, strip_text
from verdant.plans.context import Tables
from verdant.plans.quality_jobs import CALENDAR_END, CALENDAR_START
from verdant.storage import materialize, work_folder
from verdant.store import ROW_IDS, Store

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, base: str, store_root: str | None = None) -> Store:
    """The store at ``store_root`` (a new folder when None), fact tables seeded from ``base`` when absent."""
    store = Store(spark, store_root or work_folder(spark, "store"))
    store.seed_facts({
        "weather_forecast": tables.load(spark, base, "weather_forecast"),
        "maintenance_schedule": tables.load(spark, base, "maintenance_schedule"),
    })
    store.create_tables(reset=False)
    return store


# ------------------------------------------------------------------ dimensions

def seed_dimensions(store: Store, sites_raw: DataFrame, tasks_raw: DataFrame) -> None:
    """Upsert sites on park_id and tasks on task_name; a rerun leaves both tables unchanged."""
    sites = site_src.scan_sites(sites_raw)
    upsert.replace_table(store, "park", upsert.upsert_by_key(store.read("park"), sites, ["park_id"]))
    incoming = tasks_raw.select(
        F.col("task_id").cast("int").alias("task_id"),
        strip_text("task_name").alias("task_name"),
        strip_text("category").alias("category"),
        strip_text("description").alias("description"),
        parse_truncated_int("frequency_days").alias("frequency_days"),
        "weather_constraints",
    )
    upsert.replace_table(store, "maintenance_task",
                         upsert.upsert_tasks_by_name(store.read("maintenance_task"), incoming))


def seed_reference_tables(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Load the site and task dimensions idempotently; returns the stored task table."""
    store = Store(spark, store_root or work_folder(spark, "store"))
    for name in ("park", "maintenance_task"):
        store.ensure(name)
    seed_dimensions(store, tables.load(spark, base, "park_sites"), tables.load(spark, base, "maintenance_tasks"))
    return store.read("maintenance_task")


def setup_from_seed_files(spark: SparkSession, sites_csv: str, tasks_csv: str, store_root: str | None = None,
                          reset: bool = False) -> DataFrame:
    """First start: number the sites and tasks of two CSV files in file order and store both dimensions.

    Sites whose coordinates do not parse are dropped after numbering, so ids
    keep gaps. They and malformed rule documents are logged and kept in the
    quarantine. Stored rows of the same ids are replaced; ``reset`` empties
    both tables first. Returns the stored rows of both tables.
    """
    store = Store(spark, store_root or work_folder(spark, "store"))
    sites_raw = seed_files.read_seed_file(spark, sites_csv, seed_files.SITE_CELLS, "park_id")
    tasks_raw = seed_files.read_seed_file(spark, tasks_csv, seed_files.TASK_CELLS, "task_id")
    for name, rows in (("seed_sites", site_src.rejected_sites(sites_raw)),
                       ("seed_tasks", task_src.check_rule_json(tasks_raw))):
        rows.write.mode("overwrite").parquet(store.quarantine_path(name))
        for row in spark.read.parquet(store.quarantine_path(name)).toLocalIterator():
            log.warning("%s: %s", name, row.asDict())

    def filled(rows: DataFrame, *names: str) -> DataFrame:
        return rows.withColumns({n: F.nullif(F.col(n), F.lit("")) for n in names})

    sites = filled(site_src.scan_sites(sites_raw), "name", "location", "park_type")
    tasks = filled(task_src.scan_tasks(tasks_raw), "task_name", "category", "description").drop("rules_valid")
    for name, rows, key in (("park", sites, "park_id"), ("maintenance_task", tasks, "task_id")):
        store.ensure(name)
        stored = store.read(name).filter(F.lit(not reset))
        upsert.replace_table(store, name, upsert.upsert_by_key(stored, rows.select(*stored.columns), [key]))
    return _dimension_rows(store)


def _dimension_rows(store: Store) -> DataFrame:
    """Stored sites and tasks under common column names."""
    sites = store.read("park").select(
        F.lit("park").alias("table_name"), F.col("park_id").alias("row_id"), "name", F.col("park_type").alias("kind"),
        F.col("location").alias("detail"), F.col("area_size").alias("amount"), "latitude", "longitude")
    tasks = store.read("maintenance_task").select(
        F.lit("maintenance_task").alias("table_name"), F.col("task_id").cast("bigint").alias("row_id"),
        F.col("task_name").alias("name"), F.col("category").alias("kind"), F.col("description").alias("detail"),
        F.col("frequency_days").alias("amount"), "weather_constraints")
    return sites.unionByName(tasks, allowMissingColumns=True)


# ------------------------------------------------------------------ first half

@dataclass
class ExtractReport:
    """What the first half found: rejected payloads and the repairs of the daily table."""

    rejected: DataFrame
    fills: DataFrame
    clipped: DataFrame
    duplicates: DataFrame


def extract_to_checkpoint(spark: SparkSession, payload_rows: DataFrame, sites_raw: DataFrame,
                          store: Store) -> ExtractReport:
    """Payloads -> readings -> cleaned daily table, written as the daily checkpoint.

    Rejected payloads go to the store's quarantine with their reason. The
    run stops before any write when no payload is accepted or no daily row
    results.
    """
    known = site_src.known_site_ids(sites_raw)
    classified = materialize(payloads.classify_payloads(payloads.distinct_payloads(payload_rows), known))
    accepted = classified.filter(F.col("reason").isNull())
    quality.check_non_empty(accepted, "the set of accepted forecast payloads")
    rollup = materialize(rollup_ops.daily_rollup(payloads.payload_to_readings(accepted)))
    quality.check_non_empty(rollup, "the daily table")
    fills = cleaning.median_fill_values(rollup)
    filled = cleaning.impute(rollup, fills)
    report = ExtractReport(
        rejected=payloads.rejected_payloads(classified),
        fills=cleaning.fill_report(spark, rollup, fills),
        clipped=cleaning.clip_counts(filled),
        duplicates=cleaning.duplicate_groups(cleaning.clip(filled)),
    )
    report.rejected.write.mode("overwrite").parquet(store.quarantine_path("payloads"))
    checkpoint.write_checkpoint(cleaning.keep_greatest_name(cleaning.clip(filled)), store.checkpoint_path)
    for row in report.fills.collect():
        log.info("filled %s nulls of %s with %s", row["null_count"], row["metric"], row["fill_value"])
    for row in report.clipped.collect():
        log.info("clipped %s: %s below, %s above", row["metric"], row["below_count"], row["above_count"])
    dup = report.duplicates.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("keep")).alias("removed")).first()
    log.info("duplicate daily keys: %s rows flagged, %s removed", dup["rows"], dup["removed"])
    return report


def _payload_rows(store: Store, base: str, table: str, files: str | None, schema: str) -> DataFrame:
    """Payloads from JSON ``files``, or from their table when None; malformed lines go to the quarantine."""
    if files is None:
        return tables.load(store.spark, base, table)
    rows, malformed = json_files.read_payload_files(store.spark, files, schema)
    if not malformed.isEmpty():
        log.warning("malformed lines in %s are in %s", files, store.quarantine_path(f"malformed_{table}"))
        malformed.write.mode("overwrite").parquet(store.quarantine_path(f"malformed_{table}"))
    return rows


def extract_transform_run(spark: SparkSession, base: str, store_root: str | None = None,
                          payload_files: str | None = None) -> DataFrame:
    """First half of the run, from the payload table or from JSON files; returns the rows the checkpoint holds."""
    store = Store(spark, store_root or work_folder(spark, "store"))
    extract_to_checkpoint(spark, _payload_rows(store, base, "forecast_payloads", payload_files, payloads.PAYLOAD_SCHEMA),
                          tables.load(spark, base, "park_sites"), store)
    return checkpoint.read_checkpoint(spark, store.checkpoint_path)


# ------------------------------------------------------------------ second half

def load_daily(store: Store, daily: DataFrame, sites_raw: DataFrame, tasks_raw: DataFrame,
               orphans: str = "fail", run_time: dt.datetime | None = None) -> DataFrame:
    """Decide every known site, task and day of ``daily`` and upsert both fact tables.

    ``orphans`` is ``"fail"`` (a daily row of an unknown site stops the load
    before anything is written) or ``"quarantine"`` (such rows go to the
    store's quarantine and the rest load). Returns the loaded decisions.
    """
    known = site_src.known_site_ids(sites_raw)
    daily = materialize(daily)
    if orphans == "quarantine":
        daily, orphan_rows = quality.split_known(daily, known)
        orphan_rows.write.mode("overwrite").parquet(store.quarantine_path("daily_orphans"))
    decisions = materialize(rule_ops.evaluate(daily, tasks_raw, rule_ops.flatten_rules(tasks_raw)))
    quality.fail_on_first(quality.foreign_key_report([
        ("daily_site", daily, known, "park_id"),
        ("schedule_site", decisions, known, "park_id"),
        ("schedule_task", decisions, tasks_raw, "task_id"),
    ]), store.quarantine_path("missing_ids"))
    for load in (upsert.upsert_daily(store, daily, run_time), upsert.upsert_schedule(store, decisions, run_time)):
        quality.check_row_count(load.table, load.retained, load.batch, load.stored)
    return decisions


def forecast_run(spark: SparkSession, base: str, store_root: str | None = None, resume: bool = False,
                 run_time: dt.datetime | None = None, payload_files: str | None = None) -> DataFrame:
    """Whole run from landed payloads to stored decisions; returns the decisions.

    Payloads come from their table or, if given, from JSON ``payload_files``.

    With ``resume`` and a finished checkpoint in the store, the payloads are
    not read again and the run restarts from the checkpoint.
    """
    store = Store(spark, store_root or work_folder(spark, "store"))
    sites_raw = tables.load(spark, base, "park_sites")
    tasks_raw = tables.load(spark, base, "maintenance_tasks")
    if not (resume and store.exists("checkpoint/_SUCCESS")):
        # Stops on empty input before anything is written.
        rows = _payload_rows(store, base, "forecast_payloads", payload_files, payloads.PAYLOAD_SCHEMA)
        extract_to_checkpoint(spark, rows, sites_raw, store)
    store = open_store(spark, base, store.root)
    seed_dimensions(store, sites_raw, tasks_raw)
    daily = checkpoint.read_checkpoint(spark, store.checkpoint_path)
    return load_daily(store, daily, sites_raw, tasks_raw, "fail", run_time)


def load_from_checkpoint(spark: SparkSession, base: str, store_root: str | None = None, reset: bool = False,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Second half from landed checkpoint lines; returns the decisions.

    Lines whose site id or date does not parse go to the quarantine; of
    lines sharing a key the last in file order is used; daily rows of
    unknown sites are quarantined and get no decision. Without usable lines
    the run stops before it writes or resets anything. ``reset`` empties the
    stored tables first.
    """
    lines = tables.load(spark, base, "daily_checkpoint")
    quality.check_non_empty(checkpoint.parse_checkpoint_lines(lines), "the daily checkpoint")
    store = open_store(spark, base, store_root)
    if reset:
        store.create_tables(reset=True)
    checkpoint.rejected_lines(lines).write.mode("overwrite").parquet(store.quarantine_path("checkpoint_lines"))
    daily = checkpoint.keep_last_line(checkpoint.parse_checkpoint_lines(lines)).drop("line_no")
    sites_raw = tables.load(spark, base, "park_sites")
    tasks_raw = tables.load(spark, base, "maintenance_tasks")
    seed_dimensions(store, sites_raw, tasks_raw)
    return load_daily(store, daily, sites_raw, tasks_raw, "quarantine", run_time)


def rebuild_from_landings(spark: SparkSession, base: str, store_root: str | None = None,
                          run_time: dt.datetime | None = None) -> DataFrame:
    """Replace both stored fact tables by what all landed forecast payloads give; returns the daily rows.

    Of payloads that cover a site's day, even in part, the one requested last
    gives the whole row, then the one with the greatest id. Rejected payloads
    go to the quarantine. Without an accepted one the run stops before it
    writes anything.
    """
    t = Tables(spark, base)
    classified = materialize(t.classified_payloads)
    accepted = classified.filter(F.col("reason").isNull())
    quality.check_non_empty(accepted, "the set of accepted forecast payloads")
    days = rollup_ops.payload_days(payloads.payload_to_readings(accepted)).join(
        accepted.select("payload_id", "requested_at"), "payload_id")
    newest = materialize(days.groupBy("park_id", "forecast_date").agg(
        F.max(F.struct("requested_at", "payload_id", *METRIC_NAMES)).alias("_day"))
        .select("park_id", "forecast_date", *[f"_day.{m}" for m in METRIC_NAMES], "_day.payload_id"))
    daily = materialize(cleaning.clip(cleaning.impute(newest, cleaning.median_fill_values(newest))))
    decisions = materialize(t.decisions(daily=daily))
    store = Store(spark, store_root or work_folder(spark, "store"))
    payloads.rejected_payloads(classified).write.mode("overwrite").parquet(store.quarantine_path("payloads"))
    upsert.replace_facts(store, daily, decisions, run_time)
    return daily


# ------------------------------------------------------------------ incremental refresh

def refresh_revised_days(spark: SparkSession, base: str, store_root: str | None = None,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Merge the run's daily rows into the stored daily table and recompute only affected decisions."""
    t = Tables(spark, base)
    store = open_store(spark, base, store_root)
    revised = materialize(t.clean)
    upsert.upsert_daily(store, revised, run_time)
    merged = store.read("weather_forecast").select("park_id", "forecast_date", *METRIC_NAMES)
    sets = rule_ops.measured(materialize(rule_ops.task_rule_sets(t.tasks_raw, t.rules)))
    decisions = materialize(refresh.refresh_decisions(merged, revised, t.known_ids, sets))
    upsert.upsert_schedule(store, decisions, run_time)
    return decisions


# ------------------------------------------------------------------ archive variant

def archive_observation_run(spark: SparkSession, base: str, start: dt.date | None = None,
                            end: dt.date | None = None, store_root: str | None = None,
                            run_time: dt.datetime | None = None, payload_files: str | None = None) -> DataFrame:
    """Decide tasks from observed weather: archive payloads of known sites from ``start`` to ``end``.

    Payloads come from their table or, if given, from JSON ``payload_files``.

    The range is yesterday and today unless given. Observations are upserted
    with their irrigation flag, decisions with the rule and value behind each
    in ``decision_audit``. Rules use their day spans and ignore missing values.
    Rejected payloads and observations of unknown sites go to the quarantine;
    null and clipped values are logged. So are the days that each site lacks,
    which ``reports/missing_archive_days`` of the store lists. Returns the decisions.
    """
    end = end or dt.date.today()
    start = start or end - dt.timedelta(days=1)
    store = open_store(spark, base, store_root)
    raw = _payload_rows(store, base, "archive_payloads", payload_files, archive.ARCHIVE_SCHEMA)
    tasks_raw = tables.load(spark, base, "maintenance_tasks")
    known = site_src.known_site_ids(tables.load(spark, base, "park_sites"))
    archive.rejected_archive_payloads(raw).write.mode("overwrite").parquet(store.quarantine_path("archive"))
    dated = archive.archive_observations(raw).filter(F.col("observation_date").between(F.lit(start), F.lit(end)))
    obs, unknown = quality.split_known(materialize(dated), known)
    unknown.write.mode("overwrite").parquet(store.quarantine_path("archive_orphans"))
    flagged = materialize(obs.withColumn("irrigation_needed", archive.irrigation_needed()))
    values = materialize(archive.daily_values(flagged))
    log.info("null values: %s", cleaning.null_counts(values))
    for row in cleaning.clip_counts(values).collect():
        log.info("clipped %s: %s below, %s above", row["metric"], row["below_count"], row["above_count"])
    gaps = store.path("reports/missing_archive_days")
    quality.missing_days(values, known, start, end).write.mode("overwrite").parquet(gaps)
    for row in spark.read.parquet(gaps).toLocalIterator():
        log.warning("site %s has no archive data for %s", row["park_id"], ", ".join(map(str, row["missing_dates"])))
    options = rule_ops.RuleOptions(day_spans=True, ignore_missing=True)
    audit = materialize(rule_ops.evaluate(cleaning.clip(values), tasks_raw, rule_ops.flatten_rules(tasks_raw, options),
                                          options, audit=True))
    for name in ("daily_observation", "decision_audit"):
        store.ensure(name)
    upsert.upsert_rows(store, "daily_observation", flagged, ["park_id", "observation_date"])
    upsert.upsert_schedule(store, audit, run_time)
    upsert.upsert_rows(store, "decision_audit", audit, SCHEDULE_KEY)
    return audit.select(*SCHEDULE_KEY, "recommendation", "reason")


def archive_season_run(spark: SparkSession, base: str) -> DataFrame:
    """The archive run over the season that the calendar check covers."""
    return archive_observation_run(spark, base, CALENDAR_START, CALENDAR_END)


# ------------------------------------------------------------------ keyed loads

def upsert_daily(spark: SparkSession, base: str, store_root: str | None = None,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """Upsert the run's known-site daily rows into the stored daily table; returns the table."""
    t = Tables(spark, base)
    store = open_store(spark, base, store_root)
    upsert.upsert_daily(store, materialize(t.known_clean), run_time)
    return store.read("weather_forecast")


def upsert_schedule(spark: SparkSession, base: str, store_root: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Upsert the run's decisions into the stored decision table; returns the table."""
    t = Tables(spark, base)
    store = open_store(spark, base, store_root)
    upsert.upsert_schedule(store, materialize(t.decisions()), run_time)
    return store.read("maintenance_schedule")


def append_schedule(spark: SparkSession, base: str, store_root: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Append the run's decisions to the stored ones, which all stay as they are; returns the table."""
    t = Tables(spark, base)
    store = open_store(spark, base, store_root)
    upsert.append_schedule(store, materialize(t.decisions()), run_time)
    return store.read("maintenance_schedule")


def repair_stored_tables(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Bring both stored fact tables back under their constraints; returns every row's outcome.

    Rows that break one are added to the quarantine with their outcome before
    the table is replaced by the others, whose ids stay.
    """
    store = open_store(spark, base, store_root)
    sites = site_src.known_site_ids(tables.load(spark, base, "park_sites"))
    tasks = tables.load(spark, base, "maintenance_tasks").select(F.col("task_id").cast("int").alias("task_id")).distinct()
    outcomes = []
    for name, judged in (("weather_forecast", repair.judge_daily(store.read("weather_forecast"), sites)),
                         ("maintenance_schedule", repair.judge_schedule(store.read("maintenance_schedule"), sites, tasks))):
        judged = materialize(judged)
        kept = F.col("outcome") == repair.KEPT
        judged.filter(~kept).write.mode("append").parquet(store.quarantine_path(f"repaired_{name}"))
        store.write(name, judged.filter(kept))
        status = F.col("recommendation") if "recommendation" in judged.columns else F.lit(None).cast("string")
        outcomes.append(judged.select(F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).alias("row_id"), "outcome",
                                      status.alias("recommendation")))
    return outcomes[0].union(outcomes[1])
