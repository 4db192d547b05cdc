"""Shared pieces of a run over one folder of tables, each built at most once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import cleaning, rollup as rollup_ops, rules as rule_ops
from verdant.sources import checkpoint as checkpoint_src, payloads as payload_src
from verdant.sources import sites as site_src, tables, tasks as task_src
from verdant.storage import materialize


class Tables:
    """The stored tables of one deployment folder, plus derived run inputs."""

    def __init__(self, spark: SparkSession, base: str, approximate_median: bool = False):
        self.spark = spark
        self.base = base
        self.approximate_median = approximate_median

    def load(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.base, name)

    # -- dimensions
    @cached_property
    def sites_raw(self) -> DataFrame:
        return self.load("park_sites")

    @cached_property
    def sites(self) -> DataFrame:
        return site_src.scan_sites(self.sites_raw)

    @cached_property
    def known_ids(self) -> DataFrame:
        return site_src.known_site_ids(self.sites_raw)

    @cached_property
    def tasks_raw(self) -> DataFrame:
        return self.load("maintenance_tasks")

    @cached_property
    def tasks(self) -> DataFrame:
        return task_src.scan_tasks(self.tasks_raw)

    @cached_property
    def rules(self) -> DataFrame:
        return rule_ops.flatten_rules(self.tasks_raw)

    # -- landed forecast payloads
    @cached_property
    def classified_payloads(self) -> DataFrame:
        raw = payload_src.distinct_payloads(self.load("forecast_payloads"))
        return payload_src.classify_payloads(raw, self.known_ids)

    @cached_property
    def payload_readings(self) -> DataFrame:
        accepted = self.classified_payloads.filter(F.col("reason").isNull())
        return payload_src.payload_to_readings(accepted)

    # -- daily checkpoint lines
    @cached_property
    def checkpoint_rows(self) -> DataFrame:
        return checkpoint_src.parse_checkpoint_lines(self.load("daily_checkpoint"))

    # -- daily pipeline from the landed hourly feed
    @cached_property
    def readings(self) -> DataFrame:
        return rollup_ops.distinct_readings(self.load("hourly_readings"))

    @cached_property
    def rollup_counts(self) -> DataFrame:
        """The rollup of all readings with their numbers, those without a site, name or time included."""
        return materialize(rollup_ops.rollup_deliveries(self.load("hourly_readings")))

    @cached_property
    def rollup(self) -> DataFrame:
        return rollup_ops.whole_days(self.rollup_counts)

    @cached_property
    def fills(self) -> dict:
        return cleaning.median_fill_values(self.rollup, approximate=self.approximate_median)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_daily(self.rollup, self.fills)

    @cached_property
    def known_clean(self) -> DataFrame:
        return known_only(self.clean, self.known_ids)

    def decisions(self, options: rule_ops.RuleOptions = rule_ops.RuleOptions(), audit: bool = False,
                  daily: DataFrame | None = None) -> DataFrame:
        rule_rows = self.rules if not options.day_spans else rule_ops.flatten_rules(self.tasks_raw, options)
        return rule_ops.evaluate(self.known_clean if daily is None else daily, self.tasks_raw, rule_rows, options,
                              audit=audit)


def known_only(daily: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Rows whose park_id is a known site (semi-join; the planner sizes the site side)."""
    return daily.join(known_ids, "park_id", "left_semi")
