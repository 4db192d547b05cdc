"""Access to the stored tables of a deployment: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


LANDED_TABLES = ("park_sites", "maintenance_tasks", "hourly_readings", "forecast_payloads", "daily_checkpoint",
                 "weather_forecast", "maintenance_schedule", "archive_payloads")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def query(spark: SparkSession, base: str, text: str, args: dict | None = None,
          names: tuple[str, ...] = LANDED_TABLES) -> DataFrame:
    """Run SQL with named parameters (``:name``) over the tables ``names`` of ``base``, each under its own name."""
    return query_views(spark, {name: load(spark, base, name) for name in names}, text, args)


def query_views(spark: SparkSession, views: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run SQL with named parameters over ``views``.

    They are temporary views only while the statement is resolved; the
    session's own views of the same names are put back.
    """
    own = {}
    for name, df in views.items():
        before = spark.table(name) if spark.catalog.tableExists(name) else None
        if spark.catalog.dropTempView(name):
            own[name] = before
    try:
        for name, df in views.items():
            df.createTempView(name)
        return spark.sql(text, args=args or {})
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createTempView(name)
