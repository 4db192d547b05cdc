"""A deployment's stored tables: one folder holding the dimension and fact tables.

Fact tables are Parquet partitioned by their date column and a site
bucket (a hash of ``park_id``), so that keyed upserts rewrite only the
(date, bucket) partitions they touch. Dimensions are small Parquet tables.
Rejected input goes to ``quarantine/<name>`` and the daily checkpoint to
``checkpoint``. ``totals/<table>`` keeps the largest id and the row count of
a fact table, so that loads need not read stored history for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import DEFAULT_SITE_BUCKETS, METRIC_NAMES, SITE_BUCKETS_SETTING

_METRICS = ", ".join(f"{m} double" for m in METRIC_NAMES)

SCHEMAS = {
    "park": "park_id bigint, name string, location string, area_size int, park_type string, "
            "latitude double, longitude double",
    "maintenance_task": "task_id int, task_name string, category string, description string, "
                        "frequency_days int, weather_constraints string",
    "weather_forecast": f"forecast_id bigint, park_id bigint, forecast_date date, {_METRICS}, created_at timestamp",
    "maintenance_schedule": "schedule_id bigint, park_id bigint, task_id int, schedule_date date, "
                            "recommendation string, reason string, created_at timestamp",
    "arrived_reading": f"reading_id bigint, park_id bigint, park_name string, reading_ts timestamp, {_METRICS}, "
                       "forecast_date date",
    "daily_rollup": f"park_id bigint, park_name string, forecast_date date, {_METRICS}",
    "payload_reading": f"payload_id bigint, park_id bigint, park_name string, reading_ts timestamp, {_METRICS}, "
                       "requested_on date",
    "payload_quarantine": "payload_id bigint, park_id bigint, reason string, requested_on date",
    "decision_audit": "park_id bigint, task_id int, schedule_date date, recommendation string, reason string, "
                      "phase int, position int, offset_days int, rule_field string, observed double",
    "fill_value": "metric string, fill_value double",
    "daily_observation": "park_id bigint, observation_date date, soil_moisture_0_to_1cm double, "
                         "soil_temperature_0cm double, precipitation_sum double, temperature_2m_max double, "
                         "temperature_2m_min double, et0_fao_evapotranspiration double, payload_id bigint, "
                         "irrigation_needed boolean",
}

# Partition columns of each fact table: its date and the site bucket.
PARTITIONS = {
    "weather_forecast": ("forecast_date", "site_bucket"),
    "maintenance_schedule": ("schedule_date", "site_bucket"),
    "daily_observation": ("observation_date", "site_bucket"),
    "arrived_reading": ("forecast_date", "site_bucket"),
    "daily_rollup": ("forecast_date", "site_bucket"),
    "payload_reading": ("requested_on", "site_bucket"),
    "payload_quarantine": ("requested_on", "site_bucket"),
    "decision_audit": ("schedule_date", "site_bucket"),
}


# The row id of each fact table that has one.
ROW_IDS = {"weather_forecast": "forecast_id", "maintenance_schedule": "schedule_id"}


@dataclass(frozen=True)
class Totals:
    """The largest row id (0 for none) and the number of rows of a stored fact table."""

    largest_id: int
    row_count: int


def site_bucket(buckets: int, park_id: str = "park_id") -> F.Column:
    """The site bucket of a row, a stable hash of its site id."""
    return F.pmod(F.xxhash64(F.col(park_id)), F.lit(buckets)).cast("int")

# The tables every run needs; others are created by the jobs that use them.
CORE_TABLES = ("park", "maintenance_task", "weather_forecast", "maintenance_schedule")


def _columns(name: str) -> list[str]:
    return [part.strip().split(" ", 1)[0] for part in SCHEMAS[name].split(",")]


class Store:
    """The stored tables under ``root``.

    The number of site buckets is fixed when the store is first used and
    kept in its ``layout`` table, so a table's partition layout never
    changes; later sessions read it back whatever their own setting.
    """

    def __init__(self, spark: SparkSession, root: str, site_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._requested_buckets = site_buckets
        self._site_buckets: int | None = None

    @property
    def site_buckets(self) -> int:
        if self._site_buckets is None:
            if not self.exists("layout"):
                chosen = self._requested_buckets or int(
                    self.spark.conf.get(SITE_BUCKETS_SETTING, str(DEFAULT_SITE_BUCKETS)))
                layout = self.spark.createDataFrame([(chosen,)], "site_buckets int").coalesce(1)
                layout.write.mode("ignore").parquet(self.path("layout"))
            self._site_buckets = int(self.spark.read.parquet(self.path("layout")).first()["site_buckets"])
        return self._site_buckets

    def bucket(self, park_id: str = "park_id") -> F.Column:
        """The site-bucket column of this store's fact tables."""
        return site_bucket(self.site_buckets, park_id)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint_path(self) -> str:
        return self.path("checkpoint")

    def quarantine_path(self, name: str) -> str:
        return self.path(f"quarantine/{name}")

    def _file(self, name: str):
        """The file system and path of a file or folder of the store."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        files, path = self._file(name)
        return bool(files.exists(path))

    def read(self, name: str, partitions: bool = False) -> DataFrame:
        """A stored table with its declared schema and column order (plus ``site_bucket`` if asked)."""
        if name not in PARTITIONS:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).select(*_columns(name))
        rows = self.spark.read.schema(SCHEMAS[name] + ", site_bucket int").parquet(self.path(name))
        return rows.select(*_columns(name), *(["site_bucket"] if partitions else []))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write a whole table; fact tables are partitioned by date and site bucket."""
        rows = df.select(*_columns(name))
        self.forget_totals(name)
        if name in PARTITIONS:
            rows.withColumn("site_bucket", self.bucket()).write.mode(mode).partitionBy(*PARTITIONS[name]).parquet(
                self.path(name))
        else:
            rows.write.mode(mode).parquet(self.path(name))

    def totals(self, name: str) -> Totals:
        """Totals of a fact table, as the last load left them; the table is only read after other writes."""
        if self.exists(f"totals/{name}"):
            kept = self.spark.read.text(self.path(f"totals/{name}")).first()
            if kept and kept[0].endswith("."):
                return Totals(*map(int, kept[0].rstrip(".").split()))
        return Totals(*self.read(name).agg(F.coalesce(F.max(ROW_IDS[name]), F.lit(0)).cast("bigint"), F.count(F.lit(1))).first())

    def keep_totals(self, name: str, totals: Totals | None) -> None:
        """Remember a table's totals; None while it is being changed, so that a load that stops leaves no wrong ones."""
        files, path = self._file(f"totals/{name}")
        out = files.create(path, True)
        # The full stop shows that the line is whole.
        out.writeBytes(f"{totals.largest_id} {totals.row_count}.\n" if totals else "")
        out.close()

    def forget_totals(self, name: str) -> None:
        if self.exists(f"totals/{name}"):
            self.keep_totals(name, None)

    def create_tables(self, reset: bool = False) -> None:
        """Create the four core tables if absent; with ``reset`` empty them first."""
        for name in CORE_TABLES:
            empty = self.spark.createDataFrame([], SCHEMAS[name])
            self.write(name, empty, "overwrite" if reset else "ignore")

    def seed_facts(self, snapshot: dict[str, DataFrame]) -> None:
        """Fill absent fact tables from an exported snapshot (present tables are left alone)."""
        for name, df in snapshot.items():
            if not self.exists(name):
                self.write(name, df.select(*[F.col(c) for c in _columns(name)]), "ignore")

    def ensure(self, name: str) -> None:
        """Create table ``name`` empty when it is absent."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], SCHEMAS[name]), "ignore")

    def counts(self, names=("weather_forecast", "maintenance_schedule")) -> dict[str, int]:
        return {name: self.read(name).count() for name in names}
