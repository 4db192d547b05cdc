"""Keyed upserts of stored fact tables kept as partitioned Parquet.

A stored fact table is a Parquet folder partitioned by its date column and
a site bucket. An upsert touches only the (date, bucket) partitions present
in the batch: the stored rows of those partitions (found by partition
pruning) are merged with the batch, the merged rows are staged in the
shared checkpoint folder, and the staged rows replace exactly those
partitions (dynamic partition overwrite). Other partitions are never read
or rewritten: the largest stored id and the row count come from the store's
totals. Matched keys keep their stored row id; new keys get consecutive ids
above the largest, in blocks that are handed to the partitions as they are.

This is single-writer and not atomic across partitions: a failure during
the final overwrite can leave some dates replaced and others not, and
re-running the same upsert repairs that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import METRIC_NAMES
from verdant.storage import materialize, work_folder
from verdant.store import PARTITIONS, ROW_IDS, Store, Totals

DAILY_KEY = ["park_id", "forecast_date"]
SCHEDULE_KEY = ["park_id", "task_id", "schedule_date"]


@dataclass(frozen=True)
class LoadCounts:
    """Rows of a table after a keyed load: those that stayed, those of the batch, and all that are stored."""

    table: str
    retained: int
    batch: int
    stored: int


def _place(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_part`` and ``_at``: each row's partition and its place there from 0. Nothing is moved."""
    # monotonically_increasing_id has the partition in its upper 31 bits and the place in the lower 33.
    seq = F.col("_seq")
    return rows.withColumn("_seq", F.monotonically_increasing_id()).withColumns(
        {"_part": F.shiftright(seq, 33), "_at": seq.bitwiseAND((1 << 33) - 1)}).drop("_seq")


def _with_ids(placed: DataFrame, id_column: str, largest: int) -> DataFrame:
    """Ids above ``largest`` for the rows of stored ``placed`` that have a place; each partition gets a block of them."""
    blocks = placed.filter(F.col("_part").isNotNull()).groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row for each partition.
    starts = blocks.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    new = (F.col("_start") + F.col("_at") + 1 + largest).cast("bigint")
    return placed.join(F.broadcast(starts), "_part", "left").withColumn(id_column, F.coalesce(id_column, new)).drop(
        "_part", "_at", "_start")


def merge_rows(stored: DataFrame, batch: DataFrame, key: list[str], id_column: str) -> DataFrame:
    """The rows of the batch's partitions after the upsert, from all that are stored there.

    Each batch key becomes exactly one row with the batch's values, nulls
    included. It keeps the smallest stored id of its key and counts the
    stored rows it replaces in ``_replaced``; new keys have no id yet but a
    place (see :func:`_place`). Stored rows of other keys stay as they are,
    repeats included.
    """
    known = stored.groupBy(*key).agg(F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("_replaced"))
    loaded = batch.join(known, key, "left").fillna(0, ["_replaced"])
    untouched = stored.join(batch.select(*key), key, "left_anti")
    return (untouched.unionByName(loaded.filter(F.col(id_column).isNotNull()), allowMissingColumns=True)
            .unionByName(_place(loaded.filter(F.col(id_column).isNull())), allowMissingColumns=True))


def stage_and_overwrite_partitions(store: Store, name: str, merged: DataFrame) -> None:
    """Stage ``merged`` and use it to replace exactly its (date, bucket) partitions of table ``name``."""
    overwrite_partitions(store, name, _staged(store, merged))


def _staged(store: Store, merged: DataFrame) -> DataFrame:
    """``merged`` written to the shared folder and read back, so that it no longer reads the table it came from."""
    staging = work_folder(store.spark, "upsert-staging")
    merged.write.parquet(staging)
    return store.spark.read.schema(merged.schema).parquet(staging)


def _by_partition(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` with their site bucket, gathered by the partitions of table ``name``."""
    # Large partitions are split over tasks, small ones are written together.
    return rows.withColumn("site_bucket", store.bucket()).hint("rebalance", *[F.col(k) for k in PARTITIONS[name]])


def overwrite_partitions(store: Store, name: str, staged: DataFrame) -> None:
    """Replace exactly the (date, bucket) partitions of table ``name`` that ``staged`` has rows of."""
    (
        _by_partition(store, name, staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS[name])
        .parquet(store.path(name))
    )


def append_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Add ``rows`` to table ``name`` as new files; nothing that is stored is read or rewritten."""
    _by_partition(store, name, rows).write.mode("append").partitionBy(*PARTITIONS[name]).parquet(store.path(name))


def touched_partitions(store: Store, name: str, batch: DataFrame) -> DataFrame:
    """Stored rows of the (date, bucket) partitions the batch touches; only those partitions are read.

    The batch's first and last date bound the scan as literals, whatever plan the join gets. ``batch`` should be
    materialised, as it is read several times.
    """
    return _partition_reader(store, name, batch)()


def _partition_reader(store: Store, name: str, batch: DataFrame) -> Callable[[], DataFrame]:
    """Reads the partitions that the batch touches as they are at each call."""
    date = PARTITIONS[name][0]
    keys = batch.select(F.col(date).alias("_date"), store.bucket().alias("_bucket")).distinct()
    first, last, undated = batch.agg(F.min(date), F.max(date), F.count_if(F.col(date).isNull())).first()
    in_range = F.col(date).between(F.lit(first), F.lit(last))
    same = F.col(date).eqNullSafe(F.col("_date")) & (F.col("site_bucket") == F.col("_bucket"))

    def read() -> DataFrame:
        stored = store.read(name, partitions=True).filter(in_range | F.col(date).isNull() if undated else in_range)
        return stored.join(keys, same, "left_semi").drop("site_bucket")
    return read


def _run_time(run_time: dt.datetime | None) -> Column:
    return F.lit(run_time).cast("timestamp") if run_time else F.current_timestamp()


def _upsert(store: Store, name: str, batch: DataFrame, key: list[str], run_time: dt.datetime | None) -> LoadCounts:
    id_column, before, touched = ROW_IDS[name], store.totals(name), _partition_reader(store, name, batch)
    merged = merge_rows(touched(), batch.withColumn("created_at", _run_time(run_time)), key, id_column)
    staged = _staged(store, merged)
    kept, loaded, new, replaced = staged.agg(
        F.count_if(F.col("_replaced").isNull()), F.count("_replaced"), F.count("_part"), F.coalesce(F.sum("_replaced"), F.lit(0))).first()
    store.keep_totals(name, None)
    overwrite_partitions(store, name, _with_ids(staged.drop("_replaced"), id_column, before.largest_id))
    # Other partitions have not changed, so only the touched ones are counted again.
    untouched = before.row_count - kept - replaced
    counts = LoadCounts(name, before.row_count - replaced, loaded, untouched + touched().count())
    if counts.stored == counts.retained + counts.batch:
        store.keep_totals(name, Totals(before.largest_id + new, counts.stored))
    return counts


def upsert_daily(store: Store, batch: DataFrame, run_time: dt.datetime | None = None) -> LoadCounts:
    """Upsert daily rows on (park_id, forecast_date) into the stored ``weather_forecast``.

    ``batch`` is read several times and should be stored.
    """
    return _upsert(store, "weather_forecast", batch.select(*DAILY_KEY, *METRIC_NAMES), DAILY_KEY, run_time)


def upsert_schedule(store: Store, batch: DataFrame, run_time: dt.datetime | None = None) -> LoadCounts:
    """Upsert decisions on (park_id, task_id, schedule_date) into the stored ``maintenance_schedule``.

    ``batch`` is read several times and should be stored.
    """
    return _upsert(store, "maintenance_schedule", batch.select(*SCHEDULE_KEY, "recommendation", "reason"), SCHEDULE_KEY, run_time)


def _numbered(rows: DataFrame, id_column: str, largest: int, run_time: dt.datetime | None) -> DataFrame:
    """``rows`` with ids above ``largest`` and the run's time."""
    placed = materialize(_place(rows.withColumn("created_at", _run_time(run_time)).withColumn(id_column, F.lit(None).cast("bigint"))))
    return _with_ids(placed, id_column, largest)


def append_schedule(store: Store, batch: DataFrame, run_time: dt.datetime | None = None) -> None:
    """Add decisions to the stored ``maintenance_schedule`` under new ids, leaving every stored row as it is."""
    largest = store.totals("maintenance_schedule").largest_id
    rows = batch.select(*SCHEDULE_KEY, "recommendation", "reason")
    store.write("maintenance_schedule", _numbered(rows, "schedule_id", largest, run_time), "append")


def replace_facts(store: Store, daily: DataFrame, decisions: DataFrame, run_time: dt.datetime | None = None) -> None:
    """Replace both stored fact tables whole; rows are numbered from 1."""
    for name, rows in (("weather_forecast", daily), ("maintenance_schedule", decisions)):
        store.write(name, _numbered(rows, ROW_IDS[name], 0, run_time))


def upsert_rows(store: Store, name: str, batch: DataFrame, key: list[str]) -> None:
    """Whole-row upsert on ``key`` into a partitioned table without row ids."""
    stored = touched_partitions(store, name, batch)
    merged = upsert_by_key(stored, batch.select(*stored.columns), key)
    stage_and_overwrite_partitions(store, name, merged)


def replace_table(store: Store, name: str, rows: DataFrame) -> None:
    """Replace a whole (dimension) table; ``rows`` may be derived from the table itself."""
    staging = work_folder(store.spark, f"{name}-staging")
    rows.write.mode("overwrite").parquet(staging)
    store.write(name, store.spark.read.parquet(staging))


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Whole-row upsert of a dimension: incoming rows replace stored rows of the same key."""
    return stored.join(incoming.select(*key), key, "left_anti").unionByName(incoming)


def upsert_tasks_by_name(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert tasks on ``task_name`` in ``task_id`` order.

    A name keeps the id it was first stored under (the stored id, else its
    smallest incoming id); the other columns come from the last row of
    that name (incoming rows in id order win over stored ones).
    """
    cols = [c for c in stored.columns if c not in ("task_id", "task_name")]
    tagged = stored.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1)))
    first = F.min_by(F.col("task_id"), F.struct(F.col("_src"), F.col("task_id")))
    last = F.max_by(F.struct(*cols), F.struct(F.col("_src"), F.col("task_id")))
    out = tagged.groupBy("task_name").agg(first.alias("task_id"), last.alias("_last"))
    return out.select("task_id", "task_name", *[F.col(f"_last.{c}").alias(c) for c in cols])
