"""Keeping the account master in sync as extracts land.

The stage table is read as a file stream. Every micro-batch appends its rows to
a landing area that keeps all rows. Nothing marks the end of an extract, so rows
count whenever they land: the sync goes back to the master as it was before the
oldest extract that got new rows, and applies that extract and all later ones
again, whole and in ascending ``extract_ts`` with ``load_ts = extract_ts`` (the
rules of :func:`keelson.operators.merge.merge_snapshot`). Each merged state is
written as a version of the master, numbered by its extract time.

Micro-batches that are in the master are logged after the last version is
written, so a run that was stopped at any point is made good by the next one.
Each merge shuffles the master and the extract by key and broadcasts neither, so
what reaches the driver does not grow with them.
Exact repeated rows, such as a micro-batch appended again after a failure, count
once in a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.merge import merge_snapshot
from keelson.plans.sync import AUDIT, KEYS
from keelson.session import new_table_path
from keelson.sources.tables import scan_table, stream_table
from keelson.streaming.versions import VersionedTable, read_if_written


class SnapshotSync:
    """State of one streaming sync: landed rows and the versioned master."""

    def __init__(self, spark: SparkSession, state_dir: str, initial_master: DataFrame):
        self.spark = spark
        self.landed = f"{state_dir}/landed"
        self.applied = f"{state_dir}/applied"
        self.master = VersionedTable(spark, f"{state_dir}/master")
        self.initial = initial_master

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the rows of one micro-batch, in a folder for each extract."""
        batch.withColumns({"extract_us": F.unix_micros("extract_ts"), "batch_id": F.lit(batch_id).cast("long")}) \
            .write.mode("append").partitionBy("extract_us").parquet(self.landed)

    def apply_landed(self) -> None:
        """Bring the master up to date with all rows that have landed. Only the
        list of extract times reaches the driver."""
        rows = read_if_written(self.spark, self.landed)
        if rows is None:
            return
        log = read_if_written(self.spark, self.applied)
        done = -1 if log is None else log.agg(F.max("batch_id")).first()[0]
        first, newest = rows.filter(F.col("batch_id") > F.lit(done)).agg(
            F.min("extract_us"), F.max("batch_id")).first()
        if first is None:
            return
        before = self.master.latest_path(before=first)
        target = self.spark.read.parquet(before) if before else self.initial
        times = rows.filter(F.col("extract_us") >= F.lit(first)).select("extract_us").distinct()
        for (micros,) in times.orderBy("extract_us").collect():
            extract = rows.filter(F.col("extract_us") == F.lit(micros)).drop("extract_us", "batch_id")
            merged = merge_snapshot(extract.drop("extract_ts"), target, KEYS, load_ts=F.timestamp_micros(F.lit(micros)), **AUDIT)
            target = self.spark.read.parquet(self.master.commit(merged, micros))
        self.spark.createDataFrame([(newest,)], "batch_id LONG").coalesce(1).write.mode("append").parquet(self.applied)

    def current(self) -> DataFrame:
        current = self.master.current()
        return self.initial if current is None else current


def stream_snapshot_merge(spark: SparkSession, tables_root: str, state_dir: str,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming sync and return the current master.

    With the default ``availableNow`` trigger the master is brought up to date
    once, when all that has landed is read; otherwise after every micro-batch.
    """
    sync = SnapshotSync(spark, state_dir, scan_table(spark, tables_root, "account_master"))
    stage = stream_table(spark, tables_root, "account_stage", max_files_per_trigger)

    drains = not trigger or "availableNow" in trigger or "once" in trigger

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sync.add_batch(batch, batch_id)
        if not drains:
            sync.apply_landed()

    query = (stage.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    if drains:
        query.awaitTermination()
        sync.apply_landed()
    return sync.current()


def stream_snapshot_merge_job(spark: SparkSession, tables_root: str,
                              state_dir: str | None = None) -> DataFrame:
    return stream_snapshot_merge(spark, tables_root,
                                 state_dir or new_table_path(spark, "stream_snapshot_merge"))
