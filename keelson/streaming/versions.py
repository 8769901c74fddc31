"""Versioned Parquet tables for streaming jobs that update rows in place.

Plain Parquet cannot update a row, so a streaming job writes a new version of its
table for each micro-batch and appends ``(version, path)`` to a small log; readers take
the newest logged version. A table of one current row per key is cut into buckets, which
have versions of their own, so that a small batch rewrites little. Version folders get a unique suffix, so a micro-batch replayed after
a failure writes a fresh folder instead of touching one that may be half
written, and the log's newest entry for that batch wins.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.lookups import join_null_safe
from keelson.session import utc_now


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such folder yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling object wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


class VersionedTable:
    """A table at ``path`` whose versions are listed in ``path/_versions``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_versions"

    def latest_path(self, before: int | None = None) -> str | None:
        """Folder of the newest version, or of the newest one below ``before``."""
        log = read_if_written(self.spark, self.log)
        if log is None:
            return None
        if before is not None:
            log = log.filter(F.col("version") < F.lit(before))
        row = log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).first()
        return row["path"] if row else None

    def current(self) -> DataFrame | None:
        path = self.latest_path()
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as ``version`` and log it; returns the version's path."""
        path = f"{self.path}/v{version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path, utc_now())],
                                           "version LONG, path STRING, committed_at TIMESTAMP")
        entry.coalesce(1).write.mode("append").parquet(self.log)
        return path


class BucketedTable:
    """A table of one row per key at ``path``, cut into a fixed number of buckets.

    A batch of updates rewrites only the buckets that its keys fall into. ``_buckets``
    logs each bucket's folders; the newest entry is its current one. Folders that this
    object wrote are removed once two later versions have replaced them, so a
    reader has the time of one batch to finish; those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self.log = f"{self.path}/_buckets"
        self._written: dict[int, list[str]] = {}

    def folders(self) -> dict[int, str]:
        """Current folder of each bucket that has rows."""
        log = read_if_written(self.spark, self.log)
        if log is None:
            return {}
        newest = log.groupBy("bucket").agg(F.max(F.struct("version", "committed_at", "path", "buckets")).alias("newest"))
        found = newest.select("bucket", "newest.*").collect()
        self.buckets = found[0]["buckets"]  # as the table was first written
        return {r["bucket"]: r["path"] for r in found}

    def current(self) -> DataFrame | None:
        """All rows, or None when nothing has been written yet."""
        folders = self.folders()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def upsert(self, batch: DataFrame, version: int) -> None:
        """Rows of ``batch`` replace rows with equal keys (NULL equals NULL).

        The batch is first written once and read back, so the (possibly stateful)
        plan behind it runs exactly once per attempt. All of its buckets change at
        once, when their log entry is written.
        """
        folders = self.folders()
        target = f"{self.path}/v{version:012d}-{uuid.uuid4().hex[:12]}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        batch.withColumn("__bucket", bucket).write.mode("errorifexists").parquet(f"{target}/_batch")
        rows = self.spark.read.parquet(f"{target}/_batch")
        touched = [r[0] for r in rows.select("__bucket").distinct().collect()]
        if touched:
            new, old = rows, [folders[b] for b in touched if b in folders]
            if old:
                kept = join_null_safe(self.spark.read.parquet(*old), rows.select(*self.keys), self.keys, "left_anti")
                new = kept.withColumn("__bucket", bucket).unionByName(rows)
            new.repartition("__bucket").write.mode("errorifexists").partitionBy("__bucket").parquet(f"{target}/rows")
            entries = [(version, b, f"{target}/rows/__bucket={b}", self.buckets, utc_now()) for b in touched]
            self.spark.createDataFrame(entries, "version LONG, bucket INT, path STRING, buckets INT, committed_at TIMESTAMP") \
                .coalesce(1).write.mode("append").parquet(self.log)
            for _, b, path, *_ in entries:
                self._written.setdefault(b, []).append(path)
        remove_folder(self.spark, f"{target}/_batch")
        for written in self._written.values():
            while len(written) > 2:
                remove_folder(self.spark, written.pop(0))
