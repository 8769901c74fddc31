"""Session settings the jobs are designed for, and where jobs write tables."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes. UTC makes timestamps in JSON bodies and in
#: tables mean the same instant everywhere; adaptive execution picks join
#: strategies from measured sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A lookup side is broadcast only when its measured shuffle output is
    # below this size; larger sides stay sort-merge joins.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    # Shuffle partitions are coalesced towards this size after each stage,
    # so a generous initial partition count costs little on small inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
}


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Shuffle sizing for a cluster: start with enough partitions that each
    holds about 128 MB of the input (at least three per core) and let
    adaptive execution coalesce them."""
    by_size = (input_bytes // (128 << 20)) if input_bytes else 0
    partitions = max(3 * total_cores, by_size)
    return {"spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}


def build_session(master: str | None = None, app_name: str = "keelson",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse folder (where managed tables live) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_table_path(spark: SparkSession, job: str) -> str:
    """A path no earlier run has used: ``<root>/keelson/<job>/<utc>-<uuid>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/keelson/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    """The load time of a run, read once from the clock (UTC, microseconds)."""
    return _dt.datetime.now(_dt.timezone.utc)
