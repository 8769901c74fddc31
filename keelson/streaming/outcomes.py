"""Deciding job outcomes from a stream of status polls.

Polls arrive in any order. Every micro-batch groups its polls by job, together
with those of the jobs still open, and decides the jobs whose deciding time has
come: the polled_at of the first counted terminal poll, or deadline + grace when
the job times out. It has come once the watermark, the greatest polled_at seen
minus the allowed lateness, is there.

An open job keeps its earliest trigger time and one entry for each poll that can
still count: a poll later than its own trigger time + timeout + grace never does.
A decided job keeps its row in the outcome table, which stops later polls from
opening it again. Each micro-batch reads the ids there, so rare, larger batches
suit the job better than many small ones.

A micro-batch writes new folders and then one line to a log. Only logged folders
are read and a logged batch is never applied again, so a stop at any point neither
repeats an outcome nor loses one.

The decision rule is the one of :func:`keelson.plans.runs.run_outcomes`, so
the stream converges to the batch result for every job whose deciding time
the watermark has passed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keelson.functions.status import with_job_status
from keelson.plans.runs import OUTCOME_COLUMNS, TIMED_OUT, _is_2xx, _minutes, failed_runs
from keelson.session import new_table_path
from keelson.sources.tables import stream_table
from keelson.streaming.versions import read_if_written, remove_folder

_OUTCOME_SCHEMA = "job_id STRING, status STRING, start_time TIMESTAMP, end_time TIMESTAMP, failure_reason STRING"


def _poll_events(polls: DataFrame, open_for: dt.timedelta) -> DataFrame:
    """Per poll: its job, the trigger time and, if the poll can count, its status fields."""
    counts = F.col("polled_at") <= F.col("triggered_at") + F.lit(open_for)
    read = polls.select("job_id", "triggered_at", "polled_at", "poll_id", counts.alias("counts"),
                        F.when(counts & _is_2xx(), F.col("body")).alias("body"))
    s = F.col("s")
    poll = F.struct("polled_at", "poll_id", s.isNotNull().alias("ok"), s["status"].alias("status"),
                    s["start_time"].alias("start_time"), s["end_time"].alias("end_time"),
                    s["failure_reason"].alias("failure_reason"),
                    F.coalesce(s["is_terminal"], F.lit(False)).alias("is_terminal"))
    return with_job_status(read, "body", "s").select(
        "job_id", "triggered_at", F.col("polled_at").alias("newest"), F.when(F.col("counts"), poll).alias("poll"))


def _with_outcome(jobs: DataFrame, timeout: dt.timedelta, grace: dt.timedelta) -> DataFrame:
    """Add to each job the outcome that its polls give, and ``due``, its deciding time."""
    deadline = F.col("triggered_at") + F.lit(timeout)
    closes = deadline + F.lit(grace)
    polls = jobs.withColumn("polls", F.array_sort("polls"))
    # The first poll at or after the deadline is the last that counts.
    cut = polls.withColumn("cut", F.get(F.filter("polls", lambda p: p["polled_at"] >= deadline), F.lit(0)))
    last = F.col("cut")
    good = cut.withColumn("good", F.filter("polls", lambda p: p["ok"] & (p["polled_at"] <= closes) & (
        (p["polled_at"] < deadline) | ((p["polled_at"] == last["polled_at"]) & (p["poll_id"] == last["poll_id"])))))
    ended = good.withColumn("end", F.get(F.filter("good", lambda p: p["is_terminal"]), F.lit(0)))
    end = F.col("end")
    seen = ended.withColumn("seen", F.coalesce(end, F.get("good", F.size("good") - 1)))
    return seen.select(
        *jobs.columns, F.coalesce(end["polled_at"], closes).alias("due"),
        F.when(end.isNull(), F.lit(TIMED_OUT)).otherwise(end["status"]).alias("status"),
        *[F.col("seen")[c].alias(c) for c in OUTCOME_COLUMNS[2:]])


class OutcomeTable:
    """Outcomes decided so far and the jobs still open, under ``state_dir``.

    ``alerts`` picks from newly decided outcomes the rows to append to a table of alerts.
    """

    def __init__(self, spark: SparkSession, state_dir: str, timeout="60 minutes", grace="1 minute",
                 lateness="24 hours", alerts: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.alerts = spark, state_dir.rstrip("/"), alerts
        self.timeout, self.grace, self.lateness = _minutes(timeout), _minutes(grace), _minutes(lateness)
        self._last_jobs: str | None = None

    def _batches(self) -> list[Row]:
        """Applied micro-batches, oldest first."""
        log = read_if_written(self.spark, f"{self.path}/batches")
        return [] if log is None else log.orderBy("batch_id").collect()

    def _jobs(self, folder: str, newest_us: int | None, due: bool, columns: list[str]) -> DataFrame:
        """``columns`` of the jobs that this micro-batch decides (``due``) or leaves open."""
        jobs = self.spark.read.parquet(f"{self.path}/jobs/{folder}").filter(~F.col("decided"))
        watermark = F.timestamp_micros(F.lit(newest_us).cast("long")) - F.lit(self.lateness)
        due_now = F.coalesce(F.col("due") <= watermark, F.lit(False))
        # Jobs are picked by exploding a zero-or-one element array: a filter on ``due``
        # would be pushed below the projections and sort all polls of a job again for each of them.
        return _with_outcome(jobs, self.timeout, self.grace).select(
            F.inline(F.when(due_now == F.lit(due), F.array(F.struct(*columns)))))

    def add_batch(self, polls: DataFrame, batch_id: int) -> None:
        """Take in the polls of one micro-batch and append the outcomes that they decide."""
        batches = self._batches()
        before = batches[-1] if batches else None
        if before and before["batch_id"] >= batch_id:
            return
        rows = _poll_events(polls, self.timeout + self.grace).withColumn("decided", F.lit(False))
        if before:
            still_open = self._jobs(before["folder"], before["newest_us"], False, ["job_id", "triggered_at", "polls"]).select(
                "job_id", "triggered_at", F.explode_outer("polls").alias("poll"), F.lit(False).alias("decided"))
            done = self._read("outcomes", batches).select("job_id", F.lit(True).alias("decided"))
            rows = rows.unionByName(still_open, allowMissingColumns=True).unionByName(done, allowMissingColumns=True)
        jobs = rows.groupBy("job_id").agg(
            F.min("triggered_at").alias("triggered_at"), F.max("newest").alias("newest"),
            F.collect_set("poll").alias("polls"), F.max("decided").alias("decided"))
        folder = f"v{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        written = f"{self.path}/jobs/{folder}"
        # New polls of a decided job count for the watermark only.
        jobs.filter(~F.col("decided") | F.col("newest").isNotNull()).write.mode("errorifexists").parquet(written)
        newest = self.spark.read.parquet(written).agg(F.max(F.unix_micros("newest"))).first()[0]
        if before and before["newest_us"] is not None:
            newest = max(newest or before["newest_us"], before["newest_us"])

        self._jobs(folder, newest, True, OUTCOME_COLUMNS) \
            .write.mode("errorifexists").parquet(f"{self.path}/outcomes/{folder}")
        if self.alerts:
            self.alerts(self.spark.read.parquet(f"{self.path}/outcomes/{folder}")) \
                .write.mode("errorifexists").parquet(f"{self.path}/alerts/{folder}")
        self.spark.range(0, 1, 1, 1).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folder).alias("folder"),
            F.lit(newest).cast("long").alias("newest_us")).write.mode("append").parquet(f"{self.path}/batches")
        if self._last_jobs:
            remove_folder(self.spark, self._last_jobs)
        self._last_jobs = written

    def _read(self, table: str, batches: list[Row]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{table}/{b['folder']}" for b in batches])

    def outcomes(self) -> DataFrame:
        """One row per decided job."""
        batches = self._batches()
        return self._read("outcomes", batches) if batches else self.spark.createDataFrame([], _OUTCOME_SCHEMA)

    def alerted(self) -> DataFrame:
        """The rows of the table of alerts."""
        batches = self._batches()
        return self._read("alerts", batches) if batches else self.alerts(self.outcomes())


def _run(table: OutcomeTable, tables_root: str, trigger: dict | None, max_files_per_trigger: int | None) -> None:
    polls = stream_table(table.spark, tables_root, "job_poll", max_files_per_trigger)
    query = (polls.writeStream.foreachBatch(table.add_batch).option("checkpointLocation", f"{table.path}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger or "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()


def stream_run_outcomes(spark: SparkSession, tables_root: str, state_dir: str,
                        timeout="60 minutes", grace="1 minute", lateness="24 hours",
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each decided outcome to the outcome table, once, and return the table."""
    table = OutcomeTable(spark, state_dir, timeout, grace, lateness)
    _run(table, tables_root, trigger, max_files_per_trigger)
    return table.outcomes()


def stream_failed_alerts(spark: SparkSession, tables_root: str, state_dir: str,
                         timeout="60 minutes", grace="1 minute", lateness="24 hours",
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one alert per failed job as soon as its outcome is decided."""
    table = OutcomeTable(spark, state_dir, timeout, grace, lateness, alerts=failed_runs)
    _run(table, tables_root, trigger, max_files_per_trigger)
    return table.alerted()


def stream_run_outcomes_job(spark: SparkSession, tables_root: str,
                            state_dir: str | None = None) -> DataFrame:
    return stream_run_outcomes(spark, tables_root,
                               state_dir or new_table_path(spark, "stream_run_outcomes"))


def stream_failed_alerts_job(spark: SparkSession, tables_root: str,
                             state_dir: str | None = None) -> DataFrame:
    return stream_failed_alerts(spark, tables_root,
                                state_dir or new_table_path(spark, "stream_failed_alerts"))
