"""Live tables kept from streams: current job status, latest task run, and
the blank-email check on responses as they are saved.

Each job reads its table as a file stream with a declared schema and keeps a
checkpoint under its state folder, so a stopped job resumes where it left
off. Jobs run with ``trigger(availableNow=True)`` by default (process what has
landed, then stop), which suits scheduled runs; pass a processing-time
trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.runs import poll_errors, poll_status
from keelson.plans.tasks import EXEC_COLUMNS
from keelson.operators.filters import is_blank
from keelson.session import new_table_path
from keelson.sources import responses as R
from keelson.sources.tables import stream_table
from keelson.streaming.versions import BucketedTable, VersionedTable, read_if_written


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
    return query


def current_status_updates(polls: DataFrame) -> DataFrame:
    """Streaming aggregation: per job, the successful poll with the greatest
    polled_at (ties to the greater poll_id). A late poll replaces the row only
    when it is newer by that order; one state row is kept per job."""
    status = poll_status(polls)
    best = status.groupBy("job_id").agg(F.max(F.struct(
        "polled_at", "poll_id", "status", "start_time", "end_time")).alias("b"))
    return best.select("job_id", "b.status", "b.start_time", "b.end_time", "b.polled_at")


def latest_exec_updates(execs: DataFrame) -> DataFrame:
    """Streaming aggregation: per (task_id, task_type), the run with the
    greatest exec_id (copies are identical, so they count once)."""
    best = execs.groupBy("task_id", "task_type").agg(
        F.max(F.struct(*[F.col(c) for c in EXEC_COLUMNS])).alias("b"))
    return best.select(*[F.col("b").getField(c).alias(c) for c in EXEC_COLUMNS])


def _upsert_stream(updates: DataFrame, keys: list[str], state_dir: str, trigger) -> BucketedTable:
    table = BucketedTable(updates.sparkSession, f"{state_dir}/table", keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    return table


def _current(table: BucketedTable, updates: DataFrame) -> DataFrame:
    """The table's rows; none when nothing has been written yet."""
    rows = table.current()
    return table.spark.createDataFrame([], updates.schema) if rows is None else rows


def stream_current_status(spark: SparkSession, tables_root: str, state_dir: str,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live status table job and return the table's current rows."""
    polls = stream_table(spark, tables_root, "job_poll", max_files_per_trigger)
    updates = current_status_updates(polls)
    return _current(_upsert_stream(updates, ["job_id"], state_dir, trigger), updates)


def stream_task_latest_run(spark: SparkSession, tables_root: str, state_dir: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the latest-execution table job and return the table's current rows."""
    execs = stream_table(spark, tables_root, "task_exec", max_files_per_trigger)
    updates = latest_exec_updates(execs)
    return _current(_upsert_stream(updates, ["task_id", "task_type"], state_dir, trigger), updates)


def missing_email_rows(responses: DataFrame) -> DataFrame:
    """Blank-email customer records of each response, with its response_id."""
    ok = R.ok_responses(responses, "customers")
    recs = R.explode_records(ok, R.odata_records(F.col("body")), ["response_id"])
    return recs.filter(is_blank(F.col("email"))).select(
        "response_id", *R.CUSTOMER_FIELDS)


def stream_missing_email(spark: SparkSession, tables_root: str, state_dir: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append blank-email records of newly saved responses to the exception
    table. The Parquet file sink commits each micro-batch exactly once, so a
    restart never emits the rows of a response twice."""
    responses = stream_table(spark, tables_root, "api_response", max_files_per_trigger)
    out = f"{state_dir}/exceptions"
    writer = (missing_email_rows(responses).writeStream.outputMode("append")
              .format("parquet").option("path", out)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    return spark.read.parquet(out)


def error_counts(errors: DataFrame) -> DataFrame:
    """Failed status requests per UTC hour and error code."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("polled_at") / 3600) * 3600)
    return errors.groupBy(hour.alias("hour"), "error_code").agg(F.count(F.lit(1)).alias("errors"))


def stream_poll_errors(spark: SparkSession, tables_root: str, state_dir: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly logged failed requests to the error table, and write and
    return the counts per hour and error code.

    Ids are remembered for 24 hours of event time, so that copies count once; a
    poll logged later than that may be ignored. The extra millisecond keeps one
    that is exactly 24 hours late.
    """
    polls = stream_table(spark, tables_root, "job_poll", max_files_per_trigger)
    errors = poll_errors(polls).withWatermark("polled_at", "86400001 milliseconds") \
        .dropDuplicates(["poll_id", "polled_at"])
    out = f"{state_dir}/errors"
    writer = (errors.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    written = read_if_written(spark, out)
    if written is None:
        written = spark.createDataFrame([], errors.schema)
    counts = VersionedTable(spark, f"{state_dir}/counts")
    counts.commit(error_counts(written), 0)  # the newest entry of a version wins
    return counts.current()


# ---------------------------------------------------------------- jobs

def stream_current_status_job(spark: SparkSession, tables_root: str,
                              state_dir: str | None = None) -> DataFrame:
    return stream_current_status(spark, tables_root,
                                 state_dir or new_table_path(spark, "stream_current_status"))


def stream_task_latest_run_job(spark: SparkSession, tables_root: str,
                               state_dir: str | None = None) -> DataFrame:
    return stream_task_latest_run(spark, tables_root,
                                  state_dir or new_table_path(spark, "stream_task_latest_run"))


def stream_missing_email_job(spark: SparkSession, tables_root: str,
                             state_dir: str | None = None) -> DataFrame:
    return stream_missing_email(spark, tables_root,
                                state_dir or new_table_path(spark, "stream_missing_email"))



def stream_poll_errors_job(spark: SparkSession, tables_root: str,
                           state_dir: str | None = None) -> DataFrame:
    return stream_poll_errors(spark, tables_root,
                              state_dir or new_table_path(spark, "stream_poll_errors"))
