"""Run monitoring: job status polls and pipeline run listings.

``job_poll`` logs every status request made for a triggered job;
``factory_run`` lists pipeline runs as a data factory reports them.

The outcome of a job is decided from its polls with aggregations only (see
:func:`run_outcomes`): no window is partitioned by job. Polls that can no longer
count are dropped before anything else, so a job that is polled for days brings
no more rows than one that ended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.status import with_error_fields, with_job_status
from keelson.operators.filters import filter_lookback, text_equals_ci
from keelson.operators.guards import fail_when
from keelson.operators.latest import latest_by, top_k
from keelson.operators.series import with_max_before, with_sums_before
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import scan_table

RUN_COLUMNS = ["run_id", "pipeline_name", "factory_name", "status", "run_start", "run_end",
               "last_updated", "duration_ms", "invoked_by", "message"]
OUTCOME_COLUMNS = ["job_id", "status", "start_time", "end_time", "failure_reason"]
TIMED_OUT = "TimedOut"


def _is_2xx() -> Column:
    return F.col("http_status").between(200, 299)


def poll_status(job_poll: DataFrame) -> DataFrame:
    """One normalised status row per successful poll whose body yields a job."""
    ok = job_poll.filter(_is_2xx()).select("poll_id", "job_id", "polled_at", "body")
    parsed = with_job_status(ok, "body", "s")
    # Rows without a job object are dropped by exploding a zero-or-one element
    # array: a filter on ``s`` would be pushed below the parsing projections
    # and parse every body a second time.
    return parsed.select("poll_id", "job_id", "polled_at",
                         F.inline(F.when(F.col("s").isNotNull(), F.array("s"))))


def poll_quarantine(job_poll: DataFrame) -> DataFrame:
    """Successful polls whose body yields no job object (not JSON, cut short,
    or of no known shape), kept so monitoring never drops them silently."""
    ok = job_poll.filter(_is_2xx()).select("poll_id", "job_id", "polled_at", "body")
    unread = F.struct("poll_id", "job_id", "polled_at", "body")
    return (with_job_status(ok, "body", "s")
            .select(F.inline(F.when(F.col("s").isNull(), F.array(unread)))))


def poll_errors(job_poll: DataFrame) -> DataFrame:
    """Failed status requests with request id, error code and message."""
    failed = job_poll.filter(~_is_2xx()).select("poll_id", "job_id", "polled_at",
                                                 "http_status", "body")
    return (with_error_fields(failed, "body", "e")
            .select("poll_id", "job_id", "polled_at", "http_status", "e.request_id",
                    "e.error_code", "e.message", "e.insufficient_privileges"))


def _minutes(value) -> _dt.timedelta:
    if isinstance(value, _dt.timedelta):
        return value
    if isinstance(value, (int, float)):
        return _dt.timedelta(minutes=value)
    number, unit = str(value).split()
    return _dt.timedelta(**{unit if unit.endswith("s") else unit + "s": float(number)})


def default_as_of(job_poll: DataFrame) -> _dt.datetime:
    """The time the poll log was last written (greatest ``logged_at``)."""
    return job_poll.agg(F.max("logged_at")).first()[0]


def job_deadlines(job_poll: DataFrame, timeout="60 minutes", grace="1 minute") -> DataFrame:
    """Per job: deadline = earliest trigger + timeout, and ``closes`` =
    deadline + grace, the last moment at which a poll can still count."""
    t, g = _minutes(timeout), _minutes(grace)
    jobs = job_poll.groupBy("job_id").agg(F.min("triggered_at").alias("triggered_at"))
    return jobs.select("job_id", (F.col("triggered_at") + F.lit(t)).alias("deadline"),
                       (F.col("triggered_at") + F.lit(t) + F.lit(g)).alias("closes"))


def run_outcomes(job_poll: DataFrame, as_of: _dt.datetime, timeout="60 minutes",
                 grace="1 minute") -> DataFrame:
    """How each triggered job ended.

    Polls count while they are before the deadline, plus the first poll (by
    polled_at, then poll_id, failed or not) at or after the deadline if it is
    within the grace period. The first counted successful poll with a
    terminal status decides the job; without one the job is TimedOut once
    ``as_of`` reaches deadline + grace (details from the last counted
    successful poll) and has no row before that. Failed requests never end a
    job.

    Plan: polls beyond their own trigger time + timeout + grace are dropped
    before parsing, since the job closes no later than that. The deadlines, one
    row per job, are written first; Spark broadcasts them when they are small.
    One conditional aggregation per job then finds the first terminal and the last
    successful poll before the deadline and the first poll at or after it.
    Repeated poll rows do not change a minimum or maximum, so they need no
    de-duplication pass. The deadlines take part in it as rows without a poll, which
    keeps jobs that have no counting poll.
    """
    jobs = write_new_table(job_poll.sparkSession, job_deadlines(job_poll, timeout, grace)
                           .filter(F.col("job_id").isNotNull()), "job_deadlines")
    ok = _is_2xx()
    counts = F.col("polled_at") <= F.col("triggered_at") + F.lit(_minutes(timeout) + _minutes(grace))
    polls = job_poll.filter(F.coalesce(counts, F.lit(True))).select(
        "job_id", "poll_id", "polled_at", F.when(ok, F.col("body")).alias("body"))
    parsed = with_job_status(polls, "body", "s").drop("body").join(jobs, "job_id")
    detail = F.struct("polled_at", "poll_id", F.col("s.status").alias("status"),
                      F.col("s.start_time").alias("start_time"),
                      F.col("s.end_time").alias("end_time"),
                      F.col("s.failure_reason").alias("failure_reason"),
                      F.col("s").isNotNull().alias("ok"),
                      F.coalesce(F.col("s.is_terminal"), F.lit(False)).alias("terminal"))
    before = F.col("polled_at") < F.col("deadline")
    good = F.col("s").isNotNull()
    polled = parsed.select(
        "job_id", "closes",
        F.when(before & good & F.col("s.is_terminal"), detail).alias("end"),
        F.when(before & good, detail).alias("before"), F.when(~before, detail).alias("after"))
    per_job = polled.unionByName(jobs.select("job_id", "closes"), allowMissingColumns=True) \
        .groupBy("job_id", "closes").agg(F.min("end").alias("first_end"), F.max("before").alias("last_before"),
                                         F.min("after").alias("cut"))
    cut_counts = F.col("cut.ok") & (F.col("cut.polled_at") <= F.col("closes"))
    cut_ends = F.coalesce(cut_counts & F.col("cut.terminal"), F.lit(False))
    decided = F.when(F.col("first_end").isNotNull(), F.col("first_end")) \
               .when(cut_ends, F.col("cut"))
    last_seen = F.when(F.coalesce(cut_counts, F.lit(False)), F.col("cut")) \
                 .otherwise(F.col("last_before"))
    timed_out = F.lit(as_of).cast("timestamp") >= F.col("closes")
    out = per_job.select("job_id", "closes", decided.alias("d"), last_seen.alias("l"))
    pick = F.coalesce(F.col("d"), F.col("l"))
    status = F.when(F.col("d").isNotNull(), F.col("d.status")).otherwise(F.lit(TIMED_OUT))
    return (out.filter(F.col("d").isNotNull() | timed_out)
            .select("job_id", status.alias("status"), pick["start_time"].alias("start_time"),
                    pick["end_time"].alias("end_time"),
                    pick["failure_reason"].alias("failure_reason")))


def failed_runs(outcomes: DataFrame) -> DataFrame:
    """Jobs that ended in failure; Cancelled and TimedOut are not failures."""
    return outcomes.filter(text_equals_ci(F.col("status"), "failed")) \
                   .select("job_id", "failure_reason")


def gate_summary(failed: DataFrame) -> DataFrame:
    """One row: the number of failed jobs, whether the gate passes, and one
    failed job with its reason (the smallest job id) for the error message."""
    summary = failed.agg(
        F.count(F.lit(1)).alias("failed_jobs"),
        F.min(F.struct("job_id", "failure_reason")).alias("example"))
    return summary.select("failed_jobs", (F.col("failed_jobs") == 0).alias("passed"),
                          F.col("example.job_id").alias("example_job_id"),
                          F.col("example.failure_reason").alias("example_reason"))


def enforce_gate(summary: DataFrame) -> DataFrame:
    """``(failed_jobs, passed)``; evaluating it raises an error that names a
    failed job and its reason when any job failed."""
    message = F.concat(F.lit("run gate: "), F.col("failed_jobs").cast("string"),
                       F.lit(" job(s) failed, e.g. "), F.col("example_job_id"),
                       F.lit(": "), F.coalesce(F.col("example_reason"), F.lit("")))
    return fail_when(summary, F.col("failed_jobs") > 0, message).select("failed_jobs", "passed")


def run_gate(failed: DataFrame) -> DataFrame:
    """One row ``(failed_jobs, passed)``; evaluating it raises an error that
    names a failed job and its reason when any job failed."""
    return enforce_gate(gate_summary(failed))


def recent_runs(factory_run: DataFrame, as_of: _dt.datetime, days: int = 700,
                k: int = 10) -> DataFrame:
    """The ``k`` most recently started runs among those updated in the
    look-back period (run_start descending, NULL last, then run_id)."""
    kept = filter_lookback(factory_run, "last_updated", as_of, days)
    return top_k(kept, [F.col("run_start").desc_nulls_last(), F.col("run_id").asc()], k) \
        .select(*RUN_COLUMNS)


def recent_runs_by_name(factory_run: DataFrame, as_of: _dt.datetime, pipeline: str,
                        days: int = 700, k: int = 10,
                        exclude_status: str | None = "InProgress") -> DataFrame:
    """As :func:`recent_runs` for one pipeline (name ignoring case), leaving
    out runs whose status equals ``exclude_status`` ignoring case."""
    runs = factory_run.filter(text_equals_ci(F.col("pipeline_name"), pipeline))
    if exclude_status is not None:
        runs = runs.filter(~F.coalesce(text_equals_ci(F.col("status"), exclude_status),
                                       F.lit(False)))
    return recent_runs(runs, as_of, days, k)


def latest_run_per_flow(factory_run: DataFrame) -> DataFrame:
    """Most recently started run of each pipeline (NULL start last; ties to the
    later update, then the smaller run id). Chosen with one ``min`` over a
    struct of sort keys, combined on the map side, so a pipeline with most of
    the runs is no hotter than any other."""
    rs, lu = F.col("run_start"), F.col("last_updated")
    best = factory_run.groupBy("pipeline_name").agg(F.min(F.struct(
        rs.isNull().alias("k0"), (-F.unix_micros(rs)).alias("k1"),
        lu.isNull().alias("k2"), (-F.unix_micros(lu)).alias("k3"),
        F.col("run_id").alias("k4"),
        F.struct(*RUN_COLUMNS).alias("row"))).alias("b"))
    return best.select(*[F.col("b.row").getField(c).alias(c) for c in RUN_COLUMNS])


def pipeline_duration_report(factory_run: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Runs, failure share and run-time percentiles of each pipeline.

    A run listed several times counts once, in its most recent state. Percentiles come from a mergeable sketch (relative
    rank error 1/accuracy) of the runs that ended.
    """
    runs = latest_by(factory_run, ["run_id"], _state_order(), ["run_id", "pipeline_name", "status", "duration_ms"])
    status = F.lower("status")
    ended, failed = status.isin("succeeded", "failed", "cancelled"), status == "failed"
    duration = F.when(ended, F.col("duration_ms"))
    counted = runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ended).alias("ended_runs"),
        F.count_if(failed).alias("failed_runs"),
        F.percentile_approx(duration, [0.5, 0.95], accuracy).alias("p"))
    share = F.when(F.col("ended_runs") > 0, F.col("failed_runs") / F.col("ended_runs"))
    return counted.select("pipeline_name", "runs", "ended_runs", "failed_runs",
                          share.alias("failed_share"), F.get("p", F.lit(0)).alias("p50_ms"),
                          F.get("p", F.lit(1)).alias("p95_ms"))


def factory_idle_windows(factory_run: DataFrame) -> DataFrame:
    """Periods between a factory's first start and last end in which nothing runs.

    A run without an end lasts until its last update. Runs without a start, or
    that end before they start, are ignored. A window opens at the latest end of
    all runs started before, when the next run starts later than that.
    """
    until = F.coalesce("run_end", "last_updated")
    busy = (factory_run.filter(until >= F.col("run_start"))
            .groupBy(F.struct("factory_name").alias("factory"), "run_start").agg(F.max(until).alias("until"))
            .withColumn("hour", F.floor(F.unix_seconds("run_start") / 3600)))
    placed = with_max_before(busy, ["factory"], "hour", "run_start", F.col("until"), "idle_from")
    return placed.filter(F.col("idle_from") < F.col("run_start")).select(
        "factory.factory_name", "idle_from", F.col("run_start").alias("idle_to"))


def factory_peak_load(factory_run: DataFrame) -> DataFrame:
    """How many runs each factory has at once on each UTC day, and on average.

    A run counts from its start to just before its end, or its last update if it has
    none, on every day that it touches. ``peak_from`` is the first moment of the day
    with the peak: midnight if it lasts from the day before.

    Starts and ends at the same moment are added up first. The runs active at a
    moment are then counted over stretches of a minute, so that a busy factory's day
    is spread over many tasks.
    """
    day_us = 86_400_000_000
    until = F.unix_micros(F.coalesce("run_end", "last_updated")).alias("until")
    runs = upsert_runs(None, factory_run).select(
        F.struct("factory_name").alias("factory"), F.unix_micros("run_start").alias("since"), until).where("until > since")
    days = F.sequence(F.floor(F.col("since") / day_us), F.floor((F.col("until") - 1) / day_us))
    daily = runs.select("factory", "since", "until", F.explode(days).alias("day"))
    since = F.greatest(F.col("since") - F.col("day") * day_us, F.lit(0))
    until = F.least(F.col("until") - F.col("day") * day_us, F.lit(day_us))
    changes = daily.select("factory", "day", F.inline(F.array(
        F.struct(since.alias("at"), F.lit(1).alias("change")), F.struct(until.alias("at"), F.lit(-1).alias("change"))))) \
        .groupBy("factory", "day", "at").agg(F.sum("change").alias("change")) \
        .withColumn("minute", F.floor(F.col("at") / 60_000_000))
    active = with_sums_before(changes, ["factory", "day"], "minute", "at", {"before": F.col("change")})
    peak = F.max(F.struct((F.col("before") + F.col("change")).alias("runs"), (-F.col("at")).alias("order")))
    return active.groupBy("factory", "day").agg(peak.alias("peak"), F.sum(-F.col("change") * F.col("at")).alias("busy")).select(
        "factory.factory_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.runs").alias("peak_runs"),
        F.timestamp_micros(F.col("day") * day_us - F.col("peak.order")).alias("peak_from"),
        (F.col("busy") / day_us).alias("average_runs"))


def _state_order() -> list[Column]:
    """Order of the states of one run, the most recent one last."""
    return [F.col("last_updated"), F.col("run_end").isNull(), F.col("run_end"), F.col("status")]


def upsert_runs(run_table: DataFrame | None, listing: DataFrame) -> DataFrame:
    """Merge a run listing into a run table keyed by run_id, keeping each
    run's most recent state: greatest last_updated, then the greater run_end
    (a missing end ranks first), then the greater status. Exact copies count
    once, so loading the same listing again changes nothing."""
    rows = listing.select(*RUN_COLUMNS)
    if run_table is not None:
        rows = run_table.select(*RUN_COLUMNS).unionByName(rows)
    return latest_by(rows, ["run_id"], _state_order(), RUN_COLUMNS)


# ---------------------------------------------------------------- jobs

def _polls(spark: SparkSession, tables_root: str) -> DataFrame:
    return scan_table(spark, tables_root, "job_poll")


def _runs(spark: SparkSession, tables_root: str) -> DataFrame:
    return scan_table(spark, tables_root, "factory_run")


def poll_status_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return poll_status(_polls(spark, tables_root))


def poll_errors_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return poll_errors(_polls(spark, tables_root))


def poll_quarantine_job(spark: SparkSession, tables_root: str,
                        output_path: str | None = None) -> DataFrame:
    """Write unreadable successful polls to their own quarantine table."""
    return write_new_table(spark, poll_quarantine(_polls(spark, tables_root)),
                           "poll_quarantine", output_path)


def _outcomes(spark, tables_root, as_of, timeout, grace) -> DataFrame:
    polls = _polls(spark, tables_root)
    return run_outcomes(polls, as_of or default_as_of(polls), timeout, grace)


def run_outcomes_job(spark: SparkSession, tables_root: str, as_of=None,
                     timeout="60 minutes", grace="1 minute",
                     output_path: str | None = None) -> DataFrame:
    """Decide every job's outcome (as of the time the log was last written,
    unless given) and write the outcomes as a table."""
    return write_new_table(spark, _outcomes(spark, tables_root, as_of, timeout, grace),
                           "run_outcomes", output_path)


def failed_runs_job(spark: SparkSession, tables_root: str, as_of=None,
                    timeout="60 minutes", grace="1 minute") -> DataFrame:
    return failed_runs(_outcomes(spark, tables_root, as_of, timeout, grace))


def run_gate_job(spark: SparkSession, tables_root: str, as_of=None,
                 timeout="60 minutes", grace="1 minute",
                 output_path: str | None = None) -> DataFrame:
    """The deployment gate. The gate row (with one failed job and its reason)
    is written as a table first, so the outcome is recorded; the returned
    ``(failed_jobs, passed)`` then raises when evaluated if any job failed."""
    failed = failed_runs(_outcomes(spark, tables_root, as_of, timeout, grace))
    recorded = write_new_table(spark, gate_summary(failed), "run_gate", output_path)
    return enforce_gate(recorded)


def default_run_as_of(factory_run: DataFrame) -> _dt.datetime:
    """The time of the newest update in the listing."""
    return factory_run.agg(F.max("last_updated")).first()[0]


def busiest_pipeline(factory_run: DataFrame) -> str:
    """The pipeline with the most runs (ties to the smaller name)."""
    return (factory_run.groupBy("pipeline_name").count()
            .orderBy(F.col("count").desc(), F.col("pipeline_name")).first()[0])


def recent_runs_job(spark: SparkSession, tables_root: str, as_of=None, days: int = 700,
                    k: int = 10) -> DataFrame:
    runs = _runs(spark, tables_root)
    return recent_runs(runs, as_of or default_run_as_of(runs), days, k)


def recent_runs_by_name_job(spark: SparkSession, tables_root: str, pipeline: str | None = None,
                            as_of=None, days: int = 700, k: int = 10,
                            exclude_status: str | None = "InProgress") -> DataFrame:
    """Latest finished runs of one pipeline (the busiest one unless named)."""
    runs = _runs(spark, tables_root)
    return recent_runs_by_name(runs, as_of or default_run_as_of(runs),
                               pipeline or busiest_pipeline(runs), days, k, exclude_status)


def pipeline_duration_report_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return pipeline_duration_report(_runs(spark, tables_root))


def factory_idle_windows_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return factory_idle_windows(_runs(spark, tables_root))


def factory_peak_load_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return factory_peak_load(_runs(spark, tables_root))


def latest_run_per_flow_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return latest_run_per_flow(_runs(spark, tables_root))


def run_listing_upsert_job(spark: SparkSession, tables_root: str,
                           run_table: DataFrame | str | None = None,
                           output_path: str | None = None) -> DataFrame:
    """Upsert the run listing into the current run table, given as a DataFrame
    or by its path (empty unless given), and write the new run table."""
    if isinstance(run_table, str):
        run_table = spark.read.parquet(run_table)
    return write_new_table(spark, upsert_runs(run_table, _runs(spark, tables_root)),
                           "run_listing_upsert", output_path)
