"""Streaming jobs against their batch counterparts, across restarts.

Each test lands a table in chunks into a scratch folder, runs the stream,
lands more chunks and runs it again from the same checkpoint; the final
result must equal the batch job over the whole table.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from keelson.plans import responses, runs, sync, tasks
from keelson.operators.latest import latest_by
from keelson.sources.tables import TABLE_SCHEMAS
from keelson.streaming.versions import BucketedTable
from keelson.streaming import outcomes, status
from keelson.streaming import sync as stream_sync
from tests.oracle import rows_of_spark


def land(df, root, name, chunk_col, chunks):
    """Append the rows of each chunk value as new files of table ``name``."""
    path = os.path.join(root, f"{name}.parquet")
    for value in chunks:
        df.filter(F.col(chunk_col) == value).drop(chunk_col).coalesce(1) \
          .write.mode("append").parquet(path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_status_and_latest_run_survive_restart(spark, request, folder, scratch_dir):
    source_dir = request.getfixturevalue(folder)
    root = os.path.join(scratch_dir, "tables")
    polls = spark.read.parquet(f"{source_dir}/job_poll.parquet")
    execs = spark.read.parquet(f"{source_dir}/task_exec.parquet")
    # Chunks by a hash of the id: arrival order has nothing to do with time.
    p = polls.withColumn("c", F.abs(F.xxhash64("poll_id")) % 4)
    e = execs.withColumn("c", F.abs(F.xxhash64("exec_id")) % 4)
    land(p, root, "job_poll", "c", [0, 1])
    land(e, root, "task_exec", "c", [0, 1])
    st_dir, ex_dir = f"{scratch_dir}/status", f"{scratch_dir}/execs"
    status.stream_current_status(spark, root, st_dir, max_files_per_trigger=1)
    status.stream_task_latest_run(spark, root, ex_dir, max_files_per_trigger=1)
    land(p, root, "job_poll", "c", [2, 3])
    land(e, root, "task_exec", "c", [2, 3])
    got = status.stream_current_status(spark, root, st_dir, max_files_per_trigger=1)
    ps = runs.poll_status(polls)
    want = latest_by(ps, ["job_id"], [F.col("polled_at"), F.col("poll_id")],
                     ["job_id", "status", "start_time", "end_time", "polled_at"])
    assert rows_of_spark(got) == rows_of_spark(want)
    got = status.stream_task_latest_run(spark, root, ex_dir, max_files_per_trigger=1)
    want = latest_by(execs, ["task_id", "task_type"], [F.col("exec_id")], tasks.EXEC_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missing_email_emits_each_response_once(spark, request, folder, scratch_dir):
    source_dir = request.getfixturevalue(folder)
    root = os.path.join(scratch_dir, "tables")
    api = spark.read.parquet(f"{source_dir}/api_response.parquet") \
               .withColumn("c", F.col("response_id") % 3)
    land(api, root, "api_response", "c", [0])
    state = f"{scratch_dir}/emails"
    status.stream_missing_email(spark, root, state)
    status.stream_missing_email(spark, root, state)
    land(api, root, "api_response", "c", [1, 2])
    got = status.stream_missing_email(spark, root, state, max_files_per_trigger=1)
    want = responses.missing_email_check(spark.read.parquet(f"{source_dir}/api_response.parquet"))
    assert rows_of_spark(got.drop("response_id")) == rows_of_spark(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_sync_stream_equals_replay(spark, request, folder, scratch_dir):
    source_dir = request.getfixturevalue(folder)
    root = os.path.join(scratch_dir, "tables")
    stage = spark.read.parquet(f"{source_dir}/account_stage.parquet")
    master = spark.read.parquet(f"{source_dir}/account_master.parquet")
    master.write.parquet(os.path.join(root, "account_master.parquet"))
    times = [r[0] for r in stage.select("extract_ts").distinct().orderBy("extract_ts").collect()]
    staged = stage.withColumn("c", F.dense_rank().over(Window.orderBy("extract_ts")))
    state = f"{scratch_dir}/sync"
    land(staged, root, "account_stage", "c", [1])
    stream_sync.stream_snapshot_merge(spark, root, state)
    land(staged, root, "account_stage", "c", list(range(2, len(times) + 1)))
    got = stream_sync.stream_snapshot_merge(spark, root, state, max_files_per_trigger=1)
    want = sync.replay_extracts(spark, stage, master, "replay-check")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_snapshot_stream_counts_rows_that_land_late(spark, sf0001, scratch_dir):
    """Half of every extract lands in a first run, the other half in a second."""
    root = os.path.join(scratch_dir, "tables")
    stage = spark.read.parquet(f"{sf0001}/account_stage.parquet")
    master = spark.read.parquet(f"{sf0001}/account_master.parquet")
    master.write.parquet(f"{root}/account_master.parquet")
    halves = stage.withColumn("c", F.pmod(F.xxhash64("account_no"), F.lit(2)))
    state = f"{scratch_dir}/state"
    for half in (0, 1):
        land(halves, root, "account_stage", "c", [half])
        got = stream_sync.stream_snapshot_merge(spark, root, state)
    assert rows_of_spark(got) == rows_of_spark(sync.replay_extracts(spark, stage, master, "late-check"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcome_stream_equals_batch_and_never_repeats(spark, request, folder, scratch_dir):
    source_dir = request.getfixturevalue(folder)
    root = os.path.join(scratch_dir, "tables")
    polls = spark.read.parquet(f"{source_dir}/job_poll.parquet")
    # Chunks follow time, so no poll arrives more than the lateness behind.
    bounds = polls.agg(F.min("polled_at"), F.max("polled_at")).first()
    span = (bounds[1] - bounds[0]) / 4
    chunked = polls.withColumn("c", F.least(F.floor(
        (F.unix_seconds("polled_at") - F.lit(int(bounds[0].timestamp())))
        / F.lit(span.total_seconds())), F.lit(3)))
    land(chunked, root, "job_poll", "c", [0, 1])
    state, alerts = f"{scratch_dir}/outcomes", f"{scratch_dir}/alerts"
    outcomes.stream_run_outcomes(spark, root, state, max_files_per_trigger=1)
    outcomes.stream_failed_alerts(spark, root, alerts)
    land(chunked, root, "job_poll", "c", [2, 3])
    got = outcomes.stream_run_outcomes(spark, root, state, max_files_per_trigger=1)
    got_alerts = outcomes.stream_failed_alerts(spark, root, alerts)
    assert got.count() == got.select("job_id").distinct().count()

    W = polls.agg(F.max("polled_at")).first()[0] - dt.timedelta(hours=24)
    batch = runs.run_outcomes(polls, W)
    jobs = runs.job_deadlines(polls)
    parsed = runs.poll_status(polls).join(jobs, "job_id")
    firsts = parsed.filter(F.col("polled_at") < F.col("deadline")).groupBy("job_id").agg(
        F.min(F.when(F.col("is_terminal"), F.col("polled_at"))).alias("t"))
    decided_at = jobs.join(firsts, "job_id", "left").select(
        "job_id", F.coalesce("t", "closes").alias("at"))
    want_ids = {r.job_id for r in batch.join(decided_at, "job_id").filter(F.col("at") <= F.lit(W)).collect()}
    got_rows = {r.job_id: tuple(r) for r in got.collect()}
    batch_rows = {r.job_id: tuple(r) for r in batch.collect()}
    assert set(got_rows) <= set(batch_rows)
    assert all(got_rows[j] == batch_rows[j] for j in got_rows)
    assert want_ids <= set(got_rows)
    assert rows_of_spark(got_alerts) == rows_of_spark(
        runs.failed_runs(got))


def test_outcome_stream_with_polls_out_of_order(spark, scratch_dir):
    # Status polls below are made up for the test.
    import json

    from keelson.sources.tables import TABLE_SCHEMAS

    base = dt.datetime(2025, 6, 1)

    def poll(pid, job, minutes, status, http=200):
        at = base + dt.timedelta(minutes=minutes)
        body = json.dumps({"status": status, "startTimeUtc": "2025-06-01T00:00:10Z",
                           "endTimeUtc": None, "failureReason": "boom" if status == "Failed" else None})
        return (pid, job, base, at, at, http, body if http == 200 else "")

    rows = [poll(1, "a", 5, "InProgress"), poll(2, "a", 20, "Completed"),
            poll(3, "b", 10, "InProgress"), poll(4, "b", 15, "", 500), poll(5, "b", 30, "Failed"),
            poll(6, "c", 59, "InProgress"), poll(7, "c", 61, "InProgress"), poll(8, "c", 70, "Completed"),
            poll(9, "d", 5, "InProgress"),
            poll(10, "e", 40, "Cancelled"), poll(11, "e", 35, "InProgress")]
    closing = poll(99, "z", 60 * 48, "InProgress")
    root = os.path.join(scratch_dir, "tables")
    path = os.path.join(root, "job_poll.parquet")
    schema = TABLE_SCHEMAS["job_poll"]
    # Later polls land first; earlier ones arrive in the next files.
    for chunk in ([rows[1], rows[4], rows[7], rows[9]], [rows[0], rows[2], rows[3], rows[10]],
                  [rows[5], rows[6], rows[8]], [closing]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
    state = f"{scratch_dir}/outcomes"
    got = {r.job_id: (r.status, r.failure_reason)
           for r in outcomes.stream_run_outcomes(spark, root, state, max_files_per_trigger=1).collect()}
    polls = spark.createDataFrame(rows + [closing], schema)
    watermark = base + dt.timedelta(minutes=60 * 48) - dt.timedelta(hours=24)
    want = {r.job_id: (r.status, r.failure_reason)
            for r in runs.run_outcomes(polls, watermark).collect()}
    # z's only poll comes two days after its trigger, so no poll counts.
    assert want == {"a": ("Completed", None), "b": ("Failed", "boom"), "c": ("TimedOut", None),
                    "d": ("TimedOut", None), "e": ("Cancelled", None), "z": ("TimedOut", None)}
    assert got == want


def test_current_status_keeps_the_newest_poll_whatever_the_arrival(spark, scratch_dir):
    # Status polls below are made up for the test.
    import json

    from keelson.sources.tables import TABLE_SCHEMAS

    base = dt.datetime(2025, 6, 1)

    def poll(pid, job, minutes, status, http=200):
        at = base + dt.timedelta(minutes=minutes)
        return (pid, job, base, at, at, http, json.dumps({"status": status}) if http == 200 else "")

    root = os.path.join(scratch_dir, "tables")
    path = os.path.join(root, "job_poll.parquet")
    schema = TABLE_SCHEMAS["job_poll"]
    batches = [[poll(2, "a", 20, "Completed"), poll(5, "b", 10, "InProgress")],
               [poll(1, "a", 5, "InProgress"), poll(6, "b", 30, "Failed"), poll(7, "b", 40, "", 500)],
               [poll(3, "a", 20, "Queued"), poll(8, "c", 1, "NotStarted")]]
    state = f"{scratch_dir}/status"
    for chunk in batches:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
        got = status.stream_current_status(spark, root, state)
    # Ties on polled_at go to the greater poll id; failed requests never count.
    assert {r.job_id: r.status for r in got.collect()} == \
        {"a": "Queued", "b": "Failed", "c": "NotStarted"}


def test_outcomes_at_the_watermark_and_of_jobs_polled_for_days(spark, scratch_dir):
    """Made-up polls: one job ends and is polled on for five days, one ends exactly
    at the watermark, and one times out exactly there."""
    start = dt.datetime(2025, 3, 1)
    day = dt.timedelta(days=1)

    def poll(n, job, triggered, polled, status, part):
        return (n, job, triggered, polled, polled, 200, json.dumps({"status": status}), part)

    mark = start + 5 * day  # the newest poll is a day later
    data = [poll(1, "long", start, start + dt.timedelta(minutes=5), "Completed", 0)]
    data += [poll(1 + d, "long", start, start + d * day, "Completed", d) for d in range(1, 6)]
    data += [poll(10, "ends", mark - dt.timedelta(minutes=9), mark, "Failed", 5),
             poll(11, "silent", mark - dt.timedelta(minutes=61), mark - dt.timedelta(minutes=50), "InProgress", 5),
             poll(12, "open", mark + day, mark + day, "InProgress", 6)]
    polls = spark.createDataFrame(data, TABLE_SCHEMAS["job_poll"] + ", c INT")
    for part in range(7):
        land(polls, f"{scratch_dir}/tables", "job_poll", "c", [part])
        if part in (2, 6):
            got = outcomes.stream_run_outcomes(spark, f"{scratch_dir}/tables", f"{scratch_dir}/state",
                                               max_files_per_trigger=1)
    assert sorted((r.job_id, r.status) for r in got.collect()) == [
        ("ends", "Failed"), ("long", "Completed"), ("silent", "TimedOut")]


def made_up_poll(n, job, minutes, status):
    start = dt.datetime(2025, 3, 1)
    at = start + dt.timedelta(minutes=minutes)
    return (n, job, start, at, at, 200, json.dumps({"status": status, "failureReason": "boom"}))


def test_outcomes_are_decided_without_python_on_the_executors(spark, scratch_dir, monkeypatch):
    """Made-up polls; the executors' Python cannot start."""
    polls = [made_up_poll(1, "a", 5, "Failed"), made_up_poll(2, "b", 9, "Completed"), made_up_poll(3, "c", 3000, "Queued")]
    spark.createDataFrame(polls, TABLE_SCHEMAS["job_poll"]).write.parquet(f"{scratch_dir}/job_poll.parquet")
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    got = outcomes.stream_run_outcomes(spark, scratch_dir, f"{scratch_dir}/outcomes")
    assert sorted((r.job_id, r.status) for r in got.collect()) == [("a", "Failed"), ("b", "Completed"), ("c", "TimedOut")]
    got = outcomes.stream_failed_alerts(spark, scratch_dir, f"{scratch_dir}/alerts")
    assert [tuple(r) for r in got.collect()] == [("a", "boom")]


def test_a_batch_applied_again_after_a_stop_adds_nothing_twice(spark, scratch_dir, monkeypatch):
    """Made-up polls; a first try of the second batch stops after it wrote outcomes and alerts."""
    def batch(*polls):
        return spark.createDataFrame(polls, TABLE_SCHEMAS["job_poll"])

    def table():
        return outcomes.OutcomeTable(spark, scratch_dir, alerts=stopping)

    def stopping(found):
        if stop:
            runs.failed_runs(found).write.parquet(f"{scratch_dir}/alerts/v-stopped")
            raise RuntimeError("stopped")
        return runs.failed_runs(found)

    stop = False
    table().add_batch(batch(made_up_poll(1, "a", 5, "Failed"), made_up_poll(2, "b", 9, "InProgress")), 0)
    assert table().outcomes().count() == 0
    second = batch(made_up_poll(3, "c", 3000, "Queued"), made_up_poll(4, "b", 10, "Failed"))
    stop = True
    with pytest.raises(RuntimeError):
        table().add_batch(second, 1)
    stop = False
    for _ in range(2):
        table().add_batch(second, 1)
    table().add_batch(batch(made_up_poll(5, "a", 9000, "Completed"), made_up_poll(6, "b", 11, "Completed")), 2)
    assert sorted((r.job_id, r.status) for r in table().outcomes().collect()) == [
        ("a", "Failed"), ("b", "Failed"), ("c", "TimedOut")]
    assert sorted(tuple(r) for r in table().alerted().collect()) == [("a", "boom"), ("b", "boom")]


def test_the_polls_of_a_job_are_sorted_once_to_decide_it(spark, scratch_dir, monkeypatch):
    """Made-up polls; the plan of each table that is written is kept."""
    plans, write = [], DataFrameWriter.parquet

    def noting(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    table = outcomes.OutcomeTable(spark, scratch_dir)
    for batch_id, poll in enumerate([made_up_poll(1, "a", 5, "Failed"), made_up_poll(2, "b", 3000, "Queued")]):
        table.add_batch(spark.createDataFrame([poll], TABLE_SCHEMAS["job_poll"]), batch_id)
    # Jobs, outcomes and log of two batches; the second also reads the jobs left open by the first.
    assert [plan.count("array_sort(") for plan in plans] == [0, 1, 0, 1, 1, 0]


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "k LONG, v STRING")

    table = BucketedTable(spark, f"{scratch_dir}/table", ["k"], buckets=8)
    assert table.current() is None
    table.upsert(rows(*((i, "old") for i in range(100)), (None, "old")), 0)
    before = table.folders()
    table.upsert(rows((3, "new")), 1)
    changed = [b for b, path in table.folders().items() if before[b] != path]
    assert len(before) == 8 and len(changed) == 1
    table.upsert(rows((None, "new"), (100, "new")), 2)
    table.upsert(rows(), 3)
    again = BucketedTable(spark, f"{scratch_dir}/table", ["k"], buckets=5)  # keeps its 8 buckets
    again.upsert(rows((3, "last")), 4)
    assert {r.k: r.v for r in again.current().collect()} == {i: "old" for i in range(100)} | {3: "last", 100: "new", None: "new"}
    assert again.current().count() == 102
    first = again.folders()[changed[0]]
    for version in (5, 6):
        again.upsert(rows((3, "last")), version)
    # Replaced folders of the same run go in time; those of another run stay.
    assert not os.path.exists(first) and os.path.exists(before[changed[0]])
