"""Reports for operating pipelines, and the sync of any two tables."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators import series
from keelson.plans import runs, sync, tasks
from keelson.streaming import status
from tests.oracle import rows_of_spark

DAY = dt.datetime(2026, 1, 5)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


@pytest.mark.parametrize("ids_per_stretch", [1, 3, 1_000_000])
def test_incidents_span_stretches_of_ids(spark, monkeypatch, ids_per_stretch):
    monkeypatch.setattr(tasks, "IDS_PER_STRETCH", ids_per_stretch)
    outcome = [False, False, True, True, False, None, False, False, True, False]
    rows = [(i, 1, "single", at(i), ok, 0, 1.0) for i, ok in enumerate(outcome)]
    rows += [rows[0], rows[4], (20, 2, "single", at(20), True, 0, 1.0)]
    history = spark.createDataFrame(rows, "exec_id long, task_id long, task_type string, start_date timestamp, "
                                          "success_ind boolean, row_count long, duration_seconds double")
    found = sorted(tuple(r) for r in tasks.failure_incidents(history).collect())
    assert found == [(1, "single", 0, 2, at(0), at(2)), (1, "single", 4, 3, at(4), at(8)),
                     (1, "single", 9, 1, at(9), None)]


def factory_runs(spark, rows):
    full = [(f"r{i}", "p", name, status, start, end, updated, ms, "me", None)
            for i, (name, status, start, end, updated, ms) in enumerate(rows)]
    return spark.createDataFrame([*full, *full], "run_id string, pipeline_name string, factory_name string, "
                                 "status string, run_start timestamp, run_end timestamp, last_updated timestamp, "
                                 "duration_ms long, invoked_by string, message string")


def test_idle_windows(spark):
    def run(start, end, name="f"):
        return name, "Succeeded", start, end, at(30), 1
    data = factory_runs(spark, [
        run(at(0), at(5)), run(at(1), at(2)), run(at(5), at(6)),  # no gap where one starts as another ends
        run(at(8), at(8)), run(at(9), at(10)),  # a run of no length splits a window
        run(None, at(20)), run(at(12), at(11)), run(at(29), None), run(at(1), at(2), "g")])
    found = sorted(tuple(r) for r in runs.factory_idle_windows(data).collect())
    assert found == [("f", at(6), at(8)), ("f", at(8), at(9)), ("f", at(10), at(29))]


def test_duration_report_counts_copies_once(spark):
    data = factory_runs(spark, [("f", s, at(0), at(1), at(1), ms) for s, ms in [
        ("SUCCEEDED", 10), ("Failed", 30), ("Cancelled", None), ("InProgress", 999)]])
    assert [tuple(r) for r in runs.pipeline_duration_report(data).collect()] == [("p", 4, 3, 1, 1 / 3, 10, 30)]
    going = factory_runs(spark, [("f", "Queued", None, None, at(1), 5)])
    assert [tuple(r) for r in runs.pipeline_duration_report(going).collect()] == [("p", 1, 0, 0, None, None, None)]


def test_sync_on_a_composite_key(spark, scratch_dir):
    spark.createDataFrame([("a", 1, "new"), ("a", 1, "new"), ("b", 1, "more"), (None, 2, "none")],
                          "region string, id int, name string").write.parquet(f"{scratch_dir}/feed.parquet")
    spark.createDataFrame([("a", 1, "old", "x", "Deleted"), ("a", 2, "gone", "y", "OK"), (None, 2, "null", "z", "OK")],
                          "region string, id int, name string, _note string, state string"
                          ).write.parquet(f"{scratch_dir}/kept.parquet")
    args = dict(source="feed", target="kept", keys=["region", "id"], status_col="state", deleted_col="missing_since")
    got = rows_of_spark(sync.table_sync_job(spark, scratch_dir, load_ts=at(0), **args))
    assert set(got) == {("a", 1, "new", "x", "OK"), ("b", 1, "more", None, "OK"), (None, 2, "none", None, "OK"),
                        ("a", 2, "gone", "y", "OK"), (None, 2, "null", "z", "OK")}
    dry = sync.table_sync_job(spark, scratch_dir, dry_run=True, **args)
    assert sorted(r.action for r in dry.collect()) == ["insert", "insert", "keep", "keep", "revive"]
    with pytest.raises(ValueError, match="missing"):
        sync.table_sync_job(spark, scratch_dir, **{**args, "source": "kept", "target": "feed", "keys": ["absent"]})


def test_item_sync_and_listing_upsert_into_existing_table(spark, sf0001, scratch_dir):
    merged = sync.table_sync_job(spark, sf0001, load_ts=at(0))
    actions = {r.action: r.n for r in sync.table_sync_job(spark, sf0001, dry_run=True)
               .groupBy("action").count().withColumnRenamed("count", "n").collect()}
    assert merged.count() == sum(actions.values())
    factory_runs(spark, [("f", "Succeeded", at(0), at(1), at(1), 1)]).write.parquet(f"{scratch_dir}/runs")
    alone = runs.run_listing_upsert_job(spark, sf0001).count()
    assert runs.run_listing_upsert_job(spark, sf0001, run_table=f"{scratch_dir}/runs").count() == alone + 1


def test_error_counts_across_restarts(spark, sf0001, scratch_dir):
    polls = spark.read.parquet(f"{sf0001}/job_poll.parquet").orderBy("logged_at")
    path, state = f"{scratch_dir}/job_poll.parquet", f"{scratch_dir}/state"
    middle = polls.selectExpr("percentile_approx(logged_at, 0.5) t").first().t
    polls.filter(polls.logged_at <= middle).coalesce(1).write.parquet(path)
    status.stream_poll_errors(spark, scratch_dir, state)
    polls.filter(polls.logged_at > middle).coalesce(1).write.mode("append").parquet(path)
    status.stream_poll_errors(spark, scratch_dir, state)
    got = status.stream_poll_errors(spark, scratch_dir, state)
    want = status.error_counts(runs.poll_errors(polls).dropDuplicates(["poll_id"]))
    assert rows_of_spark(got) == rows_of_spark(want) and got.count() > 0


def test_latest_runs_do_not_shuffle_the_history(spark, sf001):
    history = spark.read.parquet(f"{sf001}/task_exec.parquet")
    plan = tasks.latest_exec_per_task(history)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Window" not in plan


def test_greatest_before_in_other_stretches(spark):
    rows = spark.createDataFrame([("k", i // 2, i, v) for i, v in enumerate([5, None, 3, 9, 1])],
                                 "k string, part int, i int, v int")
    found = series.with_max_before(rows, ["k"], "part", "i", rows.v, "before").orderBy("i").collect()
    assert [r.before for r in found] == [None, 5, 5, 5, 9]
