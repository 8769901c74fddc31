"""Reports on a few made-up rows whose results were worked out by hand:
ties, nulls, repeated rows and near-equal keys."""

from __future__ import annotations

import datetime as dt

from keelson.plans import runs, sync, tasks

STAGE = ("account_no STRING, name STRING, account_type STRING, city STRING, country STRING, "
         "email STRING, credit_limit DECIMAL(18,2), currency_code STRING, blocked BOOLEAN, "
         "extract_ts TIMESTAMP")
RUN = ("run_id STRING, pipeline_name STRING, factory_name STRING, status STRING, "
       "run_start TIMESTAMP, run_end TIMESTAMP, last_updated TIMESTAMP, duration_ms BIGINT, "
       "invoked_by STRING, message STRING")
DEFINITION = ("task_id BIGINT, task_type STRING, version_id INT, saved_date TIMESTAMP, "
              "schedules ARRAY<STRUCT<name: STRING, enabled: BOOLEAN, schedule_description: STRING>>")
VERSION = "task_id BIGINT, task_type STRING, version_id INT"


def day(n):
    return dt.datetime(2025, 1, n)


def account(no, name, extract, city=None):
    return (no, name, None, city, None, None, None, None, None, extract and day(extract))


def run(run_id, pipeline, start, updated, status="Succeeded"):
    return (run_id, pipeline, "f", status, start and day(start), None, updated and day(updated),
            None, None, None)


def test_snapshot_changes_between_extracts(spark):
    stage = spark.createDataFrame([
        account("same", "a", 1), account("same", "a", 2), account("same", "a", 2),
        account("gone", "a", 1), account("new", "a", 2),
        account("filled", "a", 1), account("filled", "a", 2, city="x"),
        account("split", "a", 2), account("split", "b", 2),
        account("NEW", "a", 1), account("NEW", "a", 2),
        account(None, "a", 1), account("same", "z", None),
    ], STAGE)
    got = {(r.account_no, r.extract_ts.day, r.change) for r in sync.snapshot_changes(stage).collect()}
    assert got == {("gone", 2, "delete"), ("new", 2, "insert"), ("filled", 2, "update"),
                   ("split", 2, "conflict")}


def test_suspect_keys_give_the_first_reason_that_applies(spark):
    stage = spark.createDataFrame([
        account("old ", "a", 1),
        account(None, "a", 2), account(None, "a", 2), account(None, "b", 2),
        account(" twice", "a", 2), account(" twice", "b", 2),
        account("padded ", "a", 2), account("padded", "a", 2), account("repeat", "a", 2),
        account("repeat", "a", 2),
    ], STAGE)
    got = sorted(map(tuple, sync.merge_key_conflicts(stage).collect()), key=str)
    assert got == sorted([(None, "a", "null_key"), (None, "b", "null_key"),
                          (" twice", "a", "duplicate_key"), (" twice", "b", "duplicate_key"),
                          ("padded ", "a", "untrimmed_key")], key=str)


def test_definition_conflicts_compare_whole_rows(spark):
    one = [("n", True, "daily")]
    definitions = spark.createDataFrame([
        (1, "group", 1, day(1), one), (1, "group", 1, day(1), one),
        (2, "group", 1, day(1), one), (2, "group", 1, day(3), one), (2, "group", 1, day(3), None),
        (3, "group", 1, None, None), (3, "group", 1, None, None),
        (4, "group", 1, day(1), one), (4, "Group", 1, day(2), one),
    ], DEFINITION)
    assert list(map(tuple, tasks.definition_conflicts(definitions).collect())) == \
        [(2, "group", 1, 3, day(3))]


def test_schedules_with_and_without_their_group_version(spark):
    two = [("a", True, "daily"), ("b", None, None)]
    definitions = spark.createDataFrame([
        (1, "group", 1, day(1), two), (1, "group", 2, day(1), two[:1]),
        (1, "group", 2, day(1), two[:1]), (2, "single", 1, day(1), two),
        (3, "group", 1, day(1), None)], DEFINITION)
    versions = spark.createDataFrame(
        [(1, "group", 1), (1, "group", 1), (1, "single", 2)], VERSION)
    found = sorted(map(tuple, tasks.schedule_report(definitions, versions).collect()), key=str)
    assert found == [(1, "a", True, "daily")] * 2 + [(1, "b", None, None)] * 2
    lost = list(map(tuple, tasks.orphan_schedules(definitions, versions).collect()))
    assert lost == [(1, 2, "a", True, "daily")] * 2


def test_orphan_executions_keep_repeats_and_compare_exactly(spark):
    execs = spark.createDataFrame(
        [(i, task, kind, day(1), True, None, 1.0) for i, task, kind in [
            (1, 1, "single"), (2, 1, "Single"), (3, 2, "single"), (3, 2, "single"),
            (4, None, "single")]],
        "exec_id BIGINT, task_id BIGINT, task_type STRING, start_date TIMESTAMP, "
        "success_ind BOOLEAN, row_count BIGINT, duration_seconds DOUBLE")
    versions = spark.createDataFrame([(1, "single", 1), (1, "single", 2), (None, "single", 1)],
                                     VERSION)
    assert sorted(r.exec_id for r in tasks.orphan_executions(execs, versions).collect()) == \
        [2, 3, 3, 4]


def test_latest_run_of_each_pipeline_breaks_ties(spark):
    table = spark.createDataFrame([
        run("a1", "a", 1, 9), run("a2", "a", 2, 3), run("a3", "a", 2, 4), run("a4", "a", 2, 4),
        run("a5", "a", None, 9), run("b1", "b", None, 1), run("b2", "b", None, None),
        run("A1", "A", 1, 1), run("A1", "A", 1, 1)], RUN)
    assert sorted(r.run_id for r in runs.latest_run_per_flow(table).collect()) == ["A1", "a3", "b1"]


def test_recent_runs_of_one_pipeline(spark):
    table = spark.createDataFrame([
        run("r1", "Load", 1, 9), run("r2", "LOAD", 3, 9), run("r3", "load", 3, 9, None),
        run("r4", "load", 4, 9, "inprogress"), run("r5", "load", 5, 2), run("r6", "other", 6, 9),
        run("r7", "load", None, 9)], RUN)
    got = runs.recent_runs_by_name(table, day(10), "load", days=5, k=3).collect()
    assert [r.run_id for r in got] == ["r2", "r3", "r1"]
