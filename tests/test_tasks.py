"""Task reports: hand-worked cases and comparisons with SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators.lookups import collapse_by_max
from keelson.plans import reference_sql, tasks
from tests.oracle import assert_same

DEF_SCHEMA = ("task_id BIGINT, task_type STRING, version_id INT, saved_date TIMESTAMP, "
              "owner_user_id BIGINT, exception_email_cc STRING, sql_command STRING, "
              "connection_guid STRING, "
              "datasets ARRAY<STRUCT<dataset_id: INT, query: STRING, connection_guid: STRING>>, "
              "package_type_id INT, members ARRAY<STRUCT<object_type: STRING, object_id: BIGINT>>, "
              "schedules ARRAY<STRUCT<name: STRING, enabled: BOOLEAN, schedule_description: STRING>>")
EXEC_SCHEMA = ("exec_id BIGINT, task_id BIGINT, task_type STRING, start_date TIMESTAMP, "
               "success_ind BOOLEAN, row_count BIGINT, duration_seconds DOUBLE")
D = dt.datetime(2025, 1, 1)


def test_collapse_takes_each_maximum_separately(spark):
    df = spark.createDataFrame([("g", "alpha", "sql"), ("g", "zeta", "api")],
                               "guid STRING, name STRING, host STRING")
    assert [tuple(r) for r in collapse_by_max(df, ["guid"], ["name", "host"]).collect()] == \
        [("g", "zeta", "sql")]


def test_latest_means_highest_id_not_latest_start(spark):
    runs = spark.createDataFrame([
        (7, 1, "single", dt.datetime(2025, 3, 1), True, 1, 1.0),
        (9, 1, "single", dt.datetime(2025, 1, 1), False, 2, 2.0),
        (9, 1, "single", dt.datetime(2025, 1, 1), False, 2, 2.0),
    ], EXEC_SCHEMA)
    got = [r.exec_id for r in tasks.latest_exec_per_task(runs).collect()]
    assert got == [9, 9]
    started = tasks.latest_started_exec_per_task(runs).collect()
    assert [r.exec_id for r in started] == [7]


def test_check_query_list_pairs_slots(spark):
    def ds(i, q):
        return (i, q, f"g{i}")

    defs = spark.createDataFrame([
        (1, "compare", 1, D, 5, None, None, None, [ds(1, "a"), ds(1, "b"), ds(2, "c"), ds(3, "x")],
         None, None, None),
        (2, "compare", 1, D, 5, None, None, None, [ds(2, "only2")], None, None, None),
        (3, "compare", 1, D, 5, None, None, None, None, None, None, None),
        (4, "single", 1, D, 5, "cc", "select 1", "g9", None, None, None, None),
        (5, "package", 1, D, 5, None, None, None, None, 1, None, None),
    ], DEF_SCHEMA)
    got = sorted((r.task_id, r.ds1_query, r.ds2_query, r.ds1_connection)
                 for r in tasks.check_query_list(defs).collect())
    assert got == sorted([(1, "a", "c", "g1"), (1, "b", "c", "g1"), (2, None, "only2", None),
                          (3, None, None, None), (4, "select 1", None, "g9")])


def test_group_members_leave_out_steps_and_null_types(spark):
    defs = spark.createDataFrame([
        (10, "group", 1, D, None, None, None, None, None, None,
         [("single", 1), ("step", 2), (None, 3), ("compare", 4)], None),
    ], DEF_SCHEMA)
    versions = spark.createDataFrame([
        (1, "single", 1, "DEV", "one v1", None), (1, "single", 2, "DEV", "one v2", None),
        (1, "single", 1, "PROD", "prod", None), (1, "single", 1, "dev", "lower", None),
    ], "task_id BIGINT, task_type STRING, version_id INT, uat STRING, title STRING, system_id INT")
    got = sorted((r.object_id, r.title) for r in
                 tasks.group_member_report(defs, versions).collect())
    assert got == [(1, "one v1"), (1, "one v2"), (4, None)]


def test_quantiles_within_rank_tolerance(spark, sf001):
    te = spark.read.parquet(f"{sf001}/task_exec.parquet")
    got = {r.task_type: r for r in tasks.exec_duration_quantiles(te).collect()}
    for t, r in got.items():
        values = sorted(x.duration_seconds for x in te.filter(te.task_type == t)
                        .select("duration_seconds").collect() if x.duration_seconds is not None)
        assert r.runs == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)) + 1)]
            assert lo <= v <= hi


TASK_SQL = ["check_task_list", "check_query_list", "connection_summary", "ambiguous_connections",
            "definition_conflicts", "task_report", "failed_latest_checks", "package_report",
            "schedule_report", "orphan_schedules", "group_member_report", "latest_exec_per_task",
            "latest_started_exec_per_task", "orphan_executions"]


@pytest.mark.parametrize("name", TASK_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_jobs_match_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job = getattr(tasks, f"{name}_job")
    assert assert_same(job(spark, root), root, reference_sql(name)) > 0
