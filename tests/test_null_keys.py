"""Rows with NULL keys, repeated listings and bodies with trailing text, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions.status import whole_json
from keelson.plans import responses, runs, tasks
from keelson.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2025, 3, 1)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_latest_run_of_tasks_without_id_or_type(spark):
    rows = [(1, None, "single"), (2, None, "single"), (3, 7, None), (4, 7, None), (5, 7, "single"), (6, None, None)]
    execs = spark.createDataFrame([(e, t, k, T0, True, 0, 1.0) for e, t, k in rows], TABLE_SCHEMAS["task_exec"])
    found = tasks.latest_exec_per_task(execs).select("exec_id", "task_id", "task_type").collect()
    assert {tuple(r) for r in found} == {(2, None, "single"), (4, 7, None), (5, 7, "single"), (6, None, None)}


def factory_rows(spark, rows):
    return spark.createDataFrame(
        [(i, p, f, s, a, b, u, ms, None, None) for i, p, f, s, a, b, u, ms in rows], TABLE_SCHEMAS["factory_run"])


@pytest.mark.parametrize("broadcast", ["32MB", "-1"])
def test_long_idle_window_of_a_factory_without_name(spark, broadcast):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for key in before:
        spark.conf.set(key, broadcast)
    listing = factory_rows(spark, [(str(i), "p", None, "Succeeded", hours(h), hours(h + 0.5), hours(h + 0.5), 1)
                                   for i, h in enumerate((0, 5))])
    found = [tuple(r) for r in runs.factory_idle_windows(listing).collect()]
    for key, value in before.items():
        spark.conf.set(key, value)
    assert found == [(None, hours(0.5), hours(5))]


def test_a_run_listed_twice_counts_in_its_newest_state(spark):
    first = ("r", "p", "f", "InProgress", T0, None, hours(1), None)
    last = ("r", "p", "f", "Failed", T0, hours(2), hours(2), 7_200_000)
    for rows in ([first, last], [last, first]):
        report = runs.pipeline_duration_report(factory_rows(spark, rows)).collect()
        assert [tuple(r) for r in report] == [("p", 1, 1, 1, 1.0, 7_200_000, 7_200_000)]


# Made-up bodies: valid ones, and valid ones followed by text that closes brackets.
@pytest.mark.parametrize("body, whole", [
    ('{"a": 1}', True), (' [1, 2] ', True), ("5", True), ("null", True), ('{"a": 1}] x', False), ('{"a": 1}} x', False),
    ('{"a": 1},{"a": 2}', False), ('{"a": 1}, 7] x', False), ('{"a": 1} x', False), ("", False), ("{", False), (None, False)])
def test_only_whole_json_bodies_count(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(whole_json(F.col("body")).isNotNull())
    assert row.first()[0] is whole


def test_bodies_with_trailing_text_give_no_records(spark):
    customers = '{"value": [{"number": "1", "email": ""}]}'
    failed = '{"error": {"code": "c", "message": "m"}}'
    saved = spark.createDataFrame(
        [(1, "customers", "x", T0, 200, customers), (2, "customers", "x", T0, 200, customers.replace("1", "2") + "] x"),
         (3, "customers", "x", T0, 500, failed), (4, "customers", "x", T0, 500, failed + "] x")], TABLE_SCHEMAS["api_response"])
    assert [r.number for r in responses.missing_email_check(saved).collect()] == ["1"]
    errors = responses.api_error_responses(saved).select("response_id", "error_code", "message").collect()
    assert sorted(tuple(r) for r in errors) == [(3, "c", "m"), (4, None, None)]
    polls = spark.createDataFrame([(i, "j", T0, hours(i), hours(i), 200, '{"status": "Completed"}' + tail)
                                   for i, tail in enumerate(("", "] x"))], TABLE_SCHEMAS["job_poll"])
    assert runs.poll_status(polls).count() == 1 and runs.poll_quarantine(polls).count() == 1
