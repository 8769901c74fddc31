"""Definitions in force, shifts of run time and drifting response shapes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from keelson.plans import drift, history, reference_sql
from keelson.sources.tables import TABLE_SCHEMAS
from tests.oracle import assert_same

T0 = dt.datetime(2025, 3, 1)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


@pytest.mark.parametrize("job, name", [(history.definition_at_run_job, "definition_at_run"),
                                       (history.duration_shift_job, "duration_shift")])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_jobs_match_sql(spark, request, folder, job, name):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, reference_sql(name)) > 0


def test_definition_in_force(spark):
    saved = [(7, "single", 1, hours(0)), (7, "single", 3, hours(30)), (7, "single", 2, hours(60)), (7, "single", 4, hours(60)),
             (7, "single", 9, None), (8, "single", 1, hours(0)), (None, "single", 1, hours(0)), (7, "single", 1, hours(0))]
    definitions = spark.createDataFrame(saved, "task_id long, task_type string, version_id int, saved_date timestamp")
    starts = {1: -1, 2: 0, 3: 29, 4: 30, 5: 60, 6: 500}
    runs = [(i, 7, "single", hours(h)) for i, h in starts.items()] + [
        (7, 7, "Single", hours(9)), (8, None, "single", hours(9)), (9, 7, "single", None), (6, 7, "single", hours(500))]
    execs = spark.createDataFrame([(*r, True, 0, 1.0) for r in runs], TABLE_SCHEMAS["task_exec"])
    found = history.definition_at_run(execs, definitions).collect()
    assert sorted((r.exec_id, r.version_id) for r in found) == [
        (1, None), (2, 1), (3, 1), (4, 3), (5, 4), (6, 4), (7, None), (8, None), (9, None)]


def test_planted_shifts_are_found(spark, monkeypatch):
    monkeypatch.setattr(history, "IDS_PER_STRETCH", 64)  # several stretches a task
    draw = random.Random(1)
    rows = []
    for i in range(400):
        steady, shifted = (math.exp(draw.gauss(2, 0.2)) for _ in range(2))
        rows += [(4 * i, 1, "single", hours(i), True, 0, shifted * (3 if i >= 250 else 1)), (4 * i + 1, 2, None, hours(i), True, 0, steady),
                 (4 * i + 2, 3, "single", hours(i), True, 0, 5.0), (4 * i + 3, 4, "single", hours(i), True, 0, None if i > 18 else 1.0 + i)]
    checks = spark.createDataFrame(rows + rows[:50], TABLE_SCHEMAS["task_exec"])
    found = {r.task_id: r for r in history.duration_shift(checks).collect()}
    assert set(found) == {1, 2} and found[1].first_exec_id == 1000 and found[1].shifted_at == hours(250)
    assert found[1].ratio == pytest.approx(3, rel=0.1) and found[1].explained > 0.8 and found[2].explained < 0.1
    assert [r.task_id for r in history.duration_shift(checks, min_explained=0.5).collect()] == [1]


def test_schema_drift(spark):
    # Made-up bodies with each kind of change.
    bodies = [(1, '{"a": 1, "b": [{"c": "x"}], "n": null, "gone": true}'), (1, '{"a": 1, "b": []}'), (1, "[broken"), (1, '{"a": 1} x'),
              (3, '{"a": "1", "b": [{"c": "x", "d": {}}, 5], "n": null}'), (3, '{"a": 2}'), (4, '{"a": "1", "a": 2, "b": [{"c": "x", "d": {}}, 5], "n": 1}')]
    saved = spark.createDataFrame([(i, "e", None, dt.datetime(2025, month, 9), 200, body) for i, (month, body) in enumerate(bodies)]
                                  + [(99, "e", None, dt.datetime(2025, 2, 9), 500, "{}"), (98, "single", None, T0, 200, "{}")],
                                  TABLE_SCHEMAS["api_response"])
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert sorted(tuple(r[1:]) for r in drift.response_schema_drift(saved).collect()) == [
        (march, "$.a", "retyped", "number", "number,string"), (march, "$.b[]", "retyped", "object", "number,object"),
        (march, "$.b[].d", "appeared", None, "object"), (march, "$.gone", "vanished", "boolean", None), (april, "$.n", "retyped", "", "number")]


def test_no_drift_without_responses(spark):
    assert drift.response_schema_drift(spark.createDataFrame([], TABLE_SCHEMAS["api_response"])).count() == 0
