"""Run monitoring: status shapes, outcome rules, errors, gate, listings."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from keelson.plans import runs

POLL_SCHEMA = "poll_id BIGINT, job_id STRING, triggered_at TIMESTAMP, polled_at TIMESTAMP, " \
              "logged_at TIMESTAMP, http_status INT, body STRING"
TRIG = dt.datetime(2025, 1, 1)


def job(status, start="2025-01-01T00:00:05Z", end=None, reason=None):
    # Status bodies are made up for the tests.
    return {"status": status, "startTimeUtc": start, "endTimeUtc": end, "failureReason": reason}


def at(minutes, seconds=0):
    return TRIG + dt.timedelta(minutes=minutes, seconds=seconds)


def polls(spark, rows):
    data = [(i, j, TRIG, t, t, s, b if isinstance(b, str) else json.dumps(b))
            for i, (j, t, s, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, POLL_SCHEMA)


def test_four_status_shapes(spark):
    old = job("Completed", "2024-12-01T00:00:00Z")
    new = job("InProgress", "2025-01-01T00:00:00Z")
    df = polls(spark, [
        ("a", at(1), 200, [old, new]),
        ("b", at(1), 200, {"value": [old, new]}),
        ("c", at(1), 200, {"items": [new, old], "continuationToken": None}),
        ("d", at(1), 200, job("failed", end="2025-01-01T00:09:00Z", reason="boom")),
        ("e", at(1), 200, '{"status":'),
        ("f", at(1), 200, {"value": []}),
        ("g", at(1), 200, "[]"),
    ])
    got = {r.job_id: (r.status, r.is_terminal) for r in runs.poll_status(df).collect()}
    assert got == {"a": ("Completed", True), "b": ("InProgress", False),
                   "c": ("InProgress", False), "d": ("failed", True)}
    assert sorted(r.job_id for r in runs.poll_quarantine(df).collect()) == ["e", "f", "g"]


def test_outcome_rules(spark):
    df = polls(spark, [
        ("ok", at(10), 200, job("InProgress")),
        ("ok", at(20), 500, ""),
        ("ok", at(30), 200, job("Completed", end="2025-01-01T00:29:00Z")),
        ("edge", at(59, 55), 200, job("InProgress")),
        ("edge", at(60, 5), 200, job("Completed")),
        ("late", at(60, 5), 200, job("InProgress", start="2025-01-01T00:01:00Z")),
        ("late", at(60, 15), 200, job("Completed")),
        ("quiet", at(5), 200, job("InProgress")),
        ("fail", at(5), 200, job("Failed", reason="disk full")),
        ("fail", at(6), 200, job("Completed")),
    ])
    out = {r.job_id: r for r in runs.run_outcomes(df, at(120)).collect()}
    assert out["ok"].status == "Completed"
    assert out["edge"].status == "Completed"
    assert out["late"].status == "TimedOut"
    assert out["late"].start_time == dt.datetime(2025, 1, 1, 0, 1)
    assert out["quiet"].status == "TimedOut"
    assert (out["fail"].status, out["fail"].failure_reason) == ("Failed", "disk full")
    early = {r.job_id for r in runs.run_outcomes(df, at(60, 30)).collect()}
    assert "quiet" not in early and "ok" in early
    failed = [tuple(r) for r in runs.failed_runs(runs.run_outcomes(df, at(120))).collect()]
    assert failed == [("fail", "disk full")]


def test_gate_passes_without_failures_and_raises_with_them(spark):
    ok = spark.createDataFrame([("j", "Completed", None, None, None), ("k", "Cancelled", None, None, None),
                                ("l", "TimedOut", None, None, None)],
                               "job_id STRING, status STRING, start_time TIMESTAMP, "
                               "end_time TIMESTAMP, failure_reason STRING")
    assert [tuple(r) for r in runs.run_gate(runs.failed_runs(ok)).collect()] == [(0, True)]
    bad = ok.union(spark.createDataFrame([("m", "FAILED", None, None, "oom")], ok.schema))
    with pytest.raises(Exception, match="m: oom"):
        runs.run_gate(runs.failed_runs(bad)).collect()


def test_error_bodies(spark):
    df = polls(spark, [
        ("a", at(1), 403, {"requestId": "r1", "errorCode": "InsufficientPrivileges",
                           "message": "denied"}),
        ("a", at(2), 401, {"error": "invalid_token", "error_description": "expired"}),
        ("a", at(3), 502, "Bad Gateway"),
        ("a", at(4), 500, ""),
        ("a", at(5), 200, job("InProgress")),
    ])
    got = sorted((r.http_status, r.request_id, r.error_code, r.message, r.insufficient_privileges)
                 for r in runs.poll_errors(df).collect())
    assert got == [(401, None, "invalid_token", "expired", False),
                   (403, "r1", "InsufficientPrivileges", "denied", True),
                   (500, None, None, "", False),
                   (502, None, None, "Bad Gateway", False)]


def test_run_listing_upsert_is_idempotent(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/factory_run.parquet")
    once = runs.upsert_runs(None, listing)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = runs.upsert_runs(once, listing)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


RUN_SQL = ["poll_status", "poll_errors", "poll_quarantine", "run_outcomes", "failed_runs",
           "recent_runs", "recent_runs_by_name", "latest_run_per_flow", "run_listing_upsert"]


def test_gate_job_records_the_row_before_failing(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/gate"
    with pytest.raises(Exception, match="job\\(s\\) failed, e.g. "):
        runs.run_gate_job(spark, sf001, output_path=path).collect()
    row = spark.read.parquet(path).first()
    assert row.failed_jobs == runs.failed_runs_job(spark, sf001).count() > 0
    assert row.passed is False and row.example_job_id is not None
