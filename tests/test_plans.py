"""Batch plans stay in the JVM, avoid Cartesian products and push work
into the Parquet scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from keelson.operators import latest
from keelson.plans import inventory, responses, runs, sync, tasks
from keelson.sources.tables import Catalog

AS_OF = dt.datetime(2026, 7, 1)


def batch_plans(spark, root):
    c = Catalog(spark, root)
    return {
        "snapshot_merge": sync.snapshot_merge(c["account_stage"], c["account_master"], AS_OF),
        "snapshot_changes": sync.snapshot_changes(c["account_stage"]),
        "task_report": tasks.task_report(c["task_version"], c["task_definition"],
                                         c["data_connection"], c["code_list"], c["task_exec"]),
        "latest_started": tasks.latest_started_exec_per_task(c["task_exec"]),
        "run_outcomes": runs.run_outcomes(c["job_poll"], AS_OF),
        "recent_runs": runs.recent_runs(c["factory_run"], AS_OF),
        "exceptions": responses.dq_exceptions(c["api_response"], AS_OF),
        "inventory": inventory.resource_inventory(c["cloud_resource"], c["cloud_subscription"],
                                                  AS_OF),
    }


@pytest.fixture(scope="module")
def plans(spark, sf001):
    return {k: v._jdf.queryExecution().executedPlan().toString()
            for k, v in batch_plans(spark, sf001).items()}


def test_no_python_and_no_cartesian(plans):
    for name, plan in plans.items():
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_projection_reaches_the_scan(plans):
    assert "ReadSchema: struct<endpoint:string,http_status:int,body:string>" in plans["exceptions"]
    assert "PushedFilters: [IsNotNull(http_status), In(endpoint" in plans["exceptions"]


def test_extract_filter_is_pushed(plans):
    assert "EqualTo(extract_ts" in plans["snapshot_merge"]


def test_top_k_keeps_only_k_rows_per_partition(plans):
    assert "TakeOrderedAndProject" in plans["recent_runs"]


def test_hot_keys_are_aggregated_not_windowed(spark, sf001):
    """Latest-row and outcome queries use partial aggregation only: a window
    partitioned by task or job would put a hot key's rows into one task."""
    c = Catalog(spark, sf001)
    frames = {
        "latest_exec": latest.max_per_key(c["task_exec"], ["task_id", "task_type"], "exec_id"),
        "latest_started": tasks.latest_started_exec_per_task(c["task_exec"]),
        "run_outcomes": runs.run_outcomes(c["job_poll"], AS_OF),
        "latest_run_per_flow": runs.latest_run_per_flow(c["factory_run"]),
        "quantiles": tasks.exec_duration_quantiles(c["task_exec"]),
    }
    for name, df in frames.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan, name
        assert "partial_" in plan or "PartialMerge" in plan or "Partial" in plan, name


def test_look_back_range_reaches_the_scan(plans):
    assert "GreaterThanOrEqual(last_updated" in plans["recent_runs"]
    assert "LessThanOrEqual" in plans["recent_runs"]


def test_every_batch_job_stays_in_the_jvm(spark, sf001):
    from keelson.jobs import JOBS
    skip = {"run_gate", "task_failure_model"}
    for name, job in sorted(JOBS.items()):
        if name.startswith("stream_") or name in skip:
            continue
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_merge_scans_each_table_once_and_spreads_null_keys(plans):
    # Both sides tell rows without a key apart and are dealt by a stand-in for it.
    plan = plans["snapshot_merge"]
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert len(set(re.findall(r"isnotnull\(account_no#\d+\)", plan))) >= 2
    assert len(set(re.findall(r"coalesce\(account_no#\d+, cast\(xxhash64", plan))) == 2
    assert plan.count("FileScan") == 2
