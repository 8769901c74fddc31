"""The command-line runner and the job list."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from keelson import __main__ as runner
from keelson.jobs import JOBS
from keelson.session import cluster_conf


def test_every_job_is_listed():
    for name in ("snapshot_merge", "task_report", "run_outcomes", "stream_run_outcomes",
                 "resource_inventory", "dq_exception_run", "snapshot_replay"):
        assert name in JOBS


def test_runner_writes_the_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "check_tasks")
    assert runner.main(["check_task_list", sf001, "--output", out]) == 0
    assert pq.read_table(out).num_rows == \
        spark.read.parquet(f"{sf001}/task_version.parquet") \
             .filter("task_type in ('single', 'compare')").count()


def test_cluster_sizing():
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "24"
    conf = cluster_conf(4000, 100 * (1 << 40))
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 8192


def test_output_paths_are_new_and_under_the_shared_folder(spark):
    from keelson.session import new_table_path, output_root
    root = output_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_table_path(spark, "job"), new_table_path(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/keelson/job/")
