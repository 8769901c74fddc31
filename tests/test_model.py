"""The failure model learns a real signal and reports held-out quality."""

from __future__ import annotations

import datetime as dt
import random

from keelson.plans import model

EXEC = ("exec_id BIGINT, task_id BIGINT, task_type STRING, start_date TIMESTAMP, "
        "success_ind BOOLEAN, row_count BIGINT, duration_seconds DOUBLE")


def test_model_separates_flaky_from_stable_tasks(spark):
    # Made-up run history: flaky tasks fail 70% of runs, stable ones 3%.
    rnd = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows, versions, exec_id = [], [], 0
    for task in range(400):
        flaky = task % 2 == 0
        versions.append((task, "single", 1, "DEV", f"t{task}", 1))
        for day in range(40):
            exec_id += 1
            failed = rnd.random() < (0.7 if flaky else 0.03)
            rows.append((exec_id, task, "single", start + dt.timedelta(days=day, minutes=task),
                         not failed, None if failed else 10, 5.0))
    execs = spark.createDataFrame(rows, EXEC)
    tv = spark.createDataFrame(versions, "task_id BIGINT, task_type STRING, version_id INT, "
                                         "uat STRING, title STRING, system_id INT")
    td = spark.createDataFrame([(t, "single", 1, start) for t in range(0, 400, 3)],
                               "task_id BIGINT, task_type STRING, version_id INT, "
                               "saved_date TIMESTAMP")
    fitted, metrics = model.train_failure_model(execs, tv, td)
    assert metrics["auc"] > 0.8
    scored = model.score_tasks(fitted, execs, tv, td, start + dt.timedelta(days=40))
    probs = {r.task_id: r.fail_probability for r in scored.collect()}
    flaky = sum(probs[t] for t in range(0, 400, 2)) / 200
    stable = sum(probs[t] for t in range(1, 400, 2)) / 200
    assert flaky > stable + 0.3


def test_definitions_saved_after_the_cutoff_do_not_count(spark):
    cutoff = dt.datetime(2025, 1, 10)
    execs = spark.createDataFrame(
        [(i, i, "single", dt.datetime(2025, 1, 5), True, 1, 1.0) for i in (1, 2, 3)], EXEC)
    tv = spark.createDataFrame([], "task_id BIGINT, task_type STRING, version_id INT")
    td = spark.createDataFrame(
        [(1, "single", dt.datetime(2025, 1, 9)), (2, "single", cutoff), (3, "single", None)],
        "task_id BIGINT, task_type STRING, saved_date TIMESTAMP")
    feats = model.task_features(execs, tv, td, cutoff).collect()
    assert {r.task_id: r.has_definition for r in feats} == {1: 1.0, 2: 0.0, 3: 0.0}


def test_model_job_scores_every_task(spark, sf001, scratch_dir):
    out = model.task_failure_model_job(spark, sf001, f"{scratch_dir}/model")
    metrics = spark.read.parquet(f"{scratch_dir}/model/metrics").collect()
    assert len(metrics) == 1 and 0 <= metrics[0].accuracy <= 1 and metrics[0].test_tasks > 0
    execs = spark.read.parquet(f"{sf001}/task_exec.parquet")
    assert out.count() == execs.select("task_id", "task_type").distinct().count()
    assert out.filter("fail_probability < 0 or fail_probability > 1").count() == 0
