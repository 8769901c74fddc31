"""Which tasks are likely to fail their next run.

Features of a task are computed from its run history up to a moment ``t``
with aggregations only (a heartbeat task with a large share of all runs is
combined on the map side like any other task):

* runs in the last 30 days (log scale) and the share of all runs that failed,
* failures among the runs of the last 7 and 30 days before ``t``,
* whether the latest run failed, and days since the latest run (log scale),
* mean duration (log scale) and the share of runs without a row count,
* number of published versions and whether a definition was saved before ``t``.

Every feature is a rate, a windowed count or a recency, so its distribution
does not drift as history grows between training and scoring.

Training uses a cutoff ``t``: features from runs before it, label = "the first
finished run at or after ``t`` failed". The labelled features are written
once, so that the fits do not read the history again. A logistic regression
(Spark ML, trained with distributed aggregation) is fitted on a part of the
tasks, chosen by a hash of the task, and evaluated on the held-out rest. Scoring recomputes the features
over the whole history and gives each task the probability that its next
run fails.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import new_table_path
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import Catalog

KEYS = ["task_id", "task_type"]
FEATURES = ["log_runs_30d", "fail_rate", "fails_7d", "fails_30d", "last_failed",
            "days_since_last", "log_mean_duration", "no_row_count_rate", "versions",
            "has_definition"]
METRICS = ("cutoff timestamp, auc double, accuracy double, majority_accuracy double, "
           "test_tasks bigint")


def task_features(task_exec: DataFrame, task_version: DataFrame,
                  task_definition: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One feature row per task with at least one run before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    runs = task_exec.filter(F.col("start_date") < t)
    failed = F.col("success_ind") == F.lit(False)
    age_days = (F.unix_seconds(t) - F.unix_seconds("start_date")) / 86400.0
    hist = runs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("success_ind").alias("finished"),
        F.sum(failed.cast("int")).alias("fails"),
        F.sum((failed & (age_days <= 7)).cast("int")).alias("fails_7d"),
        F.sum((failed & (age_days <= 30)).cast("int")).alias("fails_30d"),
        F.sum((age_days <= 30).cast("int")).alias("runs_30d"),
        F.max(F.struct("start_date", "exec_id", failed.alias("f"))).alias("last"),
        F.avg("duration_seconds").alias("mean_duration"),
        F.avg(F.col("row_count").isNull().cast("double")).alias("no_row_count_rate"))
    versions = task_version.groupBy(*KEYS).agg(
        F.countDistinct("version_id").alias("versions"))
    defined = task_definition.filter(F.col("saved_date") < t).select(*KEYS).distinct().withColumn("has_definition", F.lit(1.0))
    feats = (hist.join(versions, KEYS, "left").join(defined, KEYS, "left")
             .select(*KEYS,
                     "runs",
                     F.log1p(F.coalesce("runs_30d", F.lit(0))).alias("log_runs_30d"),
                     F.coalesce(F.col("fails") / F.col("finished"), F.lit(0.0)).alias("fail_rate"),
                     F.coalesce(F.col("fails_7d").cast("double"), F.lit(0.0)).alias("fails_7d"),
                     F.coalesce(F.col("fails_30d").cast("double"), F.lit(0.0)).alias("fails_30d"),
                     F.coalesce(F.col("last.f").cast("double"), F.lit(0.0)).alias("last_failed"),
                     F.log1p(F.coalesce(
                         (F.unix_seconds(t) - F.unix_seconds("last.start_date")) / 86400.0,
                         F.lit(0.0))).alias("days_since_last"),
                     F.log1p(F.coalesce(F.greatest("mean_duration", F.lit(0.0)), F.lit(0.0)))
                     .alias("log_mean_duration"),
                     F.coalesce("no_row_count_rate", F.lit(0.0)).alias("no_row_count_rate"),
                     F.coalesce(F.col("versions").cast("double"), F.lit(0.0)).alias("versions"),
                     F.coalesce("has_definition", F.lit(0.0)).alias("has_definition")))
    return feats


def next_run_labels(task_exec: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per task: 1.0 when its first finished run at or after ``as_of`` failed."""
    t = F.lit(as_of).cast("timestamp")
    later = task_exec.filter((F.col("start_date") >= t) & F.col("success_ind").isNotNull())
    first = later.groupBy(*KEYS).agg(
        F.min(F.struct("start_date", "exec_id", "success_ind")).alias("first"))
    return first.select(*KEYS, (~F.col("first.success_ind")).cast("double").alias("label"))


def training_cutoff(task_exec: DataFrame, share: float = 0.8) -> _dt.datetime:
    """The start time before which ``share`` of all runs lie (approximate)."""
    micros = task_exec.select(F.unix_micros("start_date").alias("us")) \
                      .approxQuantile("us", [share], 0.001)[0]
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1),
    ])


def train_failure_model(task_exec: DataFrame, task_version: DataFrame,
                        task_definition: DataFrame, seed: int = 7,
                        holdout: float = 0.25,
                        features_path: str | None = None) -> tuple[PipelineModel, dict]:
    """Fit the model on a time cutoff and report held-out quality. The
    labelled features are written to ``features_path``.

    Returns the fitted pipeline (trained on all labelled tasks after
    evaluation) and a dict with the held-out AUC, accuracy and the accuracy of
    always predicting the majority class.
    """
    cutoff = training_cutoff(task_exec)
    data = task_features(task_exec, task_version, task_definition, cutoff) \
        .join(next_run_labels(task_exec, cutoff), KEYS, "inner")
    data = write_new_table(task_exec.sparkSession, data, "task_failure_features", features_path)
    held_out = F.pmod(F.xxhash64(*KEYS, F.lit(seed)), F.lit(1000)) < F.lit(round(1000 * holdout))
    train, test = data.filter(~held_out), data.filter(held_out)
    model = _pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_rate"), F.count(F.lit(1)).alias("n")).first()
    metrics = {"cutoff": cutoff, "auc": auc, "accuracy": stats["accuracy"],
               "majority_accuracy": max(stats["positive_rate"], 1 - stats["positive_rate"]),
               "test_tasks": stats["n"]}
    return _pipeline().fit(data), metrics


def score_tasks(model: PipelineModel, task_exec: DataFrame, task_version: DataFrame,
                task_definition: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Probability that each task's next run fails, from its whole history."""
    feats = task_features(task_exec, task_version, task_definition, as_of)
    scored = model.transform(feats)
    return scored.select(*KEYS, "runs", "fail_rate",
                         "last_failed",
                         vector_to_array("probability")[1].alias("fail_probability"))


def task_failure_model_job(spark: SparkSession, tables_root: str,
                           output_path: str | None = None) -> DataFrame:
    """Train on the history, then score every task as of its newest run.

    ``output_path`` gets three tables: the labelled ``features``, the held-out
    ``metrics`` (one row, with the accuracy of always naming the commoner
    outcome beside the model's own) and the ``scores``, which are returned.
    """
    c = Catalog(spark, tables_root)
    execs, versions, defs = c["task_exec"], c["task_version"], c["task_definition"]
    path = output_path or new_table_path(spark, "task_failure_model")
    model, metrics = train_failure_model(execs, versions, defs, features_path=f"{path}/features")
    write_new_table(spark, spark.createDataFrame([metrics], METRICS), "task_failure_model",
                    f"{path}/metrics")
    newest = execs.agg(F.max("start_date")).first()[0]
    scores = score_tasks(model, execs, versions, defs, newest + _dt.timedelta(microseconds=1))
    return write_new_table(spark, scores, "task_failure_model", f"{path}/scores")
