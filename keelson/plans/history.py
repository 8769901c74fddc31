"""What changed in a task's past: its definition, and how long its runs take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.latest import latest_by
from keelson.operators.series import with_max_before, with_sums_before
from keelson.plans.tasks import IDS_PER_STRETCH
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import scan_table


def definition_at_run(task_exec: DataFrame, task_definition: DataFrame) -> DataFrame:
    """Every run with the definition of its task that was in force when it started.

    That is the definition saved last, but not after the start; of several saved at
    that moment, the one with the greatest version. Runs before a task's first
    definition, and runs of tasks without one, have NULLs. Copies of a run count once.

    Runs and definitions are put in one order of time, day by day, so that the
    history of a busy task is spread over as many tasks as it has days.
    """
    task = F.struct("task_id", "task_type").alias("task")
    runs = task_exec.dropDuplicates(["exec_id"]).select(
        task, F.col("start_date").alias("at"), F.lit(1).alias("kind"), F.struct("exec_id", "success_ind").alias("run"))
    saved = task_definition.where("task_id is not null and task_type is not null and saved_date is not null").select(
        task, F.col("saved_date").alias("at"), F.lit(0).alias("kind"), F.struct("saved_date", "version_id").alias("definition")).distinct()
    events = runs.unionByName(saved, allowMissingColumns=True).withColumn("day", F.floor(F.unix_seconds("at") / 86_400))
    placed = with_max_before(events, ["task"], "day", ["at", "kind", "run", "definition"], F.col("definition"), "in_force")
    return placed.where("kind = 1").select(
        "run.exec_id", "task.task_id", "task.task_type", F.col("at").alias("start_date"), "run.success_ind",
        "in_force.version_id", "in_force.saved_date")


def duration_shift(check_history: DataFrame, min_runs: int = 10, min_explained: float = 0.0) -> DataFrame:
    """The moment from which on each task's runs take longer, or shorter, for good.

    A task's runs, in order of ``exec_id``, are split where the means of the
    logarithms of their durations before and after explain the greatest share of its
    variance, with ``min_runs`` or more on either side; of equal splits the earliest.
    Tasks without such a split, with equal durations throughout, or with less than
    ``min_explained`` explained have no row. Runs without a positive duration do not count.

    A split is judged by the number and sum of the runs before it, which are added up
    over stretches of ids; no task holds all runs of a busy task. Sums are taken of
    deviations from the task's mean, which keeps them small and exact enough.
    """
    runs = latest_by(check_history.where("duration_seconds > 0"), ["exec_id"], ["start_date"],
                     ["exec_id", "task_id", "task_type", "start_date", "duration_seconds"]) \
        .select(F.struct("task_id", "task_type").alias("task"), "exec_id", "start_date", F.ln("duration_seconds").alias("x"),
                F.floor(F.col("exec_id") / IDS_PER_STRETCH).alias("stretch"))
    tasks = write_new_table(check_history.sparkSession, runs.groupBy("task").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("*")).alias("spread"),
        (F.min("x") < F.max("x")).alias("varies")).where(F.col("varies") & (F.col("n") >= 2 * min_runs)), "run-durations")
    deviations = runs.join(tasks, "task").withColumn("deviation", F.col("x") - F.col("mean"))
    placed = with_sums_before(deviations, ["task"], "stretch", "exec_id", {"before": F.lit(1), "sum": F.col("deviation")})
    after = F.col("n") - F.col("before")
    # The means before and after differ by this much; the split explains its square, weighted.
    step = -F.col("sum") * F.col("n") / (F.col("before") * after)
    explained = step * step * F.col("before") * after / F.col("n") / F.col("spread")
    splits = placed.where((F.col("before") >= min_runs) & (after >= min_runs)).select(
        "task", F.struct(explained.alias("explained"), (-F.col("exec_id")).alias("order"), "start_date", step.alias("step")).alias("split"))
    best = splits.groupBy("task").agg(F.max("split").alias("split")).where(F.col("split.explained") >= min_explained)
    return best.select("task.*", (-F.col("split.order")).alias("first_exec_id"), F.col("split.start_date").alias("shifted_at"),
                       F.exp("split.step").alias("ratio"), F.col("split.explained").alias("explained"))


# ---------------------------------------------------------------- jobs

def definition_at_run_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return definition_at_run(scan_table(spark, tables_root, "task_exec"), scan_table(spark, tables_root, "task_definition"))


def duration_shift_job(spark: SparkSession, tables_root: str, min_runs: int = 10, min_explained: float = 0.0) -> DataFrame:
    return duration_shift(scan_table(spark, tables_root, "check_history"), min_runs, min_explained)
