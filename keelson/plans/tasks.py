"""Reports over task metadata and run history.

Tables: ``task_version`` (one row per published version), ``task_definition``
(saved definitions with nested datasets, members and schedules),
``task_exec`` (run history, the largest table, with one heartbeat task
holding a large share of rows), ``data_connection`` and ``code_list``.

Check types are ``single`` (one query) and ``compare`` (two queries, the
datasets with ``dataset_id`` 1 and 2). Nested lists are unpacked with array
functions inside each row, so a definition never has to meet its own
datasets through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.latest import join_latest_run, latest_by, rows_at_max
from keelson.operators.lookups import (code_labels, collapse_by_max, join_filtered,
                                      join_lookup, join_roles, join_versioned, slot_pairs)
from keelson.operators.series import with_max_before
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import Catalog

CHECK_TYPES = ("single", "compare")
PACKAGE_TYPE = "package"
GROUP_TYPE = "group"
STEP_TYPE = "step"
EXEC_COLUMNS = ["exec_id", "task_id", "task_type", "start_date", "success_ind", "row_count",
                "duration_seconds"]
DEF_COLUMNS = ["task_id", "task_type", "version_id", "saved_date", "owner_user_id",
               "exception_email_cc"]


def check_task_list(task_version: DataFrame, types=CHECK_TYPES) -> DataFrame:
    """Versions of the check task types, repeats kept."""
    return task_version.filter(F.col("task_type").isin(*types))


def check_query_list(task_definition: DataFrame) -> DataFrame:
    """One flat row per check definition with its two queries side by side.

    ``single`` gives its SQL and connection as the first query. ``compare``
    gives one row per pair of a slot-1 and a slot-2 dataset; a missing side is
    NULL and other slots are ignored. The pairing is done per row with
    ``transform``/``flatten``, with no shuffle.
    """
    defs = task_definition.filter(F.col("task_type").isin(*CHECK_TYPES))
    pairs = slot_pairs(F.col("datasets"), "dataset_id", (1, 2), ("d1", "d2"))
    single = F.array(F.struct(
        F.struct(F.lit(1).alias("dataset_id"), F.col("sql_command").alias("query"),
                 F.col("connection_guid").alias("connection_guid")).alias("d1"),
        F.lit(None).cast("struct<dataset_id:int,query:string,connection_guid:string>")
         .alias("d2")))
    rows = F.when(F.col("task_type") == "single", single).otherwise(pairs)
    return (defs.select(*DEF_COLUMNS, F.explode(rows).alias("p"))
            .select(*DEF_COLUMNS,
                    F.col("p.d1.query").alias("ds1_query"),
                    F.col("p.d1.connection_guid").alias("ds1_connection"),
                    F.col("p.d2.query").alias("ds2_query"),
                    F.col("p.d2.connection_guid").alias("ds2_connection")))


def connection_summary(data_connection: DataFrame) -> DataFrame:
    """One row per connection id; name and host type are each the maximum
    (code-point order) taken separately, so they may come from different rows."""
    return collapse_by_max(data_connection, ["connection_guid"],
                           ["connection_name", "host_type"])


def ambiguous_connections(data_connection: DataFrame) -> DataFrame:
    """Connection ids listed more than once, with their distinct names and host types."""
    return (data_connection.groupBy("connection_guid")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("connection_name").alias("names"),
                 F.countDistinct("host_type").alias("host_types"))
            .filter(F.col("row_count") > 1))


def latest_exec_per_task(task_exec: DataFrame) -> DataFrame:
    """Every run whose exec_id is the highest of its (task_id, task_type)."""
    return rows_at_max(task_exec, ["task_id", "task_type"], "exec_id").select(*EXEC_COLUMNS)


def latest_started_exec_per_task(task_exec: DataFrame) -> DataFrame:
    """The most recently started run per task; ties go to the higher exec_id."""
    return latest_by(task_exec, ["task_id", "task_type"],
                     [F.col("start_date"), F.col("exec_id")], EXEC_COLUMNS)


def orphan_executions(task_exec: DataFrame, task_version: DataFrame) -> DataFrame:
    """Runs of a (task_id, task_type) that no task version has."""
    # Not made distinct: an anti join needs no such step, and without it adaptive
    # execution can split the partition of a task with very many runs.
    known = task_version.select("task_id", "task_type")
    return task_exec.join(known, ["task_id", "task_type"], "left_anti").select(*EXEC_COLUMNS)


def definition_conflicts(task_definition: DataFrame) -> DataFrame:
    """Task versions with more than one distinct saved definition.

    The definitions are hash-partitioned on the version key once; the distinct
    and the count per key both reuse that partitioning.
    """
    keys = ["task_id", "task_type", "version_id"]
    distinct = task_definition.repartition(*keys).distinct()
    return (distinct.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("definitions"), F.max("saved_date").alias("last_saved"))
            .filter(F.col("definitions") > 1))


def exec_duration_quantiles(task_exec: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of run time per task type.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error 1/accuracy), so a type with most of the runs needs no single task
    to see all its values.
    """
    d = F.col("duration_seconds")
    return (task_exec.filter(F.col("task_type").isNotNull())
            .groupBy("task_type")
            .agg(F.count(d).alias("runs"),
                 F.percentile_approx(d, 0.5, accuracy).alias("p50"),
                 F.percentile_approx(d, 0.95, accuracy).alias("p95")))


#: Run ids are unique, so a stretch of so many ids holds at most so many runs.
IDS_PER_STRETCH = 1_000_000


def failure_incidents(check_history: DataFrame) -> DataFrame:
    """Every unbroken series of failed runs of a task, in order of ``exec_id``.

    ``recovered_at`` is the start of the successful run that ends the series,
    NULL if there is none yet. Runs still going are left out, and copies of a run
    count once. Failed runs belong together when the same successful run is the
    last one before them; the next successful run has that one before it too.
    """
    stretch = F.floor(F.col("exec_id") / IDS_PER_STRETCH)
    ended = (check_history.filter(F.col("success_ind").isNotNull())
             .select(F.struct("task_id", "task_type").alias("task"), "exec_id", "start_date", "success_ind",
                     stretch.alias("stretch"))
             .repartition("task", "stretch").dropDuplicates(["task", "stretch", "exec_id"]))
    success, failed = F.col("success_ind"), ~F.col("success_ind")
    placed = with_max_before(ended, ["task"], "stretch", "exec_id", F.when(success, F.col("exec_id")),
                             "last_success")
    series = placed.groupBy("task", "last_success").agg(
        F.min(F.when(failed, F.struct("exec_id", "start_date"))).alias("first"),
        F.count_if(failed).alias("failed_runs"),
        F.max(F.when(success, F.col("start_date"))).alias("recovered_at"))
    return series.filter(F.col("failed_runs") > 0).select(
        "task.*", F.col("first.exec_id").alias("first_exec_id"), "failed_runs",
        F.col("first.start_date").alias("started_at"), "recovered_at")


RUN_DETAIL = ["start_date", "success_ind", "row_count", "duration_seconds"]


def task_report(task_version: DataFrame, task_definition: DataFrame,
                data_connection: DataFrame, code_list: DataFrame,
                task_exec: DataFrame) -> DataFrame:
    """Every check version with its queries, connections, system, owner and the
    task's latest run (highest exec_id, whatever the version)."""
    versions = check_task_list(task_version)
    defs = check_query_list(task_definition)
    rep = join_versioned(versions, defs, ["task_id", "task_type", "version_id"], "left")
    rep = join_roles(rep, connection_summary(data_connection), "connection_guid",
                     {"ds1_connection": "ds1_", "ds2_connection": "ds2_"},
                     ["connection_name", "host_type"])
    rep = join_lookup(rep, code_labels(code_list, "system", "code", "system_name"),
                      "system_id", "code", ["system_name"])
    rep = join_lookup(rep, code_labels(code_list, "user", "code", "owner_email"),
                      "owner_user_id", "code", ["owner_email"])
    runs = task_exec.filter(F.col("task_type").isin(*CHECK_TYPES))
    rep = join_latest_run(rep, runs, ["task_id", "task_type"], "exec_id", RUN_DETAIL)
    return rep.select("task_id", "task_type", "title", "system_name", "ds1_query", "ds2_query",
                      "ds1_connection_name", "ds1_host_type", "ds2_connection_name",
                      "ds2_host_type", "saved_date", "owner_email", "exception_email_cc",
                      "start_date", "success_ind", "row_count", "duration_seconds")


def failed_latest_checks(report: DataFrame) -> DataFrame:
    """Report rows whose latest run failed (NULL, i.e. running or never run, is not failed)."""
    return report.filter(F.col("success_ind") == F.lit(False)).select(
        "task_id", "task_type", "title", "owner_email", "exception_email_cc", "start_date",
        "duration_seconds")


def package_report(task_version: DataFrame, task_definition: DataFrame, code_list: DataFrame,
                   task_exec: DataFrame) -> DataFrame:
    """Every package version with its type, system and the package's latest run."""
    versions = task_version.filter(F.col("task_type") == PACKAGE_TYPE)
    defs = task_definition.filter(F.col("task_type") == PACKAGE_TYPE).select(
        "task_id", "version_id", "saved_date", "package_type_id")
    rep = join_versioned(versions, defs, ["task_id", "version_id"], "left")
    rep = join_lookup(rep, code_labels(code_list, "package_type", "code", "package_type"),
                      "package_type_id", "code", ["package_type"])
    rep = join_lookup(rep, code_labels(code_list, "system", "code", "system_name"),
                      "system_id", "code", ["system_name"])
    runs = task_exec.filter(F.col("task_type") == PACKAGE_TYPE)
    rep = join_latest_run(rep, runs, ["task_id", "task_type"], "exec_id", RUN_DETAIL)
    return rep.select("task_id", "task_type", "title", "system_name", "start_date",
                      "success_ind", "duration_seconds", "saved_date", "package_type_id",
                      "package_type")


def _schedules(task_definition: DataFrame) -> DataFrame:
    return (task_definition.filter(F.col("task_type") == GROUP_TYPE)
            .select(F.col("task_id").alias("object_group_id"), "version_id",
                    F.explode("schedules").alias("s"))
            .select("object_group_id", "version_id", "s.name", "s.enabled",
                    "s.schedule_description"))


def _group_versions(task_version: DataFrame) -> DataFrame:
    return task_version.filter(F.col("task_type") == GROUP_TYPE).select(
        F.col("task_id").alias("object_group_id"), "version_id")


def schedule_report(task_definition: DataFrame, task_version: DataFrame) -> DataFrame:
    """Schedules of group versions that exist, once per matching version row."""
    return (_schedules(task_definition)
            .join(_group_versions(task_version), ["object_group_id", "version_id"], "inner")
            .select("object_group_id", "name", "enabled", "schedule_description"))


def orphan_schedules(task_definition: DataFrame, task_version: DataFrame) -> DataFrame:
    """Schedules whose group version does not exist."""
    return (_schedules(task_definition)
            .join(_group_versions(task_version), ["object_group_id", "version_id"], "left_anti")
            .select("object_group_id", "version_id", "name", "enabled", "schedule_description"))


def group_member_report(task_definition: DataFrame, task_version: DataFrame,
                        env: str = "DEV") -> DataFrame:
    """Members of every group definition (step markers left out) with their
    titles from the task versions of one environment."""
    members = (task_definition.filter(F.col("task_type") == GROUP_TYPE)
               .select(F.col("task_id").alias("object_group_id"),
                       F.explode("members").alias("m"))
               .select("object_group_id", "m.object_type", "m.object_id")
               .filter(F.col("object_type").isNotNull() & (F.col("object_type") != STEP_TYPE)))
    titles = task_version.select(F.col("task_type").alias("__t"), F.col("task_id").alias("__i"),
                                 "uat", "title")
    cond = (F.col("object_type") == F.col("__t")) & (F.col("object_id") == F.col("__i"))
    return join_filtered(members, titles, cond, F.col("uat") == F.lit(env)).select(
        "object_group_id", "object_type", "object_id", "title")


def connection_impact(task_version: DataFrame, task_definition: DataFrame, data_connection: DataFrame) -> DataFrame:
    """How many checks, groups and scheduled groups depend on each connection in use.

    The definition of a task is that of its greatest published version. A check uses
    its own connection and those of its datasets; a group depends on what its member
    checks use. Connections that the connection list lacks have no name.
    """
    published = task_definition.join(task_version, ["task_id", "task_type", "version_id"], "left_semi") \
        .where(F.col("task_type").isin(*CHECK_TYPES, GROUP_TYPE))
    current = rows_at_max(published, ["task_id", "task_type"], "version_id")
    used = F.concat(F.array("connection_guid"), F.coalesce(F.col("datasets.connection_guid"), F.array().cast("array<string>")))
    uses = current.where(F.col("task_type").isin(*CHECK_TYPES)).select(
        "task_id", "task_type", F.explode(used).alias("connection_guid")).where("connection_guid is not null").distinct()
    groups = current.where(F.col("task_type") == GROUP_TYPE)
    scheduled = groups.where(F.exists("schedules", lambda s: s["enabled"])).select(
        F.col("task_id").alias("group_id"), F.lit(True).alias("scheduled")).distinct()
    members = groups.select(F.col("task_id").alias("group_id"), F.explode("members").alias("m")).select(
        "group_id", F.col("m.object_type").alias("task_type"), F.col("m.object_id").alias("task_id")).distinct()
    dependent = uses.join(members, ["task_type", "task_id"]).select("connection_guid", "group_id").distinct() \
        .join(scheduled, "group_id", "left").groupBy("connection_guid").agg(
            F.count("*").alias("groups"), F.count("scheduled").alias("scheduled_groups"))
    counted = uses.groupBy("connection_guid").agg(F.count("*").alias("checks")).join(dependent, "connection_guid", "left")
    return counted.join(connection_summary(data_connection), "connection_guid", "left").select(
        "connection_guid", "connection_name", "checks", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("groups", "scheduled_groups")])


# ---------------------------------------------------------------- jobs

def check_task_list_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return check_task_list(Catalog(spark, tables_root)["task_version"])


def check_query_list_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return check_query_list(Catalog(spark, tables_root)["task_definition"])


def connection_summary_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return connection_summary(Catalog(spark, tables_root)["data_connection"])


def ambiguous_connections_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return ambiguous_connections(Catalog(spark, tables_root)["data_connection"])


def latest_exec_per_task_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return latest_exec_per_task(Catalog(spark, tables_root)["task_exec"])


def latest_started_exec_per_task_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return latest_started_exec_per_task(Catalog(spark, tables_root)["task_exec"])


def orphan_executions_job(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return orphan_executions(c["task_exec"], c["task_version"])


def definition_conflicts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return definition_conflicts(Catalog(spark, tables_root)["task_definition"])


def exec_duration_quantiles_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return exec_duration_quantiles(Catalog(spark, tables_root)["task_exec"])


def failure_incidents_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return failure_incidents(Catalog(spark, tables_root)["check_history"])


def _task_report(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return task_report(c["task_version"], c["task_definition"], c["data_connection"],
                       c["code_list"], c["task_exec"])


def task_report_job(spark: SparkSession, tables_root: str,
                    output_path: str | None = None) -> DataFrame:
    """Build the check report and write it as a table."""
    return write_new_table(spark, _task_report(spark, tables_root), "task_report", output_path)


def failed_latest_checks_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return failed_latest_checks(_task_report(spark, tables_root))


def package_report_job(spark: SparkSession, tables_root: str,
                       output_path: str | None = None) -> DataFrame:
    """Build the package report and write it as a table."""
    c = Catalog(spark, tables_root)
    rep = package_report(c["task_version"], c["task_definition"], c["code_list"], c["task_exec"])
    return write_new_table(spark, rep, "package_report", output_path)


def schedule_report_job(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return schedule_report(c["task_definition"], c["task_version"])


def orphan_schedules_job(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return orphan_schedules(c["task_definition"], c["task_version"])


def group_member_report_job(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return group_member_report(c["task_definition"], c["task_version"])


def connection_impact_job(spark: SparkSession, tables_root: str) -> DataFrame:
    c = Catalog(spark, tables_root)
    return connection_impact(c["task_version"], c["task_definition"], c["data_connection"])
