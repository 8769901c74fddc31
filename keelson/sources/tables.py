"""Named tables: declared schemas and scans.

Each input table is one Parquet dataset ``<root>/<name>.parquet``. Batch jobs
read them with the schema stored in Parquet; streaming jobs must declare it,
so the schemas are kept here as DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "task_version": "task_id BIGINT, task_type STRING, version_id INT, uat STRING, "
                    "title STRING, system_id INT",
    "task_definition": "task_id BIGINT, task_type STRING, version_id INT, saved_date TIMESTAMP, "
                       "owner_user_id BIGINT, exception_email_cc STRING, sql_command STRING, "
                       "connection_guid STRING, "
                       "datasets ARRAY<STRUCT<dataset_id: INT, query: STRING, connection_guid: STRING>>, "
                       "package_type_id INT, "
                       "members ARRAY<STRUCT<object_type: STRING, object_id: BIGINT>>, "
                       "schedules ARRAY<STRUCT<name: STRING, enabled: BOOLEAN, "
                       "schedule_description: STRING>>",
    "task_exec": "exec_id BIGINT, task_id BIGINT, task_type STRING, start_date TIMESTAMP, "
                 "success_ind BOOLEAN, row_count BIGINT, duration_seconds DOUBLE",
    "data_connection": "connection_guid STRING, connection_name STRING, host_type STRING",
    "code_list": "domain STRING, code BIGINT, label STRING",
    "account_stage": "extract_ts TIMESTAMP, account_no STRING, name STRING, account_type STRING, "
                     "city STRING, country STRING, email STRING, credit_limit DECIMAL(38,20), "
                     "currency_code STRING, blocked BOOLEAN",
    "account_master": "account_no STRING, name STRING, account_type STRING, city STRING, "
                      "country STRING, email STRING, credit_limit DECIMAL(38,20), "
                      "currency_code STRING, blocked BOOLEAN, _note STRING, _crm_owner STRING, "
                      "status STRING, added TIMESTAMP, deleted TIMESTAMP, __modified_date TIMESTAMP",
    "api_response": "response_id BIGINT, endpoint STRING, company STRING, fetched_at TIMESTAMP, "
                    "http_status INT, body STRING",
    "job_poll": "poll_id BIGINT, job_id STRING, triggered_at TIMESTAMP, polled_at TIMESTAMP, "
                "logged_at TIMESTAMP, http_status INT, body STRING",
    "factory_run": "run_id STRING, pipeline_name STRING, factory_name STRING, status STRING, "
                   "run_start TIMESTAMP, run_end TIMESTAMP, last_updated TIMESTAMP, "
                   "duration_ms BIGINT, invoked_by STRING, message STRING",
    "cloud_subscription": "subscription_id STRING, subscription_name STRING, state STRING",
    "cloud_resource": "subscription_id STRING, resource_group_name STRING, name STRING, "
                      "resource_id STRING, resource_type STRING, location STRING, kind STRING, "
                      "tags MAP<STRING, STRING>, "
                      "sku STRUCT<name: STRING, tier: STRING, capacity: INT>, "
                      "zones ARRAY<STRING>, created_time TIMESTAMP",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of one table; projections and filters applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    The file stream source needs a folder or a glob. Writing the last letter
    of the name as a one-character class (``.parque[t]``) makes the path a
    glob that matches only this table, so the same call works for a single
    Parquet file and for a folder of part files that keeps receiving files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class Catalog:
    """Tables of one folder, looked up by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)
