"""Writing result tables.

Jobs never overwrite a table that a plan may still be reading: every run
writes a new folder and refuses one that already exists. Reading the written
table back also cuts the lineage, so a later step starts from files rather than
re-running the whole plan (and survives losing executors that held shuffle
output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.session import new_table_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder; raise if ``path`` already exists."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_new_table(spark: SparkSession, df: DataFrame, job: str,
                    path: str | None = None) -> DataFrame:
    """Write ``df`` as a new table for ``job`` and return the written table."""
    target = path or new_table_path(spark, job)
    write_table(df, target)
    return spark.read.parquet(target)


def write_keyed_table(df: DataFrame, table: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` as a new catalog table in ``buckets`` files, dealt and sorted by its keys.

    Joins on exactly these keys read it without a shuffle. Raises if the table exists.
    """
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return df.sparkSession.table(table)


def bucket_count(spark: SparkSession, table: str) -> int:
    """Number of buckets that a table of the catalog is stored in."""
    described = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", args={"table": table})
    found = described.where("col_name = 'Num Buckets'").first()
    if found is None:
        raise ValueError(f"table {table} is not stored in buckets")
    return int(found["data_type"])


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an exception or alert table."""
    df.write.mode("append").format(fmt).save(path)
