"""The accounts themselves: their past values, and which of them are the same customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.components import connected_components
from keelson.operators.merge import STATUS_OK
from keelson.plans.sync import PAYLOAD
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import scan_table


def _per_extract(stage: DataFrame) -> DataFrame:
    """Each account's least and greatest values in each extract; they are equal
    unless the extract holds the account with different values."""
    values = F.struct(*PAYLOAD)
    return stage.where("account_no is not null and extract_ts is not null").groupBy("account_no", "extract_ts").agg(
        F.min(values).alias("values"), F.max(values).alias("greatest"))


def account_history(stage: DataFrame) -> DataFrame:
    """Every account's values over time, one row for each period without a change.

    A period runs from the first extract that holds the values (``valid_from``) to
    the one after the last that does (``valid_to``, NULL while they are current).
    Accounts that an extract lacks, or holds with different values, have no values
    then; a new period starts when they return. The rows of one account that meet in
    a task are at most one for each extract.
    """
    in_time = Window.orderBy("extract_ts")
    extracts = stage.select("extract_ts").where("extract_ts is not null").distinct().select(  # one row a load
        "extract_ts", F.row_number().over(in_time).alias("n"), F.lead("extract_ts").over(in_time).alias("next_ts"))
    of_account = Window.partitionBy("account_no").orderBy("n")
    same = F.lag("values").over(of_account).eqNullSafe(F.col("values")) & (F.lag("n").over(of_account) == F.col("n") - 1)
    held = _per_extract(stage).where(F.col("values").eqNullSafe(F.col("greatest"))).join(F.broadcast(extracts), "extract_ts")
    periods = held.withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)) \
        .withColumn("period", F.sum("starts").over(of_account))
    return periods.groupBy("account_no", "period").agg(
        F.min(F.struct("n", "extract_ts", "values")).alias("first"), F.max(F.struct("n", "next_ts")).alias("last")).select(
        "account_no", "first.values.*", F.col("first.extract_ts").alias("valid_from"), F.col("last.next_ts").alias("valid_to"))


def contradicting_rows(stage: DataFrame) -> DataFrame:
    """Rows of accounts that their extract holds with different values, each once."""
    doubtful = _per_extract(stage).where(~F.col("values").eqNullSafe(F.col("greatest"))).select("account_no", "extract_ts")
    return stage.join(doubtful, ["account_no", "extract_ts"], "left_semi").distinct()


def duplicate_accounts(spark: SparkSession, master: DataFrame) -> DataFrame:
    """Groups of active accounts that probably stand for the same customer.

    Accounts are linked by an equal name and country, or an equal email, whatever the
    case and the spaces around them; blank values link nothing. Links chain. Every
    account is linked to the smallest one that shares a value with it, so a value
    shared by very many accounts costs one link for each.
    """
    def value(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    person = F.when(value("name").isNotNull() & value("country").isNotNull(), F.struct(value("name").alias("a"), value("country").alias("b")))
    email = F.when(value("email").isNotNull(), F.struct(value("email").alias("a"), F.lit(None).cast("string").alias("b")))
    # A table of its own, so that both sides of the join read the same few columns.
    shared = write_new_table(spark, master.where(F.col("status") == STATUS_OK).select(
        "account_no", F.explode(F.array_compact(F.array(person, email))).alias("value"))
        .select("account_no", F.to_json("value").alias("value")), "account-values")
    smallest = shared.groupBy("value").agg(F.min("account_no").alias("b"), F.max("account_no").alias("greatest")).where("b < greatest")
    links = shared.join(smallest, "value").select(F.col("account_no").alias("a"), "b")
    groups = connected_components(spark, links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("account_no"), F.col("component").alias("group_id"), "accounts")


# ---------------------------------------------------------------- jobs

def account_history_job(spark: SparkSession, tables_root: str, output_path: str | None = None,
                        conflicts_path: str | None = None) -> DataFrame:
    """Write the history, and the rows left out of it as a table of their own."""
    stage = scan_table(spark, tables_root, "account_stage")
    write_new_table(spark, contradicting_rows(stage), "account_history_conflicts", conflicts_path)
    return write_new_table(spark, account_history(stage), "account_history", output_path)


def duplicate_accounts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return duplicate_accounts(spark, scan_table(spark, tables_root, "account_master"))
