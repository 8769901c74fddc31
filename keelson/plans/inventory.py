"""Cloud resource inventory and governance checks.

``cloud_resource`` lists resources per subscription (some subscriptions hold
most of them); ``cloud_subscription`` is the list of known subscriptions.
Joins with the subscription list are plain equi-joins: adaptive execution
broadcasts the list when its measured size is small and otherwise splits the
partitions of a hot subscription.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.jsontext import array_to_xml, tags_to_json
from keelson.functions.times import stamp_load_time
from keelson.operators.filters import computed_columns
from keelson.operators.flatten import to_flat_table
from keelson.session import utc_now
from keelson.sources.sinks import write_new_table
from keelson.sources.tables import Catalog


def resource_inventory(resources: DataFrame, subscriptions: DataFrame,
                       load_ts: _dt.datetime) -> DataFrame:
    """Flat, timestamped snapshot of the resources of known subscriptions."""
    subs = subscriptions.select("subscription_id", "subscription_name")
    return resources.join(subs, "subscription_id", "inner").select(
        stamp_load_time(load_ts).alias("LoadDate"),
        F.col("subscription_name").alias("SubscriptionName"),
        F.col("subscription_id").alias("SubscriptionId"),
        F.col("resource_group_name").alias("ResourceGroupName"),
        F.col("name").alias("Name"),
        F.col("resource_id").alias("ResourceId"),
        F.col("resource_type").alias("ResourceType"),
        tags_to_json(F.col("tags")).alias("Tags"))


def resources_missing_subscription(resources: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Resources whose subscription is not in the list (the rows the inventory drops)."""
    return (resources.join(subscriptions.select("subscription_id"), "subscription_id",
                           "left_anti")
            .select("resource_id", "subscription_id", "resource_type"))


def untagged_resources(resources: DataFrame) -> DataFrame:
    """Resources with a NULL or empty tag map."""
    return (resources.filter(F.col("tags").isNull() | (F.size("tags") == 0))
            .select("resource_id", "subscription_id", "resource_type"))


def approx_resource_counts(resources: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct resources per subscription and type (HyperLogLog++
    sketches merged across partitions; relative standard error ``rsd``)."""
    return (resources.groupBy("subscription_id", "resource_type")
            .agg(F.approx_count_distinct("resource_id", rsd).alias("resources")))


def resources_xml(resources: DataFrame) -> DataFrame:
    """Array-valued resource properties (the zones) as XML text."""
    return resources.select("resource_id", "subscription_id",
                            array_to_xml(F.col("zones"), "Zone", "Zones").alias("zones_xml"))


def resource_derived_columns(resources: DataFrame) -> DataFrame:
    """Resources with user-style derived columns: provider namespace, tag count
    and a lower-cased resource group for case-insensitive grouping."""
    return computed_columns(resources.select("resource_id", "subscription_id",
                                             "resource_group_name", "resource_type", "tags"), {
        "provider": F.split_part(F.col("resource_type"), F.lit("/"), F.lit(1)),
        "tag_count": F.coalesce(F.size("tags"), F.lit(0)),
        "resource_group_key": F.lower(F.col("resource_group_name")),
    }).drop("tags")


# ---------------------------------------------------------------- jobs

def resource_inventory_job(spark: SparkSession, tables_root: str, load_ts=None,
                           output_path: str | None = None) -> DataFrame:
    """Build the inventory stamped with one load time and write it as a table."""
    c = Catalog(spark, tables_root)
    inv = resource_inventory(c["cloud_resource"], c["cloud_subscription"], load_ts or utc_now())
    return write_new_table(spark, inv, "resource_inventory", output_path)


def flat_resource_table_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return to_flat_table(Catalog(spark, tables_root)["cloud_resource"])


def resources_xml_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return resources_xml(Catalog(spark, tables_root)["cloud_resource"])


def untagged_resources_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return untagged_resources(Catalog(spark, tables_root)["cloud_resource"])


def resources_missing_subscription_job(spark: SparkSession, tables_root: str,
                                       output_path: str | None = None) -> DataFrame:
    """Write resources of unknown subscriptions to a quarantine table."""
    c = Catalog(spark, tables_root)
    q = resources_missing_subscription(c["cloud_resource"], c["cloud_subscription"])
    return write_new_table(spark, q, "resources_missing_subscription", output_path)


def approx_resource_counts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return approx_resource_counts(Catalog(spark, tables_root)["cloud_resource"])


def resource_derived_columns_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return resource_derived_columns(Catalog(spark, tables_root)["cloud_resource"])
