"""Connected components of a graph given as a DataFrame of links.

Every round points each node at the smallest of itself and its neighbours and
replaces links by links between those targets, which shrinks the graph by a
constant factor. Rounds run until no link is left; the chain of targets then
gives each node's group. All steps are joins and aggregations on written
tables, so lost executors cost one step, and a node with very many links is
split by adaptive execution instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.sinks import write_new_table

#: Rounds that follow the order of ids, which resolves stars at once; later
#: rounds use a random order, so long chains in id order also shrink quickly.
_ORDERED_ROUNDS = 2


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Groups of the nodes of ``links (a, b)``, numbers or texts.

    Returns ``(node, component)`` for every node that has a link to another
    one; ``component`` is the smallest node of the group. Repeated links,
    either direction, self links and null ends are allowed; the last two link
    nothing.
    """
    edges = write_new_table(spark, links.select("a", "b").where("a <> b"), "links")
    targets = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = (lambda c: F.col(c)) if len(targets) < _ORDERED_ROUNDS else \
            (lambda c, salt=len(targets): F.xxhash64(F.lit(salt), F.col(c)))
        nearest = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("id"))).alias("other"))
        own = F.struct(rank("node").alias("rank"), F.col("node").alias("id"))
        step = write_new_table(spark, nearest.select(
            "node", F.least(own, "other")["id"].alias("target")), "link-targets")
        targets.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("target").alias("new_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("target").alias("new_b"))
        edges = write_new_table(
            spark,
            edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "links")
    if not targets:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = targets[0]
    for step in targets[1:]:
        onward = step.select(F.col("node").alias("target"), F.col("target").alias("next"))
        groups = groups.join(onward, "target", "left").select(
            "node", F.coalesce("next", "target").alias("target"))
    groups = write_new_table(spark, groups, "link-groups")
    smallest = write_new_table(
        spark, groups.groupBy("target").agg(F.min("node").alias("component")), "link-groups")
    return groups.join(smallest, "target").select("node", "component")
