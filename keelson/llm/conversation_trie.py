"""A trie of conversation prefixes, with totals over its subtrees.

Conversations that open with the same turns share the nodes of those turns, so the
trie shows what a cache of shared prefixes saves. It is built by cutting at half depth:

1. Every conversation is cut in the middle of the greatest depth. The first half is
   named by a digest; second halves with the same name hang below the same node and
   form a forest. Upper trie and lower forests are cut again, all at the same time,
   until each piece is one turn. This takes the logarithm of the depth in steps, none
   of which needs a shuffle.
2. Equal names are one node. Totals then go up the same way: each lower forest's sum is
   grafted onto the node that it hangs from, deepest cuts last.

A node is combined on the map side, so a turn that opens a third of all conversations
is no burden. Names have 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.sinks import write_new_table

#: Ids of conversations that end at one node are joined in stretches of so many values.
ID_STRETCH = 65_536


def _digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def _name(above: Column, items: Column) -> Column:
    """Name of the node that a path of items leads to from a named node."""
    return F.aggregate(items, above, lambda name, item: _digest(F.concat(name, item["digest"])))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a path of items: an empty root, then one item for each turn."""
    def item(turn: Column) -> Column:
        content = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.struct(_digest(content.cast("binary")).alias("digest"),
                        F.regexp_count(turn["text"], F.lit("[^ \\t-\\r]+")).cast("long").alias("words"))

    root = F.struct(F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("words"))
    return conversations.select("conv_id", F.concat(F.array(root), F.transform("turns", item)).alias("items"))


def _pieces(paths: DataFrame, halves: list[int]) -> DataFrame:
    """Cut paths in half until each piece is one item.

    Returns for every turn of every conversation its depth, its node's name, the
    parent's, and ``cuts``: the nodes at which the path was cut above this piece.
    """
    rows = paths.select("conv_id", F.struct(
        F.lit(0).alias("depth"), F.lit(b"").alias("above"), F.array().cast("array<binary>").alias("cuts"), "items").alias("piece"))
    for half in halves:
        piece = F.col("piece")
        upper = F.slice(piece["items"], 1, half)
        rows = rows.withColumn("upper", F.struct(piece["depth"], piece["above"], piece["cuts"], upper.alias("items")))
        cut = F.col("cut")
        rows = rows.withColumn("cut", _name(piece["above"], F.col("upper.items")))
        lower = F.struct((piece["depth"] + half).alias("depth"), cut.alias("above"), F.array_append(piece["cuts"], cut).alias("cuts"),
                         F.slice(piece["items"], half + 1, F.greatest(F.size(piece["items"]) - half, F.lit(0))).alias("items"))
        both = F.when(F.size(piece["items"]) > half, F.array("upper", lower)).otherwise(F.array("upper"))
        rows = rows.select("conv_id", F.explode(both).alias("piece"))
    piece = F.col("piece")
    return rows.select("conv_id", piece["depth"].alias("depth"), _name(piece["above"], piece["items"]).alias("name"),
                       piece["above"].alias("parent"), piece["cuts"].alias("cuts"), piece["items"][0]["words"].alias("words"))


def _graft(values: DataFrame, halves: list[int]) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree.

    At each cut, widest first, the nodes below add their values to the node that they
    hang from, which passes them on at the next cuts.
    """
    for half in halves:
        below = F.col("depth").bitwiseAND(half) != 0
        left = F.when(below, F.slice("cuts", 2, F.greatest(F.size("cuts") - 1, F.lit(0)))).otherwise(F.col("cuts"))
        own = F.struct("name", F.struct("depth", left.alias("cuts")).alias("place"), "leaves", "saved")
        passed = F.struct(F.col("cuts")[0].alias("name"), F.lit(None).alias("place"), F.col("leaves"), F.col("saved"))
        values = values.select(F.inline(F.when(below, F.array(own, passed)).otherwise(F.array(own)))) \
            .groupBy("name").agg(F.max("place").alias("place"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")) \
            .select("name", "place.depth", "place.cuts", "leaves", "saved")
    return values.select("name", "leaves", "saved")


def _hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each name; rows are sorted by name and stretch."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for next_name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if next_name == name:
                digest.update(b",")
            else:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = next_name, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_pylist([{"name": n, "ends_sha256": d} for n, d in done])
    if name is not None:
        yield pa.RecordBatch.from_pylist([{"name": name, "ends_sha256": digest.hexdigest()}])


def _end_digests(paths: DataFrame) -> DataFrame:
    """``(name, ends_sha256)`` of the nodes at which conversations end.

    No task holds all ids of a node: they are joined in stretches and hashed as a stream.
    """
    ends = paths.select("conv_id", _name(F.lit(b""), F.col("items")).alias("name"))
    stretches = ends.groupBy("name", F.floor(F.col("conv_id") / ID_STRETCH).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return stretches.repartition("name").sortWithinPartitions("name", "stretch").select("name", "ids") \
        .mapInArrow(_hash_stretches, "name binary, ends_sha256 string")


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of ``conversations (conv_id, turns array<struct<role, text>>)``.

    A node stands for a sequence of first turns; the root, at depth 0, for none. Its
    members are the conversations that start with the sequence. Returns for each node:

    * ``conv_id``, the smallest member, ``depth``, and ``parent_conv_id``, the parent's
      smallest member (null for the root);
    * ``n_convs`` members, ``n_children``, and ``n_leaves`` without children in the subtree;
    * ``saved_tokens``: words in the last turn for every member but one, summed over the
      subtree, which is what need not be read again;
    * ``ends_sha256`` of the comma-joined ids of the members that end here.

    Ids are distinct; conversations without an id are left out. Without conversations
    there is no node.
    """
    paths = write_new_table(spark, _paths(conversations.where("conv_id is not null")), "conversation-paths")
    longest = paths.agg(F.max(F.size("items"))).first()[0] or 1
    halves = [1 << i for i in reversed(range((longest - 1).bit_length()))]
    nodes = write_new_table(spark, _pieces(paths, halves).groupBy("name", "parent", "depth", "cuts", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "conversation-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    counted = write_new_table(spark, nodes.join(children, "name", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "conversation-children")
    totals = _graft(counted.select(
        "name", "depth", "cuts", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), halves)
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(totals, "name").join(_end_digests(paths), "name", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
