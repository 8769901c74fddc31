"""Small building blocks: projections, renames, JSON files, times, guards."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keelson.functions.names import col
from keelson.functions.times import shift_time, stamp_load_time
from keelson.operators.latest import join_latest_run, latest_by, top_k
from keelson.operators.lookups import join_roles, slot_pairs
from keelson.sources.responses import ITEM_SCHEMA, read_json_records


def test_json_array_files(spark, scratch_dir):
    # Made-up item list, pretty-printed as an ERP export would be.
    text = """[
  {"No_": "0042", "Description": "Bolt \\"M6\\"", "Unit Price": 1.10000000000000008882,
   "Unit Cost": 0, "Vendor No_": ""},
  {"No_": "A7", "Description": "\u00dcberrohr", "Unit Price": 0, "Unit Cost": 0,
   "Vendor No_": "V1"}
]"""
    path = os.path.join(scratch_dir, "items.json")
    with open(path, "w") as fh:
        fh.write(text)
    rows = read_json_records(spark, path, ITEM_SCHEMA).orderBy("No_").collect()
    assert [r["No_"] for r in rows] == ["0042", "A7"]
    assert str(rows[0]["Unit Price"]) == "1.10000000000000008882"
    assert rows[0]["Description"] == 'Bolt "M6"'
    assert rows[1]["Description"] == "Überrohr"


def test_times(spark):
    t = dt.datetime(2025, 3, 1, 12, 0)
    row = spark.range(1).select(stamp_load_time(t).alias("a"),
                                shift_time(stamp_load_time(t), days=-700).alias("b"),
                                shift_time(stamp_load_time(t), minutes=61).alias("c")).first()
    assert row.a == t
    assert row.b == t - dt.timedelta(days=700)
    assert row.c == t + dt.timedelta(minutes=61)


def test_latest_by_and_top_k(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 2, 5), ("b", 1, None)],
                               "k STRING, t INT, v INT")
    got = sorted(tuple(r) for r in latest_by(df, ["k"], [F.col("t")]).collect())
    assert got == [("a", 2, 5), ("b", 1, None)]
    assert [r.t for r in top_k(df, [F.col("t").desc(), F.col("k")], 2).collect()] == [2, 2]


def test_join_roles_and_latest_run(spark):
    people = spark.createDataFrame([(1, "ann"), (2, "bob")], "id INT, name STRING")
    tasks = spark.createDataFrame([(10, 1, 2), (11, 3, None)], "task INT, owner INT, cc INT")
    out = join_roles(tasks, people, "id", {"owner": "owner_", "cc": "cc_"}, ["name"])
    assert sorted(tuple(r) for r in out.select("task", "owner_name", "cc_name").collect()) == \
        [(10, "ann", "bob"), (11, None, None)]
    runs = spark.createDataFrame([(10, 7, "march"), (10, 9, "january"), (10, 9, "january")],
                                 "task INT, run INT, label STRING")
    latest = join_latest_run(tasks, runs, ["task"], "run", ["label"])
    assert sorted((r.task, r.label) for r in latest.collect()) == \
        [(10, "january"), (10, "january"), (11, None)]


def test_slot_pairs(spark):
    df = spark.createDataFrame([([(1, "a"), (2, "b"), (2, "c"), (3, "z")],), (None,)],
                               "d ARRAY<STRUCT<slot: INT, q: STRING>>")
    got = [sorted((p.d1.q if p.d1 else None, p.d2.q if p.d2 else None) for p in r.pairs)
           for r in df.select(slot_pairs(F.col("d"), "slot").alias("pairs")).collect()]
    assert got == [[("a", "b"), ("a", "c")], [(None, None)]]
