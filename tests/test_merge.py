"""Snapshot merge: hand-worked cases, properties and comparisons with SQL."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from keelson.operators.merge import merge_preview, merge_snapshot
from keelson.plans import replay, sync
from keelson.sources.sinks import bucket_count, write_table
from keelson.sources.tables import scan_table
from tests.oracle import rows_of_spark

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 15)
T = dt.datetime(2024, 2, 1)
AUDIT = dict(status_col="Status", added_col="Added", deleted_col="Deleted",
             modified_col="__ModifiedDate")
TGT_SCHEMA = "id INT, v STRING, Status STRING, Added TIMESTAMP, Deleted TIMESTAMP, " \
             "__ModifiedDate TIMESTAMP"


@pytest.fixture()
def worked(spark):
    """The worked example: unchanged, changed, gone, back again, still gone,
    new, and NULL keys on both sides."""
    source = spark.createDataFrame(
        [(1, "a"), (2, "B"), (4, "d"), (6, "f"), (None, "y")], "id INT, v STRING")
    target = spark.createDataFrame([
        (1, "a", "OK", T0, None, T1),
        (2, "b", "OK", T0, None, T1),
        (3, "c", "OK", T0, None, T1),
        (4, "d", "Deleted", T0, T1, T1),
        (5, "e", "Deleted", T0, T1, T1),
        (None, "x", "OK", T0, None, T1),
    ], TGT_SCHEMA)
    return source, target


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_worked_example_always(spark, worked):
    source, target = worked
    got = rows(merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT))
    assert got == [
        (1, "a", "OK", T0, None, T),
        (2, "B", "OK", T0, None, T),
        (3, "c", "Deleted", T0, T, T),
        (4, "d", "OK", T0, T1, T),
        (5, "e", "Deleted", T0, T, T),
        (6, "f", "OK", T, T, None),
        (None, "x", "Deleted", T0, T, T),
        (None, "y", "OK", T, T, None),
    ]


def test_worked_example_on_change(spark, worked):
    source, target = worked
    got = rows(merge_snapshot(source, target, ["id"], load_ts=T, stamps="on_change", **AUDIT))
    assert got == [
        (1, "a", "OK", T0, None, T1),
        (2, "B", "OK", T0, None, T),
        (3, "c", "Deleted", T0, T, T),
        (4, "d", "OK", T0, None, T),
        (5, "e", "Deleted", T0, T1, T1),
        (6, "f", "OK", T, None, T),
        (None, "x", "Deleted", T0, T, T),
        (None, "y", "OK", T, None, T),
    ]


def test_on_change_second_run_changes_nothing(spark, worked):
    # Holds for unique, non-NULL keys: a NULL key never matches, so such a
    # row would be soft-deleted by the next run.
    source, target = (df.filter(F.col("id").isNotNull()) for df in worked)
    once = merge_snapshot(source, target, ["id"], load_ts=T, stamps="on_change", **AUDIT)
    once = spark.createDataFrame(once.collect(), once.schema)
    later = T + dt.timedelta(days=1)
    twice = merge_snapshot(source, once, ["id"], load_ts=later, stamps="on_change", **AUDIT)
    assert rows(twice) == rows(once)


def test_upsert_only_leaves_missing_rows(spark, worked):
    source, target = worked
    got = {r[0]: tuple(r) for r in merge_snapshot(
        source, target, ["id"], load_ts=T, status_col="Status", added_col="Added",
        modified_col="__ModifiedDate", keep_cols=("Deleted",)).collect() if r[0] is not None}
    assert got[3] == (3, "c", "OK", T0, None, T1)
    assert got[5] == (5, "e", "Deleted", T0, T1, T1)
    assert got[4] == (4, "d", "OK", T0, T1, T)
    assert got[6] == (6, "f", "OK", T, None, None)


def test_preview_actions(spark, worked):
    source, target = worked
    got = sorted((r.action, r.target_status or "")
                 for r in merge_preview(source, target, ["id"], **AUDIT).collect())
    assert got == sorted([("update", "OK"), ("update", "OK"), ("delete", "OK"),
                          ("revive", "Deleted"), ("keep_deleted", "Deleted"),
                          ("insert", ""), ("delete", "OK"), ("insert", "")])


def test_properties_no_row_lost_and_sources_ok(spark, worked):
    source, target = worked
    out = merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT)
    assert out.count() == target.count() + 2
    keyed = out.filter(F.col("id").isin(1, 2, 4, 6))
    assert {r.Status for r in keyed.collect()} == {"OK"}


def test_empty_source_soft_deletes_everything(spark, worked):
    _, target = worked
    empty = spark.createDataFrame([], "id INT, v STRING")
    out = merge_snapshot(empty, target, ["id"], load_ts=T, **AUDIT)
    assert {r.Status for r in out.collect()} == {"Deleted"}
    assert out.count() == target.count()


def test_empty_target_inserts_everything(spark, worked):
    source, _ = worked
    empty = spark.createDataFrame([], TGT_SCHEMA)
    out = merge_snapshot(source, empty, ["id"], load_ts=T, **AUDIT)
    assert out.count() == 5
    assert {r.Status for r in out.collect()} == {"OK"}


def test_key_only_table(spark):
    source = spark.createDataFrame([(1,), (3,)], "id INT")
    target = spark.createDataFrame([(1, "OK"), (2, "OK")], "id INT, Status STRING")
    got = sorted(tuple(r) for r in merge_snapshot(
        source, target, ["id"], load_ts=T, status_col="Status", deleted_col="Deleted").collect())
    assert got == [(1, "OK"), (2, "OK"), (3, "OK")]


def test_composite_key_and_reordered_source(spark):
    target = spark.createDataFrame([(1, "a", 10.0, "OK"), (1, "b", 20.0, "OK")],
                                   "k1 INT, k2 STRING, amount DOUBLE, Status STRING")
    source = spark.createDataFrame([(30.0, "b", 1), (5.0, "c", 1)],
                                   "amount DOUBLE, k2 STRING, k1 INT")
    got = sorted(tuple(r) for r in merge_snapshot(
        source, target, ["k1", " k2"], load_ts=T, status_col="Status",
        deleted_col="Deleted").collect())
    assert got == [(1, "a", 10.0, "OK"), (1, "b", 30.0, "OK"), (1, "c", 5.0, "OK")]


def test_duplicate_source_key_that_matches_fails(spark, worked):
    _, target = worked
    source = spark.createDataFrame([(1, "a"), (1, "other")], "id INT, v STRING")
    with pytest.raises(Exception, match="matched more than once"):
        merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT).collect()


def test_duplicate_unmatched_source_rows_are_all_inserted(spark, worked):
    _, target = worked
    source = spark.createDataFrame([(7, "p"), (7, "q"), (7, "q")], "id INT, v STRING")
    out = merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT)
    assert sorted(r.v for r in out.filter("id = 7").collect()) == ["p", "q"]


def test_source_column_check(spark, worked):
    _, target = worked
    extra = spark.createDataFrame([(1, "a", 1)], "id INT, v STRING, w INT")
    with pytest.raises(ValueError, match="extra"):
        merge_snapshot(extra, target, ["id"], load_ts=T, **AUDIT)
    missing = spark.createDataFrame([(1,)], "id INT")
    with pytest.raises(ValueError, match="missing"):
        merge_snapshot(missing, target, ["id"], load_ts=T, **AUDIT)


@pytest.mark.parametrize("left_out", ["status_col", "added_col", "deleted_col", "modified_col"])
def test_each_audit_column_can_be_left_out(spark, worked, left_out):
    source, target = worked
    audit = dict(AUDIT)
    dropped = audit.pop(left_out)
    out = merge_snapshot(source, target.drop(dropped), ["id"], load_ts=T, **audit)
    assert out.count() == 8
    assert dropped not in out.columns


def test_protected_columns_kept_and_null_on_insert(spark):
    target = spark.createDataFrame([(1, "a", "note", "OK")], "id INT, v STRING, _n STRING, Status STRING")
    source = spark.createDataFrame([(1, "b"), (2, "c")], "id INT, v STRING")
    got = sorted(tuple(r) for r in merge_snapshot(
        source, target, ["id"], load_ts=T, status_col="Status").collect())
    assert got == [(1, "b", "note", "OK"), (2, "c", None, "OK")]


def test_collated_keys_match_ignoring_case_and_trailing_spaces(spark):
    target = spark.createDataFrame([("A01", "x", "OK")], "k STRING, v STRING, Status STRING")
    source = spark.createDataFrame([("a01  ", "y"), ("B02", "z")], "k STRING, v STRING")
    got = sorted(tuple(r) for r in merge_snapshot(
        source, target, ["k"], load_ts=T, status_col="Status",
        key_collation="UTF8_LCASE_RTRIM").collect())
    assert got == [("A01", "y", "OK"), ("B02", "z", "OK")]
    two_targets = spark.createDataFrame([("A01", "x", "OK"), ("a01", "w", "OK")],
                                        "k STRING, v STRING, Status STRING")
    with pytest.raises(Exception, match="matched more than once"):
        merge_snapshot(source, two_targets, ["k"], load_ts=T, status_col="Status",
                       key_collation="UTF8_LCASE_RTRIM").collect()


def test_many_rows_without_a_key_match_nothing(spark):
    source = spark.createDataFrame([(None, f"v{i}") for i in range(200)] + [("k", "new")], "id STRING, v STRING")
    target = spark.createDataFrame([(None, f"v{i}", "OK", T0, None, T1) for i in range(200)] + [("k", "old", "OK", T0, None, T1)],
                                   TGT_SCHEMA.replace("id INT", "id STRING"))
    merged = merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT)
    assert merged.count() == 401 and merged.where("id is null and Status = 'Deleted'").count() == 200
    assert [r.v for r in merged.where("id = 'k'").collect()] == ["new"]


def test_master_stored_by_key_is_not_shuffled_again(spark, sf0001):
    name = f"master_{uuid.uuid4().hex}"
    first = sync.keyed_snapshot_merge_job(spark, sf0001, f"{name}_1", buckets=8)
    stage, master = (scan_table(spark, sf0001, t) for t in ("account_stage", "account_master"))
    assert rows_of_spark(first) == rows_of_spark(sync.snapshot_merge(stage, master))
    merged = sync.snapshot_merge(stage, first, T, master_buckets=8)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 1 and "Bucketed: true" in plan
    second = sync.keyed_snapshot_merge_job(spark, sf0001, f"{name}_2", f"{name}_1", load_ts=T)
    assert bucket_count(spark, f"{name}_2") == 8
    assert rows_of_spark(second) == rows_of_spark(sync.snapshot_merge(stage, spark.createDataFrame(first.collect(), first.schema), T))
    with pytest.raises(Exception, match="already exists"):
        sync.keyed_snapshot_merge_job(spark, sf0001, f"{name}_2", f"{name}_1")


def test_write_refuses_existing_path(spark, worked, scratch_dir):
    source, target = worked
    path = os.path.join(scratch_dir, "merged")
    write_table(merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT), path)
    with pytest.raises(Exception):
        write_table(merge_snapshot(source, target, ["id"], load_ts=T, **AUDIT), path)


def test_two_merges_chain_through_disk(spark, sf001, scratch_dir):
    stage, master = sync._tables(spark, sf001)
    first = sync.replay_extracts(spark, stage, master, "chain-check")
    assert first.count() >= master.count()
    assert replay.snapshot_replay_job(spark, sf001).count() == first.count()


def test_replay_of_one_extract_equals_merge(spark, sf001):
    stage, master = sync._tables(spark, sf001)
    ts = sync.latest_extract_ts(stage)
    one = stage.filter(F.col("extract_ts") == F.lit(ts))
    replayed = sync.replay_extracts(spark, one, master, "one-extract")
    merged = sync.snapshot_merge(stage, master)
    assert sorted(map(tuple, replayed.collect()), key=str) == \
        sorted(map(tuple, merged.collect()), key=str)


SYNC_SQL = ["snapshot_merge", "snapshot_merge_on_change", "snapshot_upsert_only",
            "collated_snapshot_merge", "merge_preview", "merge_action_counts",
            "merge_key_conflicts", "snapshot_changes"]
