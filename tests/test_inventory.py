"""Cloud inventory: JSON text, flat tables, XML, quarantine and estimates."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from keelson.operators.flatten import sanitize_column_names, to_flat_table
from keelson.plans import inventory, reference_sql
from tests.oracle import assert_same, rows_of_sql

RES = ("subscription_id STRING, resource_group_name STRING, name STRING, resource_id STRING, "
       "resource_type STRING, location STRING, kind STRING, tags MAP<STRING, STRING>, "
       "sku STRUCT<name: STRING, tier: STRING, capacity: INT>, zones ARRAY<STRING>, "
       "created_time TIMESTAMP")


def resources(spark):
    # Resource rows are made up for the tests.
    return spark.createDataFrame([
        ("s1", "RG", "a", "id-a", "Microsoft.Web/sites", "eu", None,
         {"b": 'Team "Blue"', "A": "x", "ünit": "", "data.class": "p"},
         ("P1", None, 2), ["1", "3"], dt.datetime(2025, 1, 1)),
        ("s1", "rg", "b", "id-b", "Microsoft.Sql/servers", "eu", "k", {}, None, None, None),
        ("s9", "rg", "c", "id-c", "Microsoft.Sql/servers", "eu", "k", None, (None, None, None),
         [], None),
    ], RES)


def test_tags_sorted_compact_and_escaped(spark):
    flat = {r.resource_id: r for r in to_flat_table(resources(spark)).collect()}
    assert flat["id-a"].tags == '{"A":"x","b":"Team \\"Blue\\"","data.class":"p","ünit":""}'
    assert flat["id-b"].tags == "{}"
    assert flat["id-c"].tags is None
    assert flat["id-a"].sku == '{"name":"P1","capacity":2}'
    assert flat["id-c"].sku == "{}"
    assert flat["id-a"].zones == '["1","3"]'
    assert flat["id-c"].zones == "[]"


def test_flat_table_matches_python_json(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/cloud_resource.parquet")
    flat = to_flat_table(raw).collect()
    assert len(flat) == raw.count()

    def enc(v):
        return None if v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    for r, f in zip(raw.collect(), flat):
        tags = None if r.tags is None else dict(sorted(r.tags.items()))
        sku = None if r.sku is None else {k: v for k, v in r.sku.asDict().items() if v is not None}
        assert (enc(tags), enc(sku), enc(r.zones)) == (f.tags, f.sku, f.zones)


def test_dots_in_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` INT, c INT")
    assert sanitize_column_names(df).columns == ["a_b", "c"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` INT, a_b INT")
    with pytest.raises(ValueError):
        sanitize_column_names(clash)


def test_inventory_keeps_known_subscriptions_only(spark):
    subs = spark.createDataFrame([("s1", "one", "Enabled")],
                                 "subscription_id STRING, subscription_name STRING, state STRING")
    ts = dt.datetime(2026, 7, 1)
    inv = inventory.resource_inventory(resources(spark), subs, ts).collect()
    assert sorted(r.ResourceId for r in inv) == ["id-a", "id-b"]
    assert {r.LoadDate for r in inv} == {ts}
    missing = inventory.resources_missing_subscription(resources(spark), subs).collect()
    assert [r.resource_id for r in missing] == ["id-c"]
    untagged = inventory.untagged_resources(resources(spark)).collect()
    assert sorted(r.resource_id for r in untagged) == ["id-b", "id-c"]


def test_zones_as_xml(spark):
    xml = {r.resource_id: r.zones_xml for r in inventory.resources_xml(resources(spark)).collect()}
    assert "<Zone>1</Zone>" in xml["id-a"] and "<Zone>3</Zone>" in xml["id-a"]
    assert xml["id-b"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_counts_within_tolerance(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in inventory.approx_resource_counts_job(spark, root).collect()}
    want = rows_of_sql(root, reference_sql("approx_resource_counts"))
    assert set(got) == {k[:2] for k in want}
    for sub, typ, exact in want:
        assert abs(got[(sub, typ)] - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("name", ["untagged_resources", "resources_missing_subscription"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inventory_jobs_match_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert assert_same(getattr(inventory, f"{name}_job")(spark, root), root,
                       reference_sql(name)) > 0


def test_inventory_job_writes_one_load_time(spark, sf001):
    ts = dt.datetime(2026, 7, 1, 12)
    inv = inventory.resource_inventory_job(spark, sf001, load_ts=ts)
    assert inv.select("LoadDate").distinct().collect()[0][0] == ts
    assert inv.count() > 0
