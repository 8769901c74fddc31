"""Saved-response checks: parsing rules and comparisons with SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions.status import with_job_status
from keelson.plans import reference_sql, responses
from keelson.sources import responses as R
from tests.oracle import rows_of_sql

SCHEMA = "response_id BIGINT, endpoint STRING, company STRING, fetched_at TIMESTAMP, " \
         "http_status INT, body STRING"
D = dt.datetime(2025, 1, 1)


def saved(spark, rows):
    # Response bodies below are made up for the tests.
    return spark.createDataFrame([(i, e, c, D, s, b) for i, (e, c, s, b) in enumerate(rows)],
                                 SCHEMA)


def test_odata_names_ignore_case_and_bad_bodies_give_nothing(spark):
    api = saved(spark, [
        ("customers", "A", 200, '{"value": [{"@odata.etag": "x", "number": "007", '
                                '"DisplayName": "Caf\\u00e9", "EMail": ""}, '
                                '{"number": "008", "displayname": "B", "email": null}]}'),
        ("customers", "A", 200, '{"value": [{"number": "009"'),
        ("customers", "A", 500, '{"error": {"code": "500"}}'),
        ("customers", "A", 200, "<html>gateway</html>"),
    ])
    rows = sorted((r.number, r.displayname, r.email) for r in
                  responses.odata_records(api).collect())
    assert rows == [("007", "Café", ""), ("008", "B", None)]
    blank = responses.missing_email_check(api).collect()
    assert [(r.number, r.email) for r in blank] == [("007", "")]


def test_query_result_uses_first_table_only(spark):
    body = ('{"results": [{"tables": [{"rows": [{"Sheet[SalesOrderId]": 1, "Sheet[Quantity]": 42,'
            ' "Sheet[LineTotal]": 0.5}, {"Sheet[SalesOrderId]": 2, "Sheet[Quantity]": 42}]},'
            ' {"rows": [{"Sheet[SalesOrderId]": 3, "Sheet[Quantity]": 42}]}]}]}')
    api = saved(spark, [("salesLines", None, 200, body), ("salesLines", None, 200, body)])
    assert responses.query_result_rows(api).count() == 4
    got = sorted((r.SalesOrderId, r.LineTotal) for r in
                 responses.low_value_line_check(api).collect())
    assert got == [(1, 0.5), (1, 0.5), (2, None), (2, None)]


def test_completeness_of_query_results_with_any_columns(spark, scratch_dir):
    def body(rows):
        return f'{{"results": [{{"tables": [{{"rows": [{rows}]}}, {{"rows": [{{"Other": 1}}]}}]}}]}}'

    api = saved(spark, [
        ("stock", "A", 200, body('{"T[Qty]": 12.00000000000000000005, "[Qty]": "", "Note": " "}, {"T[Qty]": null}')),
        ("stock", "A", 200, body('{"T[Place]": {"bin": 1}}, {}')),
        ("stock", "A", 500, body('{"T[Lost]": 1}')),
        ("stock", "A", 200, body('{"T[Lost]": 1}') + " trailing"),
        ("stock", "A", 200, '{"results": []}'),
        (None, "A", 200, body('{"T[Qty]": ""}')),
        ("empty", "A", 200, body("")),
        ("customers", "A", 200, '{"value": [{"number": "1"}]}'),
    ])
    records = responses.any_query_result_rows(api)
    counts = responses.query_result_completeness(records)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted([
        ("stock", "T[Qty]", "Qty", 4, 3, 0), ("stock", "[Qty]", "Qty", 4, 3, 1),
        ("stock", "Note", "Note", 4, 3, 0), ("stock", "T[Place]", "Place", 4, 3, 0),
        (None, "T[Qty]", "Qty", 1, 0, 1)], key=str)
    paths = responses.write_query_results(records, counts, scratch_dir)
    assert set(paths) == {"stock", None}
    table = spark.read.parquet(paths["stock"])
    assert sorted(table.columns) == ["Note", "Place", "T[Qty]", "[Qty]"]
    assert table.count() == 4
    assert [r[0] for r in table.select("`T[Qty]`").dropna().collect()] == ["12.00000000000000000005"]
    assert [r[0] for r in table.select("Place").dropna().collect()] == ['{"bin":1}']


def test_vendor_values(spark):
    vendor = '{"No_": "V1", "Name": "N", "Contact": "", "Currency Code": null}'
    api = saved(spark, [("vendors", "A", 200, f"[{vendor}, {vendor}]"),
                        ("vendors", "A", 404, f"[{vendor}]"), ("vendors", "A", 200, "[]")])
    got = [tuple(r) for r in responses.vendor_records(api).collect()]
    assert got == [(0, "A", "V1", "N", None, None, "", None, None)] * 2


def test_item_prices_keep_twenty_digits(spark):
    body = '[\n {"No_": "01", "Description": "x", "Unit Price": 2.04000000000000003553,' \
           ' "Unit Cost": 0, "Vendor No_": ""}\n]'
    api = saved(spark, [("items", None, 200, body)])
    row = responses.price_list_items(api).first()
    assert str(row["Unit Price"]) == "2.04000000000000003553"
    assert row["No_"] == "01"
    assert responses.blank_vendor_item_check(api).count() == 1


def test_error_summary_shapes(spark):
    api = saved(spark, [
        ("customers", "A", 401, '{"error": {"code": "401", "message": "no"}}'),
        ("customers", "A", 500, '{"error": "plain"}'),
        ("customers", "A", 502, "Bad Gateway"),
        ("customers", "A", 200, '{"value": []}'),
    ])
    got = sorted((r.http_status, r.error_code, r.message) for r in
                 responses.api_error_responses(api).collect())
    assert got == [(401, "401", "no"), (500, None, None), (502, None, None)]


def test_exception_run_equals_the_four_checks(spark, sf001, scratch_dir):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    run = responses.dq_exception_run_job(spark, sf001, load_ts=ts,
                                         exceptions_path=f"{scratch_dir}/exceptions")
    assert {r.load_ts for r in run.select("load_ts").distinct().collect()} == {ts}
    got = sorted((r.check_name, r.record_id) for r in run.collect())
    want = []
    for name, key in (("missing_email_check", "number"), ("low_value_line_check", "SalesOrderId"),
                      ("blank_vendor_item_check", "No_"), ("zero_price_item_check", "No_")):
        rows = rows_of_sql(sf001, f'SELECT CAST("{key}" AS VARCHAR) FROM ({reference_sql(name)})')
        want += [(name, r[0]) for r in rows.elements()]
    assert got == sorted(want)


RESPONSE_SQL = ["odata_records", "missing_email_check", "query_result_rows",
                "query_result_completeness", "low_value_line_check", "price_list_items", "blank_vendor_item_check",
                "zero_price_item_check", "api_error_responses", "company_list"]


def test_user_checks_run(spark, sf001):
    assert responses.custom_exception_rows_job(spark, sf001).count() > 0
    cols = responses.computed_columns_job(spark, sf001)
    assert {"email_domain", "has_usable_email"} <= set(cols.columns)
    assert cols.filter(F.col("email_domain").isNotNull()).count() > 0


def test_only_whole_json_bodies_of_the_right_shape_give_rows(spark):
    record = '{"number": "1", "displayName": "A"}'
    bodies = [f'{{"value": [{record}]}}', f'{{"value": [{record}]}} trailing', f'{{"value": [{record}]}} {{}}', "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(F.size(F.coalesce(R.odata_records(F.col("body")), F.array()))).collect()] == [1, 0, 0, 0, 0]
    items = spark.createDataFrame([('[{"No_": "7"}]',), ('{"error": "no"}',)], "body string")
    found = items.select(F.inline(R.json_array_records(F.col("body"), R.ITEM_SCHEMA))).collect()
    assert [r["No_"] for r in found] == ["7"]
    polls = spark.createDataFrame([('{"status": "Failed", "endTimeUtc": "12:30"}',), ('{"status": "Failed"} x',)], "body string")
    first, second = (r.job_status for r in with_job_status(polls).collect())
    assert (first.status, first.end_time, second) == ("Failed", None, None)
