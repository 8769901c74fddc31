"""Data-quality checks over saved ERP and reporting API responses.

Each check turns the bodies of one endpoint into records and lists the
records that fail a rule. Parsing and filtering happen inside one projection
per response row: there is no shuffle, and no Python runs on the executors.
The entry job :func:`dq_exception_run` evaluates all checks in a single scan
of ``api_response``.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections import Counter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.names import col
from keelson.functions.times import stamp_load_time
from keelson.operators.filters import below, computed_columns, exception_rows, is_blank
from keelson.session import new_table_path, output_root, utc_now
from keelson.sources import responses as R
from keelson.sources.sinks import write_table
from keelson.sources.tables import scan_table


def odata_records(api_response: DataFrame) -> DataFrame:
    """One typed row per customer record of the saved OData responses."""
    ok = R.ok_responses(api_response, "customers")
    return R.explode_records(ok, R.odata_records(F.col("body")), ["response_id", "company"])


def missing_email_check(api_response: DataFrame) -> DataFrame:
    """Customer records whose email is exactly the empty string."""
    return exception_rows(odata_records(api_response), is_blank(F.col("email")),
                          list(R.CUSTOMER_FIELDS))


def query_result_rows(api_response: DataFrame) -> DataFrame:
    """Rows of the first table of each saved sales-line query result."""
    ok = R.ok_responses(api_response, "salesLines")
    return R.explode_records(ok, R.query_result_rows(F.col("body")), ["response_id"])


#: ``Table[Column]`` or ``[Column]``, the property names of tabular query results.
TABLE_PREFIX = r"(?s)^[^\[]*\[(.*)\]$"


def any_query_result_rows(api_response: DataFrame) -> DataFrame:
    """Result rows of the saved query results of every endpoint, whatever
    their columns: ``endpoint`` and ``record``, a map from property to text."""
    ok = api_response.filter(F.col("http_status") == F.lit(200))
    return ok.select("endpoint", F.explode(R.result_row_maps(F.col("body"))).alias("record"))


def query_result_completeness(records: DataFrame) -> DataFrame:
    """Missing values per endpoint and property of :func:`any_query_result_rows`.

    Every row also counts once under a NULL property, so one aggregation,
    combined before the shuffle, gives both the rows of an endpoint and the
    values of each property. The window sees one row per property.
    """
    text = F.lit(None).cast("string")
    row_itself = F.array(F.struct(text.alias("key"), text.alias("value")))
    counts = (records
              .select("endpoint", F.inline(F.concat(row_itself, F.map_entries("record"))))
              .groupBy("endpoint", F.col("key").alias("property"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("filled"),
                   F.count_if(is_blank(F.col("value"))).alias("blank_count")))
    row_count = F.max(F.when(F.col("property").isNull(), F.col("n"))) \
                 .over(Window.partitionBy("endpoint"))
    return (counts.withColumn("row_count", row_count)
            .filter(F.col("property").isNotNull())
            .select("endpoint", "property",
                    F.regexp_replace("property", TABLE_PREFIX, "$1").alias("column_name"),
                    "row_count", (F.col("row_count") - F.col("filled")).alias("null_count"),
                    "blank_count"))


def result_column_names(properties: list[str]) -> dict[str, str]:
    """Column name of each property: without its table prefix, unless another
    property would get the same name (ignoring case); those keep theirs whole."""
    short = {p: re.sub(TABLE_PREFIX, r"\1", p) for p in properties}
    uses = Counter(name.lower() for name in short.values())
    names, taken = {}, set()
    for p in sorted(properties):
        name = short[p] if short[p] and uses[short[p].lower()] == 1 else p or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[p] = name
    return names


def write_query_results(records: DataFrame, completeness: DataFrame, folder: str) -> dict:
    """Write the result rows of each endpoint as a table of text columns and
    return the table's path per endpoint. Only the endpoints and their column
    names, which ``completeness`` lists, pass through the driver."""
    properties: dict = {}
    for r in completeness.select("endpoint", "property").collect():
        properties.setdefault(r["endpoint"], []).append(r["property"])
    paths = {}
    for endpoint, names in properties.items():
        own = records.filter(F.col("endpoint").eqNullSafe(F.lit(endpoint)))
        table = own.select(*[F.col("record")[F.lit(p)].alias(name)
                             for p, name in result_column_names(names).items()])
        leaf = "no_endpoint" if endpoint is None else f"endpoint={quote(endpoint, safe='')}"
        paths[endpoint] = write_table(table, f"{folder}/{leaf}")
    return paths


def _low_value(rec: Column, below_total, quantity) -> Column:
    return below(rec["LineTotal"], below_total) & (rec["Quantity"] == F.lit(quantity))


def low_value_line_check(api_response: DataFrame, below_total: float = 1,
                         quantity: float = 42) -> DataFrame:
    """Sales lines with a total under ``below_total`` (missing counts as 0)
    and exactly ``quantity`` units."""
    rows = query_result_rows(api_response)
    return rows.filter(_low_value(F.struct("LineTotal", "Quantity"), below_total, quantity)) \
               .select("SalesOrderId", "Quantity", "LineTotal")


def price_list_items(api_response: DataFrame, above=None) -> DataFrame:
    """Items of the saved item lists, optionally only those priced above ``above``."""
    ok = R.ok_responses(api_response, "items")
    items = R.explode_records(ok, R.json_array_records(F.col("body"), R.ITEM_SCHEMA), [])
    if above is not None:
        items = items.filter(col("Unit Price") > F.lit(above))
    return items


def vendor_records(api_response: DataFrame) -> DataFrame:
    """Vendors of the saved vendor lists, with the response they came from."""
    ok = R.ok_responses(api_response, "vendors")
    return R.explode_records(ok, R.json_array_records(F.col("body"), R.VENDOR_SCHEMA),
                             ["response_id", "company"])


def blank_vendor_item_check(api_response: DataFrame) -> DataFrame:
    """Items whose vendor number is the empty string."""
    return exception_rows(price_list_items(api_response), is_blank(col("Vendor No_")),
                          ["No_", "Description"])


def zero_price_item_check(api_response: DataFrame, price=0) -> DataFrame:
    """Items whose unit price equals ``price`` (0 by default)."""
    return exception_rows(price_list_items(api_response), col("Unit Price") == F.lit(price),
                          ["No_", "Description", "Unit Price"])


def blank_vendor_contact_check(api_response: DataFrame) -> DataFrame:
    """Vendors with an empty contact or currency code: a user-defined check
    built from :func:`keelson.operators.filters.exception_rows`."""
    vendors = vendor_records(api_response)
    predicate = is_blank(col("Contact")) | is_blank(col("Currency Code"))
    return exception_rows(vendors, predicate,
                          ["response_id", "No_", "Name", "Contact", "Currency Code"])


def customer_contact_columns(api_response: DataFrame) -> DataFrame:
    """Customer records with derived columns, an example of user-supplied
    per-row expressions: the e-mail domain and whether the email is usable."""
    email = F.col("email")
    return computed_columns(odata_records(api_response), {
        "email_domain": F.when(F.instr(email, "@") > 0,
                               F.lower(F.substring_index(email, "@", -1))),
        "has_usable_email": F.coalesce(F.trim(email) != F.lit(""), F.lit(False)),
    })


def api_error_responses(api_response: DataFrame) -> DataFrame:
    """Failed calls with the error code and message of ``{"error": {...}}`` bodies."""
    err = R.parsed_body(F.col("body"), T.StructType.fromDDL("error struct<code: string, message: string>"))["error"]
    return api_response.filter(F.col("http_status") != F.lit(200)).select(
        "response_id", "endpoint", "company", "http_status",
        err["code"].alias("error_code"), err["message"].alias("message"),
        F.col("body").alias("raw_body"))


def company_list(api_response: DataFrame) -> DataFrame:
    """Companies named in the saved company-list responses."""
    ok = R.ok_responses(api_response, "companies")
    return R.explode_records(ok, R.value_array_records(F.col("body"), R.COMPANY_SCHEMA),
                             ["response_id"])


def dq_exceptions(api_response: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """All exceptions of the four standard checks, tagged by check name and
    load time, from one scan of the responses.

    Each response row yields an array of ``(check_name, record_id)`` pairs
    built only by the branch of its endpoint, then the array is exploded.
    """
    body = F.col("body")

    def tag(name: str, records: Column, keep, key) -> Column:
        return F.transform(F.filter(records, keep), lambda r: F.struct(
            F.lit(name).alias("check_name"), key(r).cast("string").alias("record_id")))

    customers = tag("missing_email_check", R.odata_records(body),
                    lambda r: is_blank(r["email"]), lambda r: r["number"])
    lines = tag("low_value_line_check", R.query_result_rows(body),
                lambda r: _low_value(r, 1, 42), lambda r: r["SalesOrderId"])
    # Items feed two checks; the body is parsed once and each item yields up
    # to two exception entries.
    items = R.json_array_records(body, R.ITEM_SCHEMA)
    item_checks = F.filter(F.flatten(F.transform(items, lambda r: F.array(
        F.when(is_blank(r["Vendor No_"]), F.struct(
            F.lit("blank_vendor_item_check").alias("check_name"),
            r["No_"].alias("record_id"))),
        F.when(F.coalesce(r["Unit Price"] == F.lit(0), F.lit(False)), F.struct(
            F.lit("zero_price_item_check").alias("check_name"),
            r["No_"].alias("record_id")))))), lambda e: e.isNotNull())
    found = (F.when(F.col("endpoint") == "customers", customers)
             .when(F.col("endpoint") == "salesLines", lines)
             .when(F.col("endpoint") == "items", item_checks))
    return (api_response
            .filter(F.col("endpoint").isin("customers", "salesLines", "items")
                    & (F.col("http_status") == F.lit(200)))
            .select(F.inline(found))
            .withColumn("load_ts", stamp_load_time(load_ts)))


# ---------------------------------------------------------------- jobs

def _responses(spark: SparkSession, tables_root: str) -> DataFrame:
    return scan_table(spark, tables_root, "api_response")


def odata_records_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return odata_records(_responses(spark, tables_root))


def missing_email_check_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return missing_email_check(_responses(spark, tables_root))


def query_result_rows_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return query_result_rows(_responses(spark, tables_root))


def query_result_completeness_job(spark: SparkSession, tables_root: str,
                                  results_path: str | None = None) -> DataFrame:
    """Write the rows of all saved query results as one table per endpoint
    (under ``<results_path>/tables``) and return, per column, how many values
    are missing. Bodies are parsed once, into ``<results_path>/records``."""
    path = results_path or new_table_path(spark, "query_results")
    rows = any_query_result_rows(_responses(spark, tables_root))
    records = spark.read.parquet(write_table(rows, f"{path}/records"))
    counts = spark.read.parquet(
        write_table(query_result_completeness(records), f"{path}/completeness"))
    write_query_results(records, counts, f"{path}/tables")
    return counts


def low_value_line_check_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return low_value_line_check(_responses(spark, tables_root))


def price_list_items_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return price_list_items(_responses(spark, tables_root))


def vendor_records_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return vendor_records(_responses(spark, tables_root))


def blank_vendor_item_check_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return blank_vendor_item_check(_responses(spark, tables_root))


def zero_price_item_check_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return zero_price_item_check(_responses(spark, tables_root))


def custom_exception_rows_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return blank_vendor_contact_check(_responses(spark, tables_root))


def computed_columns_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return customer_contact_columns(_responses(spark, tables_root))


def api_error_responses_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return api_error_responses(_responses(spark, tables_root))


def company_list_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return company_list(_responses(spark, tables_root))


def dq_exception_run_job(spark: SparkSession, tables_root: str, load_ts=None,
                         exceptions_path: str | None = None) -> DataFrame:
    """Run every response check in one job, add the exceptions to the exception
    table (default ``<output root>/keelson/dq_exceptions``) as a partition of
    their own, and return the rows of this run."""
    ts = load_ts or utc_now()
    path = exceptions_path or f"{output_root(spark)}/keelson/dq_exceptions"
    own = write_table(dq_exceptions(_responses(spark, tables_root), ts), f"{path}/run={uuid.uuid4().hex}")
    return spark.read.parquet(own)
