"""Saved HTTP responses to typed rows.

``api_response`` keeps one row per saved response with its raw ``body``.
Bodies are parsed with ``from_json`` and a declared schema, never by
inference: inference reads the data twice, turns digit strings with leading
zeros into numbers and money with 20 fractional digits into doubles.

The builders here return *Columns* holding an array of records per response,
so one scan of ``api_response`` can feed several checks. A body that is not
valid JSON of the expected shape (cut short, HTML error page, other shape)
parses to NULL and gives no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.names import col
from keelson.functions.status import whole_json

#: Customer properties reported by the checks; the wire spelling of the
#: names varies (``displayName``, ``displayname``, ``EMail``), so they are
#: matched ignoring case.
CUSTOMER_FIELDS = ("number", "displayname", "type", "country", "email")

#: Columns of one row of a tabular query result, with their table prefix.
SALES_LINE_FIELDS = {"SalesOrderId": ("Sheet[SalesOrderId]", "bigint"),
                     "Quantity": ("Sheet[Quantity]", "double"),
                     "LineTotal": ("Sheet[LineTotal]", "double")}

ITEM_SCHEMA = T.StructType([
    T.StructField("No_", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Unit Price", T.DecimalType(38, 20)),
    T.StructField("Unit Cost", T.DecimalType(38, 20)),
    T.StructField("Vendor No_", T.StringType()),
])

VENDOR_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "No_", "Name", "Address", "City", "Contact", "Territory Code", "Currency Code")])

COMPANY_SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                               T.StructField("name", T.StringType())])

_ODATA_MAPS = T.StructType([T.StructField(
    "value", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])


def property_ci(record: Column, name: str) -> Column:
    """Value of property ``name`` of a ``map<string,string>`` record, matching
    the name ignoring case; the first match in document order wins."""
    hits = F.filter(F.map_entries(record), lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.get(hits, 0)["value"]


def parsed_body(body: Column, kind: T.DataType) -> Column:
    """The body as a value of ``kind``, or NULL unless all of its text is one
    such JSON value. It is read as the only element of an array, since the
    parser would take a single object for a list of one."""
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(kind))
    return F.when(whole_json(body).isNotNull() & (F.size(elements) == 1), F.get(elements, 0))


def odata_records(body: Column, fields=CUSTOMER_FIELDS) -> Column:
    """Elements of the ``value`` array of an OData collection, as structs of
    ``fields`` (names matched ignoring case; properties such as
    ``@odata.etag`` that are not asked for are dropped). String values are
    unescaped; missing or JSON-null properties give NULL."""
    parsed = parsed_body(body, _ODATA_MAPS)
    return F.transform(parsed["value"], lambda rec: F.struct(
        *[property_ci(rec, f).alias(f) for f in fields]))


def query_result_rows(body: Column) -> Column:
    """Rows of the first table of the first result of a tabular query
    response, with the ``Table[...]`` prefix removed from the names."""
    row = ", ".join(f"`{wire}`: {typ}" for wire, typ in SALES_LINE_FIELDS.values())
    parsed = parsed_body(body, T.StructType.fromDDL(
        f"results array<struct<tables: array<struct<rows: array<struct<{row}>>>>>>"))
    rows = F.get(F.get(parsed["results"], 0)["tables"], 0)["rows"]
    return F.transform(rows, lambda r: F.struct(
        *[r[wire].alias(name) for name, (wire, _) in SALES_LINE_FIELDS.items()]))


def result_row_maps(body: Column) -> Column:
    """Rows of the first table of the first result of a tabular query
    response whose columns are not known beforehand: one map per row from
    property name to its value as text (NULL for a JSON null). Numbers are
    read as variants, which keep decimals exact where text would round them."""
    parsed = parsed_body(body, T.StructType.fromDDL(
        "results array<struct<tables: array<struct<rows: array<map<string, variant>>>>>>"))
    rows = F.get(F.get(parsed["results"], 0)["tables"], 0)["rows"]
    return F.transform(F.filter(rows, lambda r: r.isNotNull()),
                       lambda r: F.transform_values(r, lambda _, v: v.cast("string")))


def json_array_records(body: Column, schema: T.StructType) -> Column:
    """Elements of a top-level JSON array (pretty-printed or not)."""
    return parsed_body(body, T.ArrayType(schema))


def value_array_records(body: Column, schema: T.StructType) -> Column:
    """Elements of the ``value`` array of a JSON object."""
    wrapped = T.StructType([T.StructField("value", T.ArrayType(schema))])
    return parsed_body(body, wrapped)["value"]


def ok_responses(api_response: DataFrame, endpoint: str) -> DataFrame:
    """Successful (HTTP 200) responses of one endpoint."""
    return api_response.filter((F.col("endpoint") == F.lit(endpoint))
                               & (F.col("http_status") == F.lit(200)))


def explode_records(df: DataFrame, records: Column, keep: list[str]) -> DataFrame:
    """One row per record, keeping context columns ``keep`` of the response."""
    return df.select(*[col(k) for k in keep], F.inline(records))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array of flat records (pretty-printed),
    one row per element, parsed with ``schema``. A multi-line file is read by
    one task, so parallelism comes from the number of files."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
