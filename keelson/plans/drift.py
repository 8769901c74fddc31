"""How the shape of saved API responses changes from month to month."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.sinks import write_new_table
from keelson.sources.tables import scan_table


def _not_json(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def value_types(body: str) -> set[tuple[str, str | None]]:
    """``(path, type)`` of every value in a JSON text; the type of null is None.

    ``$`` is the text's own value, ``$.a`` a property and ``$.a[]`` the elements of an
    array. A text that is not one whole JSON value has none.
    """
    try:  # objects become tuples of pairs, so that a repeated name keeps all its values
        value = json.loads(body, object_pairs_hook=tuple, parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("$", value)]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            kind = "object"
            left += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            kind = "array"
            left += [(path + "[]", inner) for inner in value]
        else:
            kind = {bool: "boolean", float: "number", str: "string"}.get(type(value))
        found.add((path, kind))
    return found


def _body_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct paths and types of the bodies of each batch, by endpoint and month."""
    names = ["endpoint", "month", "path", "type"]
    for batch in batches:
        endpoints, months, bodies = (batch.column(c).to_pylist() for c in ("endpoint", "month", "body"))
        found = {(e, m, *t) for e, m, b in zip(endpoints, months, bodies) for t in value_types(b)}
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.string(), pa.string()))], names=names)


def response_schema_drift(api_response: DataFrame) -> DataFrame:
    """Properties of each endpoint's successful responses that appear, vanish or change type.

    Each month is compared with the endpoint's last earlier month that has responses.
    ``old_types`` and ``new_types`` are the JSON types seen at a path, sorted and joined
    by commas; they are empty where only nulls were seen and NULL where the path is absent.
    Bodies that are not whole JSON do not count.

    Nested values of any depth are beyond SQL functions, so bodies are read in Python;
    what leaves it is each batch's distinct paths, not its values.
    """
    ok = api_response.where("http_status = 200 and body is not null and fetched_at is not null").select(
        "endpoint", F.trunc("fetched_at", "month").alias("month"), "body")
    types = write_new_table(api_response.sparkSession, ok.mapInArrow(
        _body_types, "endpoint string, month date, path string, type string").groupBy("endpoint", "month", "path").agg(
            F.array_join(F.sort_array(F.collect_set("type")), ",").alias("types")), "response-types")
    series = Window.partitionBy("endpoint").orderBy("month")
    months = types.where("path = '$'").select(
        "endpoint", "month", F.lag("month").over(series).alias("previous"), F.lead("month").over(series).alias("next"))
    placed = types.join(months.withColumnsRenamed({"endpoint": "of", "month": "at"}),
                        F.col("endpoint").eqNullSafe(F.col("of")) & (F.col("month") == F.col("at")))
    new = placed.where("previous is not null").select("endpoint", "month", "path", F.col("types").alias("new_types"))
    old = placed.where("next is not null").select("endpoint", F.col("next").alias("month"), "path", F.col("types").alias("old_types"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy("endpoint", "month", "path").agg(
        F.max("old_types").alias("old_types"), F.max("new_types").alias("new_types"))
    change = F.when(F.col("old_types").isNull(), "appeared").when(F.col("new_types").isNull(), "vanished") \
        .when(F.col("old_types") != F.col("new_types"), "retyped")
    return both.select("endpoint", "month", "path", change.alias("change"), "old_types", "new_types").where("change is not null")


def response_schema_drift_job(spark: SparkSession, tables_root: str) -> DataFrame:
    return response_schema_drift(scan_table(spark, tables_root, "api_response"))
