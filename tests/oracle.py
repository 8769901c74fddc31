"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["task_version", "task_definition", "task_exec", "data_connection", "code_list",
          "account_stage", "account_master", "api_response", "job_poll", "factory_run",
          "cloud_subscription", "cloud_resource", "check_history"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(folder: str, sql: str) -> Counter:
    con = duck(folder)
    try:
        return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, folder: str, sql: str, columns_must_match: bool = True) -> int:
    """Assert equal multisets of rows; return the row count."""
    got = rows_of_spark(df)
    con = duck(folder)
    try:
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        want = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    finally:
        con.close()
    if columns_must_match:
        assert df.columns == cols, (df.columns, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
