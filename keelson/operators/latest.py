"""Picking the latest row per key without a window over a hot key.

A window partitioned by task puts every run of a heartbeat task into one
task. The operators here are aggregations instead: Spark combines them on the
map side, so a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.names import col
from keelson.operators.lookups import join_null_safe
from keelson.sources.sinks import write_new_table


def max_per_key(df: DataFrame, keys, value: str, alias: str | None = None) -> DataFrame:
    """Greatest ``value`` per key: one partial/final hash aggregation."""
    return df.groupBy(*keys).agg(F.max(col(value)).alias(alias or value))


def rows_at_max(df: DataFrame, keys, value: str) -> DataFrame:
    """Every row whose ``value`` equals the greatest among rows of its key.

    Ties and exact copies all stay. The greatest values, one row per key, are
    written first: Spark then knows their size, and broadcasts them when they are
    small, so that the rows themselves are not shuffled. Otherwise the semi join
    is keyed on the keys *and* the value, which spreads the rows of a hot key.
    Rows whose key is NULL belong together like any others.
    """
    keys = list(keys)
    best = write_new_table(df.sparkSession, max_per_key(df, keys, value).where(col(value).isNotNull()),
                           "greatest-per-key")
    return join_null_safe(df, best, keys + [value], "left_semi")


def latest_by(df: DataFrame, keys, order: list[Column | str],
              columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right,
    each ascending; NULL is lowest). Exact copies count as one row.

    Implemented as ``max(struct(order..., row...))`` per key, which Spark
    combines partially on the map side. ``order`` items may be expressions,
    e.g. ``-F.col("x")`` style negations or ``F.col("x").isNotNull()`` to put
    NULL last.
    """
    keys = list(keys)
    columns = list(columns or df.columns)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*[col(c) for c in columns]).alias("__row"))
    best = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("__best"))
    row = F.col("__best").getField("__row")
    return best.select(*[row.getField(c).alias(c) for c in columns])


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a TakeOrderedAndProject,
    which keeps only k rows per partition before the final merge."""
    return df.orderBy(*order).limit(k)


def join_latest_run(entities: DataFrame, runs: DataFrame, keys, id_col: str,
                    columns: list[str]) -> DataFrame:
    """Attach to each entity every run whose ``id_col`` is the highest of its
    keys (whatever version the entity has); entities that never ran keep
    NULLs. The highest id is found by aggregation and the runs are fetched by
    a semi join on keys and id, never by a window over a hot key."""
    keys = list(keys)
    latest = rows_at_max(runs, keys, id_col).select(*keys, *columns)
    return entities.join(latest, keys, "left")
