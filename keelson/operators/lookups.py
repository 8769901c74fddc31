"""Lookup joins used by the reports.

Lookups are left joins, so an unmatched row keeps NULLs. No broadcast hints:
adaptive execution measures each lookup side at run time and broadcasts it
only when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
bigger sides stay sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.names import col


def code_labels(code_list: DataFrame, domain: str, code_alias: str,
                label_alias: str) -> DataFrame:
    """``(code, label)`` pairs of one domain of the shared code list."""
    return (code_list.filter(F.col("domain") == F.lit(domain))
            .select(F.col("code").alias(code_alias), F.col("label").alias(label_alias)))


def join_lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                columns: list[str]) -> DataFrame:
    """Add ``columns`` of ``dim`` to ``df`` where ``df[left_on] = dim[right_on]``;
    rows without a match keep NULLs and rows with several matches repeat."""
    d = dim.select(col(right_on).alias("__lk"), *[col(c) for c in columns])
    return df.join(d, col(left_on) == F.col("__lk"), "left").drop("__lk")


def join_roles(df: DataFrame, dim: DataFrame, key: str, roles: dict[str, str],
               columns: list[str]) -> DataFrame:
    """Join ``dim`` once per role: ``roles`` maps a column of ``df`` to the
    prefix given to ``dim``'s columns for that role."""
    out = df
    for left_on, prefix in roles.items():
        renamed = dim.select(col(key), *[col(c).alias(prefix + c) for c in columns])
        out = join_lookup(out, renamed, left_on, key, [prefix + c for c in columns])
    return out


def join_null_safe(df: DataFrame, other: DataFrame, keys, how: str) -> DataFrame:
    """Join on columns of the same names, with NULL equal to NULL. The result has
    the columns of ``df`` and, unless it is a semi or anti join, the others of ``other``."""
    renamed = other.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    equal = [col(k).eqNullSafe(col(f"__right_{k}")) for k in keys]
    return df.join(renamed, equal, how).drop(*(f"__right_{k}" for k in keys))


def collapse_by_max(df: DataFrame, keys, cols) -> DataFrame:
    """One row per key with each column's maximum taken separately, so the
    values of one output row may come from different input rows."""
    return df.groupBy(*[col(k) for k in keys]).agg(*[F.max(col(c)).alias(c) for c in cols])


def join_versioned(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join two versioned entities on id and version (and any other keys)."""
    return left.join(right, on, how)


def join_filtered(df: DataFrame, dim: DataFrame, cond, where) -> DataFrame:
    """Left join where constant conditions limit only the right side (they
    belong in ``ON``, not ``WHERE``): the dimension is filtered first, so no
    left row is lost."""
    return df.join(dim.filter(where), cond, "left")


def slot_pairs(items, slot_field: str, slots=(1, 2), names=("d1", "d2")):
    """Per row: every pair of an element in the first slot and one in the
    second slot of an array of structs, with NULL for a slot that has no
    element (one all-NULL pair when neither has). Other slots are ignored.
    Built with ``filter``/``transform`` inside the row, so unlike one join per
    slot it needs no shuffle and keeps repeated slots apart."""
    first, second = slots

    def pick(slot):
        chosen = F.filter(F.coalesce(items, F.array()), lambda d: d[slot_field] == slot)
        return F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.lit(None)))

    return F.flatten(F.transform(pick(first), lambda a: F.transform(
        pick(second), lambda b: F.struct(a.alias(names[0]), b.alias(names[1])))))
