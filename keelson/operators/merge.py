"""Snapshot merge: sync a table from a full extract.

``merge_snapshot`` returns the new state of a target table after applying a
source snapshot: matched keys are updated, new keys inserted and keys missing
from the snapshot soft-deleted (kept, with a status and audit stamps). Rows
are never physically removed.

Plan shape: one full outer sort-merge join on the merge key. The source is
hash-partitioned on the key once, then made distinct and counted per key;
both reuse that partitioning, so they add no shuffle. The target is shuffled
once, or not at all if it is stored in buckets by its keys. Each table is scanned
once. The check for keys matching more than once compares those per-key counts
row by row after the join, and one projection then writes every column for the
three cases (matched, target only, source only).

Column roles, worked out from the target schema:

* keys            - the merge key columns;
* audit columns   - status, added, deleted and modified stamps (each optional);
* protected       - columns whose name starts with ``_`` plus ``keep_cols``:
  carried over on updates, NULL on inserts;
* payload         - every other target column; the source must have exactly
  the keys and the payload.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.names import col
from keelson.operators.guards import fail_when

STATUS_OK = "OK"
STATUS_DELETED = "Deleted"

_MK = "__mk{}"          # normalised key columns, target side
_SMK = "__smk{}"        # normalised key columns, source side
_SRC = "__s_{}"         # source columns after the join
_HIT = "__s_hit"        # marks a source row in the join output
_THIT = "__t_hit"       # marks a target row in the join output
_SN = "__s_n"           # distinct source rows sharing the key
_TM = "__t_m"           # target rows sharing the key


@dataclass(frozen=True)
class MergeSpec:
    """Column roles of one merge, worked out from the target schema."""

    keys: tuple[str, ...]
    payload: tuple[str, ...]
    protected: tuple[str, ...]
    status_col: str | None
    added_col: str | None
    deleted_col: str | None
    modified_col: str | None
    target_columns: tuple[str, ...]


def merge_spec(source: DataFrame, target: DataFrame, keys, *, status_col=None,
               added_col=None, deleted_col=None, modified_col="__ModifiedDate",
               keep_cols=()) -> MergeSpec:
    """Check both schemas and split the target's columns into their roles.

    An audit column named but absent from the target is ignored. Raises
    ``ValueError`` when a key is missing or when the source columns are not
    exactly the keys plus the payload (matched by name, in any order).
    """
    keys = tuple(k.strip() for k in ([keys] if isinstance(keys, str) else keys))
    tcols = tuple(target.columns)

    def present(name):
        return name if name and name in tcols else None

    status_col, added_col = present(status_col), present(added_col)
    deleted_col, modified_col = present(deleted_col), present(modified_col)
    audits = {c for c in (status_col, added_col, deleted_col, modified_col) if c}
    missing_keys = [k for k in keys if k not in tcols or k not in source.columns]
    if not keys or missing_keys:
        raise ValueError(f"merge keys missing from source or target: {missing_keys or keys}")
    protected = tuple(c for c in tcols if c not in keys and c not in audits
                      and (c.startswith("_") or c in keep_cols))
    payload = tuple(c for c in tcols if c not in keys and c not in audits and c not in protected)
    expected = set(keys) | set(payload)
    extra = sorted(set(source.columns) - expected)
    lacking = sorted(expected - set(source.columns))
    if extra or lacking:
        raise ValueError(f"source columns must equal the target's keys and payload; "
                         f"extra: {extra}, missing: {lacking}")
    return MergeSpec(keys, payload, protected, status_col, added_col, deleted_col,
                     modified_col, tcols)


def _norm(c: Column, key_collation: str | None) -> Column:
    if key_collation is None:
        return c
    if key_collation.upper() == "UTF8_LCASE_RTRIM":
        return F.lower(F.rtrim(c))
    raise ValueError(f"unsupported key collation: {key_collation}")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    raise TypeError("load_ts must be a datetime, an ISO string or a Column")


def _stand_in(key: Column, data_type: str, row: list[Column]) -> Column:
    """``key``, or where it is NULL a value that spreads such rows over all tasks."""
    spread = {"string": F.xxhash64(*row).cast("string"), "bigint": F.xxhash64(*row), "int": F.hash(*row)}
    return F.coalesce(key, spread[data_type]) if data_type in spread else key


def _prepare(source: DataFrame, target: DataFrame, spec: MergeSpec, key_collation, target_buckets=None):
    """Full outer join of target and de-duplicated source on the merge key,
    with the guard against keys that match more than once.

    Rows with a NULL key part never match. They are joined under a stand-in for the
    missing part, so that they do not meet in one task, and kept from matching by a
    condition. A target stored in buckets joins on its own key columns, as it lies.
    """
    def prepared(rows: DataFrame, columns, name: str, key_name: str, spread: bool) -> tuple[DataFrame, list[str]]:
        keys = [_norm(col(k), key_collation) for k in spec.keys]
        has_key = F.lit(True)
        for k in keys:
            has_key = has_key & k.isNotNull()
        if spread:
            types = dict(rows.select(*[k.alias(str(i)) for i, k in enumerate(keys)]).dtypes)
            hashable = [col(f.name) for f in rows.schema if f.name in columns and "map<" not in f.dataType.simpleString()]
            keys = [_stand_in(k, types[str(i)], hashable) for i, k in enumerate(keys)]
        names = [key_name.format(i) for i in range(len(keys))]
        return rows.select(*[col(c).alias(name.format(c)) for c in columns],
                           *[k.alias(n) for k, n in zip(keys, names)], has_key.alias(key_name.format("_full"))), names

    src, smk = prepared(source, spec.keys + spec.payload, _SRC, _SMK, True)
    # One shuffle on the key: the distinct (exact repeated rows count once),
    # the count of source rows per key and the join all reuse it.
    src = (src.repartition(target_buckets, *smk) if target_buckets else src.repartition(*smk)).distinct()
    keyed = F.when(F.col(_SMK.format("_full")), 1)
    src = src.withColumn(_SN, F.count(keyed).over(Window.partitionBy(*smk))).withColumn(_HIT, F.lit(True))

    tgt, mk = prepared(target, spec.target_columns, "{}", _MK, target_buckets is None)
    tgt = tgt.withColumn(_THIT, F.lit(True))
    if key_collation is not None:
        tgt = tgt.withColumn(_TM, F.count(F.when(F.col(_MK.format("_full")), 1)).over(Window.partitionBy(*mk)))
    on = F.col(_MK.format("_full")) & F.col(_SMK.format("_full"))
    for t, s in zip(mk, smk):
        on = on & (F.col(t) == F.col(s))
    joined = tgt.join(src, on, "full_outer")
    both = F.col(_HIT).isNotNull() & F.col(_THIT).isNotNull()
    twice = both & (F.col(_SN) > 1)
    if key_collation is not None:
        twice = twice | (both & (F.col(_TM) > 1))
    key_text = F.concat_ws(", ", *[F.coalesce(col(k).cast("string"), F.lit("NULL"))
                                   for k in spec.keys])
    return fail_when(joined, twice, F.concat(F.lit("merge key matched more than once: "), key_text))


def merge_snapshot(source: DataFrame, target: DataFrame, keys, *, status_col=None,
                   added_col=None, deleted_col=None, modified_col="__ModifiedDate",
                   load_ts=None, stamps: str = "always", key_collation: str | None = None,
                   keep_cols=(), target_buckets: int | None = None) -> DataFrame:
    """New state of ``target`` after applying the full snapshot ``source``.

    stamps="always" (the classic behaviour): matched rows take the source
    payload, status OK and modified = load_ts, keeping added/deleted; new rows
    get status OK, added = deleted = load_ts and no modified stamp; target rows
    missing from the source get status Deleted and deleted = modified = load_ts
    (again on every run). Without ``deleted_col`` the target-only rows are
    left untouched (upsert only).

    stamps="on_change": only real changes are stamped. Matched OK rows with an
    equal payload (null-safe) stay as they are; changed OK rows take the new
    payload and modified; revived rows (any other status) become OK with deleted
    cleared; new rows get added = modified = load_ts and no deleted stamp;
    already deleted target-only rows stay as they are.

    Keys compare with ``=`` (a NULL key never matches) or, with
    ``key_collation="UTF8_LCASE_RTRIM"``, ignoring case and trailing spaces.
    The job fails when a target row is matched by two distinct source rows
    (or, under a collation, a source row matches two target rows).

    ``target_buckets`` says that the target is a table stored in so many buckets by
    its keys. It is then read as it lies, and only the source is shuffled.
    """
    if stamps not in ("always", "on_change"):
        raise ValueError("stamps must be 'always' or 'on_change'")
    if load_ts is None:
        raise ValueError("load_ts is required")
    if target_buckets and key_collation:
        raise ValueError("a target stored by its keys can only be matched on exact keys")
    spec = merge_spec(source, target, keys, status_col=status_col, added_col=added_col,
                      deleted_col=deleted_col, modified_col=modified_col, keep_cols=keep_cols)
    joined = _prepare(source, target, spec, key_collation, target_buckets)
    T = _ts(load_ts)
    hit = F.col(_HIT).isNotNull()
    is_target = F.col(_THIT).isNotNull()
    status = col(spec.status_col) if spec.status_col else None
    is_ok = (status == F.lit(STATUS_OK)) if status is not None else F.lit(True)
    is_deleted = (status == F.lit(STATUS_DELETED)) if status is not None else F.lit(False)
    same_payload = F.lit(True)
    for c in spec.payload:
        same_payload = same_payload & col(c).eqNullSafe(F.col(_SRC.format(c)))

    def matched_target_only(c: str) -> Column:
        """Value of target column ``c`` for join rows that carry a target row
        (matched or target only)."""
        old = col(c)
        if c in spec.payload:
            if stamps == "on_change":
                new = F.when(F.coalesce(is_ok, F.lit(False)) & same_payload, old) \
                       .otherwise(F.col(_SRC.format(c)))
            else:
                new = F.col(_SRC.format(c))
            return F.when(hit, new).otherwise(old)
        if c == spec.status_col:
            gone = F.lit(STATUS_DELETED) if spec.deleted_col else old
            return F.when(hit, F.lit(STATUS_OK)).otherwise(gone)
        if c == spec.deleted_col:
            if stamps == "always":
                return F.when(hit, old).otherwise(T)
            revive = ~F.coalesce(is_ok, F.lit(False))
            return (F.when(hit, F.when(revive, F.lit(None).cast("timestamp")).otherwise(old))
                    .otherwise(F.when(F.coalesce(is_deleted, F.lit(False)), old).otherwise(T)))
        if c == spec.modified_col:
            if stamps == "always":
                touched = hit | F.lit(spec.deleted_col is not None)
                return F.when(touched, T).otherwise(old)
            unchanged = F.coalesce(is_ok, F.lit(False)) & same_payload
            matched = F.when(unchanged, old).otherwise(T)
            if spec.deleted_col:
                missing = F.when(F.coalesce(is_deleted, F.lit(False)), old).otherwise(T)
            else:
                missing = old
            return F.when(hit, matched).otherwise(missing)
        return old  # keys, protected columns, added

    def inserted_value(c: str) -> Column:
        if c in spec.keys or c in spec.payload:
            return F.col(_SRC.format(c))
        if c == spec.status_col:
            return F.lit(STATUS_OK)
        if c == spec.added_col:
            return T
        if c == spec.deleted_col:
            return T if stamps == "always" else F.lit(None).cast("timestamp")
        if c == spec.modified_col:
            return F.lit(None).cast("timestamp") if stamps == "always" else T
        return F.lit(None)

    schema = {f.name: f.dataType for f in target.schema.fields}
    return joined.select(*[
        F.when(is_target, matched_target_only(c)).otherwise(inserted_value(c))
         .cast(schema[c]).alias(c) for c in spec.target_columns])


def merge_preview(source: DataFrame, target: DataFrame, keys, *, status_col=None,
                  added_col=None, deleted_col=None, modified_col="__ModifiedDate",
                  key_collation: str | None = None, keep_cols=()) -> DataFrame:
    """Dry run of :func:`merge_snapshot`: each output row's key and action.

    Actions: ``update`` (matched, target not Deleted), ``revive`` (matched,
    target Deleted), ``insert``, ``delete`` (target only, not yet Deleted) and
    ``keep_deleted`` (target only, already Deleted). Without ``deleted_col``
    target-only rows are listed as ``keep``. Writes nothing; fails under the
    same rule as the merge.
    """
    spec = merge_spec(source, target, keys, status_col=status_col, added_col=added_col,
                      deleted_col=deleted_col, modified_col=modified_col, keep_cols=keep_cols)
    joined = _prepare(source, target, spec, key_collation)
    hit = F.col(_HIT).isNotNull()
    is_target = F.col(_THIT).isNotNull()
    if spec.status_col:
        status = col(spec.status_col).cast("string")
        was_deleted = F.coalesce(status == F.lit(STATUS_DELETED), F.lit(False))
    else:
        status = F.lit(None).cast("string")
        was_deleted = F.lit(False)
    gone = (F.when(was_deleted, F.lit("keep_deleted")).otherwise(F.lit("delete"))
            if spec.deleted_col else F.lit("keep"))
    action = (F.when(~is_target, F.lit("insert"))
              .when(hit, F.when(was_deleted, F.lit("revive")).otherwise(F.lit("update")))
              .otherwise(gone))
    out_keys = [F.when(is_target, col(k)).otherwise(F.col(_SRC.format(k))).alias(k)
                for k in spec.keys]
    return joined.select(*out_keys, action.alias("action"),
                         F.when(is_target, status).alias("target_status"))


def merge_action_counts(preview: DataFrame) -> DataFrame:
    """Rows per action of a merge preview."""
    return preview.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
