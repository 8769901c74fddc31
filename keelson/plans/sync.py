"""Account sync jobs: merge staged extracts into the account master.

``account_stage`` holds successive full extracts (one ``extract_ts`` each);
``account_master`` is the synced table with protected ``_`` columns and the
audit columns ``status``, ``added``, ``deleted`` and ``__modified_date``.

Unless a caller passes ``load_ts``, a merge stamps rows with the extract's own
``extract_ts``. That makes a re-run of the same extract produce the same table
and makes a single merge equal the first step of a replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.names import col
from keelson.operators.merge import STATUS_OK, merge_action_counts, merge_preview, merge_snapshot
from keelson.session import new_table_path, utc_now
from keelson.sources.sinks import bucket_count, write_keyed_table, write_new_table
from keelson.sources.tables import scan_table

KEYS = ("account_no",)
PAYLOAD = ("name", "account_type", "city", "country", "email", "credit_limit",
           "currency_code", "blocked")
AUDIT = {"status_col": "status", "added_col": "added", "deleted_col": "deleted",
         "modified_col": "__modified_date"}
UPSERT_AUDIT = {"status_col": "status", "added_col": "added", "deleted_col": None,
                "modified_col": "__modified_date"}


def latest_extract_ts(stage: DataFrame):
    """Time of the newest extract (one scalar), or None for an empty stage."""
    return stage.agg(F.max("extract_ts")).first()[0]


def extract_rows(stage: DataFrame, extract_ts) -> DataFrame:
    """Rows of one extract without ``extract_ts``; the equality filter on a
    literal is pushed into the Parquet scan."""
    if extract_ts is None:
        return stage.filter(F.lit(False)).drop("extract_ts")
    return stage.filter(F.col("extract_ts") == F.lit(extract_ts)).drop("extract_ts")


def _latest(stage: DataFrame, load_ts):
    ts = latest_extract_ts(stage)
    return extract_rows(stage, ts), (load_ts or ts or utc_now())


def snapshot_merge(stage: DataFrame, master: DataFrame, load_ts=None, *,
                   stamps: str = "always", key_collation: str | None = None,
                   master_buckets: int | None = None) -> DataFrame:
    """Apply the latest extract to the master as a full snapshot."""
    source, ts = _latest(stage, load_ts)
    return merge_snapshot(source, master, KEYS, load_ts=ts, stamps=stamps,
                          key_collation=key_collation, target_buckets=master_buckets, **AUDIT)


def snapshot_upsert_only(stage: DataFrame, master: DataFrame, load_ts=None) -> DataFrame:
    """Apply the latest extract as an increment: no soft deletes; the
    ``deleted`` column is carried over on updates and NULL on inserts."""
    source, ts = _latest(stage, load_ts)
    return merge_snapshot(source, master, KEYS, load_ts=ts, keep_cols=("deleted",),
                          **UPSERT_AUDIT)


def snapshot_merge_preview(stage: DataFrame, master: DataFrame) -> DataFrame:
    """Key, action and prior status of every row the merge would produce."""
    source, _ = _latest(stage, None)
    preview = merge_preview(source, master, KEYS, **AUDIT)
    return preview.select("account_no", "action", "target_status")


def merge_key_conflicts(stage: DataFrame) -> DataFrame:
    """Suspect rows of the latest extract (exact repeats counted once).

    reason is ``null_key``, else ``duplicate_key`` when another distinct row
    has the same key, else ``untrimmed_key`` for leading or trailing white
    space. NULL keys are split off before the duplicate count so they never
    form one huge window partition.
    """
    source, _ = _latest(stage, None)
    rows = source.distinct()
    nulls = rows.filter(F.col("account_no").isNull()) \
                .select("account_no", "name", F.lit("null_key").alias("reason"))
    keyed = rows.filter(F.col("account_no").isNotNull()) \
                .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("account_no")))
    reason = (F.when(F.col("_n") > 1, F.lit("duplicate_key"))
              .when(F.col("account_no").rlike(r"^\s|\s$"), F.lit("untrimmed_key")))
    flagged = keyed.select("account_no", "name", reason.alias("reason")) \
                   .filter(F.col("reason").isNotNull())
    return nulls.unionByName(flagged)


def snapshot_changes(stage: DataFrame) -> DataFrame:
    """Change feed between consecutive extracts: insert, delete, update, conflict.

    The extract times, one value per load, become a literal map from each to the
    next. Every stage row is routed to the comparison where it is the newer side
    and to the one where it is the older side, and one aggregation per (key,
    comparison) finds, for each side, the smallest and greatest payload: they
    differ exactly when the side holds more than one distinct row. Exact repeats
    therefore cost nothing extra and the whole feed is a single shuffle of the stage.
    Rows without an extract time belong to no extract and are left out.
    """
    stage = stage.filter(F.col("extract_ts").isNotNull())
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    micros = F.unix_micros("extract_ts")
    times = [r[0] for r in stage.select(micros.alias("us")).distinct().orderBy("us").collect()]
    following = F.lit(None).cast("long")
    if len(times) > 1:
        following = F.create_map(*[F.lit(t) for pair in zip(times, times[1:]) for t in pair])[micros]
    rows = stage.filter(F.col("account_no").isNotNull()).select(
        "account_no", "extract_ts", (micros > F.lit(times[0] if times else 0)).alias("has_prev"),
        F.timestamp_micros(following).alias("next_ts"), payload.alias("p"))
    slots = F.array(
        F.struct(F.col("extract_ts").alias("cmp_ts"), F.lit(True).alias("is_new"),
                 F.col("has_prev").alias("keep")),
        F.struct(F.col("next_ts").alias("cmp_ts"), F.lit(False).alias("is_new"),
                 F.col("next_ts").isNotNull().alias("keep")))
    routed = rows.select("account_no", "p", F.inline(slots)).filter("keep")
    new_p = F.when(F.col("is_new"), F.col("p"))
    old_p = F.when(~F.col("is_new"), F.col("p"))
    sides = routed.groupBy("account_no", "cmp_ts").agg(
        F.min(new_p).alias("new_lo"), F.max(new_p).alias("new_hi"),
        F.min(old_p).alias("old_lo"), F.max(old_p).alias("old_hi"))
    has_new = F.col("new_lo").isNotNull()
    has_old = F.col("old_lo").isNotNull()
    conflict = (has_new & ~F.col("new_lo").eqNullSafe(F.col("new_hi"))) | \
               (has_old & ~F.col("old_lo").eqNullSafe(F.col("old_hi")))
    change = (F.when(conflict, F.lit("conflict"))
              .when(has_new & ~has_old, F.lit("insert"))
              .when(has_old & ~has_new, F.lit("delete"))
              .when(~F.col("new_lo").eqNullSafe(F.col("old_lo")), F.lit("update")))
    return sides.select(F.col("cmp_ts").alias("extract_ts"), "account_no",
                        change.alias("change")).filter(F.col("change").isNotNull())


def account_differences(stage: DataFrame, master: DataFrame) -> DataFrame:
    """Where the latest extract and the active rows of the master disagree.

    One row per differing value of accounts that both have, and one per row that
    only one side has. A NULL account number pairs with nothing; such rows are
    spread by a hash of their values, so that they do not meet in one task.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        spread = F.when(F.col("account_no").isNull(), F.xxhash64(*PAYLOAD)).otherwise(F.lit(0))
        return rows.select("account_no", spread.alias("spread"), F.struct(
            *[F.col(c).cast("string").alias(c) for c in PAYLOAD]).alias(name))

    extract, _ = _latest(stage, None)
    pairs = side(extract, "e").repartition("account_no", "spread").distinct().join(
        side(master.filter(F.col("status") == STATUS_OK), "m"), ["account_no", "spread"], "full_outer")

    def difference(kind: str, column: str | None = None) -> Column:
        old, new = (F.col(s)[column] if column else F.lit(None).cast("string") for s in ("m", "e"))
        return F.struct(F.lit(kind).alias("difference"), F.lit(column).cast("string").alias("column_name"),
                        new.alias("extract_value"), old.alias("master_value"))

    values = F.filter(F.array(*[difference("value", c) for c in PAYLOAD]),
                      lambda d: ~d["extract_value"].eqNullSafe(d["master_value"]))
    found = (F.when(F.col("m").isNull(), F.array(difference("extract_only")))
             .when(F.col("e").isNull(), F.array(difference("master_only"))).otherwise(values))
    return pairs.select("account_no", F.inline(found))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str):
    return scan_table(spark, root, "account_stage"), scan_table(spark, root, "account_master")


def snapshot_merge_job(spark: SparkSession, tables_root: str, load_ts=None,
                       output_path: str | None = None) -> DataFrame:
    """Merge the latest extract into the master and write the new master as
    a new table (an existing path is refused)."""
    stage, master = _tables(spark, tables_root)
    return write_new_table(spark, snapshot_merge(stage, master, load_ts), "snapshot_merge",
                           output_path)


def keyed_snapshot_merge_job(spark: SparkSession, tables_root: str, output_table: str | None = None,
                             master_table: str | None = None, load_ts=None, buckets: int = 64) -> DataFrame:
    """As :func:`snapshot_merge_job`, with the master kept in the catalog, in buckets by key.

    Each load reads the table that the last one wrote and writes a new one, and shuffles
    nothing of the master but the new state on its way into buckets. Without ``master_table``
    the first load starts from the Parquet master and deals it into ``buckets``. The new
    table gets a name of its own unless ``output_table`` names it.
    """
    stage, master = _tables(spark, tables_root)
    stored_in = None
    if master_table:
        master, stored_in = spark.table(master_table), bucket_count(spark, master_table)
    merged = snapshot_merge(stage, master, load_ts, master_buckets=stored_in)
    return write_keyed_table(merged, output_table or f"account_master_{uuid.uuid4().hex}", list(KEYS), stored_in or buckets)


def snapshot_merge_on_change_job(spark: SparkSession, tables_root: str, load_ts=None,
                                 output_path: str | None = None) -> DataFrame:
    """As :func:`snapshot_merge_job`, stamping only rows that really change."""
    stage, master = _tables(spark, tables_root)
    merged = snapshot_merge(stage, master, load_ts, stamps="on_change")
    return write_new_table(spark, merged, "snapshot_merge_on_change", output_path)


def snapshot_upsert_only_job(spark: SparkSession, tables_root: str, load_ts=None,
                             output_path: str | None = None) -> DataFrame:
    """Apply the latest extract as an increment and write the result."""
    stage, master = _tables(spark, tables_root)
    return write_new_table(spark, snapshot_upsert_only(stage, master, load_ts),
                           "snapshot_upsert_only", output_path)


def collated_snapshot_merge_job(spark: SparkSession, tables_root: str, load_ts=None,
                                output_path: str | None = None) -> DataFrame:
    """Merge with keys matched ignoring case and trailing spaces."""
    stage, master = _tables(spark, tables_root)
    merged = snapshot_merge(stage, master, load_ts, key_collation="UTF8_LCASE_RTRIM")
    return write_new_table(spark, merged, "collated_snapshot_merge", output_path)


def merge_preview_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Dry run: what the merge would do per key. Writes nothing."""
    stage, master = _tables(spark, tables_root)
    return snapshot_merge_preview(stage, master)


def merge_action_counts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows per merge action, a pre-flight summary before a sync."""
    stage, master = _tables(spark, tables_root)
    return merge_action_counts(snapshot_merge_preview(stage, master))


def merge_key_conflicts_job(spark: SparkSession, tables_root: str,
                            output_path: str | None = None) -> DataFrame:
    """Write the suspect rows of the latest extract to a quarantine table."""
    stage = scan_table(spark, tables_root, "account_stage")
    return write_new_table(spark, merge_key_conflicts(stage), "merge_key_conflicts",
                           output_path)


def snapshot_changes_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Change feed between consecutive extracts."""
    return snapshot_changes(scan_table(spark, tables_root, "account_stage"))


def account_reconciliation_job(spark: SparkSession, tables_root: str,
                               output_path: str | None = None) -> DataFrame:
    """Write the differences between the latest extract and the master."""
    return write_new_table(spark, account_differences(*_tables(spark, tables_root)),
                           "account_reconciliation", output_path)


def table_sync_job(spark: SparkSession, tables_root: str, source: str = "item_stage",
                   target: str = "item_master", keys=("company", "item_no"),
                   status_col: str | None = "status", added_col: str | None = "added",
                   deleted_col: str | None = "deleted", modified_col: str | None = "__modified_date",
                   load_ts=None, dry_run: bool = False, output_path: str | None = None) -> DataFrame:
    """Sync any table from a full snapshot of its source, on one or several keys.

    Columns pair by name; source columns that the target lacks, or that the sync
    itself keeps there, are ignored. The new state is written as a new table. A dry
    run returns the action for each row instead and writes nothing. ``load_ts`` is
    the current time unless given.
    """
    new, old = scan_table(spark, tables_root, source), scan_table(spark, tables_root, target)
    keys = [keys] if isinstance(keys, str) else list(keys)
    audit = {"status_col": status_col, "added_col": added_col, "deleted_col": deleted_col,
             "modified_col": modified_col}
    new = new.select(*[col(c) for c in new.columns if c in keys or (
        c in old.columns and c not in audit.values() and not c.startswith("_"))])
    if dry_run:
        return merge_preview(new, old, keys, **audit)
    merged = merge_snapshot(new, old, keys, load_ts=load_ts or utc_now(), **audit)
    return write_new_table(spark, merged, "table_sync", output_path)


def replay_extracts(spark: SparkSession, stage: DataFrame, master: DataFrame,
                    job: str = "snapshot_replay") -> DataFrame:
    """Apply every extract of ``stage`` in time order, each with load_ts equal
    to its extract time. Every step's result is written as a table and read
    back, so each merge starts from files and the lineage stays one step long.
    Only the list of extract times (one value per load) reaches the driver.
    """
    times = [r[0] for r in stage.select("extract_ts").distinct().orderBy("extract_ts").collect()]
    run = new_table_path(spark, job)
    current = master
    for i, ts in enumerate(times):
        step = merge_snapshot(extract_rows(stage, ts), current, KEYS, load_ts=ts, **AUDIT)
        current = write_new_table(spark, step, job, f"{run}/step-{i:05d}")
    return current
