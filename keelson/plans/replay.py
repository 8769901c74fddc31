"""Backfill: the master after every staged extract, computed in one pass.

Replaying extracts one merge at a time costs one full pass over the master
per extract. Under the merge rules of :func:`keelson.plans.sync.snapshot_merge`
(stamps "always", exact keys), the final state of every row depends only on
when it was created and on which later extracts held its key, so the whole
replay can be computed at once:

* A row is created by the master (step 0) or, for a key the master lacks, by
  the first extract holding the key (step ``c``; several distinct rows there
  create several rows). A NULL key never matches, so every row with a NULL key
  is its own history: created at its step, missing ever after.
* After creation, an extract either holds the key (the row takes that
  extract's payload and status OK; its deleted stamp is kept) or not (status
  Deleted, deleted stamped with that extract's time). Every step after
  creation stamps the modified time, so it ends as the last extract's time.
* Final payload: the last later extract holding the key, else the creation
  payload. Final deleted: the time of the last later extract missing the key,
  else the insert time (for inserted rows), else the master's value.
* A key held by two distinct rows in an extract after its creation makes the
  replay fail, as a step-by-step replay would.

The last extract missing a key is found from the runs of consecutive extracts
holding it: if the key is in the newest extract, it is the extract just before
the last run. Runs come from a window per key over at most one row per
extract, so no key's rows are gathered beyond that.

Both sides of every join hold about a row per key. The joins are therefore merge
joins at any size: no list of keys passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.guards import fail_when
from keelson.plans.sync import KEYS, PAYLOAD, _tables
from keelson.sources.sinks import write_new_table

KEY = KEYS[0]
PROTECTED = ("_note", "_crm_owner")


def replay_in_one_pass(stage: DataFrame, master: DataFrame) -> DataFrame:
    """Final master after applying every extract of ``stage`` in time order,
    each with load_ts = its extract_ts (equal to replaying them one by one)."""
    # The extract times reach the driver (one value per load) and come back
    # as a literal map from time to step number, so no branch of the plan
    # has to number the extracts again.
    times = [r[0] for r in stage.select(F.unix_micros("extract_ts").alias("us")).distinct()
             .orderBy("us").collect()]
    n = len(times)
    if n == 0:
        return master
    e_n = F.timestamp_micros(F.lit(times[-1]))
    step_of = F.create_map(*[F.lit(x) for i, us in enumerate(times) for x in (us, i + 1)])
    prev_of = F.create_map(*[F.lit(x) for i, us in enumerate(times[1:]) for x in (us, times[i])])
    payload = F.struct(*[F.col(c) for c in PAYLOAD])

    us = F.unix_micros("extract_ts")
    rows = stage.withColumns({"j": step_of[us],
                              "prev_ts": F.timestamp_micros(prev_of[us]) if n > 1
                              else F.lit(None).cast("timestamp")})
    keyed = rows.filter(F.col(KEY).isNotNull())
    # Per key and extract: smallest and greatest payload; they differ exactly
    # when the extract holds more than one distinct row for the key.
    held = keyed.groupBy(KEY, "j").agg(
        F.min(payload).alias("lo"), F.max(payload).alias("hi"),
        F.first("prev_ts").alias("prev_ts"))
    in_master = master.filter(F.col(KEY).isNotNull()).select(KEY).distinct() \
                      .withColumn("in_master", F.lit(True)).hint("merge")
    by_key = Window.partitionBy(KEY)
    held = (held.join(in_master, KEY, "left")
            .withColumn("s0", F.min("j").over(by_key))
            .withColumn("prev_j", F.lag("j").over(by_key.orderBy("j"))))
    c = F.when(F.col("in_master"), F.lit(0)).otherwise(F.col("s0"))
    after = F.col("j") > c
    gap_before = (F.col("prev_j").isNull() | (F.col("prev_j") < F.col("j") - 1)) \
        & (F.col("j") - 1 > c)
    per_key = held.groupBy(KEY).agg(
        F.max(F.coalesce(after & ~F.col("lo").eqNullSafe(F.col("hi")), F.lit(False)))
         .alias("conflict"),
        F.first("s0").alias("s0"),
        F.max(F.when(after, F.struct("j", "lo"))).alias("last"),
        F.max(F.when(after & gap_before, F.struct("j", "prev_ts"))).alias("gap"))
    per_key = fail_when(per_key, F.col("conflict"),
                        F.concat(F.lit("replay: key held by two distinct rows: "),
                                 F.col(KEY))).hint("merge")

    def finish(df: DataFrame, c_step: Column, created_at: Column, from_master: bool) -> DataFrame:
        """Final columns of rows created at step ``c_step`` (time ``created_at``)."""
        last_j = F.col("last.j")
        later = last_j.isNotNull()
        missing_at_end = (c_step < n) & (~later | (last_j < n))
        la = F.when(missing_at_end, e_n).when(F.col("gap").isNotNull(), F.col("gap.prev_ts"))
        out = {KEY: F.col(KEY)}
        for p in PAYLOAD:
            out[p] = F.when(later, F.col("last.lo").getField(p)).otherwise(F.col(p))
        for p in PROTECTED:
            out[p] = F.col(p) if from_master else F.lit(None).cast("string")
        ok = later & (last_j == n)
        if from_master:
            out["status"] = F.when(ok, F.lit("OK")).otherwise(F.lit("Deleted"))
            out["added"] = F.col("added")
            out["deleted"] = F.coalesce(la, F.col("deleted"))
        else:
            out["status"] = F.when((c_step == n) | ok, F.lit("OK")).otherwise(F.lit("Deleted"))
            out["added"] = created_at
            out["deleted"] = F.coalesce(la, created_at)
        out["__modified_date"] = F.when(c_step < n, e_n)
        return df.select(*[v.cast(master.schema[k].dataType).alias(k) for k, v in out.items()])

    empty_key = {"last": F.lit(None).cast(per_key.schema["last"].dataType),
                 "gap": F.lit(None).cast(per_key.schema["gap"].dataType)}
    # Rows of the master: created at step 0.
    old = master.join(per_key.select(KEY, "last", "gap"), KEY, "left")
    old_keyed = finish(old.filter(F.col(KEY).isNotNull()), F.lit(0), F.lit(None), True)
    old_null = finish(master.filter(F.col(KEY).isNull()).withColumns(empty_key),
                      F.lit(0), F.lit(None), True)
    # Keys the master lacks: the distinct rows of their first extract.
    first_rows = (keyed.join(per_key.select(KEY, "s0", "last", "gap"), KEY)
                  .filter(F.col("j") == F.col("s0"))
                  .join(in_master, KEY, "left_anti")
                  .select(KEY, *PAYLOAD, "j", "extract_ts", "last", "gap").distinct())
    new_keyed = finish(first_rows, F.col("j"), F.col("extract_ts"), False)
    # NULL keys never match: each distinct row of an extract is its own row.
    nulls = (rows.filter(F.col(KEY).isNull()).select(KEY, *PAYLOAD, "j", "extract_ts")
             .distinct().withColumns(empty_key))
    new_null = finish(nulls, F.col("j"), F.col("extract_ts"), False)
    return old_keyed.unionByName(old_null).unionByName(new_keyed).unionByName(new_null)


def snapshot_replay_job(spark: SparkSession, tables_root: str,
                        output_path: str | None = None) -> DataFrame:
    """Rebuild the master by replaying every staged extract in one pass and
    write the result as a new table. :func:`keelson.plans.sync.replay_extracts`
    applies the extracts one merge at a time and gives the same table."""
    stage, master = _tables(spark, tables_root)
    return write_new_table(spark, replay_in_one_pass(stage, master), "snapshot_replay",
                           output_path)
