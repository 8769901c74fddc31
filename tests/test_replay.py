"""The one-pass backfill equals applying the extracts one merge at a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from keelson.plans import sync
from keelson.plans.replay import replay_in_one_pass
from keelson.sources.tables import TABLE_SCHEMAS
from keelson.streaming.sync import stream_snapshot_merge
from keelson.streaming.versions import VersionedTable
from tests.oracle import rows_of_spark

BASE = dt.datetime(2026, 5, 1)


def history(seed: int, extracts: int = 5, keys: int = 12, conflicts: bool = False):
    """Made-up master and extracts: keys come and go, some rows repeat
    exactly, some keys are NULL or carry trailing spaces, a few change."""
    rnd = random.Random(seed)
    names = [f"{k:04d}" if k % 5 else f"{k:04d} " for k in range(keys)]

    def row(key, version):
        return (key, f"n{version}", "Company", "Oslo", "NO", rnd.choice(["", " ", None, "a@b.c"]),
                Decimal(version), "NOK", version % 2 == 0)

    master = []
    for k in names[: keys // 2]:
        status = rnd.choice(["OK", "Deleted"])
        master.append(row(k, 0) + ("note", None, status, BASE - dt.timedelta(days=30),
                                   BASE - dt.timedelta(days=9) if status == "Deleted" else None,
                                   BASE - dt.timedelta(days=9)))
    master.append(row(None, 0) + (None, None, "OK", BASE, None, BASE))
    stage = []
    for e in range(extracts):
        ts = BASE + dt.timedelta(days=e, hours=rnd.randint(0, 5))
        for k in names:
            if rnd.random() < 0.7:
                r = row(k, rnd.randint(0, 2))
                stage.append((ts,) + r)
                if rnd.random() < 0.2:
                    stage.append((ts,) + r)
        stage.append((ts,) + row(None, e))
        if e == 0 and not conflicts:
            # a key the master lacks, first seen with two distinct rows
            stage += [(ts,) + row("new1", 1), (ts,) + row("new1", 2)]
        if conflicts and e == extracts - 1:
            stage += [(ts,) + row(names[0], 7), (ts,) + row(names[0], 8)]
    return master, stage


@pytest.mark.parametrize("seed", range(6))
def test_one_pass_equals_step_by_step(spark, seed):
    master, stage = history(seed)
    m = spark.createDataFrame(master, TABLE_SCHEMAS["account_master"])
    s = spark.createDataFrame(stage, TABLE_SCHEMAS["account_stage"])
    want = rows_of_spark(sync.replay_extracts(spark, s, m, f"replay-ref-{seed}"))
    assert rows_of_spark(replay_in_one_pass(s, m)) == want


def test_conflicting_extract_fails_both_ways(spark):
    master, stage = history(11, conflicts=True)
    m = spark.createDataFrame(master, TABLE_SCHEMAS["account_master"])
    s = spark.createDataFrame(stage, TABLE_SCHEMAS["account_stage"])
    with pytest.raises(Exception, match="more than once"):
        sync.replay_extracts(spark, s, m, "replay-conflict").collect()
    with pytest.raises(Exception, match="two distinct rows"):
        replay_in_one_pass(s, m).collect()


def test_no_extracts_keeps_master(spark, sf001):
    stage, master = sync._tables(spark, sf001)
    assert rows_of_spark(replay_in_one_pass(stage.limit(0), master)) == rows_of_spark(master)


def test_no_list_of_keys_passes_through_the_driver(spark, sf0001, scratch_dir, monkeypatch):
    stage, master = sync._tables(spark, sf0001)
    merged = [replay_in_one_pass(stage, master)]
    commit = VersionedTable.commit
    monkeypatch.setattr(VersionedTable, "commit", lambda table, df, version: merged.append(df) or commit(table, df, version))
    stream_snapshot_merge(spark, sf0001, scratch_dir)
    assert len(merged) == 1 + stage.select("extract_ts").distinct().count()
    for df in merged:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
