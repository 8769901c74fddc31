"""Histories and duplicates of accounts, the load of factories and what depends on connections."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keelson.plans import accounts, reference_sql, runs, tasks
from keelson.sources.tables import TABLE_SCHEMAS
from tests.oracle import assert_same

JOBS = {"account_history": accounts.account_history_job, "duplicate_accounts": accounts.duplicate_accounts_job,
        "factory_peak_load": runs.factory_peak_load_job, "connection_impact": tasks.connection_impact_job}
DAYS = [dt.datetime(2025, 3, d) for d in range(1, 8)]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_match_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), root, reference_sql(name))


def staged(day: int, account: str | None, city: str | None):
    return DAYS[day], account, "n", "t", city, "c", None, None, "EUR", False


def test_history_of_an_account(spark):
    stage = spark.createDataFrame([
        staged(0, "a", "x"), staged(0, "a", "x"), staged(1, "a", "x"), staged(2, "a", None), staged(3, "a", None),  # changes to no city
        staged(4, "b", "x"), staged(5, "a", None), staged(6, "a", None), staged(6, "a", "y"),  # gone, back, then contradictory
        staged(1, None, "x"), staged(6, "b", "x")], TABLE_SCHEMAS["account_stage"])
    found = sorted((r.account_no, r.valid_from, r.city, r.valid_to) for r in accounts.account_history(stage).collect())
    assert found == [("a", DAYS[0], "x", DAYS[2]), ("a", DAYS[2], None, DAYS[4]), ("a", DAYS[5], None, DAYS[6]),
                     ("b", DAYS[4], "x", DAYS[5]), ("b", DAYS[6], "x", None)]
    assert sorted(str(r.city) for r in accounts.contradicting_rows(stage).collect()) == ["None", "y"]
    assert accounts.account_history(stage.limit(0)).count() == 0


def test_duplicates_chain_and_blanks_link_nothing(spark):
    # Made-up customers; each link of the chain joins two accounts at most.
    chain = [(f"k{i:02}", f"name {i // 2}", "NL", f" Mail{(i + 1) // 2}@x.example ", "OK") for i in range(40)]
    random.Random(3).shuffle(chain)
    others = [("p", " ", "NL", "", "OK"), ("q", "", "NL", " ", "OK"), ("r", "same", None, None, "OK"), ("s", "same", None, None, "OK"),
              ("a", "name 0", "nl ", None, "OK"), ("0", "name 0", "NL", None, "Deleted"), ("t", "name 1", "BE", None, "OK")]
    master = spark.createDataFrame(chain + others, "account_no string, name string, country string, email string, status string")
    found = accounts.duplicate_accounts(spark, master).collect()
    assert {r.account_no for r in found} == {c[0] for c in chain} | {"a"} and len(found) == 41
    assert {(r.group_id, r.accounts) for r in found} == {("a", 41)}
    assert accounts.duplicate_accounts(spark, master.limit(0)).count() == 0


def test_peak_load(spark):
    def run(run_id, start, end, updated=None):
        return run_id, "p", "f", "Succeeded", start, end, updated or end, 0, "u", None

    def at(day, hour):
        return DAYS[day] + dt.timedelta(hours=hour)

    listed = spark.createDataFrame([
        run("over midnight", at(0, 18), at(2, 0)), run("a", at(0, 20), at(0, 22)), run("a", at(0, 20), at(0, 22)),
        run("next", at(0, 22), at(0, 23)), run("instant", at(0, 21), at(0, 21)), run("backwards", at(0, 21), at(0, 20)),
        run("no end", at(3, 6), None, at(3, 12)), run("no start", None, at(3, 12))], TABLE_SCHEMAS["factory_run"])
    found = sorted(tuple(r[1:]) for r in runs.factory_peak_load(listed).collect())
    assert found == [(DAYS[0].date(), 2, at(0, 20), 9 / 24), (DAYS[1].date(), 1, at(1, 0), 1.0), (DAYS[3].date(), 1, at(3, 6), 0.25)]


def test_impact_of_connections(spark):
    def saved(task_id, task_type, version, guid=None, datasets=None, members=None, schedules=None):
        return task_id, task_type, version, DAYS[0], None, None, None, guid, datasets, None, members, schedules

    definitions = spark.createDataFrame([
        saved(1, "single", 1, "old"), saved(1, "single", 2, "A"), saved(1, "single", 2, "A"), saved(1, "single", 3, "unpublished"),
        saved(1, "compare", 1, None, [(1, "q", "A"), (2, "q", "B"), (3, "q", None)]), saved(5, "package", 1, "C"),
        saved(7, "group", 1, members=[("single", 1), ("single", 1), ("step", 1)], schedules=[("s", False, ""), ("s", True, ""), ("s", True, "")]),
        saved(8, "group", 1, members=[("compare", 1), ("single", 1)], schedules=[("s", None, "")]), saved(9, "group", 1)],
        TABLE_SCHEMAS["task_definition"])
    versions = definitions.where("connection_guid is null or connection_guid <> 'unpublished'").selectExpr(
        "task_id", "task_type", "version_id", "'DEV' uat", "'t' title", "1 system_id")
    names = spark.createDataFrame([("A", "first", "h"), ("A", "second", "h")], TABLE_SCHEMAS["data_connection"])
    found = sorted(tuple(r) for r in tasks.connection_impact(versions, definitions, names).collect())
    assert found == [("A", "second", 2, 2, 1), ("B", None, 1, 1, 0)]
