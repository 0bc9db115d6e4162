"""Invariants across operators and checks on the physical plans."""

import os

import pytest

from courtside import jobs
from courtside.operators import payout_changes, quality
from courtside.schema import LEAGUE_TABLES
from courtside.sources.league import load_league
from tests.conftest import data_root

SF = os.path.join(data_root(), "sf0.01")


def test_audit_stays_empty_after_settling(spark):
    after = payout_changes.settle_all_completed(load_league(spark, SF)).league
    assert quality.constraint_audit(after).count() == 0


def test_audit_counts_keys_in_as_many_tasks_as_the_league_needs(spark, monkeypatch):
    league = load_league(spark, SF)
    wages = league["wages"].limit(1)
    league = league.replace(wages=wages.unionAll(wages), teams=league["teams"].where("id % 2 = 0"))
    rows = sum(league[t].count() for t in LEAGUE_TABLES)
    found = []
    for size in (rows + 1, rows // 20):
        monkeypatch.setattr(quality, "ROWS_PER_TASK", size)
        assert quality.broken_keys(league).rdd.getNumPartitions() == rows // size + 1
        found.append({tuple(r) for r in quality.constraint_audit(league).collect()})
    assert found[0] == found[1]
    odd = league["matches"].where("home_team_id % 2 = 1").select("id").collect()
    assert {i for t, c, i in found[0] if (t, c) == ("matches", "home_team_id_fk")} == {r["id"] for r in odd} != set()
    assert {i for t, c, i in found[0] if c == "id_pk"} == {wages.first()["id"]}


@pytest.mark.parametrize("name", ["match_details", "referee_reviews", "games_played", "access_audit"])
def test_results_do_not_depend_on_partitioning(spark, name):
    current = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, SF).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = getattr(jobs, name)(spark, SF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", current)
    assert sorted(map(repr, a)) == sorted(map(repr, b))


REPORTS = [
    "upcoming_matches", "completed_matches", "match_details", "unstaffed_matches", "games_played", "top_venues",
    "matches_next_week", "teams_in_city", "assignment_history", "pending_assignments", "referee_schedule",
    "upcoming_assignments", "declined_assignments", "assignment_counts", "check_availability", "referee_directory",
    "referee_profiles", "referee_licenses", "licensed_referees", "available_referees", "referee_reviews",
    "applicable_wages", "payout_history", "pending_payout_lines", "monthly_budget", "total_earnings",
    "pending_payout_totals", "monthly_payout_report", "monthly_payout_report_totals", "constraint_audit",
    "resolve_keys", "account_status", "crew_gaps", "payout_exceptions",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_pairwise_join(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    # A window over the whole input would show an empty partition list.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, line
