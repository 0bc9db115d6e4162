"""Added rows merged into the league that they were made from."""

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators.match_changes import add_teams
from courtside.sources import additions
from courtside.sources.league import load_league, load_requests
from courtside.sources.snapshot import write_tables
from tests import fixtures


def test_merging_twice_changes_nothing_more(spark, tmp_path):
    root = fixtures.write()
    league, log = load_league(spark, root), load_requests(spark, root)
    first = add_teams(league, log)
    jobs.write_result(first, str(tmp_path / "teams"))
    added = additions.read_added(spark, [str(tmp_path / "teams")] * 2)
    once = additions.merge_added(league, added)
    twice = additions.merge_added(once, added)
    applied = {r["request_id"] for r in first.outcomes.where("outcome = 'applied'").collect()}
    assert applied and once["teams"].count() == league["teams"].count() + len(applied)
    assert sorted(twice["teams"].collect()) == sorted(once["teams"].collect())
    assert league["teams"].exceptAll(once["teams"]).isEmpty()
    again = {r["request_id"]: r["outcome"] for r in add_teams(once, log).outcomes.collect()}
    assert {again[i] for i in applied} == {"conflict"}


def test_unfinished_jobs_are_refused(spark, tmp_path):
    with pytest.raises(additions.UnfinishedJob):
        additions.read_added(spark, [str(tmp_path)])
    write_tables({"other": spark.range(1)}, str(tmp_path / "other"))
    assert additions.read_added(spark, [str(tmp_path / "other")]) == {}


def test_all_insert_jobs_together(spark):
    root = fixtures.write()
    rows = {r["table_name"]: r for r in jobs.merge_added_rows(spark, root).collect()}
    league = load_league(spark, root)
    assert set(rows) == set(league)
    for name, r in rows.items():
        assert r["rows_before"] == league[name].count()
        assert r["rows_after"] == r["rows_before"] + r["rows_added"]
    # Each applied command adds one row to its table.
    for job, table in (("add_venues", "venues"), ("schedule_matches", "matches")):
        applied = getattr(jobs, job)(spark, root).where(F.col("outcome") == "applied").count()
        assert rows[table]["rows_added"] == applied > 0
