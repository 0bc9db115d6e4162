"""Snapshot round trip and schema checks; the as-of wage lookup's edge cases."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.operators import payouts
from courtside.schema import LEAGUE_TABLES, SCHEMAS
from courtside.sources.league import League, SchemaMismatch, load_league, read_table
from courtside.sources.snapshot import write_league_snapshot


def test_snapshot_round_trip_and_skip(spark, sf_small):
    league = load_league(spark, sf_small)
    target = os.path.join(tempfile.mkdtemp(prefix="snap-test-"), "snap")
    report = {r["table_name"]: (r["rows_written"], r["status"]) for r in write_league_snapshot(league, target).collect()}
    assert set(report) == set(LEAGUE_TABLES)
    back = load_league(spark, target)
    for t in LEAGUE_TABLES:
        back_t = back[t]
        assert back_t.exceptAll(league[t]).count() == 0 and league[t].exceptAll(back_t).count() == 0
        assert report[t] == (league[t].count(), "written")
    again = {r["table_name"]: (r["rows_written"], r["status"]) for r in write_league_snapshot(league, target).collect()}
    assert all(v == (0, "skipped") for v in again.values())


def test_schema_mismatch_names_the_table(spark):
    folder = tempfile.mkdtemp(prefix="bad-schema-")
    # A made-up teams table whose id is stored as text.
    spark.createDataFrame([("1", "A", "B")], "id string, name string, city string").write.parquet(f"{folder}/teams.parquet")
    with pytest.raises(SchemaMismatch, match="teams"):
        read_table(spark, folder, "teams")


def _league_for_wages(spark):
    d = dt.date
    wages = spark.createDataFrame(
        [
            (1, "fiba", 1, decimal.Decimal("100.00"), d(2024, 10, 1)),
            (2, "fiba", 1, decimal.Decimal("110.00"), d(2025, 1, 10)),
            (3, "fiba", 1, decimal.Decimal("120.00"), d(2025, 1, 10)),
            (4, "fiba", 1, decimal.Decimal("130.00"), d(2025, 3, 1)),
            (5, "fiba", 2, decimal.Decimal("0.00"), d(2024, 10, 1)),
        ],
        SCHEMAS["wages"],
    )
    ts = dt.datetime
    matches = spark.createDataFrame(
        [
            (10, ts(2024, 9, 30, 20, 0), ts(2024, 9, 30, 22, 0), "fiba", 1, 1, 2, "completed", 1, 2),
            (11, ts(2025, 1, 10, 0, 0), ts(2025, 1, 10, 2, 0), "fiba", 1, 1, 2, "completed", None, None),
            (12, ts(2025, 2, 28, 23, 59), ts(2025, 3, 1, 1, 0), "fiba", 1, 1, 1, "completed", 3, 3),
            (13, ts(2025, 3, 1, 0, 0), ts(2025, 3, 1, 2, 0), "fiba", 1, 1, 2, "scheduled", None, None),
            (14, ts(2025, 3, 1, 0, 0), ts(2025, 3, 1, 2, 0), "plk", 1, 1, 2, "scheduled", None, None),
        ],
        SCHEMAS["matches"],
    )
    assignments = spark.createDataFrame(
        [(100 + m, 7, m, 1, "accepted") for m in (10, 11, 12, 13, 14)] + [(200, 8, 13, 2, "accepted"), (201, 8, 99, 1, "accepted")],
        SCHEMAS["match_assignments"],
    )
    return League({"wages": wages, "matches": matches, "match_assignments": assignments})


EXPECTED_WAGES = {110: (None, None), 111: (3, "120.00"), 112: (3, "120.00"), 113: (4, "130.00"), 114: (None, None), 200: (5, "0.00")}


def test_wage_lookup_edges(spark):
    got = {
        r["assignment_id"]: (r["wages_id"], None if r["fee"] is None else str(r["fee"]))
        for r in payouts.applicable_wages(_league_for_wages(spark)).collect()
    }
    assert got == EXPECTED_WAGES


def test_export_json_keeps_nulls(spark):
    import json

    from courtside.sources.export import export_json

    target = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "out")
    # Made-up outcome rows for the test.
    df = spark.createDataFrame([(1, "applied", None), (2, "conflict", None)], "request_id bigint, outcome string, team_id bigint")
    export_json(df, target)
    lines = [json.loads(x) for f in sorted(os.listdir(target)) if f.endswith(".json") for x in open(os.path.join(target, f))]
    assert sorted(r["request_id"] for r in lines) == [1, 2]
    assert all("team_id" in r and r["team_id"] is None for r in lines)
