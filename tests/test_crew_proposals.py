"""Crew proposals keep every rule and leave no place open that somebody could take."""

import datetime as dt
import os
from collections import Counter

import pytest

from courtside.operators.crew_proposals import propose_crews
from courtside.sources.league import load_league
from tests import fixtures
from tests.conftest import data_root

AS_OF = dt.datetime(2026, 6, 15, 12)
CODES = {"crew_chief": 1, "umpire": 2}


def check(league) -> list:
    """Compare the proposals with the rules, stated one referee and place at a time."""
    t = {n: league[n].collect() for n in ("matches", "match_assignments", "users", "availability", "licenses")}
    rows = propose_crews(league).collect()
    day = {m["id"]: m["match_start"].date() for m in t["matches"]}
    crews = Counter((a["match_id"], a["role"]) for a in t["match_assignments"] if a["assignment_status"] in ("accepted", "pending"))
    want = {
        (m["id"], role, n + 1)
        for m in t["matches"]
        if m["status"] == "scheduled" and m["match_start"] >= AS_OF
        for role, size in (("crew_chief", 1), ("umpire", 2))
        for n in range(size - crews[m["id"], CODES[role]])
    }
    assert sorted((r["match_id"], r["role"], r["place"]) for r in rows) == sorted(want)
    active = {u["referee_id"] for u in t["users"] if u["deleted_at"] is None}
    licensed = {x["referee_id"] for x in t["licenses"] if x["expire_at"] and x["expire_at"] >= AS_OF.date()}
    busy = {(a["referee_id"], day.get(a["match_id"])) for a in t["match_assignments"] if a["assignment_status"] == "accepted"}
    free = {(v["referee_id"], v["available_date"]) for v in t["availability"] if v["referee_id"] in active & licensed} - busy
    known = {(a["match_id"], a["referee_id"]) for a in t["match_assignments"]}
    taken = [(r["referee_id"], day[r["match_id"]]) for r in rows if r["referee_id"] is not None]
    assert len(taken) == len(set(taken)) and set(taken) <= free
    assert not known & {(r["match_id"], r["referee_id"]) for r in rows}
    spare = free - set(taken)
    for r in rows:
        if r["referee_id"] is None:
            assert all((r["match_id"], who) in known for who, d in spare if d == day[r["match_id"]])
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_rules_hold_on_whole_tables(spark, name):
    root = os.path.join(data_root(), name)
    if not os.path.isdir(root):
        pytest.skip("no such copy of the tables")
    assert any(r["referee_id"] is not None for r in check(load_league(spark, root)))


@pytest.mark.parametrize("referees", [0, 1, 7, 40])
def test_barred_referees_are_skipped(spark, referees):
    # Made-up day of six matches; referee r once declined match m where r and m share no remainder by 3.
    league = load_league(spark, fixtures.write())
    ids = spark.range(1, referees + 1)
    tables = {
        "matches": "SELECT id, TIMESTAMP_NTZ '2026-07-01 18:00:00' AS match_start, 'scheduled' AS status FROM range(1, 7)",
        "users": "SELECT id AS referee_id, CAST(NULL AS TIMESTAMP_NTZ) AS deleted_at FROM {ids}",
        "licenses": "SELECT id AS referee_id, DATE '2026-06-15' AS expire_at FROM {ids}",
        "availability": "SELECT id AS referee_id, DATE '2026-07-01' AS available_date FROM {ids}",
        "match_assignments": """SELECT m.id AS match_id, r.id AS referee_id, 1L AS role, 'declined' AS assignment_status
                                FROM range(1, 7) m JOIN {ids} r ON m.id % 3 != r.id % 3""",
    }
    rows = check(league.replace(**{n: spark.sql(q, ids=ids) if "{ids}" in q else spark.sql(q) for n, q in tables.items()}))
    assert len(rows) == 18
    assert sum(r["referee_id"] is not None for r in rows) == min(referees, 18)
