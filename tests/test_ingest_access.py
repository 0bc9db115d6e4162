"""Ingest, value rules and session verdicts against plain-Python versions."""

import datetime as dt
import os

import pytest

from courtside.operators import access, ingest, skew
from courtside.schema import SCHEMAS
from courtside.sources.league import load_league, load_requests
from tests import serial
from tests.conftest import data_root

ROOTS = [os.path.join(data_root(), d) for d in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), d))]


def _expected_ingest(t):
    out = {}
    for r in serial.log(t):
        if serial.route_of(r) in ingest.ROUTES:
            o, missing, _ = serial.ingest(r)
            out[r["request_id"]] = (serial.route_of(r), o, tuple(missing))
    return out


@pytest.mark.parametrize("root", ROOTS, ids=os.path.basename)
def test_ingest_matches_python_json(spark, root):
    got = {
        r["request_id"]: (r["route"], r["outcome"], tuple(r["missing_fields"]))
        for r in ingest.ingest_requests(load_requests(spark, root)).collect()
    }
    want = _expected_ingest(serial.load(root))
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("root", ROOTS, ids=os.path.basename)
def test_validation_matches_python_rules(spark, root):
    got = {r["request_id"]: r["outcome"] for r in ingest.validate_commands(load_requests(spark, root)).collect()}
    want = {}
    for r in serial.log(serial.load(root)):
        if serial.route_of(r) in ingest.ROUTES:
            o, _, p = serial.ingest(r)
            if o == "ok":
                want[r["request_id"]] = serial.rule(serial.route_of(r), p) or "ok"
    assert got == want


def _made_up_log(spark):
    # Request rows made up for this test: odd bodies, repeats and a huge body.
    t0 = dt.datetime(2026, 6, 1, 12, 0, 0)
    rows = [
        (1, t0, "POST", "/admin/teams", None, '{"name":"A","city":"B"}'),
        (1, t0, "POST", "/admin/teams", None, '{"name":"A","city":"B"}'),
        (2, t0, "POST", "/admin/teams", None, '{"name":"A","city":"B","x":1}'),
        (3, t0, "POST", "/admin/teams", None, '{"name":"A"} trailing'),
        (4, t0, "POST", "/admin/teams", None, '{"name":"","city":null}'),
        (5, t0, "POST", "/admin/teams", None, '{"name":5,"city":"B"}'),
        (6, t0, "POST", "/admin/teams", None, None),
        (7, t0, "POST", "/admin/teams", None, "[1,2]"),
        (8, t0, "POST", "/admin/teams", None, '{"name":"' + "x" * (1024 * 1024) + '","city":"B"}'),
        (9, t0, "POST", "/user/rate", None, '{"referee_id":1,"match_id":2.0,"rating":3}'),
        (10, t0, "POST", "/user/rate", None, '{"referee_id":1,"match_id":2,"rating":0}'),
        (11, t0, "POST", "/admin/wages", None, '{"match_level":"fiba","match_role":"umpire","fee":1e2}'),
        (12, t0, "POST", "/admin/payouts/sent", None, '{}'),
        (13, t0, "POST", "/admin/payouts/confirm", None, '{"confirmations":[{"payout_id":1,"x":2}]}'),
        (14, t0, "POST", "/admin/payouts/confirm", None, '{"confirmations":[null,{"payout_id":1}]}'),
        (15, t0, "POST", "/admin/matches?x=1", None, '{"home_team_name":"a","away_team_name":"b","venue_name":"c",'
         '"match_level":"plk","match_start":"2026-06-02T10:00:00+02:00","match_end":"2026-06-02T08:00:00Z"}'),
        (16, t0, "POST", "/register/", None, '{"email":"a@b.co\\n","name":"n","surname":"s"}'),
        (17, t0, "POST", "/register/confirm", None, '{"token":"abc","new_password":"p"}'),
        (18, t0, "DELETE", "/referee/availability", None, '{"date":"2026-02-30"}'),
        (19, t0, "POST", "/referee/license", None, '{"license_number":"L","license_name":"fiba","accept":false}'),
    ]
    return spark.createDataFrame(rows, SCHEMAS["requests"]), rows


def test_ingest_edge_rows(spark):
    df, rows = _made_up_log(spark)
    got = {r["request_id"]: (r["outcome"], tuple(r["missing_fields"])) for r in ingest.ingest_requests(df).collect()}
    keys = ["request_id", "received_at", "method", "path", "token", "body"]
    seen = {}
    for row in rows:
        seen.setdefault(row[0], dict(zip(keys, row)))
    want = {k: serial.ingest(r)[:2] for k, r in seen.items()}
    want = {k: (o, tuple(m)) for k, (o, m) in want.items()}
    assert got == want
    assert got[1] == ("ok", ()) and got[3][0] == "invalid_json" and got[4] == ("missing_fields", ("name", "city"))
    assert got[8][0] == "too_large" and got[12] == ("ok", ()) and got[14] == ("ok", ())
    checks = {r["request_id"]: r["outcome"] for r in ingest.validate_commands(df).collect()}
    assert checks[10] == "invalid_payload" and checks[15] == "invalid_payload" and checks[16] == "invalid_email"
    assert checks[17] == "invalid_token" and checks[18] == "invalid_payload" and checks[11] == "ok"


@pytest.mark.parametrize("root", ROOTS, ids=os.path.basename)
def test_access_matches_python(spark, root):
    verdicts, tokens = access.access_audit(load_league(spark, root), load_requests(spark, root))
    got = {r["request_id"]: (r["verdict"], r["user_id"]) for r in verdicts.collect()}
    t = serial.load(root)
    idx = serial.Index(t)
    want = {}
    last = {}
    for r in serial.log(t):
        v, uid = idx.verdict(r)
        want[r["request_id"]] = (v, uid)
        if v in ("ok", "forbidden"):
            h = serial.digest(r["token"])
            live = sorted(
                (s for s in idx.tokens[h] if s["expire_time"] > r["received_at"]),
                key=lambda s: (-s["expire_time"].timestamp(), s["id"]),
            )
            sid = live[0]["id"]
            last[sid] = max(last.get(sid, r["received_at"]), r["received_at"])
    assert got == want
    stored = {s["id"]: s["last_used_at"] for s in t["auth_tokens"]}
    new = {r["id"]: r["last_used_at"] for r in tokens.collect()}
    for sid, old in stored.items():
        seen = last.get(sid)
        expect = old if seen is None else (seen if old is None else max(old, seen))
        assert new[sid] == expect


def test_hot_token_split_gives_same_verdicts(spark, monkeypatch):
    root = os.path.join(data_root(), "sf0.01")
    league, req = load_league(spark, root), load_requests(spark, root)
    plain = access.access_audit(league, req, split_hot_tokens=False)[0]
    # Make every token with more than a handful of requests count as hot.
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.0)
    monkeypatch.setattr(access, "hot_keys", lambda df, keys: skew.hot_keys(df, keys, share=0.0, min_rows=5))
    split = access.access_audit(league, req, split_hot_tokens=True)[0]
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_segmented_lag_matches_a_plain_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Made-up rows: one key holds most of them and spans many ranges.
    rows = [(1 if i % 4 else 2 + i % 3, i * 7, i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v int")
    got = skew.segmented_lag(df, "k", "o", ["v"], width=50).select("k", "o", "prev_v")
    want = df.select("k", "o", F.lag("v").over(Window.partitionBy("k").orderBy("o")).alias("prev_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
