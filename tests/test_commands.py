"""Each batch command operator against the one-request-at-a-time model."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courtside.operators import commands, match_changes, payout_changes, referee_changes
from courtside.sources.league import load_league, load_requests
from tests import fixtures, serial
from tests.conftest import data_root


def _roots():
    roots = [fixtures.write(), os.path.join(data_root(), "sf0.001"), os.path.join(data_root(), "sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


ROOTS = _roots()


def _name(root: str) -> str:
    base = os.path.basename(root)
    return "made_up" if base.startswith("made-up") else base


def _run(spark, root, op):
    return op(load_league(spark, root), load_requests(spark, root))


def _outcomes(df, *cols):
    out = {}
    for r in df.collect():
        value = tuple(r[c] for c in cols)
        out[r["request_id"]] = value[0] if len(value) == 1 else value
    return out


def _compare(got: dict, want: dict):
    assert set(got) == set(want), (sorted(set(got) ^ set(want))[:5])
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_add_teams(spark, root):
    got = _outcomes(_run(spark, root, match_changes.add_teams).outcomes, "outcome", "team_id")
    _compare(got, serial.add_teams(serial.load(root)))


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_schedule_matches(spark, root):
    got = _outcomes(_run(spark, root, match_changes.schedule_matches).outcomes, "outcome", "match_id")
    _compare(got, serial.schedule_matches(serial.load(root)))


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_send_payouts(spark, root):
    result = _run(spark, root, payout_changes.send_payouts)
    got = _outcomes(result.outcomes, "outcome", "sent_count")
    _compare(got, serial.send_payouts(serial.load(root)))
    # Every sent payout carries its bank id, and only pending ones changed.
    sent = result.extras["sent_pairs"]
    before = load_league(spark, root)["payouts"].select("id", F.col("status").alias("was"))
    moved = sent.join(before, sent["payout_id"] == before["id"])
    assert moved.where(F.col("was") != "pending").count() == 0


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_reconcile_payouts(spark, root):
    df = _run(spark, root, payout_changes.reconcile_payouts).outcomes
    got = {(r["request_id"], r["position"]): r["outcome"] for r in df.collect()}
    _compare(got, serial.reconcile_payouts(serial.load(root)))


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_remove_availability(spark, root):
    result = _run(spark, root, referee_changes.remove_availability)
    want_out, want_rows = serial.remove_availability(serial.load(root))
    _compare(_outcomes(result.outcomes, "outcome"), want_out)
    got = {(r["referee_id"], r["available_date"]) for r in result.league["availability"].collect()}
    assert got == want_rows


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_add_wage_versions(spark, root):
    got = _outcomes(_run(spark, root, payout_changes.add_wage_versions).outcomes, "outcome", "wages_id")
    _compare(got, serial.add_wage_versions(serial.load(root)))


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_submit_scores(spark, root):
    got = _outcomes(_run(spark, root, match_changes.submit_scores).outcomes, "outcome", "match_id", "payouts_created")
    _compare(got, serial.submit_scores(serial.load(root)))


@pytest.mark.parametrize("root", ROOTS, ids=_name)
def test_account_status(spark, root):
    from courtside.operators.accounts import account_status

    got = {r["email"]: r["status"] for r in account_status(load_league(spark, root), load_requests(spark, root)).collect()}
    assert got == serial.account_status(serial.load(root))


def test_a_kind_meets_only_verdicts_on_its_own_requests(spark):
    log = commands.parse_log(load_requests(spark, fixtures.write()))
    route = "POST /admin/teams"
    ids = log.checked.where(F.col("route") == route).select("request_id")
    # Made up: every id also has a verdict under another route.
    both = ids.crossJoin(spark.createDataFrame([(route, "ok"), ("POST /user/rate", "forbidden")], "route string, verdict string"))
    judged = replace(log, verdicts=both.withColumn("user_id", F.lit(1).cast("long")))
    batch = commands.command_batch(judged, None, [route])
    assert batch.count() == ids.count() > 0
    assert batch.where("pre = 'forbidden'").isEmpty()
