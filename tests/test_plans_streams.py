"""Laws of the multi-step jobs and equality of the streams with the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.operators import match_changes, payout_changes, payouts
from courtside.plans.payout_cycle import payout_cycle
from courtside.schema import SCHEMAS
from courtside.sources.league import load_league, load_requests
from courtside.streaming import feeds
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_payout_cycle_laws(spark):
    root = os.path.join(data_root(), "sf0.01")
    league, req = load_league(spark, root), load_requests(spark, root)
    cycle = payout_cycle(league, req, 2026, 6)
    total = cycle.report.agg(F.sum("total")).first()[0] or 0
    budget = payouts.monthly_budget(cycle.league, 2026, 6).first()["total"]
    assert total == budget
    again = payout_cycle(cycle.league, req, 2026, 6)
    assert _same(again.report, cycle.report)
    assert _same(again.league["payouts"], cycle.league["payouts"])


def test_settling_twice_creates_nothing(spark):
    root = os.path.join(data_root(), "sf0.01")
    first = payout_changes.settle_all_completed(load_league(spark, root))
    created = first.outcomes.where(F.col("outcome") == "created").count()
    assert created > 0
    assert first.league["payouts"].count() == load_league(spark, root)["payouts"].count() + created
    second = payout_changes.settle_all_completed(first.league)
    assert second.outcomes.where(F.col("outcome") == "created").count() == 0
    ids = first.league["payouts"]
    assert ids.select("id").distinct().count() == ids.count()
    assert ids.select("assignment_id").distinct().count() == ids.count()


def _split_log(spark, root, parts):
    """The log written as several files, in request order, with every tenth
    request delivered a second time in the next file (a made-up redelivery)."""
    req = load_requests(spark, root)
    folder = tempfile.mkdtemp(prefix="log-parts-")
    lo, hi = req.agg(F.min("request_id"), F.max("request_id")).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        a, b = lo + i * width, lo + (i + 1) * width
        piece = req.where((F.col("request_id") >= a) & (F.col("request_id") < b))
        if i > 0:
            prev = req.where((F.col("request_id") >= a - width) & (F.col("request_id") < a) & (F.col("request_id") % 10 == 0))
            piece = piece.unionByName(prev)
        piece.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def test_confirmation_stream_equals_batch_and_restart_changes_nothing(spark):
    root = os.path.join(data_root(), "sf0.01")
    league = load_league(spark, root)
    batch = payout_changes.reconcile_payouts(league, load_requests(spark, root))
    folder = _split_log(spark, root, 3)
    state = os.path.join(tempfile.mkdtemp(prefix="stream-state-"), "s")
    src = spark.read.schema(SCHEMAS["requests"]).parquet(f"{folder}/*")
    flat = tempfile.mkdtemp(prefix="flat-log-")
    src.repartition(3, "request_id").sortWithinPartitions("request_id").write.mode("overwrite").parquet(flat + "/log")
    out = feeds.stream_bank_confirmations(spark, flat + "/log", league, state, files_per_trigger=1)
    assert _same(out, batch.outcomes)
    again = feeds.stream_bank_confirmations(spark, flat + "/log", league, state, files_per_trigger=1)
    assert _same(again, out)


@pytest.mark.parametrize("shape", ["file", "folder"])
def test_streams_read_a_log_of_either_shape(spark, shape):
    """A log is one file or, as Spark writes it, a folder of part files."""
    from courtside import jobs

    data = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="league-")
    for name in os.listdir(data):
        if shape == "file" or name != "requests.parquet":
            os.symlink(os.path.join(data, name), os.path.join(root, name))
    if shape == "folder":
        load_requests(spark, data).repartition(3).write.parquet(os.path.join(root, "requests.parquet"))
    league, log = load_league(spark, data), load_requests(spark, data)
    state = os.path.join(root, "state")
    scores = jobs.stream_score_feed(spark, root, state)
    columns = ["request_id", "outcome", "match_id", "payouts_created"]
    if shape == "file":
        assert _same(scores.select(*columns), match_changes.submit_scores(league, log).outcomes)
    assert scores.count() == match_changes.submit_scores(league, log).outcomes.count() > 0
    assert _same(jobs.stream_score_feed(spark, root, state), scores)
    confirmed = jobs.stream_bank_confirmations(spark, root)
    assert confirmed.count() == payout_changes.reconcile_payouts(league, log).outcomes.count()


def _made_up_log_in_files(folder: str, parts: int) -> str:
    """The made-up log written as consecutive request-id ranges, one file
    each, with increasing modification times so the stream reads them in
    order.  The last file repeats a row of the first (a redelivery)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests import fixtures

    rows = sorted(fixtures.requests(), key=lambda r: r["request_id"])
    size = len(rows) // parts + 1
    src = os.path.join(folder, "log")
    os.makedirs(src)
    for i in range(parts):
        piece = rows[i * size : (i + 1) * size]
        if i == parts - 1:
            piece = piece + [rows[0]]
        path = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(piece, schema=fixtures.SCHEMAS["requests"]), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    return src


def test_score_stream_over_several_batches_equals_batch(spark):
    from tests import fixtures

    root = fixtures.write()
    league = load_league(spark, root)
    batch = match_changes.submit_scores(league, load_requests(spark, root))
    src = _made_up_log_in_files(tempfile.mkdtemp(prefix="stream-src-"), 3)
    state = os.path.join(tempfile.mkdtemp(prefix="stream-state-"), "s")
    out = feeds.stream_score_feed(spark, src, league, state, files_per_trigger=1)
    assert _same(out.select("request_id", "outcome", "match_id", "payouts_created"), batch.outcomes)
    assert batch.outcomes.where(F.col("outcome") == "applied").count() == 2
    again = feeds.stream_score_feed(spark, src, league, state, files_per_trigger=1)
    assert _same(again, out)


def _latest_first(root_folder: str) -> str:
    """The made-up log in four files, of which the one with the latest requests arrives first."""
    src = _made_up_log_in_files(root_folder, 4)
    for i, name in enumerate(sorted(os.listdir(src), reverse=True)):
        os.utime(os.path.join(src, name), (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    return src


def _applied_together(spark, feed, operator):
    from courtside.streaming.commands import completed_batches
    from tests import fixtures

    root = fixtures.write()
    league = load_league(spark, root)
    folder = tempfile.mkdtemp(prefix="stream-")
    out = feed(spark, _latest_first(folder), league, f"{folder}/state")
    assert len(completed_batches(spark, f"{folder}/state")) == 1
    batch = operator(league, load_requests(spark, root)).outcomes
    assert _same(out, batch.select(*out.columns))


def test_waiting_confirmations_are_applied_together_in_request_order(spark):
    _applied_together(spark, feeds.stream_bank_confirmations, payout_changes.reconcile_payouts)


def test_waiting_scores_are_applied_together_in_request_order(spark):
    _applied_together(spark, feeds.stream_score_feed, match_changes.submit_scores)


def test_waiting_commands_are_applied_together(spark, monkeypatch):
    from tests import fixtures

    batches = []

    def counted(league, batch):
        batches.append(batch.count())
        return league, batch.selectExpr("request_id", "path AS kind", "'applied' AS outcome")

    monkeypatch.setattr(feeds, "apply_kinds", counted)
    folder = tempfile.mkdtemp(prefix="stream-")
    out = feeds.apply_command_stream(spark, _latest_first(folder), load_league(spark, fixtures.write()), f"{folder}/state")
    assert batches == [out.count()]


def test_replay_gives_one_outcome_per_command_and_a_clean_audit(spark):
    from courtside.operators.quality import constraint_audit
    from courtside.plans.replay import replay_request_log
    from tests import fixtures

    root = fixtures.write()
    league, outcomes = replay_request_log(load_league(spark, root), load_requests(spark, root))
    assert outcomes.count() == outcomes.select("request_id").distinct().count()
    assert constraint_audit(league).where(~F.col("constraint").endswith("_fk")).count() == 0
    kinds = {r["kind"] for r in outcomes.where(F.col("outcome") == "applied").collect()}
    assert {"register_users", "submit_scores", "deactivate_users"} <= kinds
    # The admin applies to referee early in the log, so by the time payouts
    # are sent the session belongs to a referee and admin routes are refused.
    sends = {r["outcome"] for r in outcomes.where(F.col("kind") == "send_payouts").collect()}
    assert sends == {"forbidden"}


def test_replay_judges_sessions_as_of_each_request(spark):
    from courtside.plans.replay import replay_request_log
    from tests import fixtures

    root = fixtures.write()
    log = load_requests(spark, root)
    # The made-up admin now applies as referee, and accounts are left, after all else.
    late = F.col("path").isin("/user/applyReferee", "/user/logout") | (F.col("method") == "DELETE") & F.col("path").startswith("/user")
    moved = log.withColumn("request_id", F.when(late, F.col("request_id") + 100_000).otherwise(F.col("request_id")))
    _, outcomes = replay_request_log(load_league(spark, root), moved)
    found = outcomes.groupBy("kind").agg(F.collect_set("outcome").alias("outcomes")).collect()
    by_kind = {r["kind"]: set(r["outcomes"]) for r in found}
    for kind in ("send_payouts", "add_teams", "submit_scores", "promote_referees", "deactivate_users"):
        assert "applied" in by_kind[kind], (kind, by_kind[kind])
