"""The three command streams: score submissions, bank confirmations and the
whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtside.operators.ingest import ROUTES
from courtside.operators.match_changes import submit_scores
from courtside.operators.payout_changes import reconcile_payouts
from courtside.plans.replay import apply_kinds
from courtside.schema import LEAGUE_TABLES
from courtside.sources.league import League
from courtside.streaming.commands import run_to_end, start_command_stream, stream_outcomes

SCORE_OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("payouts_created", T.IntegerType()),
    ]
)
CONFIRMATION_OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("payout_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)
COMMAND_OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def _scores(league: League, batch: DataFrame) -> tuple[League, DataFrame]:
    r = submit_scores(league, batch)
    return r.league, r.outcomes


def _confirmations(league: League, batch: DataFrame) -> tuple[League, DataFrame]:
    r = reconcile_payouts(league, batch)
    return r.league, r.outcomes


def stream_score_feed(
    spark: SparkSession, source: str, base: League, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Apply score submissions as they arrive: matches complete and pending
    payouts appear.  Returns one outcome row per distinct request id."""
    q = start_command_stream(
        spark,
        source,
        base,
        state_dir,
        _scores,
        ["POST /referee/match/score"],
        ("matches", "payouts"),
        files_per_trigger,
    )
    run_to_end(q)
    return stream_outcomes(spark, state_dir, SCORE_OUTCOME).select("request_id", "match_id", "outcome", "payouts_created")


def stream_bank_confirmations(
    spark: SparkSession, source: str, base: League, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Apply bank confirmations as they arrive; one outcome per confirmation."""
    q = start_command_stream(
        spark,
        source,
        base,
        state_dir,
        _confirmations,
        ["POST /admin/payouts/confirm"],
        ("payouts",),
        files_per_trigger,
    )
    run_to_end(q)
    return stream_outcomes(spark, state_dir, CONFIRMATION_OUTCOME)


COMMAND_ROUTES = [r for r in ROUTES] + ["DELETE /user/", "POST /user/logout"]


def apply_command_stream(
    spark: SparkSession, source: str, base: League, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every league table current from the whole log; each micro-batch
    applies all command kinds in replay order."""
    q = start_command_stream(
        spark,
        source,
        base,
        state_dir,
        lambda league, batch: apply_kinds(league, batch),
        COMMAND_ROUTES,
        LEAGUE_TABLES,
        files_per_trigger,
    )
    run_to_end(q)
    return stream_outcomes(spark, state_dir, COMMAND_OUTCOME)
