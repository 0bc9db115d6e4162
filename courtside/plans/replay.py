"""Replaying the whole request log against a snapshot.

Every command kind is applied in turn, each over the whole log in request
order, in an order that respects what the kinds need from each other:
accounts and referee data first, then fixtures and crews, scores, reviews,
payouts, and the session removals (logouts, account deletions) last.  After
each kind the tables it changed are saved to the checkpoint folder, so the
plan of the next kind starts from stored data and never grows with the chain.

Sessions and roles are judged as of each request: what an admin sent before
applying as referee still counts, and a session ends with its logout.  All
requests about crews, cancelled matches and scores are applied together in
arrival order.  The other kinds are each exact by themselves but follow one
another over the whole log; a caller that needs them closer passes ``slices``, and
the log is cut into that many consecutive request-id ranges, each replayed in full
before the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import account_changes, crew_log, match_changes, payout_changes, referee_changes
from courtside.operators.commands import ParsedLog, Result, materialize, parse_log
from courtside.operators.session_log import with_promotions, with_sessions
from courtside.sources.league import League

Step = Callable[[League, DataFrame | ParsedLog], Result]


def _crews(league: League, log: DataFrame | ParsedLog) -> Result:
    return crew_log.crew_log(league, log).result


# Command kinds in replay order, with the routes each one consumes.
STEPS: tuple[tuple[str, Step], ...] = (
    ("register_users", account_changes.register_users),
    ("upsert_addresses", account_changes.upsert_addresses),
    ("promote_referees", account_changes.promote_referees),
    ("add_licenses", referee_changes.add_licenses),
    ("add_availability", referee_changes.add_availability),
    ("remove_availability", referee_changes.remove_availability),
    ("add_teams", match_changes.add_teams),
    ("add_venues", match_changes.add_venues),
    ("add_wage_versions", payout_changes.add_wage_versions),
    ("schedule_matches", match_changes.schedule_matches),
    ("reschedule_matches", match_changes.reschedule_matches),
    ("crew_log", _crews),
    ("add_reviews", referee_changes.add_reviews),
    ("send_payouts", payout_changes.send_payouts),
    ("reconcile_payouts", payout_changes.reconcile_payouts),
    ("apply_token_log", account_changes.apply_token_log),
    ("deactivate_users", account_changes.deactivate_users),
)


def apply_kinds(league: League, requests: DataFrame, steps: tuple[tuple[str, Step], ...] = STEPS) -> tuple[League, DataFrame]:
    """Apply each kind in turn; returns the final league and one outcome row per
    command: (request_id, kind, outcome)."""
    outcomes = []
    log = with_sessions(league, parse_log(requests))
    for kind, step in steps:
        result = step(league, log)
        league = league.replace(**{t: materialize(result.league[t]) for t in result.changed})
        if kind == "promote_referees":
            log = with_promotions(log, result.outcomes)
        # Several kinds applied together name their own.
        name = F.col("kind") if "kind" in result.outcomes.columns else F.lit(kind).alias("kind")
        outcomes.append(result.outcomes.select("request_id", name, "outcome"))
    return league, reduce(DataFrame.unionByName, outcomes)


def replay_request_log(league: League, requests: DataFrame, slices: int = 1) -> tuple[League, DataFrame]:
    """Final league and every command's outcome after replaying the whole log."""
    if slices <= 1:
        return apply_kinds(league, requests)
    bounds = requests.agg(F.min("request_id"), F.max("request_id")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return apply_kinds(league, requests)
    width = (hi - lo) // slices + 1
    parts = []
    for i in range(slices):
        start, end = lo + i * width, lo + (i + 1) * width
        piece = requests.where((F.col("request_id") >= start) & (F.col("request_id") < end))
        league, out = apply_kinds(league, piece)
        parts.append(materialize(out))
    return league, reduce(DataFrame.unionByName, parts)
