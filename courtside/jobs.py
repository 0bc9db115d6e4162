"""Runnable jobs: each takes a SparkSession and the folder holding the league
tables (one Parquet file per table), and returns its result DataFrame.

The jobs fix the report parameters to the snapshot's own clock
(2026-06-15 12:00:00); the operators they call take them as arguments.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import (
    access,
    account_changes,
    accounts,
    assignments,
    bookings,
    crew_log,
    crew_proposals,
    ingest,
    match_changes,
    matches,
    payout_changes,
    payouts,
    quality,
    reconciliation,
    referee_changes,
    referees,
    token_changes,
)
from courtside.plans import payout_cycle as payout_cycle_plan
from courtside.plans import replay
from courtside.sources import additions, snapshot
from courtside.streaming import feeds
from courtside.operators.commands import Result, materialize, parse_log
from courtside.operators.ingest import all_typed_commands, parse_requests, quarantined
from courtside.schema import DEFAULT_AS_OF
from courtside.session import new_work_path
from courtside.sources.league import League, load_league, load_requests, read_table, table_path
from courtside.sources.league import load_league_snapshot as _load_snapshot
from courtside.sources.snapshot import write_tables

# Report month for the money reports: the last full month before the snapshot.
REPORT_YEAR, REPORT_MONTH = 2026, 5
# City probed by the city listing.
DEFAULT_CITY = "Jeziorany Wielkie"


def _league(spark: SparkSession, root: str) -> League:
    return load_league(spark, root)


def load_league_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _load_snapshot(spark, root)


# Fixtures


def upcoming_matches(spark: SparkSession, root: str) -> DataFrame:
    return matches.upcoming_matches(_league(spark, root), DEFAULT_AS_OF)


def completed_matches(spark: SparkSession, root: str) -> DataFrame:
    return matches.completed_matches(_league(spark, root))


def match_details(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_details(_league(spark, root))


def unstaffed_matches(spark: SparkSession, root: str) -> DataFrame:
    return matches.unstaffed_matches(_league(spark, root))


def games_played(spark: SparkSession, root: str) -> DataFrame:
    return matches.games_played(_league(spark, root))


def top_venues(spark: SparkSession, root: str) -> DataFrame:
    return matches.top_venues(_league(spark, root), k=1)


def matches_next_week(spark: SparkSession, root: str) -> DataFrame:
    return matches.matches_next_week(_league(spark, root), DEFAULT_AS_OF)


def teams_in_city(spark: SparkSession, root: str) -> DataFrame:
    return matches.teams_in_city(_league(spark, root), DEFAULT_CITY)


# Crews


def assignment_history(spark: SparkSession, root: str) -> DataFrame:
    return assignments.assignment_history(_league(spark, root))


def pending_assignments(spark: SparkSession, root: str) -> DataFrame:
    return assignments.pending_assignments(_league(spark, root))


def referee_schedule(spark: SparkSession, root: str) -> DataFrame:
    return assignments.referee_schedule(_league(spark, root))


def upcoming_assignments(spark: SparkSession, root: str) -> DataFrame:
    return assignments.upcoming_assignments(_league(spark, root), DEFAULT_AS_OF)


def declined_assignments(spark: SparkSession, root: str) -> DataFrame:
    return assignments.declined_assignments(_league(spark, root))


def assignment_counts(spark: SparkSession, root: str) -> DataFrame:
    return assignments.assignment_counts(_league(spark, root))


def check_availability(spark: SparkSession, root: str) -> DataFrame:
    return assignments.check_availability(_league(spark, root))


# Referees


def referee_directory(spark: SparkSession, root: str) -> DataFrame:
    return referees.referee_directory(_league(spark, root))


def referee_profiles(spark: SparkSession, root: str) -> DataFrame:
    return referees.referee_profiles(_league(spark, root))


def referee_licenses(spark: SparkSession, root: str) -> DataFrame:
    return referees.referee_licenses(_league(spark, root))


def licensed_referees(spark: SparkSession, root: str) -> DataFrame:
    return referees.licensed_referees(_league(spark, root), DEFAULT_AS_OF)


def available_referees(spark: SparkSession, root: str) -> DataFrame:
    return referees.available_referees(_league(spark, root))


def referee_reviews(spark: SparkSession, root: str) -> DataFrame:
    return referees.referee_reviews(_league(spark, root))


# Money


def applicable_wages(spark: SparkSession, root: str) -> DataFrame:
    return payouts.applicable_wages(_league(spark, root))


def payout_history(spark: SparkSession, root: str) -> DataFrame:
    return payouts.payout_history(_league(spark, root))


def pending_payout_lines(spark: SparkSession, root: str) -> DataFrame:
    return payouts.pending_payout_lines(_league(spark, root))


def monthly_budget(spark: SparkSession, root: str) -> DataFrame:
    return payouts.monthly_budget(_league(spark, root), REPORT_YEAR, REPORT_MONTH)


def total_earnings(spark: SparkSession, root: str) -> DataFrame:
    return payouts.total_earnings(_league(spark, root))


def pending_payout_totals(spark: SparkSession, root: str) -> DataFrame:
    return payouts.pending_payout_totals(_league(spark, root))


def monthly_payout_report(spark: SparkSession, root: str) -> DataFrame:
    return payouts.monthly_payout_report(_league(spark, root), REPORT_YEAR, REPORT_MONTH)


def monthly_payout_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return payouts.monthly_payout_report_totals(_league(spark, root), REPORT_YEAR, REPORT_MONTH)


# Table changes driven by the request log.  Each job applies one command kind
# to the snapshot, writes the changed tables (and side outputs) to a new
# folder under the checkpoint folder, and returns the outcome per command.


def _apply(spark: SparkSession, root: str, op, name: str) -> DataFrame:
    league = load_league(spark, root)
    result = op(league, load_requests(spark, root))
    write_result(result, new_work_path(spark, name))
    return result.outcomes


def write_result(result: Result, target: str) -> DataFrame:
    """One batch's changes and side outputs, written as a marked folder.

    A table the batch only added rows to is written as those rows
    (``<table>_added``); a table it updated is written whole."""
    tables = {}
    for t in result.changed:
        if t in result.appended:
            tables[f"{t}_added"] = result.appended[t]
        else:
            tables[t] = result.league[t]
    tables.update(result.extras)
    return write_tables(tables, target)


def register_users(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, account_changes.register_users, "register_users")


def upsert_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, account_changes.upsert_addresses, "upsert_addresses")


def promote_referees(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, account_changes.promote_referees, "promote_referees")


def deactivate_users(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, account_changes.deactivate_users, "deactivate_users")


def apply_token_log(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, account_changes.apply_token_log, "apply_token_log")


def redeem_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every presented change token; users and tokens are written out."""
    issued = {table: read_table(spark, root, table) for table, *_ in token_changes.KINDS.values()}
    result = token_changes.redeem_tokens(load_league(spark, root), load_requests(spark, root), issued, read_table(spark, root, "mail_confirmations"))
    write_result(result, new_work_path(spark, "redeem_tokens"))
    return result.outcomes


def add_licenses(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, referee_changes.add_licenses, "add_licenses")


def add_availability(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, referee_changes.add_availability, "add_availability")


def remove_availability(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, referee_changes.remove_availability, "remove_availability")


def add_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, referee_changes.add_reviews, "add_reviews")


def add_teams(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.add_teams, "add_teams")


def add_venues(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.add_venues, "add_venues")


def add_wage_versions(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, payout_changes.add_wage_versions, "add_wage_versions")


def schedule_matches(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.schedule_matches, "schedule_matches")


def reschedule_matches(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.reschedule_matches, "reschedule_matches")


def cancel_matches(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.cancel_matches, "cancel_matches")


def assign_referees(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.assign_referees, "assign_referees")


def respond_to_assignments(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.respond_to_assignments, "respond_to_assignments")


def cancel_assignments(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.cancel_assignments, "cancel_assignments")


def mark_noshows(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.mark_noshows, "mark_noshows")


def assignment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every status change of every assignment in the log, all kinds of request in
    arrival order; match_assignments with the final statuses is written out."""
    log = crew_log.crew_log(load_league(spark, root), load_requests(spark, root))
    write_tables({"match_assignments": log.result.league["match_assignments"]}, new_work_path(spark, "assignment_timeline"))
    return log.timeline


def submit_scores(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, match_changes.submit_scores, "submit_scores")


def send_payouts(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, payout_changes.send_payouts, "send_payouts")


def reconcile_payouts(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, payout_changes.reconcile_payouts, "reconcile_payouts")


def settle_all_completed(spark: SparkSession, root: str) -> DataFrame:
    result = payout_changes.settle_all_completed(load_league(spark, root))
    write_result(result, new_work_path(spark, "settle_all_completed"))
    return result.outcomes


# Request-log checks


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ingest outcome per request; typed commands per route and the quarantined
    requests are written under the checkpoint folder."""
    parsed = materialize(parse_requests(load_requests(spark, root)))
    out = {"quarantine": quarantined(parsed), "commands": all_typed_commands(parsed)}
    write_tables(out, new_work_path(spark, "ingest_requests"), partition_by={"commands": "route_key"})
    return parsed.select("request_id", "route", "outcome", "missing_fields")


def validate_commands(spark: SparkSession, root: str) -> DataFrame:
    """Value rules per ingest-ok command; failures are written as a quarantine table."""
    checked = materialize(ingest.validate_commands(load_requests(spark, root)))
    write_tables({"quarantine": checked.where(F.col("outcome") != "ok")}, new_work_path(spark, "validate_commands"))
    return checked


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per request; auth_tokens with updated last use is written out."""
    verdicts, tokens = access.access_audit(load_league(spark, root), load_requests(spark, root))
    verdicts = materialize(verdicts)
    write_tables({"auth_tokens": tokens}, new_work_path(spark, "access_audit"))
    return verdicts


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    return match_changes.resolve_keys(load_league(spark, root), load_requests(spark, root))


def account_status(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_status(load_league(spark, root), load_requests(spark, root))


# Audits, snapshots and multi-step jobs

# Month reported by the payout cycle: the month of the request log.
CYCLE_YEAR, CYCLE_MONTH = 2026, 6


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_audit(load_league(spark, root))


def write_league_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the league into a new snapshot folder; writing it again is skipped."""
    return snapshot.write_league_snapshot(load_league(spark, root), new_work_path(spark, "league_snapshot"))


# The jobs that only add rows, each run over the stored league.
INSERTS = {
    "register_users": account_changes.register_users,
    "add_licenses": referee_changes.add_licenses,
    "add_availability": referee_changes.add_availability,
    "add_reviews": referee_changes.add_reviews,
    "add_teams": match_changes.add_teams,
    "add_venues": match_changes.add_venues,
    "schedule_matches": match_changes.schedule_matches,
    "assign_referees": match_changes.assign_referees,
    "add_wage_versions": payout_changes.add_wage_versions,
    "settle_all_completed": lambda league, log: payout_changes.settle_all_completed(league),
}


def merge_added_rows(spark: SparkSession, root: str) -> DataFrame:
    """Run the insert jobs, then write the league with all their rows as a new
    snapshot; returns the row counts per table before and after."""
    league, log = load_league(spark, root), parse_log(load_requests(spark, root))

    def save(name: str) -> str:
        folder = new_work_path(spark, name)
        write_result(INSERTS[name](league, log), folder)
        return folder

    with ThreadPoolExecutor(max_workers=snapshot.WRITERS) as pool:
        added = additions.read_added(spark, list(pool.map(save, INSERTS)))
    target = new_work_path(spark, "merged_league")
    snapshot.write_league_snapshot(additions.merge_added(league, added), target)
    return additions.merge_report(league, added, load_league(spark, target))


def payout_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Send, confirm and report June 2026 from the log; payouts after each step
    are written out."""
    cycle = payout_cycle_plan.payout_cycle(load_league(spark, root), load_requests(spark, root), CYCLE_YEAR, CYCLE_MONTH)
    out = new_work_path(spark, "payout_cycle")
    write_tables({"payouts": cycle.sent.league["payouts"], "sent_pairs": cycle.sent.extras["sent_pairs"]}, f"{out}/after_send")
    write_tables({"payouts": cycle.league["payouts"]}, f"{out}/after_confirmation")
    return cycle.report


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole log; the final league is written as a new snapshot and
    the outcome of every command is returned."""
    league, outcomes = replay.replay_request_log(load_league(spark, root), load_requests(spark, root))
    outcomes = materialize(outcomes)
    snapshot.write_league_snapshot(league, new_work_path(spark, "replayed_league"))
    return outcomes


def stream_score_feed(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Started again with the same ``state_dir``, it goes on behind the batches it applied."""
    state = state_dir or new_work_path(spark, "score_stream")
    return feeds.stream_score_feed(spark, table_path(root, "requests"), load_league(spark, root), state)


def stream_bank_confirmations(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Started again with the same ``state_dir``, it goes on behind the batches it applied."""
    state = state_dir or new_work_path(spark, "confirmation_stream")
    return feeds.stream_bank_confirmations(spark, table_path(root, "requests"), load_league(spark, root), state)


def apply_command_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Started again with the same ``state_dir``, it goes on behind the batches it applied."""
    state = state_dir or new_work_path(spark, "command_stream")
    return feeds.apply_command_stream(spark, table_path(root, "requests"), load_league(spark, root), state)


def referee_reviews_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every review as one row with its referee: the unbounded form of referee_reviews."""
    return referees.referee_reviews_flat(load_league(spark, root))


def crew_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming scheduled matches short of one crew chief and two umpires."""
    return reconciliation.crew_gaps(load_league(spark, root), DEFAULT_AS_OF)


def payout_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Payouts that disagree with assignments, wages or each other, and missing ones."""
    return reconciliation.payout_exceptions(load_league(spark, root))


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Gyms, teams and referees booked for two matches at the same time."""
    return bookings.schedule_conflicts(load_league(spark, root))


def propose_crews(spark: SparkSession, root: str) -> DataFrame:
    """A free, licensed referee for every open crew place of the upcoming matches."""
    return crew_proposals.propose_crews(load_league(spark, root), DEFAULT_AS_OF)
