"""Matches and their crews under all kinds of request at once, in arrival order.

A request to assign, answer, withdraw, revoke, mark as noshow, cancel a match or
submit its score sees what every earlier request of any of these kinds did.

An assignment only moves forward (pending, accepted or declined, noshow,
cancelled), at most four times.  So the whole log is applied in four rounds: each
finds the earliest request that moves an assignment on, as a grouped minimum that
is combined before the shuffle, whatever a busy match or referee has sent.

Cancelling a match moves its assignments, and a score needs an accepted crew
chief, so the two depend on each other.  Cancellations are first taken as if no
score came between them, and revised until nothing changes; every revision
settles at least the next one of each match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import role_code
from courtside.operators.commands import (
    Result,
    caller_users,
    command_batch,
    conform,
    licence_expiry,
    licensed_on,
    materialize,
    next_id_base,
)
from courtside.operators.match_changes import ADMIN_REVOKE, MOST_POINTS, REFEREE_CANCEL
from courtside.operators.payout_changes import settle_matches
from courtside.operators.skew import segmented_lag
from courtside.sources.league import League

ASSIGN, RESPOND, NOSHOW = "POST /admin/match/assign", "POST /referee/assignment/respond", "POST /admin/assignment/noshow"
CANCEL, SCORE = "POST /admin/match/cancel", "POST /referee/match/score"
#: The job that applies each route by itself.
KINDS = {
    ASSIGN: "assign_referees", RESPOND: "respond_to_assignments", REFEREE_CANCEL: "cancel_assignments", ADMIN_REVOKE: "cancel_assignments",
    NOSHOW: "mark_noshows", CANCEL: "cancel_matches", SCORE: "submit_scores",
}
PAIR = ["match_id", "referee_id"]
#: Status of a pair without an assignment.
ABSENT = ""
CREW_CHIEF = 1
#: The longest way an assignment can take: pending, accepted, noshow, cancelled.
MOST_CHANGES = 4


@dataclass
class CrewLog:
    """``timeline`` holds every change of an assignment's status, ``result`` the
    outcome per request, with its kind, and the league afterwards."""

    timeline: DataFrame
    result: Result


def _commands(league: League, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests that failed an earlier check, and the others with the guards that
    don't depend on other requests: ``refused`` holds the reason."""
    batch = command_batch(requests, league, list(KINDS))
    known = league["users"].where("referee_id IS NOT NULL").select("referee_id", F.lit(True).alias("known")).distinct()
    matches = league["matches"].groupBy(F.col("id").alias("match_id")).agg(
        F.min("status").alias("stored_status"), F.min("match_end").alias("match_end")
    )
    c = (
        batch.where("pre IS NULL")
        .join(caller_users(league).select("caller", "caller_referee"), "caller", "left")
        .withColumn("referee_id", F.when(F.col("route").isin(RESPOND, REFEREE_CANCEL, SCORE), F.col("caller_referee")).otherwise(F.col("referee_id")))
        .join(licence_expiry(league), "referee_id", "left")
        .join(known, "referee_id", "left")
        .join(matches, "match_id", "left")
    )
    route, licensed = F.col("route"), licensed_on("referee_id_expiry")
    points = F.greatest(F.abs("home_team_points"), F.abs("away_team_points"))
    ended = F.coalesce(F.col("match_end") <= F.col("as_of"), F.lit(False))
    refused = (
        F.when((route == SCORE) & (points > MOST_POINTS), "invalid_payload")
        .when(route.isin(ASSIGN, RESPOND, SCORE) & ~licensed, "forbidden")
        .when((route == SCORE) & ~ended, "forbidden")
        .when((route == ASSIGN) & role_code("role").isNull(), "not_found")
        .when((route == ASSIGN) & (F.col("known").isNull() | F.col("stored_status").isNull()), "constraint")
        .when((route == CANCEL) & F.col("stored_status").isNull(), "not_found")
    )
    checked = c.select(
        "request_id", "as_of", "caller", "route", *PAIR, role_code("role").alias("role"), "accept", "home_team_points", "away_team_points",
        "stored_status", refused.alias("refused"),
    )
    return batch.where("pre IS NOT NULL"), materialize(checked)


def _moves(commands: DataFrame) -> DataFrame:
    """Requests about one assignment: the statuses they apply to and the one they give."""
    route = F.col("route")

    def statuses(*names: str) -> Column:
        return F.array(*map(F.lit, names))

    return commands.where(F.col("refused").isNull() & ~route.isin(CANCEL, SCORE)).select(
        *PAIR,
        F.when(route == ASSIGN, statuses(ABSENT)).when(route == RESPOND, statuses("pending"))
        .when(route == ADMIN_REVOKE, statuses("pending", "accepted", "declined", "noshow")).otherwise(statuses("accepted")).alias("takes"),
        F.struct(
            "request_id",
            F.when(route == ASSIGN, "pending").when(route == NOSHOW, "noshow").when(route != RESPOND, "cancelled")
            .when(F.col("accept"), "accepted").otherwise("declined").alias("status"),
            "as_of", "caller", "role",
        ).alias("move"),
    )


def _timeline(pairs: DataFrame, moves: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Every change of the ``pairs`` (match_id, referee_id, role, status), given
    the requests that cancelled each match: at most one for each of its crew chiefs
    and one more, since a cancelled assignment never comes back."""
    closing = cancelled.groupBy("match_id").agg(
        F.collect_list(F.struct("request_id", F.lit("cancelled").alias("status"), "as_of", "caller", F.lit(None).cast("bigint").alias("role"))).alias("closing")
    )
    now = pairs.withColumn("since", F.lit(-1).cast("bigint"))
    changes = []
    for _ in range(MOST_CHANGES):
        later = F.array_min(F.filter("closing", lambda c: c["request_id"] > F.col("since")))
        moved = (
            now.join(closing, "match_id", "left")
            .withColumn("closing", F.when(~F.col("status").isin(ABSENT, "cancelled"), later))
            .join(moves, PAIR, "left")
            .withColumn("move", F.when(F.array_contains("takes", F.col("status")) & (F.col("move.request_id") > F.col("since")), F.col("move")))
            .groupBy(*PAIR, F.col("role").alias("held_role"), F.col("status").alias("status_before"))
            .agg(F.min(F.least("move", "closing")).alias("next"))
            .where("next IS NOT NULL")
            .select(*PAIR, "status_before", F.coalesce("held_role", "next.role").alias("role"), "next.request_id", F.col("next.status").alias("status_after"), "next.as_of", "next.caller")
        )
        changes.append(materialize(moved))
        if changes[-1].isEmpty():
            break
        now = changes[-1].select(*PAIR, "role", F.col("status_after").alias("status"), F.col("request_id").alias("since"))
    return reduce(DataFrame.unionByName, changes)


def _accepted_spans(pairs: DataFrame, timeline: DataFrame) -> DataFrame:
    """From which request until which one each assignment was accepted; it is so at most once."""
    starts = pairs.where("status = 'accepted'").select(*PAIR, "role", F.lit(-1).cast("bigint").alias("start")).unionByName(
        timeline.where("status_after = 'accepted'").select(*PAIR, "role", F.col("request_id").alias("start"))
    )
    stops = timeline.where("status_before = 'accepted'").select(*PAIR, F.col("request_id").alias("stop"))
    return starts.join(stops, PAIR, "left")


def _by_chief(scores: DataFrame, spans: DataFrame) -> DataFrame:
    """Scores whose sender was then the match's accepted crew chief."""
    then = (F.col("request_id") > F.col("start")) & (F.col("stop").isNull() | (F.col("request_id") < F.col("stop")))
    return scores.join(spans.where(F.col("role") == CREW_CHIEF).drop("role"), PAIR).where(then).drop("start", "stop")


def _match_changes(requests: DataFrame) -> DataFrame:
    """Which of the cancellations and scores in ``requests`` changed their match:
    those that don't find it in the status they give."""
    given = F.when(F.col("route") == CANCEL, "cancelled").otherwise("completed")
    last = segmented_lag(requests.withColumn("given", given), "match_id", "request_id", ["given"])
    return last.where(F.coalesce("prev_given", "stored_status") != F.col("given"))


def crew_log(league: League, requests: DataFrame) -> CrewLog:
    """Apply the seven routes of ``KINDS`` together, one request at a time in
    request_id order.  Each route keeps the checks of the job that applies it alone.

    Repeated rows of one assignment count as the one with the smallest id."""
    rejected, commands = _commands(league, requests)
    stored = league["match_assignments"].groupBy(*PAIR).agg(F.min(F.struct("id", "role", "assignment_status")).alias("a"))
    moves = _moves(commands)
    asked = commands.select("match_id").distinct()
    pairs = materialize(
        stored.join(asked, "match_id", "left_semi").select(*PAIR, "a.role", F.col("a.assignment_status").alias("status"), F.lit(True).alias("is_stored"))
        .unionByName(
            moves.select(*PAIR).distinct().join(stored, PAIR, "left_anti").select(
                *PAIR, F.lit(None).cast("bigint").alias("role"), F.lit(ABSENT).alias("status"), F.lit(False).alias("is_stored")
            )
        )
    )
    ready = commands.where("refused IS NULL")
    cancels, scores = ready.where(F.col("route") == CANCEL), ready.where(F.col("route") == SCORE)
    now = pairs.drop("is_stored")
    # Only matches with both are revised.
    both = materialize(cancels.select("match_id").distinct().join(scores.select("match_id"), "match_id", "left_semi"))
    revised, crews = cancels.join(both, "match_id", "left_semi"), now.join(both, "match_id", "left_semi")
    counted = scores.limit(0)
    while not both.isEmpty():
        closed = materialize(_match_changes(revised.unionByName(counted)).where(F.col("route") == CANCEL))
        found = materialize(_by_chief(scores, _accepted_spans(crews, _timeline(crews, moves, closed))))
        ids = found.select("request_id"), counted.select("request_id")
        if ids[0].exceptAll(ids[1]).unionByName(ids[1].exceptAll(ids[0])).isEmpty():
            break
        counted = found
    closed = materialize(_match_changes(cancels.unionByName(counted)).where(F.col("route") == CANCEL))
    timeline = materialize(_timeline(now, moves, closed))
    spans = materialize(_accepted_spans(now, timeline))
    by_chief = materialize(_by_chief(scores, spans))
    changed = materialize(_match_changes(cancels.unionByName(by_chief)))
    outcomes = _outcomes(rejected, commands, pairs, timeline, by_chief, changed)
    after, added, created = _league_after(league, timeline, spans, changed)
    shown = timeline.select(
        *PAIR, "request_id", F.nullif("status_before", F.lit(ABSENT)).alias("status_before"), "status_after",
        F.col("as_of").alias("changed_at"), F.col("caller").alias("changed_by"),
    )
    return CrewLog(shown, Result(outcomes, after, ("match_assignments", "matches", "payouts"), {"new_assignments": added}, appended={"payouts": created}))


def _outcomes(rejected: DataFrame, commands: DataFrame, pairs: DataFrame, timeline: DataFrame, by_chief: DataFrame, changed: DataFrame) -> DataFrame:
    route = F.col("route")
    done = timeline.select("request_id").unionByName(changed.select("request_id")).distinct().withColumn("done", F.lit(True))
    chief = by_chief.select("request_id", F.lit(True).alias("by_chief"))
    outcome = (
        # An assignment that stands already comes before a missing match or referee.
        F.when((F.col("refused") == "constraint") & F.col("is_stored"), "conflict")
        .when(F.col("refused").isNotNull(), F.col("refused"))
        .when(F.col("done"), "applied").when(route == ASSIGN, "conflict")
        .when((route == SCORE) & F.col("by_chief").isNull(), "forbidden").otherwise("not_found")
    )
    named = commands.join(done, "request_id", "left").join(chief, "request_id", "left").join(pairs.select(*PAIR, "is_stored"), PAIR, "left")
    kind = F.create_map(*(F.lit(v) for item in KINDS.items() for v in item))[route]
    return rejected.select("request_id", kind.alias("kind"), F.col("pre").alias("outcome")).unionByName(
        named.select("request_id", kind.alias("kind"), outcome.alias("outcome"))
    )


def _league_after(league: League, timeline: DataFrame, spans: DataFrame, changed: DataFrame) -> tuple[League, DataFrame, DataFrame]:
    """The league with final statuses, points and payouts; new assignments; new payouts."""
    last = timeline.groupBy(*PAIR).agg(F.max_by("status_after", "request_id").alias("last"))
    base = next_id_base(league["match_assignments"].select("id"))
    added = timeline.where(F.col("status_before") == ABSENT).select(
        (F.lit(base + 1) + F.col("request_id")).alias("id"), "referee_id", "match_id", "role", F.lit("pending").alias("assignment_status")
    )
    every = league["match_assignments"].unionByName(conform(added, "match_assignments"))
    crews = materialize(conform(every.join(last, PAIR, "left").withColumn("assignment_status", F.coalesce("last", "assignment_status")), "match_assignments"))

    scored = changed.where(F.col("route") == SCORE)
    ends = changed.groupBy(F.col("match_id").alias("id")).agg(F.max_by("given", "request_id").alias("_status")).join(
        scored.groupBy(F.col("match_id").alias("id")).agg(F.max_by(F.struct("home_team_points", "away_team_points"), "request_id").alias("_points")), "id", "left"
    )
    matches = league["matches"].join(ends, "id", "left").withColumn("status", F.coalesce("_status", "status"))
    for side in ("home_team_points", "away_team_points"):
        matches = matches.withColumn(side, F.coalesce(f"_points.{side}", side))
    matches = materialize(conform(matches, "matches"))

    # Each score pays the crew that was accepted at that moment.
    then = (F.col("request_id") > F.col("start")) & (F.col("stop").isNull() | (F.col("request_id") < F.col("stop")))
    paid = spans.join(scored.select("match_id", "request_id"), "match_id").where(then).select(*PAIR).distinct()
    at_score = crews.join(paid, PAIR, "left_semi").withColumn("assignment_status", F.lit("accepted"))
    completed = matches.join(scored.select(F.col("match_id").alias("id")).distinct(), "id", "left_semi").withColumn("status", F.lit("completed"))
    settled = settle_matches(league.replace(matches=completed.select(*matches.columns), match_assignments=at_score), scored.select("match_id").distinct())
    after = league.replace(match_assignments=crews, matches=matches, payouts=settled.league["payouts"])
    return after, conform(added, "match_assignments"), settled.appended["payouts"]
