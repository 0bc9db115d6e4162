"""Fixture and crew changes from the request log: teams, gyms, matches and
their times and statuses, assignments and responses, and score submission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import folded, rfc3339_utc, role_code
from courtside.operators.commands import (
    Result,
    address_id_base,
    caller_users,
    command_batch,
    conform,
    first_per_key,
    licence_expiry,
    licensed_on,
    materialize,
    next_id_base,
    outcome,
    pair_status,
    set_pair_status,
    valid_commands,
    with_rejected,
)
from courtside.operators.payout_changes import settle_matches
from courtside.operators.skew import segmented_lag
from courtside.schema import ADDRESS
from courtside.sources.league import League

# Largest value of the tables' 32-bit point columns.
MOST_POINTS = 2**31 - 1


def add_teams(league: League, requests: DataFrame) -> Result:
    """New teams; a (name, city) pair already stored or created earlier in the
    batch, compared without case and trailing spaces, is ``conflict``."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/teams"])
    stored = (
        league["teams"]
        .select(folded("name").alias("k_name"), folded("city").alias("k_city"))
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    c = cmds.withColumn("k_name", folded("name")).withColumn("k_city", folded("city")).join(
        stored, ["k_name", "k_city"], "left"
    )
    c = first_per_key(c, F.col("pre").isNull() & F.col("stored").isNull(), ["k_name", "k_city"])
    c = c.withColumn("outcome", outcome((F.col("stored").isNotNull() | ~F.col("is_first"), "conflict")))
    base = next_id_base(league["teams"].select("id"))
    c = c.withColumn("team_id", F.when(F.col("outcome") == "applied", F.lit(base + 1) + F.col("request_id")))
    resolved = materialize(with_rejected(c.select("request_id", "name", "city", "outcome", "team_id"), rejected))
    new = resolved.where(F.col("outcome") == "applied").select(F.col("team_id").alias("id"), "name", "city")
    added = conform(new, "teams")
    teams = league["teams"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome", "team_id"), league.replace(teams=teams), ("teams",), appended={"teams": added}
    )


def add_venues(league: League, requests: DataFrame) -> Result:
    """Always a new gym with a new address; empty street and flat become null."""
    cmds = command_batch(requests, league, ["POST /admin/venues"])
    vbase = next_id_base(league["venues"].select("id"))
    abase = address_id_base(league)
    c = cmds.withColumn("outcome", outcome()).withColumn(
        "venue_id", F.when(F.col("outcome") == "applied", F.lit(vbase + 1) + F.col("request_id"))
    )
    resolved = materialize(
        c.select(
            "request_id",
            "outcome",
            "venue_id",
            "gym_name",
            F.struct(
                (F.lit(abase + 1) + F.col("request_id")).alias("id"),
                "postcode",
                "city",
                F.nullif("street", F.lit("")).alias("street"),
                "street_number",
                F.nullif("flat_number", F.lit("")).alias("flat_number"),
            )
            .cast(ADDRESS)
            .alias("address"),
        )
    )
    new = resolved.where(F.col("outcome") == "applied").select(F.col("venue_id").alias("id"), "gym_name", "address")
    added = conform(new, "venues")
    venues = league["venues"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome", "venue_id"), league.replace(venues=venues), ("venues",), appended={"venues": added}
    )


def _name_index(df: DataFrame, name_col: str, out: str) -> DataFrame:
    """Lowest id per name folded for case and trailing spaces."""
    return df.groupBy(folded(name_col).alias(f"{out}_key")).agg(F.min("id").alias(out))


def _resolve(cmds: DataFrame, league: League) -> DataFrame:
    teams = _name_index(league["teams"], "name", "team")
    gyms = _name_index(league["venues"], "gym_name", "gym")
    home = teams.select(F.col("team_key").alias("home_key"), F.col("team").alias("home_team_id"))
    away = teams.select(F.col("team_key").alias("away_key"), F.col("team").alias("away_team_id"))
    venue = gyms.select(F.col("gym_key").alias("venue_key"), F.col("gym").alias("venue_id"))
    return (
        cmds.withColumn("home_key", folded("home_team_name"))
        .withColumn("away_key", folded("away_team_name"))
        .withColumn("venue_key", folded("venue_name"))
        .join(home, "home_key", "left")
        .join(away, "away_key", "left")
        .join(venue, "venue_key", "left")
    )


def resolve_keys(league: League, requests: DataFrame) -> DataFrame:
    """Team and gym names of new-match commands resolved to ids (lowest id per
    name, any city); any miss gives reason ``not_found``."""
    from courtside.operators.ingest import parse_requests, typed_fields

    route = "POST /admin/matches"
    ok = parse_requests(requests, [route]).where(F.col("outcome") == "ok").select("request_id", *typed_fields(route))
    r = _resolve(ok, league)
    miss = F.col("home_team_id").isNull() | F.col("away_team_id").isNull() | F.col("venue_id").isNull()
    return r.select(
        "request_id", "home_team_id", "away_team_id", "venue_id", F.when(miss, F.lit("not_found")).alias("reason")
    )


def schedule_matches(league: League, requests: DataFrame) -> Result:
    """New scheduled fixtures; unknown team or gym names are ``not_found``.
    Times are stored as UTC; home may equal away and overlaps are allowed."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/matches"])
    c = _resolve(cmds, league)
    miss = F.col("home_team_id").isNull() | F.col("away_team_id").isNull() | F.col("venue_id").isNull()
    c = c.withColumn("outcome", outcome((miss, "not_found")))
    base = next_id_base(league["matches"].select("id"))
    c = c.withColumn("match_id", F.when(F.col("outcome") == "applied", F.lit(base + 1) + F.col("request_id")))
    fixtures = c.select(
        "request_id",
        "outcome",
        "match_id",
        rfc3339_utc("match_start").alias("match_start"),
        rfc3339_utc("match_end").alias("match_end"),
        F.col("match_level").alias("level_of_match"),
        "venue_id",
        "home_team_id",
        "away_team_id",
    )
    resolved = materialize(with_rejected(fixtures, rejected))
    new = resolved.where(F.col("outcome") == "applied").select(
        F.col("match_id").alias("id"),
        "match_start",
        "match_end",
        "level_of_match",
        "venue_id",
        "home_team_id",
        "away_team_id",
        F.lit("scheduled").alias("status"),
        F.lit(None).alias("home_team_points"),
        F.lit(None).alias("away_team_points"),
    )
    added = conform(new, "matches")
    matches = league["matches"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome", "match_id"),
        league.replace(matches=matches),
        ("matches",),
        appended={"matches": added},
    )


def _match_state(league: League) -> DataFrame:
    return league["matches"].groupBy(F.col("id").alias("match_id")).agg(
        F.min_by(F.struct("status", "match_start", "match_end"), "id").alias("m")
    ).select(
        "match_id",
        F.col("m.status").alias("match_status"),
        F.col("m.match_start").alias("cur_start"),
        F.col("m.match_end").alias("cur_end"),
    )


def reschedule_matches(league: League, requests: DataFrame) -> Result:
    """New times for scheduled matches.  A command whose times equal the match's
    current ones (after earlier commands of the batch) is a no-op and
    ``not_found``; the last applied command per match wins.

    The current times before a command are those of the previous eligible
    command for the same match (``segmented_lag``, which stays spread out
    when one match has very many commands)."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/match/reschedule"])
    c = (
        cmds.withColumn("new_start", rfc3339_utc("match_start"))
        .withColumn("new_end", rfc3339_utc("match_end"))
        .drop("match_start", "match_end")
        .join(_match_state(league), "match_id", "left")
    )
    eligible = F.col("pre").isNull() & (F.col("match_status") == "scheduled")
    e = segmented_lag(
        c.where(eligible).select("request_id", "match_id", "new_start", "new_end", "cur_start", "cur_end"),
        "match_id",
        "request_id",
        ["new_start", "new_end"],
    )
    e = e.select(
        "request_id",
        F.coalesce(F.col("prev_new_start"), F.col("cur_start")).alias("before_start"),
        F.coalesce(F.col("prev_new_end"), F.col("cur_end")).alias("before_end"),
    )
    c = c.join(e, "request_id", "left")
    same = (F.col("before_start") == F.col("new_start")) & (F.col("before_end") == F.col("new_end"))
    c = c.withColumn("outcome", outcome((~eligible | F.coalesce(same, F.lit(False)), "not_found")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "new_start", "new_end", "outcome"), rejected))
    last = (
        resolved.where(F.col("outcome") == "applied")
        .groupBy(F.col("match_id").alias("id"))
        .agg(F.max_by(F.struct("new_start", "new_end"), "request_id").alias("t"))
    )
    m = league["matches"].join(last, "id", "left")
    matches = m.withColumn("match_start", F.coalesce("t.new_start", "match_start")).withColumn(
        "match_end", F.coalesce("t.new_end", "match_end")
    )
    return Result(
        resolved.select("request_id", "outcome"), league.replace(matches=conform(matches, "matches")), ("matches",)
    )


def _cancel(league: League, applied_matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    done = applied_matches.select(F.col("match_id").alias("id"), F.lit(True).alias("_hit"))
    m = league["matches"].join(done, "id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("status"))
    )
    a = league["match_assignments"].join(applied_matches.select("match_id").withColumn("_hit", F.lit(True)), "match_id", "left")
    a = a.withColumn("assignment_status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("assignment_status")))
    return conform(m, "matches"), conform(a, "match_assignments")


def cancel_matches(league: League, requests: DataFrame) -> Result:
    """Cancel a match that exists and is not yet cancelled (completed ones too)
    together with all its assignments; otherwise ``not_found``."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/match/cancel"])
    c = cmds.join(_match_state(league).select("match_id", "match_status"), "match_id", "left")
    eligible = F.col("pre").isNull() & F.col("match_status").isNotNull() & (F.col("match_status") != "cancelled")
    c = first_per_key(c, eligible, ["match_id"])
    c = c.withColumn("outcome", outcome((~F.col("is_first"), "not_found")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "outcome"), rejected))
    matches, assignments = _cancel(league, resolved.where(F.col("outcome") == "applied"))
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(matches=matches, match_assignments=assignments),
        ("matches", "match_assignments"),
    )


def complete_matches(league: League, commands: DataFrame) -> Result:
    """Commands (seq, match_id) applied in seq order: a scheduled match becomes
    completed with points and payouts unchanged; a missing, cancelled or
    already completed one is ``not_found``."""
    c = commands.select("seq", "match_id").join(_match_state(league).select("match_id", "match_status"), "match_id", "left")
    c = c.withColumn("pre", F.lit(None).cast("string"))
    c = first_per_key(c, F.col("match_status") == "scheduled", ["match_id"], order="seq")
    c = c.withColumn("outcome", outcome((~F.col("is_first"), "not_found")))
    resolved = materialize(c.select("seq", "match_id", "outcome"))
    done = resolved.where(F.col("outcome") == "applied").select(F.col("match_id").alias("id"), F.lit(True).alias("_hit"))
    m = league["matches"].join(done, "id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit("completed")).otherwise(F.col("status"))
    )
    return Result(resolved, league.replace(matches=conform(m, "matches")), ("matches",))


def _referee_exists(league: League, key: str) -> DataFrame:
    return (
        league["users"]
        .where(F.col("referee_id").isNotNull())
        .select(F.col("referee_id").alias(key))
        .distinct()
        .withColumn(f"{key}_exists", F.lit(True))
    )


def assign_referees(league: League, requests: DataFrame) -> Result:
    """Pending assignments.  Guards in order: the referee holds a licence valid
    on the request day (``forbidden``); the role is crew_chief or umpire
    (``not_found``); the (match, referee) pair has no row in any status, stored
    or added earlier (``conflict``); match and referee exist (``constraint``)."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/match/assign"])
    stored = league["match_assignments"].select("match_id", "referee_id").distinct().withColumn("stored", F.lit(True))
    matches = league["matches"].select(F.col("id").alias("match_id")).distinct().withColumn("match_exists", F.lit(True))
    c = (
        cmds.withColumn("role_code", role_code("role"))
        .join(licence_expiry(league), "referee_id", "left")
        .join(stored, ["match_id", "referee_id"], "left")
        .join(matches, "match_id", "left")
        .join(_referee_exists(league, "referee_id"), "referee_id", "left")
    )
    missing = F.col("match_exists").isNull() | F.col("referee_id_exists").isNull()
    guards = [
        (~licensed_on("referee_id_expiry"), "forbidden"),
        (F.col("role_code").isNull(), "not_found"),
        (F.col("stored").isNotNull(), "conflict"),
        (missing, "constraint"),
    ]
    passes = F.col("pre").isNull()
    for cond, _ in guards:
        passes = passes & ~cond
    c = first_per_key(c, passes, ["match_id", "referee_id"])
    c = c.withColumn("outcome", outcome(*guards, (~F.col("is_first"), "conflict")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "referee_id", "role_code", "outcome"), rejected))
    base = next_id_base(league["match_assignments"].select("id"))
    new = resolved.where(F.col("outcome") == "applied").select(
        (F.lit(base + 1) + F.col("request_id")).alias("id"),
        "referee_id",
        "match_id",
        F.col("role_code").alias("role"),
        F.lit("pending").alias("assignment_status"),
    )
    added = conform(new, "match_assignments")
    a = league["match_assignments"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(match_assignments=a),
        ("match_assignments",),
        appended={"match_assignments": added},
    )


def respond_to_assignments(league: League, requests: DataFrame) -> Result:
    """A licensed referee accepts or declines its pending assignment to a match;
    anything but pending is ``not_found``."""
    cmds, rejected = valid_commands(requests, league, ["POST /referee/assignment/respond"])
    c = (
        cmds.join(caller_users(league).select("caller", F.col("caller_referee").alias("referee_id")), "caller", "left")
        .join(licence_expiry(league), "referee_id", "left")
        .join(pair_status(league["match_assignments"]), ["match_id", "referee_id"], "left")
    )
    licensed = licensed_on("referee_id_expiry")
    c = first_per_key(c, F.col("pre").isNull() & licensed & (F.col("pair_status") == "pending"), ["match_id", "referee_id"])
    c = c.withColumn("outcome", outcome((~licensed, "forbidden"), (~F.col("is_first"), "not_found")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "referee_id", "accept", "outcome"), rejected))
    applied = resolved.where(F.col("outcome") == "applied")
    a = set_pair_status(
        league["match_assignments"], applied, F.when(F.col("accept"), "accepted").otherwise("declined")
    )
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(match_assignments=conform(a, "match_assignments")),
        ("match_assignments",),
    )


REFEREE_CANCEL = "POST /referee/assignment/cancel"
ADMIN_REVOKE = "POST /admin/match/assignment/revoke"


def cancel_assignments(league: League, requests: DataFrame) -> Result:
    """Referees withdraw their accepted assignment; admins revoke one in any
    status but cancelled.  The first command that finds its pair in such a
    state cancels it; every other is ``not_found``."""
    cmds, rejected = valid_commands(requests, league, [REFEREE_CANCEL, ADMIN_REVOKE])
    c = cmds.join(caller_users(league).select("caller", "caller_referee"), "caller", "left").withColumn(
        "referee_id", F.when(F.col("route") == REFEREE_CANCEL, F.col("caller_referee")).otherwise(F.col("referee_id"))
    )
    c = c.join(pair_status(league["match_assignments"]), ["match_id", "referee_id"], "left")
    eligible = F.col("pre").isNull() & F.when(
        F.col("route") == REFEREE_CANCEL, F.col("pair_status") == "accepted"
    ).otherwise(F.col("pair_status").isNotNull() & (F.col("pair_status") != "cancelled"))
    c = first_per_key(c, F.coalesce(eligible, F.lit(False)), ["match_id", "referee_id"])
    c = c.withColumn("outcome", outcome((~F.col("is_first"), "not_found")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "referee_id", "outcome"), rejected))
    a = set_pair_status(league["match_assignments"], resolved.where(F.col("outcome") == "applied"), F.lit("cancelled"))
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(match_assignments=conform(a, "match_assignments")),
        ("match_assignments",),
    )


def mark_noshows(league: League, requests: DataFrame) -> Result:
    """An accepted assignment becomes noshow; its payout, if any, stays."""
    cmds, rejected = valid_commands(requests, league, ["POST /admin/assignment/noshow"])
    c = cmds.join(pair_status(league["match_assignments"]), ["match_id", "referee_id"], "left")
    c = first_per_key(c, F.col("pre").isNull() & (F.col("pair_status") == "accepted"), ["match_id", "referee_id"])
    c = c.withColumn("outcome", outcome((~F.col("is_first"), "not_found")))
    resolved = materialize(with_rejected(c.select("request_id", "match_id", "referee_id", "outcome"), rejected))
    a = set_pair_status(league["match_assignments"], resolved.where(F.col("outcome") == "applied"), F.lit("noshow"))
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(match_assignments=conform(a, "match_assignments")),
        ("match_assignments",),
    )


def submit_scores(league: League, requests: DataFrame) -> Result:
    """Final scores from crew chiefs.  ``forbidden`` unless the caller holds a
    valid licence, has an accepted crew-chief assignment to the match and the
    match has ended; ``not_found`` when it is already completed (cancelled ones
    can complete).  Points that the matches table cannot hold are
    ``invalid_payload``.  The first valid submission per match stores the points,
    completes the match and settles it into pending payouts."""
    cmds, rejected = valid_commands(requests, league, ["POST /referee/match/score"])
    too_many = F.greatest(F.abs("home_team_points"), F.abs("away_team_points")) > MOST_POINTS
    chiefs = (
        league["match_assignments"]
        .where((F.col("assignment_status") == "accepted") & (F.col("role") == 1))
        .select("match_id", F.col("referee_id").alias("caller_referee"))
        .distinct()
        .withColumn("is_chief", F.lit(True))
    )
    c = (
        cmds.join(caller_users(league).select("caller", "caller_referee"), "caller", "left")
        .join(licence_expiry(league, "caller_referee"), "caller_referee", "left")
        .join(chiefs, ["match_id", "caller_referee"], "left")
        .join(_match_state(league).select("match_id", "match_status", "cur_end"), "match_id", "left")
    )
    allowed = licensed_on("caller_referee_expiry") & F.col("is_chief").isNotNull() & F.coalesce(
        F.col("cur_end") <= F.col("as_of"), F.lit(False)
    )
    c = first_per_key(c, F.col("pre").isNull() & ~too_many & allowed & (F.col("match_status") != "completed"), ["match_id"])
    c = c.withColumn("outcome", outcome((too_many, "invalid_payload"), (~allowed, "forbidden"), (~F.col("is_first"), "not_found")))
    scores = c.select("request_id", "match_id", "home_team_points", "away_team_points", "outcome")
    resolved = materialize(with_rejected(scores, rejected, "match_id"))
    applied = resolved.where(F.col("outcome") == "applied")
    scored = applied.select(
        F.col("match_id").alias("id"),
        F.col("home_team_points").alias("_h"),
        F.col("away_team_points").alias("_a"),
        F.lit(True).alias("_hit"),
    )
    m = (
        league["matches"]
        .join(scored, "id", "left")
        .withColumn("status", F.when(F.col("_hit"), F.lit("completed")).otherwise(F.col("status")))
        .withColumn("home_team_points", F.when(F.col("_hit"), F.col("_h")).otherwise(F.col("home_team_points")))
        .withColumn("away_team_points", F.when(F.col("_hit"), F.col("_a")).otherwise(F.col("away_team_points")))
    )
    after = league.replace(matches=conform(m, "matches"))
    settled = settle_matches(after, applied.select("match_id"))
    created = (
        settled.outcomes.where(F.col("outcome") == "created")
        .join(league["match_assignments"].select(F.col("id").alias("assignment_id"), "match_id"), "assignment_id")
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    outcomes = resolved.join(created, "match_id", "left").select(
        "request_id",
        "outcome",
        "match_id",
        F.when(F.col("outcome") == "applied", F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("payouts_created"),
    )
    no_wage = settled.outcomes.where(F.col("outcome") == "no_wage")
    return Result(
        outcomes, settled.league, ("matches", "payouts"), {"no_wage": no_wage}, appended={"payouts": settled.appended["payouts"]}
    )
