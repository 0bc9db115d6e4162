"""Fixture reports: upcoming, completed and detailed matches, staffing gaps,
games per team and the busiest venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import coalesce_array, folded, role_name, ts
from courtside.operators.people import referee_people
from courtside.schema import DEFAULT_AS_OF
from courtside.sources.league import League

UPCOMING_CREW = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)
DETAIL_CREW = T.StructType(
    [
        T.StructField("referee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("assignment_status", T.StringType()),
    ]
)


def _with_names(matches: DataFrame, league: League, venue: bool = True) -> DataFrame:
    """Inner star join to the gym and both teams; rows whose dimension is missing drop out."""
    home = league["teams"].select(F.col("id").alias("home_team_id"), F.col("name").alias("home_team_name"))
    away = league["teams"].select(F.col("id").alias("away_team_id"), F.col("name").alias("away_team_name"))
    out = matches.join(home, "home_team_id").join(away, "away_team_id")
    if venue:
        gyms = league["venues"].select(F.col("id").alias("venue_id"), "gym_name")
        out = out.join(gyms, "venue_id")
    return out


def upcoming_matches(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled matches from ``as_of`` on with gym, team names and the accepted
    crew as a sorted list (empty, never null, when nobody accepted)."""
    m = league["matches"].where((F.col("status") == "scheduled") & (F.col("match_start") >= ts(as_of)))
    m = _with_names(m.withColumnRenamed("id", "match_id"), league)
    # Semi-join reduction: only crews of the selected matches are aggregated.
    crew_rows = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(m.select("match_id"), "match_id", "left_semi")
        .join(referee_people(league["users"], "name", "surname").select("referee_id", "name", "surname"), "referee_id")
        .select("match_id", F.struct("name", "surname", role_name("role").alias("role")).alias("c"))
    )
    crew = crew_rows.groupBy("match_id").agg(F.sort_array(F.collect_list("c")).alias("crew"))
    return m.join(crew, "match_id", "left").select(
        "match_id",
        "match_start",
        "match_end",
        "level_of_match",
        "gym_name",
        "home_team_name",
        "away_team_name",
        coalesce_array("crew", UPCOMING_CREW).alias("crew"),
    )


def completed_matches(league: League) -> DataFrame:
    m = league["matches"].where(F.col("status") == "completed").withColumnRenamed("id", "match_id")
    return _with_names(m, league).select(
        "match_id",
        "match_start",
        "match_end",
        "level_of_match",
        "gym_name",
        "home_team_name",
        "away_team_name",
        "home_team_points",
        "away_team_points",
    )


def match_details(league: League) -> DataFrame:
    """Every match with names, scores and its whole crew in any status, by referee id."""
    m = _with_names(league["matches"].withColumnRenamed("id", "match_id"), league)
    crew_rows = league["match_assignments"].join(
        referee_people(league["users"], "name", "surname").select("referee_id", "name", "surname"), "referee_id"
    )
    crew = crew_rows.groupBy("match_id").agg(
        F.sort_array(
            F.collect_list(F.struct("referee_id", "name", "surname", role_name("role").alias("role"), "assignment_status"))
        ).alias("crew")
    )
    return m.join(crew, "match_id", "left").select(
        "match_id",
        "match_start",
        "match_end",
        "level_of_match",
        "status",
        "gym_name",
        "home_team_name",
        "away_team_name",
        "home_team_points",
        "away_team_points",
        coalesce_array("crew", DETAIL_CREW).alias("crew"),
    )


def unstaffed_matches(league: League) -> DataFrame:
    """Matches with no assignment row in any status."""
    m = league["matches"].withColumnRenamed("id", "match_id")
    m = m.join(league["match_assignments"].select("match_id"), "match_id", "left_anti")
    return _with_names(m, league, venue=False).select("match_id", "match_start", "home_team_name", "away_team_name")


def games_played(league: League) -> DataFrame:
    """Completed matches per team, home or away; a match against itself counts once.

    The OR condition becomes an explode to an equi-join, and the count runs as a
    partial aggregate, so a team that plays most games is combined map-side."""
    per_team = (
        league["matches"]
        .where(F.col("status") == "completed")
        .select(F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    teams = league["teams"].select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return per_team.join(teams, "team_id").select("team_id", "team_name", "games")


def top_venues(league: League, k: int = 1) -> DataFrame:
    """The ``k`` venues with the most matches of any status; ties go to the smaller id."""
    counts = league["matches"].groupBy(F.col("venue_id")).agg(F.count(F.lit(1)).alias("match_count"))
    gyms = league["venues"].select(F.col("id").alias("venue_id"), "gym_name")
    return (
        counts.join(gyms, "venue_id")
        .orderBy(F.col("match_count").desc(), F.col("venue_id").asc())
        .limit(k)
        .select("venue_id", "gym_name", "match_count")
    )


def matches_next_week(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    start = ts(as_of)
    return league["matches"].where(
        (F.col("status") == "scheduled")
        & (F.col("match_start") >= start)
        & (F.col("match_start") <= start + F.expr("INTERVAL 7 DAYS"))
    )


def teams_in_city(league: League, city: str) -> DataFrame:
    """Teams of a city compared without case and trailing spaces."""
    return league["teams"].where(folded("city") == folded(F.lit(city))).select("id", "name")


# Reference SQL for the reports above, written independently of the Spark plans
# and run by the tests in DuckDB over the same tables (default parameters).

_REFEREE_PEOPLE_SQL = """people AS (
    SELECT referee_id, arg_min(id, id) AS user_id, arg_min(name, id) AS name,
           arg_min(surname, id) AS surname
    FROM users WHERE referee_id IS NOT NULL GROUP BY referee_id)"""

_ROLE_NAME_SQL = "CASE a.role WHEN 1 THEN 'crew_chief' WHEN 2 THEN 'umpire' END"

UPCOMING_MATCHES_SQL = f"""
WITH {_REFEREE_PEOPLE_SQL},
crew AS (
    SELECT a.match_id,
           list(struct_pack(name := p.name, surname := p.surname, role := {_ROLE_NAME_SQL})
                ORDER BY p.name NULLS FIRST, p.surname NULLS FIRST, {_ROLE_NAME_SQL} NULLS FIRST) AS crew
    FROM match_assignments a JOIN people p USING (referee_id)
    WHERE a.assignment_status = 'accepted'
    GROUP BY a.match_id)
SELECT m.id AS match_id, m.match_start, m.match_end, m.level_of_match, v.gym_name,
       h.name AS home_team_name, w.name AS away_team_name, COALESCE(c.crew, []) AS crew
FROM matches m
JOIN venues v ON v.id = m.venue_id
JOIN teams h ON h.id = m.home_team_id
JOIN teams w ON w.id = m.away_team_id
LEFT JOIN crew c ON c.match_id = m.id
WHERE m.status = 'scheduled' AND m.match_start >= TIMESTAMP '2026-06-15 12:00:00'
"""

COMPLETED_MATCHES_SQL = """
SELECT m.id AS match_id, m.match_start, m.match_end, m.level_of_match, v.gym_name,
       h.name AS home_team_name, w.name AS away_team_name, m.home_team_points, m.away_team_points
FROM matches m
JOIN venues v ON v.id = m.venue_id
JOIN teams h ON h.id = m.home_team_id
JOIN teams w ON w.id = m.away_team_id
WHERE m.status = 'completed'
"""

MATCH_DETAILS_SQL = f"""
WITH {_REFEREE_PEOPLE_SQL},
crew AS (
    SELECT a.match_id,
           list(struct_pack(referee_id := a.referee_id, name := p.name, surname := p.surname,
                            role := {_ROLE_NAME_SQL}, assignment_status := a.assignment_status)
                ORDER BY a.referee_id, p.name NULLS FIRST, p.surname NULLS FIRST,
                         {_ROLE_NAME_SQL} NULLS FIRST, a.assignment_status NULLS FIRST) AS crew
    FROM match_assignments a JOIN people p USING (referee_id)
    GROUP BY a.match_id)
SELECT m.id AS match_id, m.match_start, m.match_end, m.level_of_match, m.status, v.gym_name,
       h.name AS home_team_name, w.name AS away_team_name, m.home_team_points, m.away_team_points,
       COALESCE(c.crew, []) AS crew
FROM matches m
JOIN venues v ON v.id = m.venue_id
JOIN teams h ON h.id = m.home_team_id
JOIN teams w ON w.id = m.away_team_id
LEFT JOIN crew c ON c.match_id = m.id
"""

UNSTAFFED_MATCHES_SQL = """
SELECT m.id AS match_id, m.match_start, h.name AS home_team_name, w.name AS away_team_name
FROM matches m
JOIN teams h ON h.id = m.home_team_id
JOIN teams w ON w.id = m.away_team_id
WHERE NOT EXISTS (SELECT 1 FROM match_assignments a WHERE a.match_id = m.id)
"""

GAMES_PLAYED_SQL = """
SELECT t.id AS team_id, t.name AS team_name, count(DISTINCT m.id) AS games
FROM teams t JOIN matches m ON m.home_team_id = t.id OR m.away_team_id = t.id
WHERE m.status = 'completed'
GROUP BY t.id, t.name
"""

TOP_VENUES_SQL = """
SELECT v.id AS venue_id, v.gym_name, count(*) AS match_count
FROM matches m JOIN venues v ON v.id = m.venue_id
GROUP BY v.id, v.gym_name
ORDER BY match_count DESC, venue_id ASC
LIMIT 1
"""

MATCHES_NEXT_WEEK_SQL = """
SELECT * FROM matches
WHERE status = 'scheduled'
  AND match_start BETWEEN TIMESTAMP '2026-06-15 12:00:00' AND TIMESTAMP '2026-06-15 12:00:00' + INTERVAL 7 DAY
"""

TEAMS_IN_CITY_SQL = """
SELECT id, name FROM teams WHERE lower(rtrim(city)) = lower(rtrim('Jeziorany Wielkie'))
"""
