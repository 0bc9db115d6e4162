"""Crew reports: assignment history, pending and accepted work per referee,
declined assignments, counts and whether a referee had offered the match day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import role_name, ts
from courtside.operators.people import referee_people
from courtside.schema import DEFAULT_AS_OF
from courtside.sources.league import League


def _matches(league: League) -> DataFrame:
    return league["matches"].select(
        F.col("id").alias("match_id"), "match_start", "match_end", "level_of_match", "status"
    )


def assignment_history(league: League) -> DataFrame:
    people = referee_people(league["users"], "name", "surname").select("referee_id", "name", "surname")
    return league["match_assignments"].join(people, "referee_id").select(
        "match_id", "referee_id", "name", "surname", role_name("role").alias("role"), "assignment_status"
    )


def _by_status(league: League, status: str) -> DataFrame:
    return (
        league["match_assignments"]
        .where(F.col("assignment_status") == status)
        .join(_matches(league), "match_id")
        .select("referee_id", "match_id", "match_start", "match_end", "level_of_match", role_name("role").alias("role"))
    )


def pending_assignments(league: League) -> DataFrame:
    """Pending assignments with match times, level and role; any match date."""
    return _by_status(league, "pending")


def referee_schedule(league: League) -> DataFrame:
    """Accepted assignments, past ones included."""
    return _by_status(league, "accepted")


def upcoming_assignments(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user account, assignments in any status of matches starting after ``as_of``."""
    m = _matches(league).where(F.col("match_start") > ts(as_of))
    people = referee_people(league["users"], "name").select("referee_id", "user_id")
    return (
        league["match_assignments"]
        .join(m, "match_id")
        .join(people, "referee_id")
        .select("user_id", "match_id", "match_start", role_name("role").alias("role"), "assignment_status")
    )


def declined_assignments(league: League) -> DataFrame:
    people = referee_people(league["users"], "name", "surname").select("referee_id", "name", "surname")
    return (
        league["match_assignments"]
        .where(F.col("assignment_status") == "declined")
        .join(_matches(league), "match_id")
        .join(people, "referee_id")
        .select("referee_id", "match_id", "name", "surname", "match_start", role_name("role").alias("role"))
    )


def assignment_counts(league: League) -> DataFrame:
    """Assignments per referee in any status; referees with none get 0."""
    refs = league["users"].where(F.col("referee_id").isNotNull()).select("referee_id").distinct()
    counts = league["match_assignments"].groupBy("referee_id").agg(F.count(F.lit(1)).alias("assignments"))
    return refs.join(counts, "referee_id", "left").select(
        "referee_id", F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments")
    )


def check_availability(league: League) -> DataFrame:
    """For every assignment whose match exists: had the referee offered the match day?"""
    a = league["match_assignments"].join(_matches(league), "match_id").select(
        F.col("id").alias("assignment_id"), "referee_id", F.to_date("match_start").alias("match_date")
    )
    offered = (
        league["availability"]
        .select("referee_id", F.col("available_date").alias("match_date"))
        .distinct()
        .withColumn("available", F.lit(True))
    )
    return a.join(offered, ["referee_id", "match_date"], "left").select(
        "assignment_id", "referee_id", "match_date", F.coalesce("available", F.lit(False)).alias("available")
    )


# Reference SQL, run by the tests in DuckDB (default parameters).

_PEOPLE_SQL = """people AS (
    SELECT referee_id, arg_min(id, id) AS user_id, arg_min(name, id) AS name,
           arg_min(surname, id) AS surname
    FROM users WHERE referee_id IS NOT NULL GROUP BY referee_id)"""
_ROLE_SQL = "CASE a.role WHEN 1 THEN 'crew_chief' WHEN 2 THEN 'umpire' END"

ASSIGNMENT_HISTORY_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT a.match_id, a.referee_id, p.name, p.surname, {_ROLE_SQL} AS role, a.assignment_status
FROM match_assignments a JOIN people p USING (referee_id)
"""

PENDING_ASSIGNMENTS_SQL = f"""
SELECT a.referee_id, a.match_id, m.match_start, m.match_end, m.level_of_match, {_ROLE_SQL} AS role
FROM match_assignments a JOIN matches m ON m.id = a.match_id
WHERE a.assignment_status = 'pending'
"""

REFEREE_SCHEDULE_SQL = f"""
SELECT a.referee_id, a.match_id, m.match_start, m.match_end, m.level_of_match, {_ROLE_SQL} AS role
FROM match_assignments a JOIN matches m ON m.id = a.match_id
WHERE a.assignment_status = 'accepted'
"""

UPCOMING_ASSIGNMENTS_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT p.user_id, a.match_id, m.match_start, {_ROLE_SQL} AS role, a.assignment_status
FROM match_assignments a
JOIN matches m ON m.id = a.match_id
JOIN people p ON p.referee_id = a.referee_id
WHERE m.match_start > TIMESTAMP '2026-06-15 12:00:00'
"""

DECLINED_ASSIGNMENTS_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT a.referee_id, a.match_id, p.name, p.surname, m.match_start, {_ROLE_SQL} AS role
FROM match_assignments a
JOIN matches m ON m.id = a.match_id
JOIN people p ON p.referee_id = a.referee_id
WHERE a.assignment_status = 'declined'
"""

ASSIGNMENT_COUNTS_SQL = """
SELECT r.referee_id,
       (SELECT count(*) FROM match_assignments a WHERE a.referee_id = r.referee_id) AS assignments
FROM (SELECT DISTINCT referee_id FROM users WHERE referee_id IS NOT NULL) r
"""

CHECK_AVAILABILITY_SQL = """
SELECT a.id AS assignment_id, a.referee_id, CAST(m.match_start AS DATE) AS match_date,
       EXISTS (SELECT 1 FROM availability v
               WHERE v.referee_id = a.referee_id AND v.available_date = CAST(m.match_start AS DATE)) AS available
FROM match_assignments a JOIN matches m ON m.id = a.match_id
"""
