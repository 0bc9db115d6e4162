"""Gyms, teams and referees that are booked for two matches at the same time.

Scheduling checks names and licences but not the calendar, so double bookings
only show in the stored league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.sources.league import League


def bookings(league: League) -> DataFrame:
    """(kind, shared_id, match_id, match_start, match_end): who or what each match
    that isn't cancelled takes up, once each."""
    m = league["matches"].where(F.col("status") != "cancelled").select(
        F.col("id").alias("match_id"), "match_start", "match_end", "venue_id", "home_team_id", "away_team_id"
    )
    times = ("match_id", "match_start", "match_end")
    venues = m.select(F.lit("venue").alias("kind"), F.col("venue_id").alias("shared_id"), *times)
    teams = m.select(
        F.lit("team").alias("kind"), F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("shared_id"), *times
    )
    accepted = league["match_assignments"].where(F.col("assignment_status") == "accepted").select("match_id", "referee_id").distinct()
    crews = m.join(accepted, "match_id").select(F.lit("referee").alias("kind"), F.col("referee_id").alias("shared_id"), *times)
    return venues.unionByName(teams).unionByName(crews)


def schedule_conflicts(league: League) -> DataFrame:
    """One row per pair of overlapping matches and thing they share; matches that
    follow each other without a gap don't overlap.

    Bookings meet by day, so a gym with very many matches is spread over its
    days.  Of several common days, the pair counts on the one on which the later
    match starts."""
    first, last = F.to_date("match_start"), F.to_date("match_end")
    by_day = bookings(league).withColumn("day", F.explode(F.sequence(first, F.greatest(first, last))))
    other = by_day.select(
        "kind",
        "shared_id",
        "day",
        F.col("match_id").alias("other_match_id"),
        F.col("match_start").alias("other_start"),
        F.col("match_end").alias("other_end"),
    )
    overlap_start = F.greatest("match_start", "other_start")
    return (
        by_day.join(other, ["kind", "shared_id", "day"])
        .where(
            (F.col("match_id") < F.col("other_match_id"))
            & (F.col("match_start") < F.col("other_end"))
            & (F.col("other_start") < F.col("match_end"))
            & (F.to_date(overlap_start) == F.col("day"))
        )
        .select(
            "kind",
            "shared_id",
            "match_id",
            "other_match_id",
            overlap_start.alias("overlap_start"),
            F.least("match_end", "other_end").alias("overlap_end"),
        )
    )


# Reference SQL, run by the tests in DuckDB.

SCHEDULE_CONFLICTS_SQL = """
WITH played AS (SELECT * FROM matches WHERE status <> 'cancelled'),
booked AS (
    SELECT 'venue' AS kind, venue_id AS shared_id, id, match_start, match_end FROM played
    UNION
    SELECT 'team', home_team_id, id, match_start, match_end FROM played
    UNION
    SELECT 'team', away_team_id, id, match_start, match_end FROM played
    UNION
    SELECT 'referee', a.referee_id, m.id, m.match_start, m.match_end
    FROM match_assignments a JOIN played m ON m.id = a.match_id
    WHERE a.assignment_status = 'accepted')
SELECT a.kind, a.shared_id, a.id AS match_id, b.id AS other_match_id,
       greatest(a.match_start, b.match_start) AS overlap_start, least(a.match_end, b.match_end) AS overlap_end
FROM booked a
JOIN booked b ON a.kind = b.kind AND a.shared_id = b.shared_id AND a.id < b.id
             AND a.match_start < b.match_end AND b.match_start < a.match_end
"""
