"""Double bookings of gyms, teams and referees."""

from courtside.operators import bookings
from courtside.sources.league import load_league
from tests import fixtures


def test_back_to_back_matches_do_not_conflict(spark):
    # Made-up matches in one gym: the second overlaps the first past midnight,
    # the third starts when the second ends.
    league = load_league(spark, fixtures.write())
    matches = spark.sql("""
        SELECT id, start AS match_start, stop AS match_end, 1L AS venue_id, 10 * id AS home_team_id, 10 * id AS away_team_id, 'scheduled' AS status
        FROM VALUES (1L, TIMESTAMP_NTZ '2026-06-01 22:00:00', TIMESTAMP_NTZ '2026-06-02 01:00:00'),
                    (2L, TIMESTAMP_NTZ '2026-06-02 00:30:00', TIMESTAMP_NTZ '2026-06-02 02:00:00'),
                    (3L, TIMESTAMP_NTZ '2026-06-02 02:00:00', TIMESTAMP_NTZ '2026-06-02 03:00:00') AS t(id, start, stop)""")
    found = bookings.schedule_conflicts(league.replace(matches=matches, match_assignments=league["match_assignments"].limit(0)))
    assert [tuple(r)[:4] for r in found.collect()] == [("venue", 1, 1, 2)]
