"""Every read-side report against its reference SQL, on the small tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from courtside.operators import assignments, bookings, matches, payouts, reconciliation, referees
from courtside.sources.league import load_league
from tests.oracle import assert_same

Y, M = 2026, 5
CASES = {
    "upcoming_matches": (lambda L: matches.upcoming_matches(L), matches.UPCOMING_MATCHES_SQL),
    "completed_matches": (matches.completed_matches, matches.COMPLETED_MATCHES_SQL),
    "match_details": (matches.match_details, matches.MATCH_DETAILS_SQL),
    "unstaffed_matches": (matches.unstaffed_matches, matches.UNSTAFFED_MATCHES_SQL),
    "games_played": (matches.games_played, matches.GAMES_PLAYED_SQL),
    "top_venues": (lambda L: matches.top_venues(L, 1), matches.TOP_VENUES_SQL),
    "matches_next_week": (lambda L: matches.matches_next_week(L), matches.MATCHES_NEXT_WEEK_SQL),
    "teams_in_city": (lambda L: matches.teams_in_city(L, "Jeziorany Wielkie"), matches.TEAMS_IN_CITY_SQL),
    "assignment_history": (assignments.assignment_history, assignments.ASSIGNMENT_HISTORY_SQL),
    "pending_assignments": (assignments.pending_assignments, assignments.PENDING_ASSIGNMENTS_SQL),
    "referee_schedule": (assignments.referee_schedule, assignments.REFEREE_SCHEDULE_SQL),
    "upcoming_assignments": (lambda L: assignments.upcoming_assignments(L), assignments.UPCOMING_ASSIGNMENTS_SQL),
    "declined_assignments": (assignments.declined_assignments, assignments.DECLINED_ASSIGNMENTS_SQL),
    "assignment_counts": (assignments.assignment_counts, assignments.ASSIGNMENT_COUNTS_SQL),
    "check_availability": (assignments.check_availability, assignments.CHECK_AVAILABILITY_SQL),
    "referee_directory": (referees.referee_directory, referees.REFEREE_DIRECTORY_SQL),
    "referee_profiles": (referees.referee_profiles, referees.REFEREE_PROFILES_SQL),
    "referee_licenses": (lambda L: referees.referee_licenses(L), referees.REFEREE_LICENSES_SQL),
    "licensed_referees": (lambda L: referees.licensed_referees(L), referees.LICENSED_REFEREES_SQL),
    "available_referees": (lambda L: referees.available_referees(L), referees.AVAILABLE_REFEREES_SQL),
    "referee_reviews": (referees.referee_reviews, referees.REFEREE_REVIEWS_SQL),
    "applicable_wages": (lambda L: payouts.applicable_wages(L), payouts.APPLICABLE_WAGES_SQL),
    "payout_history": (payouts.payout_history, payouts.PAYOUT_HISTORY_SQL),
    "pending_payout_lines": (payouts.pending_payout_lines, payouts.PENDING_PAYOUT_LINES_SQL),
    "monthly_budget": (lambda L: payouts.monthly_budget(L, Y, M), payouts.MONTHLY_BUDGET_SQL),
    "total_earnings": (payouts.total_earnings, payouts.TOTAL_EARNINGS_SQL),
    "pending_payout_totals": (lambda L: payouts.pending_payout_totals(L), payouts.PENDING_PAYOUT_TOTALS_SQL),
    "monthly_payout_report": (lambda L: payouts.monthly_payout_report(L, Y, M), payouts.MONTHLY_PAYOUT_REPORT_SQL),
    "crew_gaps": (lambda L: reconciliation.crew_gaps(L), reconciliation.CREW_GAPS_SQL),
    "payout_exceptions": (reconciliation.payout_exceptions, reconciliation.PAYOUT_EXCEPTIONS_SQL),
    "schedule_conflicts": (bookings.schedule_conflicts, bookings.SCHEDULE_CONFLICTS_SQL),
    "monthly_payout_report_totals": (
        lambda L: payouts.monthly_payout_report_totals(L, Y, M),
        payouts.MONTHLY_PAYOUT_REPORT_TOTALS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_small(spark, sf_small, name):
    op, sql = CASES[name]
    assert_same(op(load_league(spark, sf_small)), sf_small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_odd_rows(spark, odd_dir, name):
    op, sql = CASES[name]
    assert_same(op(load_league(spark, odd_dir)), odd_dir, sql)


def test_totals_report_has_a_grand_total_for_an_empty_month(spark, sf_small):
    rows = payouts.monthly_payout_report_totals(load_league(spark, sf_small), 1999, 1).collect()
    assert len(rows) == 1 and rows[0]["is_total"] and rows[0]["matches"] == 0 and rows[0]["total"] == 0
