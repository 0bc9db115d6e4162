"""Money: the wage in force for an assignment (an as-of lookup), payout
listings, monthly budget and reports, earnings and pending totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.people import referee_people
from courtside.sources.league import League

MONEY = "decimal(20,2)"


def lookup_wages(items: DataFrame, wages: DataFrame) -> DataFrame:
    """As-of join: for rows with ``level``, ``role`` and ``match_day``, add the
    ``wages_id`` and ``fee`` of the latest version with ``valid_from <= match_day``.
    Two versions on one day: the highest id wins.

    The version is found once for each distinct (level, role, day) and joined
    back on those three, so neither a busy level nor a long fee history makes
    the lookup grow with the number of items."""
    asked = items.select("level", "role", "match_day").distinct()
    versions = wages.select(F.col("match_level").alias("level"), F.col("role_in_match").alias("role"), "valid_from", F.col("id").alias("wages_id"), "fee")
    found = (
        asked.join(versions, ["level", "role"])
        .where(F.col("valid_from") <= F.col("match_day"))
        .groupBy("level", "role", "match_day")
        .agg(F.max_by(F.struct("wages_id", "fee"), F.struct("valid_from", "wages_id")).alias("w"))
        .select("level", "role", "match_day", "w.wages_id", "w.fee")
    )
    return items.join(found, ["level", "role", "match_day"], "left")


def applicable_wages(league: League, assignments: DataFrame | None = None) -> DataFrame:
    """The fee in force on each assignment's match day for its level and role."""
    a = league["match_assignments"] if assignments is None else assignments
    items = a.join(league["matches"].select(F.col("id").alias("match_id"), "match_start", "level_of_match"), "match_id").select(
        F.col("id").alias("assignment_id"),
        F.col("level_of_match").alias("level"),
        "role",
        F.to_date("match_start").alias("match_day"),
    )
    return lookup_wages(items, league["wages"]).select("assignment_id", "wages_id", "fee")


def _with_referee(payouts: DataFrame, league: League) -> DataFrame:
    a = league["match_assignments"].select(F.col("id").alias("assignment_id"), "referee_id", "match_id")
    return payouts.join(a, "assignment_id")


def payout_history(league: League) -> DataFrame:
    return _with_referee(league["payouts"], league).select(
        "referee_id",
        F.col("id").alias("payout_id"),
        "assignment_id",
        "amount",
        "status",
        "bank_transaction_id",
        "paid_at",
    )


def pending_payout_lines(league: League) -> DataFrame:
    p = _with_referee(league["payouts"].where(F.col("status") == "pending"), league)
    m = league["matches"].select(F.col("id").alias("match_id"), "match_start")
    people = referee_people(league["users"], "name", "surname").select("referee_id", "name", "surname")
    return p.join(m, "match_id").join(people, "referee_id").select(
        F.col("id").alias("payout_id"), "referee_id", "name", "surname", "amount", "match_start"
    )


def _month_bounds(year: int, month: int) -> tuple[F.Column, F.Column]:
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start, F.timestamp_add("MONTH", F.lit(1), start)


def paid_in_month(payouts: DataFrame, year: int, month: int) -> DataFrame:
    """Paid payouts with ``paid_at`` in [first instant of the month, first of the next)."""
    start, end = _month_bounds(year, month)
    return payouts.where((F.col("status") == "paid") & (F.col("paid_at") >= start) & (F.col("paid_at") < end))


def monthly_budget(league: League, year: int, month: int) -> DataFrame:
    """Total paid in the month; always one row, 0.00 when nothing was paid."""
    return paid_in_month(league["payouts"], year, month).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total")
    )


def total_earnings(league: League) -> DataFrame:
    """Lifetime paid amount per referee id (never per name); 0.00 if never paid."""
    refs = league["users"].where(F.col("referee_id").isNotNull()).select("referee_id").distinct()
    paid = (
        _with_referee(league["payouts"].where(F.col("status") == "paid"), league)
        .groupBy("referee_id")
        .agg(F.sum("amount").alias("total"))
    )
    return refs.join(paid, "referee_id", "left").select(
        "referee_id", F.coalesce("total", F.lit(0)).cast(MONEY).alias("total")
    )


def pending_payout_totals(league: League, referee_ids: DataFrame | Iterable[int] | None = None) -> DataFrame:
    """Pending amount per referee, for all referees or for a given set.

    The set may be a DataFrame with a ``referee_id`` column; it is applied as a
    semi-join, so it can be as large as the referee table."""
    p = _with_referee(league["payouts"].where(F.col("status") == "pending"), league)
    if referee_ids is not None:
        if not isinstance(referee_ids, DataFrame):
            spark = league["payouts"].sparkSession
            referee_ids = spark.createDataFrame([(int(r),) for r in referee_ids], "referee_id bigint")
        p = p.join(referee_ids.select("referee_id"), "referee_id", "left_semi")
    return p.groupBy("referee_id").agg(F.sum("amount").cast(MONEY).alias("total"))


def monthly_payout_report(league: League, year: int, month: int) -> DataFrame:
    """Paid amount per referee for the month; totals add up to the monthly budget."""
    return (
        _with_referee(paid_in_month(league["payouts"], year, month), league)
        .groupBy("referee_id")
        .agg(F.sum("amount").cast(MONEY).alias("total"))
    )


def monthly_payout_report_totals(league: League, year: int, month: int) -> DataFrame:
    """Per referee name, email, paid match count and sum, plus a grand-total row.

    The grand total is a global aggregate, so it is present (0 matches, 0.00)
    even for a month with no paid payouts; both aggregates read the month's
    payouts, which the pushed-down filter keeps small."""
    p = _with_referee(paid_in_month(league["payouts"], year, month), league)
    per_referee = p.groupBy("referee_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("amount").cast(MONEY).alias("total")
    )
    people = referee_people(league["users"], "name", "surname", "email").select("referee_id", "name", "surname", "email")
    rows = per_referee.join(people, "referee_id", "left").select(
        "referee_id", "name", "surname", "email", "matches", "total", F.lit(False).alias("is_total")
    )
    grand = p.agg(
        F.count(F.lit(1)).alias("matches"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total")
    ).select(
        F.lit(None).cast("bigint").alias("referee_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("surname"),
        F.lit(None).cast("string").alias("email"),
        "matches",
        "total",
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(grand).select(
        "referee_id", "name", "surname", "email", F.col("matches").cast("bigint").alias("matches"), "total", "is_total"
    )


# Reference SQL, run by the tests in DuckDB.  The money reports use May 2026.

APPLICABLE_WAGES_SQL = """
SELECT a.id AS assignment_id,
       (SELECT w.id FROM wages w
        WHERE w.match_level = m.level_of_match AND w.role_in_match = a.role
          AND w.valid_from <= CAST(m.match_start AS DATE)
        ORDER BY w.valid_from DESC, w.id DESC LIMIT 1) AS wages_id,
       (SELECT w.fee FROM wages w
        WHERE w.match_level = m.level_of_match AND w.role_in_match = a.role
          AND w.valid_from <= CAST(m.match_start AS DATE)
        ORDER BY w.valid_from DESC, w.id DESC LIMIT 1) AS fee
FROM match_assignments a JOIN matches m ON m.id = a.match_id
"""

PAYOUT_HISTORY_SQL = """
SELECT a.referee_id, p.id AS payout_id, p.assignment_id, p.amount, p.status, p.bank_transaction_id, p.paid_at
FROM payouts p JOIN match_assignments a ON a.id = p.assignment_id
"""

PENDING_PAYOUT_LINES_SQL = """
WITH people AS (
    SELECT referee_id, arg_min(name, id) AS name, arg_min(surname, id) AS surname
    FROM users WHERE referee_id IS NOT NULL GROUP BY referee_id)
SELECT p.id AS payout_id, a.referee_id, u.name, u.surname, p.amount, m.match_start
FROM payouts p
JOIN match_assignments a ON a.id = p.assignment_id
JOIN matches m ON m.id = a.match_id
JOIN people u ON u.referee_id = a.referee_id
WHERE p.status = 'pending'
"""

MONTHLY_BUDGET_SQL = """
SELECT CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)) AS total
FROM payouts
WHERE status = 'paid' AND paid_at >= TIMESTAMP '2026-05-01 00:00:00' AND paid_at < TIMESTAMP '2026-06-01 00:00:00'
"""

TOTAL_EARNINGS_SQL = """
SELECT r.referee_id,
       CAST(COALESCE((SELECT sum(p.amount) FROM payouts p JOIN match_assignments a ON a.id = p.assignment_id
                      WHERE a.referee_id = r.referee_id AND p.status = 'paid'), 0) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT referee_id FROM users WHERE referee_id IS NOT NULL) r
"""

PENDING_PAYOUT_TOTALS_SQL = """
SELECT a.referee_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total
FROM payouts p JOIN match_assignments a ON a.id = p.assignment_id
WHERE p.status = 'pending'
GROUP BY a.referee_id
"""

MONTHLY_PAYOUT_REPORT_SQL = """
SELECT a.referee_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total
FROM payouts p JOIN match_assignments a ON a.id = p.assignment_id
WHERE p.status = 'paid' AND p.paid_at >= TIMESTAMP '2026-05-01 00:00:00' AND p.paid_at < TIMESTAMP '2026-06-01 00:00:00'
GROUP BY a.referee_id
"""

MONTHLY_PAYOUT_REPORT_TOTALS_SQL = """
WITH paid AS (
    SELECT a.referee_id, p.amount
    FROM payouts p JOIN match_assignments a ON a.id = p.assignment_id
    WHERE p.status = 'paid' AND p.paid_at >= TIMESTAMP '2026-05-01 00:00:00' AND p.paid_at < TIMESTAMP '2026-06-01 00:00:00'),
people AS (
    SELECT referee_id, arg_min(name, id) AS name, arg_min(surname, id) AS surname, arg_min(email, id) AS email
    FROM users WHERE referee_id IS NOT NULL GROUP BY referee_id)
SELECT g.referee_id, u.name, u.surname, u.email, g.matches, g.total, false AS is_total
FROM (SELECT referee_id, count(*) AS matches, CAST(sum(amount) AS DECIMAL(20,2)) AS total
      FROM paid GROUP BY referee_id) g
LEFT JOIN people u ON u.referee_id = g.referee_id
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*), CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)), true FROM paid
"""
