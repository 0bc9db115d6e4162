"""Consistency reports over fixtures and money that the league's admins act on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ts
from courtside.operators.payouts import applicable_wages
from courtside.schema import DEFAULT_AS_OF
from courtside.sources.league import League


def crew_gaps(league: League, as_of: str = DEFAULT_AS_OF, umpires_needed: int = 2) -> DataFrame:
    """Scheduled matches from ``as_of`` on whose accepted crew is not one crew
    chief plus ``umpires_needed`` umpires: match_id, match_start and the
    accepted chief and umpire counts.  Counting is one partial aggregate per
    match over the accepted assignments of the selected matches."""
    m = league["matches"].where((F.col("status") == "scheduled") & (F.col("match_start") >= ts(as_of))).select(
        F.col("id").alias("match_id"), "match_start"
    )
    crew = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(m.select("match_id"), "match_id", "left_semi")
        .groupBy("match_id")
        .agg(
            F.count(F.when(F.col("role") == 1, 1)).alias("accepted_chiefs"),
            F.count(F.when(F.col("role") == 2, 1)).alias("accepted_umpires"),
        )
    )
    return (
        m.join(crew, "match_id", "left")
        .select(
            "match_id",
            "match_start",
            F.coalesce("accepted_chiefs", F.lit(0)).cast("bigint").alias("accepted_chiefs"),
            F.coalesce("accepted_umpires", F.lit(0)).cast("bigint").alias("accepted_umpires"),
        )
        .where((F.col("accepted_chiefs") != 1) | (F.col("accepted_umpires") < umpires_needed))
    )


def payout_exceptions(league: League) -> DataFrame:
    """Payout problems, one row per (issue, assignment, payout):

    * ``noshow_payout``: a payout for an assignment later marked noshow;
    * ``amount_differs``: the amount is not the fee of the wage row it names;
    * ``wage_not_in_force``: it names a wage other than the one in force on
      the match day;
    * ``missing_payout``: an accepted assignment of a completed match with a
      wage in force but no payout;
    * ``repeated_bank_id``: a bank transaction id shared by several payouts.
    """
    p = league["payouts"].select(
        F.col("id").alias("payout_id"), "assignment_id", "wages_id", "amount", "bank_transaction_id"
    )
    a = league["match_assignments"].select(F.col("id").alias("assignment_id"), "match_id", "assignment_status")

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("issue"), "assignment_id", F.col("payout_id").cast("bigint").alias("payout_id"))

    noshow = issue(p.join(a.where(F.col("assignment_status") == "noshow"), "assignment_id", "left_semi"), "noshow_payout")
    fees = league["wages"].select(F.col("id").alias("wages_id"), "fee")
    differs = issue(p.join(fees, "wages_id").where(F.col("amount") != F.col("fee")), "amount_differs")
    in_force = applicable_wages(league).select("assignment_id", F.col("wages_id").alias("in_force"))
    wrong = issue(
        p.join(in_force, "assignment_id").where(~F.col("wages_id").eqNullSafe(F.col("in_force"))), "wage_not_in_force"
    )
    completed = league["matches"].where(F.col("status") == "completed").select(F.col("id").alias("match_id"))
    owed = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(completed, "match_id", "left_semi")
        .join(league["payouts"].select(F.col("assignment_id").alias("id")), "id", "left_anti")
    )
    missing = issue(
        applicable_wages(league, owed).where(F.col("wages_id").isNotNull()).withColumn("payout_id", F.lit(None)),
        "missing_payout",
    )
    shared = (
        p.where(F.col("bank_transaction_id").isNotNull())
        .groupBy("bank_transaction_id")
        .count()
        .where(F.col("count") > 1)
        .select("bank_transaction_id")
    )
    repeated = issue(p.join(shared, "bank_transaction_id", "left_semi"), "repeated_bank_id")
    return reduce(DataFrame.unionByName, [noshow, differs, wrong, missing, repeated])


# Reference SQL, run by the tests in DuckDB (default parameters).

CREW_GAPS_SQL = """
SELECT m.id AS match_id, m.match_start,
       count(a.id) FILTER (WHERE a.role = 1) AS accepted_chiefs,
       count(a.id) FILTER (WHERE a.role = 2) AS accepted_umpires
FROM matches m
LEFT JOIN match_assignments a ON a.match_id = m.id AND a.assignment_status = 'accepted'
WHERE m.status = 'scheduled' AND m.match_start >= TIMESTAMP '2026-06-15 12:00:00'
GROUP BY m.id, m.match_start
HAVING count(a.id) FILTER (WHERE a.role = 1) <> 1 OR count(a.id) FILTER (WHERE a.role = 2) < 2
"""

PAYOUT_EXCEPTIONS_SQL = """
WITH in_force AS (
    SELECT a.id AS assignment_id,
           (SELECT w.id FROM wages w
            WHERE w.match_level = m.level_of_match AND w.role_in_match = a.role
              AND w.valid_from <= CAST(m.match_start AS DATE)
            ORDER BY w.valid_from DESC, w.id DESC LIMIT 1) AS wages_id
    FROM match_assignments a JOIN matches m ON m.id = a.match_id)
SELECT 'noshow_payout' AS issue, p.assignment_id, p.id AS payout_id
FROM payouts p WHERE EXISTS (SELECT 1 FROM match_assignments a WHERE a.id = p.assignment_id AND a.assignment_status = 'noshow')
UNION ALL
SELECT 'amount_differs', p.assignment_id, p.id FROM payouts p JOIN wages w ON w.id = p.wages_id WHERE p.amount <> w.fee
UNION ALL
SELECT 'wage_not_in_force', p.assignment_id, p.id FROM payouts p JOIN in_force f ON f.assignment_id = p.assignment_id
WHERE p.wages_id IS DISTINCT FROM f.wages_id
UNION ALL
SELECT 'missing_payout', a.id, CAST(NULL AS BIGINT)
FROM match_assignments a JOIN matches m ON m.id = a.match_id JOIN in_force f ON f.assignment_id = a.id
WHERE a.assignment_status = 'accepted' AND m.status = 'completed' AND f.wages_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payouts p WHERE p.assignment_id = a.id)
UNION ALL
SELECT 'repeated_bank_id', p.assignment_id, p.id FROM payouts p
WHERE p.bank_transaction_id IN (SELECT bank_transaction_id FROM payouts WHERE bank_transaction_id IS NOT NULL
                                GROUP BY bank_transaction_id HAVING count(*) > 1)
"""
