"""Send, bank confirmation and the monthly report as one job over the log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtside.operators.commands import Result, materialize
from courtside.operators.payout_changes import reconcile_payouts, send_payouts
from courtside.operators.payouts import monthly_payout_report
from courtside.sources.league import League


@dataclass
class CycleResult:
    report: DataFrame
    sent: Result
    confirmed: Result
    league: League


def payout_cycle(league: League, requests: DataFrame, year: int, month: int) -> CycleResult:
    """Apply every send command, then every bank confirmation (each in request
    order), then report the month's paid totals per referee.

    The payouts table is saved between the steps, so the confirmation step
    reads the sent state from storage rather than recomputing the send batch.
    Running the job again on its own output changes nothing: sent and settled
    payouts are no longer pending or sent."""
    sent = send_payouts(league, requests)
    after_send = league.replace(payouts=materialize(sent.league["payouts"]))
    confirmed = reconcile_payouts(after_send, requests)
    final = after_send.replace(payouts=materialize(confirmed.league["payouts"]))
    return CycleResult(monthly_payout_report(final, year, month), sent, confirmed, final)
