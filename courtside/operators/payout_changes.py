"""Money changes: fee versions, settling completed matches into pending
payouts, sending payouts to the bank and applying its confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import role_code
from courtside.operators.commands import (
    Result,
    command_batch,
    conform,
    materialize,
    next_id_base,
    outcome,
)
from courtside.operators.payouts import applicable_wages
from courtside.sources.league import League


def add_wage_versions(league: League, requests: DataFrame) -> Result:
    """Append a fee for (level, role) valid from the request day.  An unknown
    role name is ``not_found``; old versions and existing payouts never change."""
    cmds = command_batch(requests, league, ["POST /admin/wages"])
    fee = F.round(F.col("fee"), 2).try_cast("decimal(10,2)")
    c = cmds.withColumn("role_code", role_code("match_role")).withColumn("fee2", fee)
    c = c.withColumn(
        "outcome", outcome((F.col("role_code").isNull(), "not_found"), (F.col("fee2").isNull(), "constraint"))
    )
    base = next_id_base(league["wages"].select("id"))
    c = c.withColumn("wages_id", F.when(F.col("outcome") == "applied", F.lit(base + 1) + F.col("request_id")))
    resolved = materialize(c.select("request_id", "as_of", "match_level", "role_code", "fee2", "outcome", "wages_id"))
    new = resolved.where(F.col("outcome") == "applied").select(
        F.col("wages_id").alias("id"),
        "match_level",
        F.col("role_code").alias("role_in_match"),
        F.col("fee2").alias("fee"),
        F.to_date("as_of").alias("valid_from"),
    )
    added = conform(new, "wages")
    wages = league["wages"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome", "wages_id"), league.replace(wages=wages), ("wages",), appended={"wages": added}
    )


def settle_matches(league: League, match_ids: DataFrame) -> Result:
    """One pending payout per accepted assignment of the given completed matches
    that has none yet, at the wage in force on the match day; ``no_wage`` when
    none applies (nothing is written).  Settling twice creates nothing."""
    targets = (
        league["matches"]
        .where(F.col("status") == "completed")
        .select(F.col("id").alias("match_id"))
        .join(match_ids.select("match_id"), "match_id", "left_semi")
    )
    owed = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(targets, "match_id", "left_semi")
        .join(league["payouts"].select(F.col("assignment_id").alias("id")), "id", "left_anti")
    )
    w = applicable_wages(league, owed)
    resolved = materialize(
        w.select(
            "assignment_id",
            F.when(F.col("wages_id").isNull(), "no_wage").otherwise("created").alias("outcome"),
            "wages_id",
            F.col("fee").alias("amount"),
        )
    )
    base = next_id_base(league["payouts"].select("id"))
    new = resolved.where(F.col("outcome") == "created").select(
        (F.lit(base + 1) + F.col("assignment_id")).alias("id"),
        "assignment_id",
        "wages_id",
        "amount",
        F.lit("pending").alias("status"),
        F.lit(None).alias("bank_transaction_id"),
        F.lit(None).alias("paid_at"),
    )
    added = conform(new, "payouts")
    payouts = league["payouts"].unionByName(added)
    return Result(resolved, league.replace(payouts=payouts), ("payouts",), appended={"payouts": added})


def settle_all_completed(league: League) -> Result:
    """Backfill: settle every completed match at once."""
    done = league["matches"].where(F.col("status") == "completed").select(F.col("id").alias("match_id"))
    return settle_matches(league, done)


def _payout_referees(league: League, payouts: DataFrame) -> DataFrame:
    a = league["match_assignments"].select(F.col("id").alias("assignment_id"), "referee_id")
    return payouts.join(a, "assignment_id")


def bank_id(payout_id: F.Column) -> F.Column:
    """Bank transaction id of a sent payout: TX and 100000 + its id (stable under retries)."""
    return F.concat(F.lit("TX"), (F.lit(100000) + payout_id).cast("string"))


def send_payouts(league: League, requests: DataFrame) -> Result:
    """Every pending payout of the chosen referees (``referee_ids``, or all when
    ``all`` is true) becomes sent with a bank id.  A command that finds nothing
    pending is ``not_found``; ``sent_count`` counts what it changed.

    Each referee's pending payouts go to the earliest command covering that
    referee, so the batch needs one small aggregate per referee and never
    pairs every command with every payout."""
    cmds = command_batch(requests, league, ["POST /admin/payouts/sent"])
    resolved_cmds = materialize(cmds.select("request_id", "pre", "referee_ids", F.coalesce("all", F.lit(False)).alias("all")))
    valid = resolved_cmds.where(F.col("pre").isNull())
    first_all = valid.where(F.col("all")).agg(F.min("request_id")).first()[0]
    spec = (
        valid.where(~F.col("all"))
        .select("request_id", F.explode("referee_ids").alias("referee_id"))
        .where(F.col("referee_id").isNotNull())
        .groupBy("referee_id")
        .agg(F.min("request_id").alias("spec_first"))
    )
    pend = _payout_referees(league, league["payouts"].where(F.col("status") == "pending"))
    per_ref = pend.groupBy("referee_id").agg(F.count(F.lit(1)).alias("n"))
    claim = per_ref.join(spec, "referee_id", "left").withColumn(
        "claimer", F.least(F.col("spec_first"), F.lit(first_all).cast("bigint"))
    ).where(F.col("claimer").isNotNull())
    claim = materialize(claim.select("referee_id", "claimer", "n"))
    counts = claim.groupBy(F.col("claimer").alias("request_id")).agg(F.sum("n").alias("sent"))
    outcomes = resolved_cmds.join(counts, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("pre"), F.when(F.col("sent").isNull(), "not_found"), F.lit("applied")).alias("outcome"),
        F.when(F.col("pre").isNull(), F.coalesce(F.col("sent"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("sent_count"),
    )
    sent_ids = pend.join(claim.select("referee_id"), "referee_id", "left_semi").select(F.col("id"), F.lit(True).alias("_sent"))
    p = league["payouts"].join(sent_ids, "id", "left")
    payouts = p.select(
        *[
            F.when(F.col("_sent"), F.lit("sent")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(F.col("_sent"), bank_id(F.col("id"))).otherwise(F.col("bank_transaction_id")).alias(c)
            if c == "bank_transaction_id"
            else F.col(c)
            for c in league["payouts"].columns
        ]
    )
    pairs = sent_ids.select(F.col("id").alias("payout_id"), bank_id(F.col("id")).alias("bank_transaction_id"))
    return Result(outcomes, league.replace(payouts=conform(payouts, "payouts")), ("payouts",), {"sent_pairs": pairs})


def reconcile_payouts(league: League, requests: DataFrame) -> Result:
    """Bank confirmations, one row per (request_id, position).  A payout that is
    not ``sent`` at that moment is ``not_found``; else it becomes ``failed`` when
    the status is exactly 'failed' and ``paid`` otherwise, takes the given bank
    id and ``paid_at`` = request time.  Both are final, so only the first
    confirmation of a sent payout applies."""
    cmds = command_batch(requests, league, ["POST /admin/payouts/confirm"])
    items = cmds.where(F.col("pre").isNull()).select(
        "request_id", "as_of", F.posexplode("confirmations").alias("position", "c")
    ).select(
        "request_id",
        "as_of",
        F.col("position").cast("int").alias("position"),
        F.col("c.payout_id").alias("payout_id"),
        F.col("c.bank_transaction_id").alias("bank"),
        F.col("c.status").alias("said"),
    )
    stored = league["payouts"].groupBy(F.col("id").alias("payout_id")).agg(F.min("status").alias("stored_status"))
    items = items.join(stored, "payout_id", "left")
    firsts = (
        items.where(F.col("stored_status") == "sent")
        .groupBy("payout_id")
        .agg(F.min(F.struct("request_id", "position")).alias("k"))
        .select(F.col("k.request_id").alias("request_id"), F.col("k.position").alias("position"), F.lit(True).alias("first"))
    )
    items = items.join(firsts, ["request_id", "position"], "left")
    new_status = F.when(F.col("said") == "failed", "failed").otherwise("paid")
    resolved = materialize(
        items.select(
            "request_id",
            "position",
            "payout_id",
            F.when(F.col("first"), new_status).otherwise("not_found").alias("outcome"),
            "bank",
            "as_of",
        )
    )
    done = resolved.where(F.col("outcome") != "not_found").select(
        F.col("payout_id").alias("id"), F.col("outcome").alias("_status"), F.col("bank").alias("_bank"), F.col("as_of").alias("_at")
    )
    p = league["payouts"].join(done, "id", "left")
    hit = F.col("_status").isNotNull()
    payouts = p.select(
        *[
            F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.when(hit, F.col("_bank")).otherwise(F.col("bank_transaction_id")).alias(c)
            if c == "bank_transaction_id"
            else F.when(hit, F.col("_at")).otherwise(F.col("paid_at")).alias(c)
            if c == "paid_at"
            else F.col(c)
            for c in league["payouts"].columns
        ]
    )
    return Result(
        resolved.select("request_id", "position", "payout_id", "outcome"),
        league.replace(payouts=conform(payouts, "payouts")),
        ("payouts",),
    )
