"""Redeeming one-time change tokens for a new password, phone number or address.

Issued tokens hold the new value and the digest of the token; whoever presents the
raw token gets the change once.

* A password token counts while it is pending and not yet at its expiry.  A phone
  or mail token still counts at its exact expiry; the first later presentation
  marks it ``expired`` for good.
* A used, expired or unknown token is ``invalid_token``.
* A mail address that another account holds at that moment is ``conflict``, and
  the token stays pending, so it can be presented again once the address is free.

Addresses are claimed and left in the order of confirmations: whether one is free
depends on which earlier confirmations of other accounts went through.  All are
first taken to go through, and then judged again by who held what, until nothing
changes.  A judgement only depends on earlier ones, so every pass settles at least
the next link of each chain of moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import folded, token_digest
from courtside.operators.commands import Result, command_batch, conform, materialize
from courtside.operators.skew import last_before
from courtside.sources.league import League

PASSWORD_ROUTES = ("POST /register/confirm", "POST /forgotPassword/confirm", "POST /user/changePassword/confirm")
PHONE_ROUTE = "POST /user/setPhone/confirm"
#: Each kind's table of issued tokens, the value it holds and the user's column it changes.
KINDS = {
    "password": ("set_password", "new_password_hash", "password_hash"),
    "phone": ("set_phone", "new_phone", "phone"),
    "mail": ("set_mail", "new_mail", "email"),
}


def _presented(league: League, requests: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Every presentation of a token, in order of arrival within its kind."""
    asked = command_batch(requests, league, [*PASSWORD_ROUTES, PHONE_ROUTE]).select(
        F.when(F.col("route") == PHONE_ROUTE, "phone").otherwise("password").alias("kind"), F.col("request_id").alias("seq"), "as_of", "pre",
        token_digest("token").alias("token_hash"),
    )
    opened = confirmations.groupBy(F.col("id").alias("seq")).agg(F.min(F.struct("received_at", "token")).alias("c")).select(
        F.lit("mail").alias("kind"), "seq", F.col("c.received_at").alias("as_of"), F.lit(None).cast("string").alias("pre"),
        token_digest("c.token").alias("token_hash"),
    )
    return materialize(asked.unionByName(opened))


def _issued(issued: Mapping[str, DataFrame]) -> DataFrame:
    """All issued tokens in one form; of rows with one digest the lowest id counts."""
    tables = []
    for kind, (table, value, _) in KINDS.items():
        row = F.struct(F.col("id").alias("token_id"), "user_id", "expire_time", "status", F.col(value).alias("value"))
        tables.append(issued[table].groupBy("token_hash").agg(F.min(row).alias("t")).select(F.lit(kind).alias("kind"), "token_hash", "t.*"))
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def _first(presented: DataFrame, which: Column, name: str) -> DataFrame:
    return presented.where(which).groupBy("kind", "token_id").agg(F.min("seq").alias(name))


def _first_claims(claims: DataFrame) -> DataFrame:
    return claims.groupBy("token_id").agg(F.min("seq").alias("seq")).join(claims.drop("token_id"), "seq")


def _free_claims(claims: DataFrame, users: DataFrame) -> DataFrame:
    """The ``claims`` (token_id, user_id, value, seq) that go through: the first of
    each token that finds its address free, or held by the same account.

    Only addresses that more than one account holds or claims are judged in passes."""
    claims = claims.select("token_id", "user_id", "value", "seq", folded("value").alias("address"))
    holders = users.groupBy(folded("email").alias("address")).agg(F.min("id").alias("holder"))
    claimers = claims.groupBy("address").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    rivals = claimers.join(holders, "address", "left").where("low != high OR holder != low OR address IS NULL")
    rivals = materialize(rivals.select("address", "holder"))
    marked = materialize(claims.join(rivals.select("address", F.lit(True).alias("rival")), "address", "left"))
    contested = F.coalesce("rival", F.col("address").isNull())
    sure = materialize(_first_claims(marked.where(~contested).drop("rival")))
    claims = materialize(marked.where(contested).drop("rival"))
    start = rivals.where("holder IS NOT NULL").select("address", F.col("holder").alias("user_id"), F.lit(-1).cast("bigint").alias("seq"))
    involved = start.select("user_id").unionByName(claims.select("user_id")).distinct()
    elsewhere = materialize(sure.select("user_id", "seq").join(involved, "user_id", "left_semi"))
    applied = _first_claims(claims)
    while True:
        moves = start.unionByName(applied.select("address", "user_id", "seq"))
        held = last_before(claims, moves.withColumn("holder", F.struct("user_id", F.col("seq").alias("since"))), "address", "seq", "holder")
        others = held.where(F.col("holder.user_id") != F.col("user_id")).select("seq", F.col("holder.user_id").alias("other"), "holder.since")
        left = elsewhere.unionByName(applied.select("user_id", "seq")).select(F.col("user_id").alias("other"), "seq", F.col("seq").alias("moved"))
        # Who has not moved yet still holds the first address.
        taken = last_before(others, left, "other", "seq", "moved").where("coalesce(moved, -1) = since").select("seq")
        again = materialize(_first_claims(claims.join(taken, "seq", "left_anti")))
        if again.select("seq").exceptAll(applied.select("seq")).unionByName(applied.select("seq").exceptAll(again.select("seq"))).isEmpty():
            return sure.unionByName(again)
        applied = again


def redeem_tokens(league: League, requests: DataFrame, issued: Mapping[str, DataFrame], confirmations: DataFrame) -> Result:
    """Apply the password and phone confirmations of the log and the opened mail
    links (``confirmations``) to the users and to the ``issued`` tables.

    Outcomes are (kind, seq, outcome); seq is the request's or the link's id."""
    presented = _presented(league, requests, confirmations)
    # Junk and refused presentations don't meet the issued tokens.
    sound = F.col("pre").isNull() & F.col("token_hash").isNotNull()
    met = materialize(presented.where(sound).join(_issued(issued), ["kind", "token_hash"]).where("status = 'pending'"))
    in_time = F.when(F.col("kind") == "password", F.col("expire_time") > F.col("as_of")).otherwise(F.col("expire_time") >= F.col("as_of"))
    late = _first(met, (F.col("kind") != "password") & ~in_time, "late")
    usable = met.where(in_time).join(late, ["kind", "token_id"], "left").where("late IS NULL OR seq < late")

    simple = usable.where("kind != 'mail'")
    used = simple.join(_first(simple, F.lit(True), "seq"), ["kind", "token_id", "seq"], "left_semi").select("kind", "token_id", "user_id", "value", "seq")
    claims = usable.where("kind = 'mail'")
    mails = _free_claims(claims, league["users"]).select(F.lit("mail").alias("kind"), "token_id", "user_id", "value", "seq")
    applied = materialize(used.unionByName(mails))

    # A usable link whose token had not been redeemed before failed on its address.
    redeemed = applied.where("kind = 'mail'").select("token_id", F.col("seq").alias("at"))
    refused = claims.join(redeemed, "token_id", "left").where("at IS NULL OR seq < at").select("kind", "seq", F.lit("conflict").alias("result"))
    results = applied.select("kind", "seq", F.lit("applied").alias("result")).unionByName(refused)
    outcomes = presented.join(results, ["kind", "seq"], "left").select("kind", "seq", F.coalesce("pre", "result", F.lit("invalid_token")).alias("outcome"))

    users, extras = league["users"], {}
    marks = late.join(applied, ["kind", "token_id"], "left_anti").select("kind", "token_id", F.lit("expired").alias("_status")).unionByName(
        applied.select("kind", "token_id", F.lit("used").alias("_status"))
    )
    for kind, (table, _, column) in KINDS.items():
        last = applied.where(F.col("kind") == kind).groupBy(F.col("user_id").alias("id")).agg(F.max_by("value", "seq").alias("_value"))
        users = users.join(last, "id", "left").withColumn(column, F.coalesce("_value", column)).drop("_value")
        own = marks.where(F.col("kind") == kind).select(F.col("token_id").alias("id"), "_status")
        extras[table] = conform(issued[table].join(own, "id", "left").withColumn("status", F.coalesce("_status", "status")), table)
    return Result(outcomes, league.replace(users=conform(users, "users")), ("users",), extras)
