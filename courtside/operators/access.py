"""Session checks over the request log.

Every request gets a verdict.  Routes under ``/user`` need any signed-in
user, ``/referee`` a referee and ``/admin`` an admin; other routes are
``public``.  The session is found by the SHA-256 of the token's hex-decoded
bytes; none with ``expire_time > received_at`` is ``unauthorized``, a user of
another role is ``forbidden`` (admin does not imply referee), else ``ok``.
Found sessions record their latest use; expiry is never extended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import token_digest
from courtside.operators.ingest import dedupe_requests
from courtside.operators.skew import hot_keys, salted_join
from courtside.sources.league import League


def required_role(path: Column) -> Column:
    """'any', 'referee' or 'admin' by path prefix; null for public routes."""
    p = F.regexp_replace(path, r"\?.*$", "")
    return (
        F.when(p.rlike(r"^/user(/|$)"), "any")
        .when(p.rlike(r"^/referee(/|$)"), "referee")
        .when(p.rlike(r"^/admin(/|$)"), "admin")
    )


def sessions_by_hash(league: League) -> DataFrame:
    """Stored sessions grouped by token hash, each with its user's role.

    A hash is meant to be unique; if it repeats, the sessions are kept in an
    array ordered by expiry (latest first), then id, so the join with the log
    yields at most one row per request."""
    roles = league["users"].select(F.col("id").alias("user_id"), "role")
    s = league["auth_tokens"].join(roles, "user_id", "left")
    item = F.struct(
        F.col("expire_time").alias("expire_time"),
        (-F.col("id")).alias("neg_id"),
        F.col("id").alias("session_id"),
        "user_id",
        "role",
    )
    return s.groupBy(F.col("token_hash").alias("key")).agg(F.sort_array(F.collect_list(item), asc=False).alias("sessions"))


def request_verdicts(
    requests: DataFrame, league: League, split_hot_tokens: bool = True, tokens: DataFrame | None = None
) -> DataFrame:
    """Verdict per request: request_id, received_at, verdict, user_id, session_id.

    ``requests`` needs request_id, received_at, path and token, one row per
    request id.  Requests that need no session, or carry no hex token, get a
    key that never matches a hash and is unique per request, so they neither
    pile onto one null-key task nor need a second pass.  Tokens replayed by a
    stale client are split over several tasks (``salted_join``).  Hot tokens
    are counted on ``tokens`` (a ``token`` column of the raw log) when given,
    which is cheaper than counting the prepared requests."""
    r = requests.select(
        "request_id",
        "received_at",
        required_role(F.col("path")).alias("need"),
        token_digest(F.col("token")).alias("digest"),
    ).withColumn(
        "key",
        F.when(F.col("need").isNotNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(
            F.concat(F.lit("~"), F.col("request_id").cast("string"))
        ),
    )
    sessions = sessions_by_hash(league)
    if split_hot_tokens:
        source = r if tokens is None else tokens.select(token_digest(F.col("token")).alias("digest"))
        hot = hot_keys(source.where(F.col("digest").isNotNull()).select(F.col("digest").alias("key")), ["key"])
        joined = salted_join(r, sessions, ["key"], "left", hot, F.col("request_id"))
    else:
        joined = r.join(sessions, "key", "left")
    live = F.try_element_at(F.filter("sessions", lambda s: s["expire_time"] > F.col("received_at")), F.lit(1))
    verdict = (
        F.when(F.col("need").isNull(), "public")
        .when(F.col("digest").isNull() | F.col("live").isNull(), "unauthorized")
        .when((F.col("need") == "any") | (F.col("live.role") == F.col("need")), "ok")
        .otherwise("forbidden")
    )
    found = F.col("verdict").isin("ok", "forbidden")
    return (
        joined.withColumn("live", F.when(F.col("sessions").isNotNull(), live))
        .withColumn("verdict", verdict)
        .select(
            "request_id",
            "received_at",
            "verdict",
            F.when(found, F.col("live.user_id")).alias("user_id"),
            F.when(found, F.col("live.session_id")).alias("session_id"),
        )
    )


def touch_sessions(auth_tokens: DataFrame, verdicts: DataFrame) -> DataFrame:
    """auth_tokens with ``last_used_at`` moved to the latest ok or forbidden use.

    The latest use per session is a partial aggregate, so a session used by
    a third of the log is still combined map-side."""
    used = (
        verdicts.where(F.col("session_id").isNotNull())
        .groupBy(F.col("session_id").alias("id"))
        .agg(F.max("received_at").alias("_used"))
    )
    return auth_tokens.join(used, "id", "left").select(
        *[
            F.greatest(F.col("last_used_at"), F.col("_used")).alias("last_used_at") if c == "last_used_at" else F.col(c)
            for c in auth_tokens.columns
        ]
    )


def access_audit(league: League, requests: DataFrame, split_hot_tokens: bool = True) -> tuple[DataFrame, DataFrame]:
    """(verdict per distinct request id, auth_tokens with updated last use)."""
    req = dedupe_requests(requests.select("request_id", "received_at", "path", "token"))
    # Hot tokens are counted on the raw token column: no dedupe is needed for
    # a share estimate, and the count skips the shuffle.
    v = request_verdicts(req, league, split_hot_tokens, tokens=requests.select("token"))
    return v.select("request_id", "verdict", "user_id"), touch_sessions(league["auth_tokens"], v)
