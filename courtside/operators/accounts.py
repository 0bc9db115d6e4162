"""Account lookups over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import folded
from courtside.operators.ingest import parse_requests
from courtside.sources.league import League

EMAIL_ROUTES = ["POST /login", "POST /register/", "POST /forgotPassword/"]


def account_status(league: League, requests: DataFrame) -> DataFrame:
    """Registration status of every email seen in login, sign-up and password
    reset requests: ``unknown`` (no user, or only soft-deleted ones),
    ``pending`` (no password yet) or ``registered``.  Emails compare without
    case and trailing spaces; each probe is reported once, in its smallest
    spelling.  Password hashes never leave this function."""
    probes = (
        parse_requests(requests, EMAIL_ROUTES)
        .where(F.col("outcome") == "ok")
        .select(F.rtrim(F.try_variant_get("payload", "$.email", "string")).alias("email"))
        .where(F.col("email").isNotNull())
        .groupBy(folded("email").alias("key"))
        .agg(F.min("email").alias("email"))
    )
    active = (
        league["users"]
        .where(F.col("deleted_at").isNull())
        .groupBy(folded("email").alias("key"))
        .agg(F.min_by(F.col("password_hash").isNull(), F.col("id")).alias("no_password"))
    )
    return probes.join(active, "key", "left").select(
        "email",
        F.when(F.col("no_password").isNull(), "unknown")
        .when(F.col("no_password"), "pending")
        .otherwise("registered")
        .alias("status"),
    )
