"""Session verdicts for a whole log at once, each as of its own request.

Requests change what later ones may do: a logout ends a session, deleting an
account ends all of its sessions, and an applicant becomes a referee, losing any
other role.  Each of these happens at one request id, found as a grouped minimum,
so a verdict only compares its request id with them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.access import request_verdicts, required_role
from courtside.operators.commands import ParsedLog, materialize
from courtside.sources.league import League

LOGOUT, DELETE = "POST /user/logout", "DELETE /user/"


def with_sessions(league: League, log: ParsedLog) -> ParsedLog:
    """The log with a verdict per request, given the logouts and account deletions
    before it.  A repeated logout or deletion keeps its verdict: the jobs that apply
    them have an outcome of their own for it."""
    columns = ["request_id", "received_at", "route", "token"]
    requests = log.checked.select(*columns).unionByName(log.bodyless.select(*columns)).where(F.col("route").isNotNull())
    path = F.split("route", " ", 2)[1]
    found = request_verdicts(requests.withColumn("path", path), league, tokens=requests.select("token")).drop("received_at")
    roles = league["users"].select(F.col("id").alias("user_id"), "role", F.col("deleted_at").isNull().alias("active"))
    v = materialize(
        requests.select("request_id", "route", required_role(path).alias("need"))
        .join(found, "request_id")
        # Requests without a user spread over keys of their own.
        .withColumn("user_id", F.coalesce("user_id", -1 - F.col("request_id")))
        .withColumn("session_id", F.coalesce("session_id", -1 - F.col("request_id")))
        .join(roles, "user_id", "left")
    )
    ok = v.where(F.col("verdict") == "ok")
    logouts = ok.where(F.col("route") == LOGOUT).groupBy("session_id").agg(F.min("request_id").alias("logout"))
    deletions = (
        ok.where((F.col("route") == DELETE) & F.col("active"))
        .join(logouts, "session_id", "left")
        .where(F.col("logout").isNull() | (F.col("request_id") < F.col("logout")))
        .groupBy("user_id")
        .agg(F.min("request_id").alias("deletion"))
    )
    ended = ((F.col("route") != LOGOUT) & (F.col("request_id") > F.col("logout"))) | (
        (F.col("route") != DELETE) & (F.col("request_id") > F.col("deletion"))
    )
    verdict = F.when(F.col("need").isNotNull() & F.coalesce(ended, F.lit(False)), "unauthorized").otherwise(F.col("verdict"))
    checked = v.join(logouts, "session_id", "left").join(deletions, "user_id", "left").withColumn("verdict", verdict)
    return replace(log, verdicts=materialize(checked.select("request_id", "route", "verdict", "user_id", "need")))


def with_promotions(log: ParsedLog, applications: DataFrame) -> ParsedLog:
    """The log's verdicts once the outcomes of the referee applications are known:
    from its first applied one on, an account is a referee and nothing else."""
    v = log.verdicts
    since = (
        applications.where(F.col("outcome") == "applied")
        .join(v, "request_id")
        .groupBy("user_id")
        .agg(F.min("request_id").alias("since"))
    )
    role_matters = F.col("verdict").isin("ok", "forbidden") & F.col("need").isin("referee", "admin")
    verdict = F.when(
        role_matters & (F.col("request_id") > F.col("since")), F.when(F.col("need") == "referee", "ok").otherwise("forbidden")
    ).otherwise(F.col("verdict"))
    return replace(log, verdicts=materialize(v.join(since, "user_id", "left").withColumn("verdict", verdict).select(*v.columns)))
