"""Applying a batch of commands of one kind to a league snapshot.

A command is a logged request of one route.  Commands are taken in
request_id order, each seeing the effects of the earlier ones, and every
command gets an outcome: the first failed check among ingest, value rules and
session verdict, then the operator's own guards, else ``applied``.

Serial order is reproduced without running commands one by one:

* guards that depend only on the snapshot are plain joins;
* "the first valid command per key wins" is a grouped ``min(request_id)``
  (a partial aggregate, so a hot key is combined map-side) joined back on
  the unique request id, never on the possibly hot key itself;
* new ids are ``max(id) + 1 + request_id``: repeatable under task retries and
  free of any global sort.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import token_digest
from courtside.operators.access import request_verdicts
from courtside.operators.ingest import (
    ROUTES,
    dedupe_requests,
    parse_requests,
    route_filter,
    route_of,
    typed_fields,
    with_validation,
)
from courtside.schema import SCHEMAS
from courtside.session import new_work_path
from courtside.sources.league import League

# Routes whose requests carry no body; they skip ingest and value rules.
BODYLESS_ROUTES = ("DELETE /user/", "POST /user/logout")


@dataclass
class Result:
    """Outcome per command, the league after the batch and side outputs.

    ``changed`` names the tables the batch altered.  When a batch only adds
    rows to a table, ``appended`` holds just those rows, so a writer can
    store the new rows instead of rewriting the whole table."""

    outcomes: DataFrame
    league: League
    changed: tuple[str, ...] = ()
    extras: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Save ``df`` as Parquet under the checkpoint folder and read it back,
    cutting its lineage.

    Outcomes and new tables are both derived from the resolved batch; saving
    it once keeps the log from being parsed again for each output, and a lost
    executor recomputes from the saved copy, not from the raw log.  A Parquet
    write computes the plan once (an RDD checkpoint computes it twice unless
    cached) and later reads get column pruning and vectorised scans."""
    path = new_work_path(df.sparkSession, "saved")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_id_base(*columns: DataFrame) -> int:
    """Largest id found in the given one-column frames, or -1 when all are empty."""
    best = -1
    for c in columns:
        v = c.agg(F.max(c.columns[0])).first()[0]
        if v is not None and v > best:
            best = int(v)
    return best


@dataclass(frozen=True)
class ParsedLog:
    """A request log parsed and checked once, for jobs that apply many command
    kinds to the same log: ``checked`` holds every body-bearing request with
    its ingest outcome, payload and value-rule check; ``bodyless`` the
    requests of routes without a body.  Both are saved to the checkpoint
    folder, so each kind reads them instead of parsing the raw log again.
    ``verdicts`` (request_id, route, verdict, user_id), if given, replaces the
    session check against the league's tables."""

    checked: DataFrame
    bodyless: DataFrame
    verdicts: DataFrame | None = None


def parse_log(requests: DataFrame) -> ParsedLog:
    # Bodies are most of what a job over the whole log writes.
    checked = materialize(with_validation(parse_requests(requests)), compression="zstd")
    bodyless = materialize(_bodyless(requests, list(BODYLESS_ROUTES)))
    return ParsedLog(checked, bodyless)


def _bodyless(requests: DataFrame, routes: list[str]) -> DataFrame:
    raw = dedupe_requests(
        requests.where(route_filter(routes)).select("request_id", "received_at", "method", "path", "token")
    )
    return raw.withColumn("route", route_of(F.col("method"), F.col("path"))).where(F.col("route").isin(routes)).drop(
        "method", "path"
    )


def _verdicts(base: DataFrame, requests: DataFrame | ParsedLog, league: League, routes: list[str]) -> DataFrame:
    if isinstance(requests, ParsedLog):
        wanted = F.col("route").isin(routes)
        tokens = requests.checked.where(wanted).select("token").unionByName(requests.bodyless.where(wanted).select("token"))
    else:
        tokens = requests.where(route_filter(routes)).select("token")
    asked = base.select("request_id", "received_at", "path", F.col("session_token").alias("token"))
    return request_verdicts(asked, league, tokens=tokens)


def command_batch(
    requests: DataFrame | ParsedLog, league: League, routes: Iterable[str], public: bool = False
) -> DataFrame:
    """Commands of the given routes, one per request id, with their checks.

    ``requests`` is the raw log or a ``ParsedLog``.  Columns: request_id,
    as_of, route, caller, pre (the first failed check or null) and the payload's
    typed fields; bodyless routes have none, but the digest of the session token."""
    routes = list(routes)
    body_routes = [r for r in routes if r in ROUTES]
    if body_routes:
        if isinstance(requests, ParsedLog):
            parsed = requests.checked.where(F.col("route").isin(body_routes))
        else:
            parsed = with_validation(parse_requests(requests, body_routes))
        # A command that failed ingest has no typed payload.
        parsed = parsed.withColumn("payload", F.when(F.col("outcome") == "ok", F.col("payload")))
        base = parsed.select(
            "request_id",
            "received_at",
            F.col("token").alias("session_token"),
            "route",
            F.split(F.col("route"), " ", 2)[1].alias("path"),
            "check",
            *typed_fields(*body_routes),
        )
    else:
        if isinstance(requests, ParsedLog):
            raw = requests.bodyless.where(F.col("route").isin(routes))
        else:
            raw = _bodyless(requests, routes)
        base = (
            raw.select(
                "request_id",
                "received_at",
                F.col("token").alias("session_token"),
                "route",
                F.split(F.col("route"), " ", 2)[1].alias("path"),
                F.lit("ok").alias("check"),
            )
        )
    if public:
        checked = base.withColumn("verdict", F.lit("public")).withColumn("caller", F.lit(None).cast("bigint"))
    else:
        if isinstance(requests, ParsedLog) and requests.verdicts is not None:
            # Each kind shuffles its own requests' verdicts, not those of the whole log.
            v = requests.verdicts.where(F.col("route").isin(routes))
        else:
            v = _verdicts(base, requests, league, routes)
        v = v.select(
            "request_id",
            "verdict",
            # A request without a user gets a key of its own that matches none, so
            # that joins on the caller spread these rows instead of piling up nulls.
            F.coalesce("user_id", -1 - F.col("request_id")).alias("caller"),
        )
        checked = base.join(v, "request_id")
    pre = F.when(F.col("check") != "ok", F.col("check")).when(
        F.col("verdict").isin("unauthorized", "forbidden"), F.col("verdict")
    )
    if not body_routes:
        checked = checked.withColumn("digest", token_digest(F.col("session_token")))
    # Saved once: the guards join the batch with itself and with the tables,
    # and without the cut every one of those plans would carry (and re-analyse)
    # the whole parse of the log.
    return materialize(
        checked.withColumn("pre", pre)
        .withColumn("as_of", F.col("received_at"))
        .drop("check", "verdict", "session_token", "path", "received_at")
    )


def valid_commands(
    requests: DataFrame | ParsedLog, league: League, routes: Iterable[str], public: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``command_batch`` in two parts: commands that passed ingest, value rules and
    session, and the rejected ones.  Rejected commands often lack the keys that the
    guards join on; kept apart, they cannot pile up there under null."""
    batch = command_batch(requests, league, routes, public)
    return batch.where(F.col("pre").isNull()), batch.where(F.col("pre").isNotNull())


def with_rejected(resolved: DataFrame, rejected: DataFrame, *carried: str) -> DataFrame:
    """Resolved commands plus the rejected ones, whose outcome is their failed check.
    Of their other columns they keep ``carried``; the rest is null for them."""
    return resolved.unionByName(
        rejected.select("request_id", *carried, F.col("pre").alias("outcome")), allowMissingColumns=True
    )


def first_per_key(df: DataFrame, eligible: Column, keys: list[str], order: str = "request_id", name: str = "is_first") -> DataFrame:
    """Flag the eligible row with the smallest ``order`` in each key group.

    The minimum is a grouped aggregate; the flag is joined back on the unique
    ``order`` column, so a key shared by a third of the rows never lands in
    one task."""
    firsts = (
        df.where(eligible)
        .groupBy(*keys)
        .agg(F.min(order).alias(order))
        .select(order, F.lit(True).alias(name))
    )
    return df.join(firsts, order, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition holds, else null."""
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def outcome(*checks: tuple[Column, str]) -> Column:
    """``pre`` if set, else the first failed guard, else 'applied'."""
    if not checks:
        return F.coalesce(F.col("pre"), F.lit("applied"))
    return F.coalesce(F.col("pre"), first_failure(*checks), F.lit("applied"))


def caller_users(league: League) -> DataFrame:
    """Per user id: its referee id, deletion time and role, keyed as ``caller``."""
    return league["users"].select(
        F.col("id").alias("caller"),
        F.col("referee_id").alias("caller_referee"),
        F.col("deleted_at").alias("caller_deleted_at"),
        F.col("role").alias("caller_role"),
        F.lit(True).alias("caller_known"),
    ).dropDuplicates(["caller"])


def licence_expiry(league: League, key: str = "referee_id") -> DataFrame:
    """Latest licence expiry per referee: a licence is valid on day d iff this is >= d."""
    return league["licenses"].groupBy(F.col("referee_id").alias(key)).agg(F.max("expire_at").alias(f"{key}_expiry"))


def licensed_on(expiry: str, as_of: str = "as_of") -> Column:
    return F.coalesce(F.col(expiry) >= F.to_date(F.col(as_of)), F.lit(False))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``table`` in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def address_id_base(league: League) -> int:
    """Largest address id in use by users and venues (they share one id space)."""
    return next_id_base(
        league["users"].select(F.col("address.id").alias("id")),
        league["venues"].select(F.col("address.id").alias("id")),
    )


def pair_status(assignments: DataFrame) -> DataFrame:
    """Status of each (match_id, referee_id) pair, from its lowest-id row."""
    return assignments.groupBy("match_id", "referee_id").agg(
        F.min_by("assignment_status", "id").alias("pair_status")
    )


def set_pair_status(assignments: DataFrame, changes: DataFrame, status: Column) -> DataFrame:
    """Assignments whose (match_id, referee_id) is in ``changes`` get ``status``
    (an expression over ``changes``' columns); other rows stay."""
    ch = changes.select("match_id", "referee_id", status.alias("_new"))
    return assignments.join(ch, ["match_id", "referee_id"], "left").select(
        "id",
        "referee_id",
        "match_id",
        "role",
        F.coalesce("_new", "assignment_status").alias("assignment_status"),
    )
