"""Referee data changes from the request log: licences, offered days and
ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import iso_date, license_code
from courtside.operators.commands import (
    Result,
    caller_users,
    conform,
    first_per_key,
    licence_expiry,
    licensed_on,
    materialize,
    next_id_base,
    outcome,
    valid_commands,
    with_rejected,
)
from courtside.sources.league import League


def add_licenses(league: League, requests: DataFrame) -> Result:
    """Licences submitted by referees.  Guards in order: ``accept`` must be true
    (``invalid_payload``); the caller must be a referee and the kind one of the
    five names, exact case (``not_found``); the number must be new, stored or
    applied earlier in the batch (``conflict``).  Issued on the request day,
    valid one year."""
    cmds, rejected = valid_commands(requests, league, ["POST /referee/license"])
    stored = league["licenses"].select("license_number").distinct().withColumn("stored", F.lit(True))
    c = (
        cmds.join(caller_users(league).select("caller", "caller_referee"), "caller", "left")
        .withColumn("kind", license_code("license_name"))
        .join(stored, "license_number", "left")
    )
    guards = [
        (~F.coalesce(F.col("accept"), F.lit(False)), "invalid_payload"),
        (F.col("caller_referee").isNull(), "not_found"),
        (F.col("kind").isNull(), "not_found"),
        (F.col("stored").isNotNull(), "conflict"),
    ]
    passes = F.col("pre").isNull()
    for cond, _ in guards:
        passes = passes & ~cond
    c = first_per_key(c, passes, ["license_number"])
    c = c.withColumn("outcome", outcome(*guards, (~F.col("is_first"), "conflict")))
    resolved = materialize(with_rejected(c.select("request_id", "as_of", "caller_referee", "license_number", "kind", "outcome"), rejected))
    base = next_id_base(league["licenses"].select("id"))
    new = resolved.where(F.col("outcome") == "applied").select(
        (F.lit(base + 1) + F.col("request_id")).alias("id"),
        F.col("caller_referee").alias("referee_id"),
        "license_number",
        F.col("kind").alias("license_name_id"),
        F.to_date("as_of").alias("issued_at"),
        F.add_months(F.to_date("as_of"), 12).alias("expire_at"),
    )
    added = conform(new, "licenses")
    licenses = league["licenses"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome"), league.replace(licenses=licenses), ("licenses",), appended={"licenses": added}
    )


def add_availability(league: League, requests: DataFrame) -> Result:
    """Days offered by referees holding a licence valid on the request day
    (else ``forbidden``).  A day already offered is applied and kept once."""
    cmds, rejected = valid_commands(requests, league, ["POST /referee/availability"])
    c = (
        cmds.join(caller_users(league).select("caller", "caller_referee"), "caller", "left")
        .join(licence_expiry(league, "caller_referee"), "caller_referee", "left")
        .withColumn("available_date", iso_date("date"))
    )
    c = c.withColumn("outcome", outcome((~licensed_on("caller_referee_expiry"), "forbidden")))
    stored = league["availability"].select(
        F.col("referee_id").alias("caller_referee"), "available_date"
    ).distinct().withColumn("stored", F.lit(True))
    c = c.join(stored, ["caller_referee", "available_date"], "left")
    c = first_per_key(c, (F.col("outcome") == "applied") & F.col("stored").isNull(), ["caller_referee", "available_date"])
    resolved = materialize(with_rejected(c.select("request_id", "caller_referee", "available_date", "outcome", "is_first"), rejected))
    base = next_id_base(league["availability"].select("id"))
    new = resolved.where(F.col("is_first")).select(
        (F.lit(base + 1) + F.col("request_id")).alias("id"),
        F.col("caller_referee").alias("referee_id"),
        "available_date",
    )
    added = conform(new, "availability")
    availability = league["availability"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(availability=availability),
        ("availability",),
        appended={"availability": added},
    )


def remove_availability(league: League, requests: DataFrame) -> Result:
    """Remove the caller's offered day; an absent day is still ``applied`` and no
    licence is needed."""
    cmds, rejected = valid_commands(requests, league, ["DELETE /referee/availability"])
    c = cmds.join(caller_users(league).select("caller", "caller_referee"), "caller", "left").withColumn(
        "available_date", iso_date("date")
    )
    c = c.withColumn("outcome", outcome())
    resolved = materialize(with_rejected(c.select("request_id", "caller_referee", "available_date", "outcome"), rejected))
    gone = resolved.where(F.col("outcome") == "applied").select(
        F.col("caller_referee").alias("referee_id"), "available_date"
    )
    availability = league["availability"].join(gone, ["referee_id", "available_date"], "left_anti")
    return Result(
        resolved.select("request_id", "outcome"),
        league.replace(availability=conform(availability, "availability")),
        ("availability",),
    )


def add_reviews(league: League, requests: DataFrame) -> Result:
    """Ratings of a referee for a match.  Guards in order: rating 1-5
    (``invalid_payload``); the match exists (``not_found``) and is completed
    (``invalid_payload``); the referee has an accepted assignment to it
    (``forbidden``).  Repeat reviews are allowed."""
    cmds, rejected = valid_commands(requests, league, ["POST /user/rate"])
    m = league["matches"].select(F.col("id").alias("match_id"), F.col("status").alias("match_status")).dropDuplicates(
        ["match_id"]
    )
    officiated = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .select("referee_id", "match_id")
        .distinct()
        .withColumn("officiated", F.lit(True))
    )
    c = cmds.join(m, "match_id", "left").join(officiated, ["referee_id", "match_id"], "left")
    c = c.withColumn(
        "outcome",
        outcome(
            (~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "invalid_payload"),
            (F.col("match_status").isNull(), "not_found"),
            (F.col("match_status") != "completed", "invalid_payload"),
            (F.col("officiated").isNull(), "forbidden"),
        ),
    )
    base = next_id_base(league["reviews"].select("id"))
    c = c.withColumn("review_id", F.when(F.col("outcome") == "applied", F.lit(base + 1) + F.col("request_id")))
    resolved = materialize(with_rejected(c.select("request_id", "as_of", "caller", "referee_id", "match_id", "rating", "outcome", "review_id"), rejected))
    new = resolved.where(F.col("outcome") == "applied").select(
        F.col("review_id").alias("id"),
        "referee_id",
        "match_id",
        F.col("rating").cast("int").alias("rating"),
        F.col("as_of").alias("created_at"),
        F.col("caller").alias("created_by"),
    )
    added = conform(new, "reviews")
    reviews = league["reviews"].unionByName(added)
    return Result(
        resolved.select("request_id", "outcome", "review_id"),
        league.replace(reviews=reviews),
        ("reviews",),
        appended={"reviews": added},
    )
