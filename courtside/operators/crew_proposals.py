"""Proposing free, licensed referees for the open crew places of coming matches.

On one date nearly every free referee suits nearly every open place; only those
who already have an assignment to the very match are barred from it.  So no list
of suitable pairs is built.  The free referees of a date take numbered seats, and
each open place asks for the n-th seat not barred to it, n being its own number
among the date's places.  A seat asked for twice goes to one place; the others ask
again in the next round.  A round matches at least one place of every date that
can still be served, and nearly all of them in practice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import role_name, ts
from courtside.operators.commands import materialize
from courtside.operators.skew import numbered
from courtside.schema import DEFAULT_AS_OF
from courtside.sources.league import League

# Places of a full crew by role code: one crew chief, two umpires.
CREW = {1: 1, 2: 2}
PLACE = ["match_id", "role", "place"]


def open_places(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per unfilled crew place of the scheduled matches from ``as_of`` on:
    match_id, day, role (a code) and place, counted from 1 per match and role.
    Accepted and pending assignments fill places of their role."""
    coming = (
        league["matches"]
        .where((F.col("status") == "scheduled") & (F.col("match_start") >= ts(as_of)))
        .groupBy(F.col("id").alias("match_id"))
        .agg(F.to_date(F.min("match_start")).alias("day"))
    )
    filled = (
        league["match_assignments"]
        .where(F.col("assignment_status").isin("accepted", "pending"))
        .groupBy("match_id")
        .agg(*[F.count_if(F.col("role") == code).alias(f"filled_{code}") for code in CREW])
    )
    needs = [
        F.struct(F.lit(code).alias("role"), (F.lit(size) - F.coalesce(f"filled_{code}", F.lit(0))).cast("int").alias("open"))
        for code, size in CREW.items()
    ]
    return (
        coming.join(filled, "match_id", "left")
        .select("match_id", "day", F.inline(F.array(*needs)))
        .where(F.col("open") > 0)
        .select("match_id", "day", "role", F.explode(F.sequence(F.lit(1), F.col("open"))).alias("place"))
    )


def free_referees(league: League, days: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """(day, referee_id) of active referees who offered one of ``days``, hold a
    licence valid on the date of ``as_of`` and accepted no match starting that day."""
    active = league["users"].where(F.col("deleted_at").isNull()).select("referee_id")
    licensed = league["licenses"].where(F.col("expire_at") >= F.to_date(ts(as_of))).select("referee_id")
    busy = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(league["matches"].select(F.col("id").alias("match_id"), F.to_date("match_start").alias("day")), "match_id")
        .select("referee_id", "day")
    )
    return (
        league["availability"]
        .select("referee_id", F.col("available_date").alias("day"))
        .join(days, "day", "left_semi")
        .join(active, "referee_id", "left_semi")
        .join(licensed, "referee_id", "left_semi")
        .join(busy, ["referee_id", "day"], "left_anti")
        .select("day", "referee_id")
        .distinct()
    )


def _bars(bars: DataFrame) -> DataFrame:
    """(match_id, before) for each barred seat; the window holds the referees ever
    assigned to one match who are still free on its day."""
    nth = F.row_number().over(Window.partitionBy("match_id").orderBy("seat"))
    return bars.select("match_id", (F.col("seat") - nth).alias("before"))


def _round(places: DataFrame, free: DataFrame, barred: DataFrame) -> DataFrame:
    """One proposal for each seat that was asked for: the place and its referee."""
    seats = materialize(numbered(free, "day", "referee_id", "seat"))
    sizes = seats.groupBy("day").agg(F.max("seat").alias("n_free"))
    # ``before``: how many seats not barred to the match lie before a barred one.
    bars = _bars(barred.join(seats, ["day", "referee_id"]))
    n_barred = bars.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_barred"))
    # One row per calendar day, so the sizes are safe to broadcast.
    served = (
        places.join(F.broadcast(sizes), "day")
        .join(n_barred, "match_id", "left")
        .withColumn("n_suited", F.col("n_free") - F.coalesce("n_barred", F.lit(0)))
        .where(F.col("n_suited") > 0)
        .withColumn("key", F.struct(*PLACE))
    )
    asks = numbered(served, "day", "key", "n").withColumn("nth", (F.col("n") - 1) % F.col("n_suited"))
    skipped = (
        asks.select("key", "match_id", "nth")
        .join(bars.select("match_id", "before"), "match_id")
        .where(F.col("before") <= F.col("nth"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("skipped"))
    )
    return (
        asks.join(skipped, "key", "left")
        .withColumn("seat", F.col("nth") + 1 + F.coalesce("skipped", F.lit(0)))
        .groupBy("day", "seat")
        .agg(F.min("key").alias("key"))
        .join(seats, ["day", "seat"])
        .select("key.*", "day", "referee_id")
    )


def propose_crews(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every open place (match_id, role, place) with a proposed referee_id, or null
    where nobody suitable is left.  Nobody is proposed twice for one date or for a
    match that they were ever assigned to, whatever became of it."""
    places = materialize(open_places(league, as_of))
    left, free = places, materialize(free_referees(league, places.select("day").distinct(), as_of))
    barred = materialize(
        league["match_assignments"].select("match_id", "referee_id").distinct().join(places.select("match_id", "day").distinct(), "match_id")
    )
    rounds = []
    while True:
        found = materialize(_round(left, free, barred))
        rounds.append(found)
        if found.isEmpty():
            break
        left = materialize(left.join(found, PLACE, "left_anti"))
        free = free.join(found, ["day", "referee_id"], "left_anti")
    proposals = reduce(DataFrame.unionByName, rounds).select(*PLACE, "referee_id")
    return places.join(proposals, PLACE, "left").select("match_id", role_name("role").alias("role"), "place", "referee_id")
