"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task.  When a key is hot
(one session token replayed by a stale client, one referee with most of the
work), that task gets a large share of the join.  ``hot_keys`` finds such keys
with one partial aggregate; ``salted_join`` spreads the rows of just those
keys over ``buckets`` tasks and copies the matching rows of the other side
once per bucket.  Cold keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the rows (and at least
# MIN_HOT_ROWS).  At most 1 / HOT_SHARE keys can pass, so the hot-key list has
# a proven size bound and may be broadcast.
HOT_SHARE = 0.001
MIN_HOT_ROWS = 10_000
SALT_BUCKETS = 64


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_SHARE, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Keys holding more than ``max(min_rows, share * rows)`` rows; null keys excluded.

    The count per key is a partial aggregate, so a hot key is combined on the
    map side before the shuffle.  The result has at most ``1 / share`` rows."""
    total = df.count()
    limit = max(int(min_rows), int(total * share))
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return df.where(present).groupBy(*keys).count().where(F.col("count") > limit).select(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame,
    spread: Column,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``big.join(small, keys, how)`` with the hot keys split over ``buckets`` tasks.

    ``spread`` is a column of ``big`` that varies within a key (a request id);
    ``how`` is ``inner`` or ``left``.  ``hot`` holds at most a bounded number
    of keys (see ``hot_keys``) and is broadcast to tag rows without a shuffle."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    tag = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    big_t = big.join(tag, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(spread), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    )
    small_t = small.join(tag, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return big_t.drop("_hot").join(small_t.drop("_hot"), keys + ["_salt"], how).drop("_salt")


# Width, in order values, of the ranges a segmented lag works in.
LAG_RANGE = 1_000_000


def segmented_lag(df: DataFrame, key: str, order: str, cols: list[str], width: int = LAG_RANGE) -> DataFrame:
    """Add ``prev_<col>``: the value of ``col`` on the previous row of the same
    ``key`` by ``order`` (an integer), or null on the key's first row.

    A window over ``key`` alone would put all rows of a hot key in one task.
    Here rows are cut into ``order`` ranges of ``width``: the lag is taken
    within each (key, range), and the first row of a range takes the last row
    of the key's previous non-empty range, found over one aggregated row per
    range.  The per-row window and the join are keyed by (key, range), so a
    hot key is spread over as many tasks as it has ranges; only the carry step
    sees a whole key, and then only one aggregated row per range."""
    seg = F.floor(F.col(order) / F.lit(width)).cast("bigint")
    d = df.withColumn("_seg", seg)
    inner = Window.partitionBy(key, "_seg").orderBy(order)
    for c in cols:
        d = d.withColumn(f"_in_{c}", F.lag(c).over(inner))
    d = d.withColumn("_first", F.row_number().over(inner) == 1)
    tails = d.groupBy(key, "_seg").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_tail"))
    across = Window.partitionBy(key).orderBy("_seg")
    carry = tails.select(key, "_seg", F.lag("_tail").over(across).alias("_carry"))
    d = d.join(carry, [key, "_seg"], "left")
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")))
    return d.drop("_seg", "_first", "_carry", *[f"_in_{c}" for c in cols])


def last_before(asks: DataFrame, facts: DataFrame, key: str, order: str, value: str, width: int | None = None) -> DataFrame:
    """``asks`` with ``value``: that of the latest row of ``facts`` with the same
    ``key`` and a smaller ``order``, or null.

    Cut into ranges of ``width`` like ``segmented_lag``, so that a hot key is spread."""
    seg = F.floor(F.col(order) / F.lit(width or LAG_RANGE)).cast("bigint")
    both = (
        asks.withColumn("_ask", F.lit(True))
        .unionByName(facts.select(key, order, value, F.lit(False).alias("_ask")), allowMissingColumns=True)
        .withColumn("_seg", seg)
    )
    # A question comes before a fact of the same place.
    inner = Window.partitionBy(key, "_seg").orderBy(order, F.desc("_ask")).rowsBetween(Window.unboundedPreceding, -1)
    tails = both.groupBy(key, "_seg").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_tail"))
    across = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(key, "_seg", F.last("_tail", ignorenulls=True).over(across).alias("_carry"))
    found = both.withColumn("_in", F.last(value, ignorenulls=True).over(inner)).where("_ask").join(carry, [key, "_seg"], "left")
    return found.withColumn(value, F.coalesce("_in", "_carry")).drop("_ask", "_seg", "_in", "_carry")


# Parts in which the rows of one key are numbered.
NUMBER_PARTS = 64


def numbered(df: DataFrame, key: str, unique: str, name: str, parts: int = NUMBER_PARTS) -> DataFrame:
    """Number the rows of each ``key`` 1, 2, ... in column ``name``, in no particular
    but repeatable order; ``unique`` tells the rows of a key apart.

    Rows are numbered within (key, part of the hash of ``unique``), and each part
    starts behind the sizes of the parts before it, so a hot key is spread."""
    d = df.withColumn("_part", F.pmod(F.xxhash64(unique), F.lit(parts)))
    sizes = d.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(unique))
    return d.withColumn("_nth", within).join(starts, [key, "_part"]).withColumn(name, F.col("_start") + F.col("_nth")).drop(
        "_part", "_nth", "_start"
    )
