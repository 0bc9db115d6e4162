"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.commands import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the smallest
    node it is connected to.

    Alternates two steps until nothing changes (Kiveris et al., 2014): every
    node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones.  Each step is a grouped minimum and a join, so a node with
    very many links is pre-aggregated and its join side can be split.  Links
    are saved after each round, which survives lost executors."""
    edges = materialize(_larger_first(links))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            break
        seen = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _larger_first(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(_larger_first(small.unionByName(least.select("a", F.col("m").alias("b")))))
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
