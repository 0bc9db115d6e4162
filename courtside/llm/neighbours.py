"""Approximate nearest neighbours by a few random projections and a kd-tree.

Vectors are projected on a few Gaussian directions.  The squared projected
distance of two vectors, divided by their true squared distance, then follows a
chi-square distribution.  So leaves of a kd-tree over the projections are visited
from near to far, true distances are computed for what they hold, and the search
stops when a closer vector is unlikely to lie so far away (Sun et al., SRS, 2014).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.commands import materialize

PROJECTIONS = 8
#: Probability that the search doesn't stop before a closer vector.
CONFIDENCE = 0.98
#: The upper levels of the tree are fitted on about this many vectors.
FIT_VECTORS = 5_000
#: Rows in one task's tree, and queries that search it together.
TREE_ROWS, QUERY_BLOCK = 25_000, 5_000
LEAF_ROWS = 64


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of
    freedom stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (middle, high) if 1 - above < share else (low, middle)
    return high


def directions(size: int, count: int = PROJECTIONS) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(size, count))


def split_boxes(points: np.ndarray, leaf: int, low: np.ndarray | None = None, high: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves of a kd-tree over ``points``: their rows and the corners of their
    box.  The widest direction is cut at its median; points that are all equal
    stay together."""
    found = []
    size = points.shape[1]
    todo = [(np.arange(len(points)), np.full(size, -np.inf) if low is None else low, np.full(size, np.inf) if high is None else high)]
    while todo:
        rows, low, high = todo.pop()
        own = points[rows]
        width = np.ptp(own, axis=0) if len(rows) else np.zeros(size)
        axis = int(np.argmax(width))
        if len(rows) <= leaf or width[axis] == 0:
            found.append((rows, low, high))
            continue
        cut = np.median(own[:, axis])
        left = own[:, axis] <= cut
        if left.all():
            left = own[:, axis] < cut
            cut = own[left, axis].max()
        lower, upper = high.copy(), low.copy()
        lower[axis] = upper[axis] = cut
        todo += [(rows[left], low, lower), (rows[~left], upper, high)]
    return found


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    outside = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (outside**2).sum(axis=2)


class ProjectedTree:
    """A kd-tree over the projections of a set of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        leaves = split_boxes(vectors @ axes, LEAF_ROWS)
        order = np.concatenate([rows for rows, _, _ in leaves])
        self.ids, self.vectors, self.axes = ids[order], vectors[order], axes
        self.stops = np.cumsum([len(rows) for rows, _, _ in leaves])
        self.low, self.high = (np.array([leaf[k] for leaf in leaves]) for k in (1, 2))

    def search(self, own_id: int, vector: np.ndarray, count: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, ties to smaller ids,
        without ``own_id``."""
        near = box_distance((vector @ self.axes)[None], self.low, self.high)[0]
        ids, distances = np.zeros(0, dtype=np.int64), np.zeros(0)
        worst = np.inf
        for leaf in np.argsort(near, kind="stable"):
            if near[leaf] > limit * worst**2:
                break
            rows = slice(self.stops[leaf - 1] if leaf else 0, self.stops[leaf])
            away = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
            keep = (away <= worst) & (self.ids[rows] != own_id)
            ids, distances = np.append(ids, self.ids[rows][keep]), np.append(distances, away[keep])
            best = np.lexsort((ids, distances))[:count]
            ids, distances = ids[best], distances[best]
            if len(ids) == count:
                worst = distances[-1]
        return ids, distances


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``vectors`` (vec_id,
    embedding) that ``is_query`` selects, the ``count`` nearest other rows found
    by Euclidean distance, ties to the smaller vec_id.

    Null and all-zero vectors, those with null or non-finite components, and
    those of another length than most take no part.  Rows are dealt to boxes of
    projected space, and boxes with many rows, such as copies of one vector, to
    several trees.  A query goes only to boxes that may hold a near vector."""
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).where(usable(F.col("vector")))
    sizes = clean.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    size, rows = (sizes[0]["size"], sizes[0]["n"]) if sizes else (1, 0)
    clean = clean.where(F.size("vector") == size)
    share = int(min(1.0, FIT_VECTORS / max(rows, 1)) * 1_000_000)
    fitted = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vector").toArrow()
    sample = np.array(fitted["vector"].to_pylist(), dtype=float).reshape(-1, size)
    axes, limit = directions(size), chi_square_quantile(CONFIDENCE, PROJECTIONS)
    boxes = split_boxes(sample @ axes, max(1, math.ceil(len(sample) * TREE_ROWS / max(rows, 1))))
    low, high = (np.array([box[k] for box in boxes]) for k in (1, 2))

    @F.pandas_udf("array<int>")
    def box_of(vector: pd.Series, query: pd.Series) -> pd.Series:
        """The row's own box, then the boxes that it must search if it is a query."""
        own = np.stack(vector.to_numpy()) if len(vector) else np.zeros((0, size))
        points = own @ axes
        found = []
        for at in range(0, len(own), 256):
            away = box_distance(points[at : at + 256], low, high)
            for k, row in enumerate(away):
                boxes_of_row = [int(np.argmin(row))]
                if query.iloc[at + k]:
                    true = np.sort(((sample - own[at + k]) ** 2).sum(axis=1))
                    # One more than asked for: the sample may hold the query itself.
                    worst = true[count] if len(true) > count else np.inf
                    boxes_of_row += np.flatnonzero(row <= limit * worst).tolist()
                found.append(boxes_of_row)
        return pd.Series(found)

    boxed = materialize(clean.withColumn("boxes", box_of("vector", "query")))
    held = boxed.groupBy(F.get("boxes", F.lit(0)).alias("box")).agg(F.ceil(F.count("*") / TREE_ROWS).cast("int").alias("trees"))
    blocks = math.ceil(boxed.where("query").count() / QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows_of_tree = (
        boxed.withColumn("box", F.get("boxes", F.lit(0)))
        .join(F.broadcast(held), "box")
        .select("box", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("trees")).cast("int").alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")
    )
    searches = (
        boxed.where("query")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), block.alias("block"), F.explode(F.slice("boxes", 2, F.size("boxes"))).alias("box"))
        .join(F.broadcast(held), "box")
        .select("box", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), "block", "query_id", "asked")
    )

    def search(held_rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(held_rows) and len(queries):
            values = held_rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            tree = ProjectedTree(held_rows["vec_id"].to_numpy(), values, axes)
            asked = queries["asked"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            found = [(q, *tree.search(q, v, count, limit)) for q, v in zip(queries["query_id"].to_pylist(), asked, strict=True)]
        return pa.table(
            {
                "query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
                "vec_id": pa.array([i for _, ids, _ in found for i in ids], pa.int64()),
                "score": pa.array([d for _, _, away in found for d in away], pa.float64()),
            }
        )

    key = ["box", "tree", "block"]
    near = rows_of_tree.groupBy(*key).cogroup(searches.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
