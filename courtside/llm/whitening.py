"""Whitening of embeddings with their leading principal components.

Every distinct vector counts once, so copies don't bend the components.  Spark
tasks add up sums and covariances; the driver only sees one number for each
dimension or pair of dimensions, and finds the components by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.contour import leading_eigenpairs
from courtside.operators.commands import materialize

#: Components are stored as whole multiples of 1/STEPS.
STEPS = 256
#: Share of the variance below which a component is rounding noise and is left out.
NOISE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``count`` distinct vectors with these exact ``sums``; components
    are columns of ``axes``, with eigenvalues ``values`` out of ``trace``."""

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def whole_steps(vector: Column) -> Column:
    """The vector in whole steps; null if it or a component is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, size)


def _exact_sums(x: np.ndarray) -> list[int]:
    """Column sums that can't overflow: high and low halves are added apart."""
    return [(int(high) << 32) + int(low) for high, low in zip((x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), strict=True)]


def _add_up(steps: DataFrame, size: int, cell_type: str, of_batch: Callable[[np.ndarray], np.ndarray | list]) -> list:
    """Cell by cell, the sum of ``of_batch`` over all vectors.  Each task adds up
    its own batches first."""
    exact = cell_type != "double"

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.array(of_batch(_matrix(batch["x"], size)), dtype=object if exact else float).ravel()
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], names=["cell", "value"])

    cells = steps.select("x").mapInArrow(add, f"cell int, value {cell_type}")
    return [row[1] for row in cells.groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn up to ``components`` from ``vectors`` (embedding).

    Vectors that are null or hold null or non-finite entries don't count, nor do
    those whose length isn't the most common one.  Components without variance are
    left out.  None if no vector is left."""
    steps = materialize(vectors.select(whole_steps(F.col("embedding")).alias("x")).where("x IS NOT NULL").distinct())
    common = steps.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common["size"]:
        return None
    size, count = common["size"], common["count"]
    steps = steps.where(F.size("x") == size)
    sums = tuple(int(s) for s in _add_up(steps, size, "decimal(38,0)", _exact_sums))
    mean = np.array([s / count for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = np.array(_add_up(steps, size, "double", products)).reshape(size, size) / count
    covariance = (covariance + covariance.T) / 2
    trace = float(np.trace(covariance))
    values, axes = leading_eigenpairs(covariance, components)
    real = values > NOISE * trace
    values, axes = values[real], axes[:, real]
    error = 0.0
    if len(values):
        scaled = axes / np.sqrt(values)

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled
            return white.T @ white

        found = np.array(_add_up(steps, size, "double", whitened_products)).reshape(len(values), -1) / count
        error = float(np.abs(found - np.eye(len(values))).max())
    return Whitening(count, sums, axes, values, trace, error)


def _deviations(x: np.ndarray, count: int, sums: tuple[int, ...]) -> pa.Array:
    """Sum over dimensions of (count * x - sum)^2, exactly; null beyond 38 digits."""
    largest = count * int(max(x.max(initial=0), -int(x.min(initial=0)))) + max(map(abs, sums))
    if largest**2 * len(sums) < 1 << 63:
        return pa.array(((count * x - np.array(sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((count * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """(vec_id, component, deviation, whitened, explained) for every row of
    ``vectors`` (vec_id, embedding) and component, numbered from 1 by falling
    variance.

    Rows that ``fit_whitening`` would not count are left out; repeated rows and
    null ids are kept as they are.  ``deviation`` is the squared distance from the
    mean, in steps times the number of fitted vectors."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double, explained double"
    size = len(fit.sums) if fit else 0
    steps = vectors.select("vec_id", whole_steps(F.col("embedding")).alias("x")).where(F.size("x") == size)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if fit is None or not len(fit.values):
            return
        mean, scaled, kept = fit.mean, fit.axes / np.sqrt(fit.values), len(fit.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"], size)
            rows = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(rows), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    _deviations(x, fit.count, fit.sums).take(rows), pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(x))),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return steps.mapInArrow(project, schema)
