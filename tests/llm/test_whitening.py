"""Contour integration against numpy's solver, and whitening against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import contour, whitening


@pytest.mark.parametrize("kind", ["spread", "repeated", "low rank", "equal", "indefinite"])
def test_leading_eigenpairs_and_counts(kind):
    rng = np.random.default_rng(3)
    for size in (1, 2, 9, 40):
        rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
        values = {
            "spread": rng.gamma(1.0, size=size), "repeated": np.arange(size) // 3 + 1.0, "low rank": (np.arange(size) < 2) * 5.0,
            "equal": np.full(size, 3.0), "indefinite": rng.normal(size=size) * 1e4,
        }[kind]
        matrix = (rotation * values) @ rotation.T
        matrix = (matrix + matrix.T) / 2
        between = (np.sort(values)[size // 2] + np.sort(values)[size // 2 - 1]) / 2 + 1e-3
        assert contour.count_above(matrix, between) == (values > between).sum()
        for count in (1, 4, size):
            found, vectors = contour.leading_eigenpairs(matrix, count)
            assert found == pytest.approx(np.sort(values)[::-1][:count], abs=1e-10 * np.abs(values).max())
            assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * np.abs(values).max()
            assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-8


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), "x") for i in range(100)]
    odd = [(2000, None, "x"), (2001, [float("nan")] * 6, "x"), (2002, [None] * 6, "x"), (2003, [1.0], "x"), (2004, [], "x"), (2005, [float("-inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(5)
    fit = whitening.fit_whitening(table)
    found = whitening.whiten(table, fit).toPandas().pivot(index="vec_id", columns="component")
    assert found.index.tolist() == sorted(i for i, *_ in rows)
    steps = np.floor(vectors * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (steps - distinct.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.abs(np.abs(found["whitened"].to_numpy()[:300]) - np.abs(white)).max() < 1e-9
    exact = ((len(distinct) * steps - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found["deviation"][1][:300]] == exact.tolist()
    assert fit.identity_error < 1e-9 and fit.count == len(distinct)


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0), table.withColumn("embedding", F.lit(None).cast("array<float>"))):
        assert whitening.whiten(rows, whitening.fit_whitening(rows)).count() == 0


def test_deviations_are_exact_beyond_64_bits():
    x = np.array([[2**40, -(2**41)], [0, 0], [2**62, 0]])
    assert [None if d is None else int(d) for d in whitening._deviations(x, 10, (5, 6)).to_pylist()] == [
        (10 * 2**40 - 5) ** 2 + (10 * 2**41 + 6) ** 2, 61, None,
    ]
