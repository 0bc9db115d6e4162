"""Leading eigenvectors of a symmetric matrix by contour integration.

An integral of the resolvent along a circle around an interval of the real line
projects on the eigenvectors whose eigenvalues lie in the interval.  A few
quadrature points of it, each a linear system with a complex shift, filter a block
of vectors; the small eigenproblem on what they span then gives the eigenpairs
(Polizzi, FEAST, 2009).  The inertia of shifted matrices counts the eigenvalues
in an interval beforehand, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of the circle.
POINTS = 8
#: An interval with more eigenvalues is halved, unless they lie too close together.
INTERVAL_VALUES = 24
ROUNDS = 60


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: by Sylvester's law the positive
    pivots of a symmetric elimination.  A pivot is the largest entry left, or the
    two-row block around it when it lies off the diagonal."""
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        i, j = np.unravel_index(np.argmax(np.abs(left)), left.shape)
        diagonal = int(np.argmax(np.abs(np.diag(left))))
        if abs(left[i, j]) == 0:
            break
        if abs(left[diagonal, diagonal]) >= 0.64 * abs(left[i, j]):
            rows = [diagonal]
            above += int(left[diagonal, diagonal] > 0)
        else:
            rows = [i, j]
            above += 1
        rest = np.setdiff1d(np.arange(len(left)), rows)
        side = left[np.ix_(rest, rows)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(rows, rows)], side.T)
        left = (left + left.T) / 2
    return above


def _intervals(matrix: np.ndarray, count: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold the ``count`` largest
    eigenvalues, from high to low."""
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    low, high = -top, top
    for _ in range(60):
        middle = (low + high) / 2
        inside = count_above(matrix, middle)
        low, high = (middle, high) if inside >= count else (low, middle)
        if count <= inside <= count + 4 or high - low <= 1e-14 * top:
            break
    todo, found = [(low, top, count_above(matrix, low), 0)], []
    while todo:
        low, high, above_low, above_high = todo.pop()
        middle = (low + high) / 2
        if above_low - above_high > INTERVAL_VALUES and high - low > 1e-10 * top:
            above = count_above(matrix, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif above_low > above_high:
            found.append((low, high, above_low - above_high))
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with eigenvalues in (low, high]."""
    size, scale = len(matrix), max(np.abs(matrix).max(), np.finfo(float).tiny)
    block = np.random.default_rng(17).normal(size=(size, min(size, 2 * count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 + nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    for _ in range(ROUNDS):
        filtered = np.zeros_like(block)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            filtered += weight / 2 * (radius * turn * np.linalg.solve(shifted, block)).real
        basis, _ = np.linalg.qr(filtered)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mix
        # Eigenvalues at the very edge may fall on either side of it by rounding.
        chosen = np.sort(np.argsort(np.maximum(low - values, values - high))[:count])
        away = np.abs(matrix @ block[:, chosen] - block[:, chosen] * values[chosen]).max()
        if away <= 1e-13 * size * scale:
            edge = 1e-10 * scale * size
            if ((values[chosen] > low - edge) & (values[chosen] < high + edge)).all():
                return values[chosen], block[:, chosen]
    raise ArithmeticError(f"contour integration found no {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric ``matrix``, largest first,
    and their unit eigenvectors as columns."""
    count = min(count, len(matrix))
    if not count or not np.abs(matrix).max():
        return np.zeros(count), np.eye(len(matrix), count)
    pairs = [_inside(matrix, *interval) for interval in _intervals(matrix, count)]
    values, vectors = np.concatenate([v for v, _ in pairs]), np.concatenate([v for _, v in pairs], axis=1)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]
