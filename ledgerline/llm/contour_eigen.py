"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

A circle in the complex plane encloses an interval of the spectrum. Quadrature of
the resolvent around it projects random vectors onto the eigenvectors inside, and
Rayleigh-Ritz reads these off the projected subspace. Inertia counts place the
interval and prove afterwards that no eigenvalue in it was missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of the circle.
NODES = 16
#: Largest residual of an eigenpair, relative to the matrix.
RESIDUAL = 1e-13
#: Least gap below the interval, as a share of its width.
GAP = 0.01
_ROUNDS = 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the matrix after Householder reflections, which keep every inertia."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        column = a[k + 1:, k] - 2 * v * (v @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = column
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix (Sylvester's law)."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0) + np.finfo(float).tiny)
    found, pivot = 0, np.inf
    for k, d in enumerate(diagonal):
        pivot = d - shift - (beside[k - 1] ** 2 / pivot if k else 0.0)
        if abs(pivot) < least:
            pivot = -least
        found += pivot > 0
    return found


def _edge(diagonal: np.ndarray, beside: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, float]:
    """The interval around eigenvalue number ``wanted`` (from the top), as narrow as doubles allow."""
    while True:
        middle = (low + high) / 2
        if not low < middle < high:
            return low, high
        if count_above(diagonal, beside, middle) >= wanted:
            low = middle
        else:
            high = middle


def _filtered(matrix: np.ndarray, start: np.ndarray, low: float, high: float) -> np.ndarray:
    """``start`` projected onto the eigenvectors with eigenvalues between ``low`` and ``high``."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    radius, centre, out = (high - low) / 2, (high + low) / 2, np.zeros_like(start)
    for point, weight in zip(points, weights):
        turn = radius * np.exp(1j * np.pi / 2 * (1 - point))
        solved = np.linalg.solve((centre + turn) * np.eye(len(matrix)) - matrix, start.astype(complex))
        out += weight / 2 * (turn * solved).real
    return out


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. The interval reaches
    down to a gap, so equal eigenvalues are found together.
    """
    n = len(matrix)
    if not n or not np.any(matrix):
        return np.zeros(0), np.zeros((n, 0))
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()  # no eigenvalue is larger
    noise = n * np.finfo(float).eps * reach
    most = min(most, count_above(diagonal, beside, noise))
    if not most:
        return np.zeros(0), np.zeros((n, 0))
    _, top = _edge(diagonal, beside, 1, noise, 1.01 * reach)
    low, _ = _edge(diagonal, beside, most, noise, 1.01 * reach)
    inside = count_above(diagonal, beside, low)
    while True:  # move the lower edge into the first clear gap below the last wanted eigenvalue
        following = -reach
        if inside < n:
            _, following = _edge(diagonal, beside, inside + 1, -1.01 * reach, low)
        if low - following > max(GAP * (top - low), 1e-10 * reach):
            low = max((low + following) / 2, low - (top - low) - noise)
            break
        low = following - noise
        inside = count_above(diagonal, beside, low)
    high = top + (top - low) / 10
    basis = np.random.default_rng(0).standard_normal((n, min(n, inside + max(4, inside // 2))))
    for _ in range(_ROUNDS):
        basis, _ = np.linalg.qr(_filtered(matrix, basis, low, high))
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turns
        chosen = np.flatnonzero(values > low)[::-1]
        left = np.linalg.norm(matrix @ basis[:, chosen] - basis[:, chosen] * values[chosen], axis=0)
        if len(chosen) == inside and left.max() <= RESIDUAL * reach:
            return values[chosen][:most], basis[:, chosen][:, :most]
    raise ArithmeticError(f"{len(chosen)} of {inside} eigenvalues above {low} found, residual {left.max()}")
