"""Largest eigenpairs of a symmetric matrix by contour integration.

The spectrum is cut into intervals with few eigenvalues each.  For an interval,
the matrix is inverted at complex shifts on a circle around it; their weighted
sum (a quadrature of the resolvent) keeps what lies inside and damps the rest.
Rayleigh-Ritz takes the eigenpairs from the filtered subspace.  How many there
must be is known from the inertia of the shifted matrix, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Eigenvalues of one interval, shifts on the half circle, and filter steps before the subspace grows.
FEW, SHIFTS, STEPS = 12, 8, 12


class Inertia:
    """Counts eigenvalues below a shift: the negative pivots of the shifted matrix
    in tridiagonal form, to which Householder reflections bring it once."""

    def __init__(self, matrix: np.ndarray):
        a = np.array(matrix, float)
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            size = np.linalg.norm(v)
            if not size:
                continue
            end = -np.copysign(size, v[0])
            v[0] -= end
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            w = rest @ v
            w -= v * (v @ w)
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = end
        self.diagonal = np.diag(a).tolist()
        self.squares = [0.0, *(np.diag(a, -1) ** 2).tolist()]

    def below(self, shift: float) -> int:
        pivot, count = 1.0, 0
        for d, square in zip(self.diagonal, self.squares, strict=True):
            pivot = d - shift - square / pivot or -1e-300
            count += pivot < 0
        return count


def _intervals(inertia: Inertia, low: float, high: float, least: float) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) from the top.  Edges have no eigenvalue close by;
    equal eigenvalues stay together in an interval no wider than about ``least``."""
    inside = inertia.below(high) - inertia.below(low)
    if inside > FEW and high - low > least:
        room = (high - low) * 1e-3
        for part in (0.5, 0.4, 0.6, 0.45, 0.55, 0.35, 0.65):
            edge = low + part * (high - low)
            if inertia.below(edge - room) == inertia.below(edge + room):
                break
        yield from _intervals(inertia, edge, high, least)
        yield from _intervals(inertia, low, edge, least)
    elif inside:
        yield low, high, inside


def _inside(matrix: np.ndarray, low: float, high: float, count: int, tolerance: float) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(SHIFTS)
    turns = np.exp(1j * np.pi * (points + 1) / 2)
    width = min(n, count + count // 2 + 4)
    while True:
        block = np.random.default_rng(width).standard_normal((n, width))
        for _ in range(STEPS):
            kept = sum(w / 2 * np.real(radius * t * np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, block))
                       for t, w in zip(turns, weights, strict=True))
            basis, _ = np.linalg.qr(kept)
            values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ turn
            error = np.linalg.norm(matrix @ block - block * values, axis=0)
            found = np.flatnonzero((values >= low) & (values <= high) & (error <= tolerance))
            if len(found) == count:
                return block[:, found]
        if width == n:
            raise ArithmeticError(f"{len(found)} of {count} eigenvalues between {low} and {high} converged")
        width = min(n, 2 * width)


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and their unit eigenvectors as
    columns.  Those within rounding error of zero or below are left out."""
    scale = np.abs(matrix).sum(1).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    inertia, parts, have = Inertia(matrix), [], 0
    for low, high, inside in _intervals(inertia, scale * 1e-12, scale * 1.001, scale * 1e-9):
        parts.append(_inside(matrix, low, high, inside, scale * 1e-14 * max(len(matrix), 32)))
        have += inside
        if have >= count:
            break
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    basis, _ = np.linalg.qr(np.hstack(parts))
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turn)[:, ::-1][:, :count]
