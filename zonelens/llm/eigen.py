"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Bisection on Sturm counts
(how many eigenvalues lie below a point) then finds just the leading
eigenvalues, and inverse iteration their vectors. Vectors of eigenvalues that
lie close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues whose distance is below this share of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3
_INVERSE_STEPS = 4
_EPS = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit
    normals of the reflections that lead to it."""
    a = np.array(matrix, float)
    normals = []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        length = np.linalg.norm(normal)
        normals.append(normal / length if length else normal)
        v, rest = normals[-1], a[k + 1 :, k + 1 :]
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        p = rest @ v
        w = 2 * (p - v * (v @ p))
        rest -= np.outer(v, w) + np.outer(w, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def eigenvalues_below(points: np.ndarray, diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny / _EPS)
    below, pivot = np.zeros(len(points), int), np.ones(len(points))
    for d, e in zip(diagonal, np.concatenate(([0.0], beside))):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def _bisect(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    reach = np.abs(np.concatenate(([0.0], beside))) + np.abs(np.concatenate((beside, [0.0])))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and with the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 2 * _EPS * np.abs(middle))).all():
            return middle
        above = eigenvalues_below(middle, diagonal, beside) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    A smaller matrix has fewer. Either sign of a vector may come."""
    size = len(matrix)
    count = min(count, size)
    diagonal, beside, normals = tridiagonalise(matrix)
    values = _bisect(diagonal, beside, count)
    tridiagonal = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(tridiagonal).sum(axis=1).max()
    vectors, first = np.zeros((count, size)), 0
    starts = np.random.default_rng(1).standard_normal((count, size))
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            first = i
        # Close to the eigenvalue, but never on it; different for each member of a cluster.
        shift = value - (1 + i - first) * 4 * _EPS * (norm or 1.0)
        shifted, v = tridiagonal - shift * np.eye(size), starts[i]
        for _ in range(_INVERSE_STEPS):
            v = np.linalg.solve(shifted, v) if norm else v
            v /= np.linalg.norm(v)
            for _ in range(2):
                v = v - vectors[first:i].T @ (vectors[first:i] @ v)
            v /= np.linalg.norm(v)
        vectors[i] = v
    for k in range(len(normals) - 1, -1, -1):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ normals[k], normals[k])
    return values, vectors
