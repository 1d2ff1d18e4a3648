"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of A - sI has eigenvalue 1 where A's eigenvalue is above
the shift s, and -1 below it. It therefore gives the projector on the upper invariant
subspace. A is restricted to that subspace and to its complement, and each part is
split again, until a part is diagonal. The polar factor comes from the
dynamically weighted Halley iteration, which needs QR factorisations alone and
converges in a few steps however close s lies to an eigenvalue.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Places to try for a shift: spreads away from the mean eigenvalue.
OFFSETS = (0.0, 0.31, -0.31, 0.73, -0.73, 0.11, -0.11, 1.3, -1.3)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition."""
    n = len(a)
    x, low = a / max(np.linalg.norm(a), np.finfo(float).tiny), EPS / 8
    while abs(low - 1) > EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0], 2)
        x = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        x = (x + x.T) / 2
        new = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if new <= low:
            break
        low = new
    return x


def _range_of(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of the subspace that an orthogonal projector of this rank keeps."""
    basis = np.random.default_rng(5).standard_normal((len(projector), rank))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    return basis


def _split(a: np.ndarray, noise: float) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Bases of two complementary invariant subspaces of ``a``, the one with larger eigenvalues first."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.sqrt(max(np.sum(a * a) / n - mean**2, 0))
    best = None
    for shift in (np.median(np.diag(a)), *(mean + f * spread for f in OFFSETS)):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        upper, lower = _range_of(projector, rank), _range_of(np.eye(n) - projector, n - rank)
        error = np.linalg.norm(upper.T @ a @ lower) + np.linalg.norm(upper.T @ lower) * np.linalg.norm(a)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= noise:
            break
    if best is None:
        raise np.linalg.LinAlgError("no shift separates the eigenvalues")
    return best[1:]


def eigenvectors(a: np.ndarray, noise: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    n = len(a)
    noise = 4 * n * EPS * np.linalg.norm(a) if noise is None else noise
    if np.linalg.norm(a - np.diag(np.diag(a))) <= noise / (4 * n):
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(n)[:, order]
    parts = []
    for basis in _split(a, noise):
        inner = basis.T @ a @ basis
        values, vectors = eigenvectors((inner + inner.T) / 2, noise)
        parts.append((values, basis @ vectors))
    values, vectors = (np.concatenate(x, axis=-1) for x in zip(*parts))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
