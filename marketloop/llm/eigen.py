"""Compute the top-k eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form. Bisection on the Sturm count (the number of eigenvalues
below a bound) then locates each requested eigenvalue, and inverse iteration computes its eigenvector (Golub and
Van Loan, "Matrix Computations", sections 8.3 and 8.4).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps

# Enough iterations to shrink an interval as wide as the matrix norm to below double precision.
BISECTIONS = 64

# One solve is nearly enough for an eigenvalue this accurate; the extra iterations separate clustered eigenvectors.
INVERSE_ITERATIONS = 5

# Eigenvalues closer than this fraction of the norm form a cluster, whose eigenvectors need reorthogonalisation.
CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its main ``diagonal`` and its off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def norm(self) -> float:
        """Return the infinity norm (maximum absolute row sum), an upper bound on eigenvalue magnitude."""
        off_diagonal = np.abs(np.pad(self.beside, 1))
        return float(
            (np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max()
        )

    def count_below(self, bounds: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each bound by counting the negative pivots of the shifted matrix."""
        min_pivot = (
            np.finfo(float).tiny
            / EPSILON
            * max(np.square(self.beside).max(initial=0), 1)
        )
        counts = np.zeros(len(bounds), int)
        pivots = np.ones(len(bounds))
        for diag, off_diag_squared in zip(
            self.diagonal, np.append(0, np.square(self.beside))
        ):
            pivots = diag - bounds - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def leading_values(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorised bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        high = np.full(count, 2 * self.norm())
        low = -high
        for _ in range(BISECTIONS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > ranks
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return (low + high) / 2

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return a unit eigenvector row for each of the descending eigenvalues, orthogonalised within its cluster."""
        eigenvectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        norm = self.norm()
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues):
            if i and eigenvalues[i - 1] - eigenvalue > CLUSTER_GAP * norm:
                cluster_start = i
            # Keep shifts distinct: equal shifts amplify the same direction, so orthogonalisation would cancel the result.
            shift = min(eigenvalue, shift - 10 * EPSILON * norm)
            cluster = eigenvectors[cluster_start:i]
            for _ in range(INVERSE_ITERATIONS):
                vector = self._solved(shift, eigenvectors[i], EPSILON * norm)
                for _ in range(2):
                    vector -= cluster.T @ (cluster @ vector)
                eigenvectors[i] = vector / np.linalg.norm(vector)
        return eigenvectors

    def _solved(self, shift: float, rhs: np.ndarray, min_pivot: float) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting. It is nearly singular by design."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()

        def clamp_pivot(row: tuple) -> tuple:
            return row if abs(row[0]) >= min_pivot else (min_pivot, *row[1:])

        upper, row = [], (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
            pivot_row, other = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            upper.append(pivot_row := clamp_pivot(pivot_row))
            ratio = other[0] / pivot_row[0]
            row = (
                other[1] - ratio * pivot_row[1],
                other[2] - ratio * pivot_row[2],
                0.0,
                other[3] - ratio * pivot_row[3],
            )
        reversed_solution = [0.0, 0.0]
        for pivot, upper1, upper2, value in reversed([*upper, clamp_pivot(row)]):
            reversed_solution.append(
                (
                    value
                    - upper1 * reversed_solution[-1]
                    - upper2 * reversed_solution[-2]
                )
                / pivot
            )
        return np.array(reversed_solution[:1:-1])


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors applied, in order of decreasing length."""
    work, reflectors = np.array(matrix, float), []
    tolerance = EPSILON**2 * np.abs(work).max()
    for column in range(len(work) - 2):
        reflector = work[column + 1 :, column].copy()
        submatrix = work[column + 1 :, column + 1 :]
        if np.abs(reflector[1:]).max() <= tolerance:
            continue
        work[column + 1, column] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= work[column + 1, column]
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = 2 * np.outer(reflector, product - (reflector @ product) * reflector)
        submatrix -= update + update.T
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` descending eigenvalues and unit eigenvector rows whose dominant entry is positive."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = tridiagonal.leading_values(count)
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for reflector in reversed(reflectors):
        trailing = eigenvectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    dominant_entries = eigenvectors[np.arange(count), np.abs(eigenvectors).argmax(1)]
    return scale * eigenvalues, eigenvectors * np.sign(dominant_entries)[:, None]
