"""Tests for bisection and inverse iteration, compared with a full eigendecomposition on numerically hard matrices."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloop.llm.eigen import leading_eigenpairs, tridiagonalise


def matrix_with_eigenvalues(eigenvalues, seed=1):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2


def wilkinson_matrix(half_size):
    """Return a Wilkinson matrix, whose largest eigenvalues occur in nearly equal pairs."""
    return (
        np.diag(np.abs(np.arange(-half_size, half_size + 1.0)))
        + np.eye(2 * half_size + 1, k=1)
        + np.eye(2 * half_size + 1, k=-1)
    )


MATRICES = {
    "random": matrix_with_eigenvalues(np.random.default_rng(2).normal(size=64)),
    "repeated": matrix_with_eigenvalues([5.0] * 10 + [2.0] * 20 + [0.0] * 10),
    "nearly repeated": matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "graded": matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "rank one": np.ones((9, 9)),
    "identity": np.eye(20),
    "diagonal": np.diag([1.0, 3.0, 0.0, 3.0, -2.0]),
    "blocks": np.kron(np.eye(4), wilkinson_matrix(3)),
    "close pairs": wilkinson_matrix(15),
    "huge": 1e250 * wilkinson_matrix(4),
    "tiny": 1e-250 * wilkinson_matrix(4),
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
    "pair": np.array([[2.0, 1.0], [1.0, 2.0]]),
}


def assert_leading_eigenpairs(matrix, count):
    values, vectors = leading_eigenpairs(matrix, count)
    scale = np.abs(np.linalg.eigvalsh(matrix)).max() or 1
    assert values / scale == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:count] / scale, abs=1e-13
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-11)
    assert vectors @ matrix / scale == pytest.approx(
        values[:, None] * vectors / scale, abs=1e-11
    )


@pytest.mark.parametrize("count", [1, 16, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_returns_leading_orthonormal_eigenpairs(name, count):
    assert_leading_eigenpairs(MATRICES[name], count)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=7, max_size=7), min_size=1, max_size=9
    )
)
def test_eigenpairs_of_small_sample_covariance_matrices(points):
    assert_leading_eigenpairs(np.array(points, float).T @ np.array(points, float), 7)


def test_sturm_count_equals_number_of_eigenvalues_below_threshold():
    tridiagonal, _ = tridiagonalise(MATRICES["repeated"])
    assert tridiagonal.count_below(np.array([-1, 1, 3, 6.0])).tolist() == [
        0,
        10,
        30,
        40,
    ]
