"""Test whitening against a reference principal component analysis (PCA) of the same vectors."""

import math

import numpy as np
import pytest

from marketloop.llm.whitening import fit_whitening, whiten
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import column

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0] * 7,
    *([value] * 6 for value in (None, math.nan, -math.inf, 1e300)),
]


def table(spark, vectors, element_type="double"):
    return add_conflicting_columns(
        create_local_df(
            spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
        )
    )


@pytest.mark.parametrize("offset", [0, 1e9], ids=["centred", "far from the origin"])
def test_matches_reference_pca_despite_duplicate_and_invalid_vectors(spark, offset):
    rng = np.random.default_rng(1)
    points = offset + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors_df = table(
        spark, points.tolist() + [points[0].tolist()] * 150 + INVALID_VECTORS
    )
    model = fit_whitening(vectors_df, components=4)
    actual = column(whiten(vectors_df, model), "whitened", "vec_id")

    centred = points - offset - (points - offset).mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ (eigenvectors / np.sqrt(eigenvalues))[:, :-5:-1]
    assert actual[:300] * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-5 if offset else 1e-11
    )
    assert np.allclose(actual[300:450], actual[0], rtol=0, atol=1e-12) and actual[
        450:
    ] == [None] * len(INVALID_VECTORS)
    assert model.explained == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert model.count == 300 and model.identity_error < 1e-10


def test_whitens_equal_variance_components_and_drops_zero_variance_ones(spark):
    points = [
        [2**52 + sign * (axis == dim) for dim in range(5)]
        for axis in range(3)
        for sign in (1, -1)
    ]
    vectors_df = table(spark, points, "long")
    model = fit_whitening(vectors_df)
    assert model.sums == (6 * 2**52,) * 5 and model.explained == pytest.approx(
        [1 / 3] * 3
    )
    whitened = np.array(column(whiten(vectors_df, model), "whitened", "vec_id"))
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3))


@pytest.mark.parametrize(
    "given, expected",
    [([], []), ([None, []], [None, None]), ([[0.1, 2.0]] * 2, [[], []])],
    ids=["no rows", "no vectors", "one vector"],
)
def test_zero_variance_input_yields_no_components(spark, given, expected):
    model = fit_whitening(table(spark, given))
    assert len(model.explained) == model.identity_error == 0
    assert column(whiten(table(spark, given), model), "whitened", "vec_id") == expected


def test_projects_unseen_rows_without_shuffle_and_preserves_columns(spark):
    model = fit_whitening(table(spark, [[0.0, 1.0], [4.0, 1.0]]))
    unseen_df = table(spark, [[8.0, -5.0]], "float")
    projected_df = whiten(unseen_df, model)
    assert projected_df.columns == unseen_df.columns and column(
        projected_df, "whitened"
    ) == [[pytest.approx(3)]]
    assert (
        "Exchange" not in projected_df._jdf.queryExecution().executedPlan().toString()
    )
