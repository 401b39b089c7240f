"""Test that saved whitening models and centroids round-trip exactly and can be applied to later batches."""

import numpy as np
import pytest

from marketloop.llm.clustering import assign_clusters, fit_centroids
from marketloop.llm.vector_models import (
    load_centroids,
    load_whitening,
    save_centroids,
    save_whitening,
)
from marketloop.llm.whitening import fit_whitening, whiten
from marketloop.sources.datasets import create_local_df
from tests.support import SimulatedCrash, rows


def make_embedding_batch(spark, count, seed):
    points = 10**8 + np.random.default_rng(seed).integers(-99, 99, (count, 5))
    return create_local_df(
        spark, enumerate([*points.tolist(), None]), "vec_id long, embedding array<long>"
    ).coalesce(1)


@pytest.mark.parametrize("count", [0, 1, 40], ids=["no vectors", "no variance", "many"])
def test_loaded_models_match_fitted_models_on_new_batch(spark, store, count):
    train_df = make_embedding_batch(spark, count, 1)
    new_df = make_embedding_batch(spark, 9, 2)
    model = fit_whitening(train_df, components=3)
    centroids = fit_centroids(train_df, "embedding", 5, clusters=4, rounds=1)
    save_whitening(model, store["whitening"])
    save_centroids(centroids, store["centroids"])
    loaded_model = load_whitening(store["whitening"])
    loaded_centroids = load_centroids(store["centroids"])
    np.testing.assert_equal(
        (vars(loaded_model), loaded_centroids), (vars(model), centroids)
    )
    expected = rows(assign_clusters(whiten(new_df, model), centroids, "embedding"))
    assert (
        rows(
            assign_clusters(whiten(new_df, loaded_model), loaded_centroids, "embedding")
        )
        == expected
    )


def test_interrupted_save_keeps_previous_model_and_loading_wrong_type_fails(
    store, stop_before
):
    save_centroids(np.array([[2**53 + 1, -1]]), store["centroids"])
    stop_before("centroids")
    with pytest.raises(SimulatedCrash):
        save_centroids(np.zeros((3, 4), np.int64), store["centroids"])
    assert load_centroids(store["centroids"]).tolist() == [[2**53 + 1, -1]]
    with pytest.raises(FileNotFoundError, match="no whitening"):
        load_whitening(store["centroids"])
