"""Tests for lookup-table clustering, compared with a reference k-means using Python integers."""

import hashlib
import random

import numpy as np
import pytest

from marketloop.llm import clustering
from marketloop.llm.clustering import assign_clusters, summarize_clusters, fit_centroids
from marketloop.llm.vectors import quantise_vector
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import column, rows


def table(spark, records, element_type="long"):
    return add_conflicting_columns(
        create_local_df(spark, records, f"vec_id long, embedding array<{element_type}>")
    )


def reference_nearest_centroid(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_centroids(records, num_clusters, num_iterations):
    sorted_by_hash = sorted(
        (vec_id is None, hashlib.sha256(f"1:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in records
    )
    centroids = [point for *_, point in sorted_by_hash[:num_clusters]]
    for _ in range(num_iterations):
        groups = [[] for _ in centroids]
        for _, point in records:
            groups[reference_nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            [sum(axis) // len(axis) for axis in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return centroids


@pytest.mark.parametrize(
    "reach", [2, 500_000_000], ids=["many ties", "beyond the precision of doubles"]
)
def test_clusters_match_reference_k_means(spark, reach):
    rng = random.Random(1)
    records = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(4)])
        for vec_id in range(200)
    ]
    records += [(vec_id, records[0][1]) for vec_id in range(200, 300)] + [
        records[5],
        (5, records[6][1]),
        (None, records[7][1]),
    ]
    invalid_records = [
        (-1, None),
        (-2, []),
        (-3, [1, 2, 3]),
        (-4, [1, 2, 3, None]),
        (-5, [2**62, 0, 0, -(2**63)]),
    ]
    vectors_df = table(spark, records + invalid_records)

    centroids = fit_centroids(vectors_df, "embedding", 4, clusters=9, rounds=4)
    expected = reference_centroids(records, 9, 4)
    assert centroids.tolist() == expected
    expected_assignments = [
        (vec_id, *reference_nearest_centroid(point, expected))
        for vec_id, point in records
    ]
    assigned_df = assign_clusters(vectors_df, centroids, "embedding")
    assignments = rows(assigned_df, "vec_id", "cluster", "distance")
    assert sorted(assignments, key=str) == sorted(
        expected_assignments + [(vec_id, None, None) for vec_id, _ in invalid_records],
        key=str,
    )
    assert assigned_df.columns == vectors_df.columns
    for cluster, member_count, inertia in rows(summarize_clusters(assigned_df)):
        distances = [
            distance
            for _, cluster_id, distance in expected_assignments
            if cluster_id == cluster
        ]
        assert (member_count, inertia) == (
            len(distances),
            sum(distances) if sum(distances) < 2**63 else None,
        )


def test_fit_stops_early_on_convergence(spark, monkeypatch):
    records = list(enumerate([[0], [2], [4], [100], [102]]))
    calls = []
    original_update = clustering._moved
    monkeypatch.setattr(
        clustering, "_moved", lambda *args: calls.append(1) or original_update(*args)
    )
    centroids = fit_centroids(
        table(spark, records), "embedding", 1, clusters=2, rounds=50
    )
    assert centroids.tolist() == reference_centroids(records, 2, 50) and len(calls) <= 4


def test_distances_are_independent_of_block_size(monkeypatch):
    points, centroids = np.random.default_rng(2).integers(-9, 9, (2, 50, 6))
    monkeypatch.setattr(clustering, "DISTANCES_PER_BLOCK", 170)
    assert list(zip(*clustering.find_nearest_centroids(points, centroids))) == [
        reference_nearest_centroid(point, centroids) for point in points
    ]


def test_ties_go_to_first_centroid_and_empty_cluster_is_unchanged(spark):
    vectors_df = table(spark, [(1, [3]), (2, [3])], "int")
    centroids = fit_centroids(vectors_df, "embedding", 1)
    assert centroids.tolist() == [[3], [3]]
    assert column(assign_clusters(vectors_df, centroids, "embedding"), "cluster") == [
        0,
        0,
    ]


def test_empty_input_yields_no_centroids_and_null_clusters(spark):
    centroids = fit_centroids(table(spark, []), "embedding", 2)
    assert centroids.shape == (0, 2)
    assert column(
        assign_clusters(table(spark, [(1, [1, 2])]), centroids, "embedding"), "cluster"
    ) == [None]


def test_float_vectors_require_quantisation(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    vectors_df = table(spark, list(enumerate(embeddings)), "float")
    quantised_df = vectors_df.select(
        "vec_id", quantise_vector("embedding", 64, 10).alias("grid")
    )
    assert column(quantised_df, "grid", "vec_id") == [
        [42, 9, 10],
        [],
        None,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="whole numbers"):
        fit_centroids(vectors_df, "embedding", 3)
