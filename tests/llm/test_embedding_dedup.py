"""Tests for NN-descent, compared with a brute-force search over all vector pairs."""

import math

import numpy as np
import pytest

from marketloop.llm import nn_descent
from marketloop.llm.embedding_dedup import find_near_duplicate_vectors
from marketloop.llm.nn_descent import NNDescent, with_newcomers
from marketloop.llm.recall_audit import RecallAudit
from marketloop.llm.steps import stored
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import add_conflicting_columns, reference_connected_components
from tests.support import rows

SINGLE_ATTEMPT_OPTIONS = {"max_attempts": 1, "finish_exactly": False}
SMALL_FOREST_OPTIONS = {"trees": 2, "leaf_size": 16, **SINGLE_ATTEMPT_OPTIONS}


def make_nodes_df(spark, vectors):
    records = [
        (node, 0, 1 + node % 3, vector) for node, vector in enumerate(vectors.tolist())
    ]
    return stored(
        create_local_df(
            spark, records, "node long, block long, copies long, vector array<double>"
        ).coalesce(1)
    )


def reference_adjacency_matrix(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_edges_and_components_match_brute_force(spark):
    """Cover near-threshold pairs, a clique far larger than a neighbour list or tile, an arc, and exact duplicates."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 24))
    angles = np.arange(12)[:, None] * 0.2
    pairs = base[:100] + rng.normal(0, 0.35, (100, 24))
    clique = base[100] + rng.normal(0, 0.05, (150, 24))
    arc = np.cos(angles) * base[101] + np.sin(angles) * base[102]
    vectors = np.vstack(
        [base, pairs, clique, arc, [clique[0]] * 40, base[103:106], -base[106:109]]
    )
    labels = np.zeros(len(vectors), int)
    labels[[103, 104]] = 1
    adjacency = reference_adjacency_matrix(vectors, labels, 0.93)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    records = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singleton_records = [
        (1000 + i, vector, 0) for i, vector in enumerate(2 * invalid_vectors)
    ] + [(2000, [1.0], None), (2001, [1.0], None)]
    low_dim_records = [
        (3000, [1e300, 1e300], 0),
        (3000, [1e300, 1e300], 0),
        (3001, [1e-300, 1e-300], 0),
        (None, [1.0, 1.0], 0),
    ]
    vectors_df = create_local_df(
        spark,
        records + singleton_records + low_dim_records,
        "vec_id long, embedding array<double>, label int",
    )
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(vectors_df),
        0.93,
        leaf_size=64,
        tile_size=60,
        min_recall=1.0,
    )
    assert rows(result_df) == [
        (None, 0, None, True, 1.0),
        *(
            (vec_id, adjacency[vec_id].sum(), root, root == vec_id, 1.0)
            for vec_id, root in roots.items()
        ),
        *((vec_id, 0, vec_id, True, 1.0) for vec_id, _, _ in singleton_records),
        (3000, 1, 3000, True, 1.0),
        (3001, 1, 3000, False, 1.0),
    ]


@pytest.fixture(scope="module")
def cloud(spark):
    """Return points on a low-dimensional sphere, where two-hop neighbours are close, and their ground-truth edges."""
    vectors = np.random.default_rng(2).normal(size=(600, 4))
    return make_nodes_df(spark, vectors), set(
        map(
            tuple,
            np.argwhere(
                reference_adjacency_matrix(vectors, np.zeros(600), 0.93)
            ).tolist(),
        )
    )


def test_audit_estimates_recall_of_tree_only_search(cloud):
    nodes_df, true_edges = cloud
    edges_df, _, recall = NNDescent(0.93, **SMALL_FOREST_OPTIONS, max_passes=0).links(
        nodes_df
    )
    found_edges = set(rows(edges_df, "node", "other"))
    assert found_edges < true_edges and recall < 0.9
    assert recall == pytest.approx(len(found_edges) / len(true_edges), abs=0.03)


def test_descent_passes_recover_edges_missed_by_trees(cloud):
    nodes_df, true_edges = cloud
    edges_df, _, recall = NNDescent(0.93, **SMALL_FOREST_OPTIONS).links(nodes_df)
    found_edges = set(rows(edges_df, "node", "other"))
    assert (
        found_edges <= true_edges
        and len(found_edges) >= 0.98 * len(true_edges)
        and recall >= 0.98
    )


def test_skipping_local_joins_without_new_candidates_saves_work_and_preserves_edges(
    cloud, monkeypatch
):
    retained_fractions = []
    search = NNDescent(0.99, **SMALL_FOREST_OPTIONS, max_passes=3, settled_share=-1)

    def record_retained_fraction(candidates_df, previous_df):
        retained_df = with_newcomers(candidates_df, previous_df)
        retained_fractions.append(retained_df.count() / candidates_df.count())
        return retained_df

    monkeypatch.setattr(nn_descent, "with_newcomers", record_retained_fraction)
    edges_with_skipping = rows(search.links(cloud[0]).pairs, "node", "other")
    monkeypatch.setattr(
        nn_descent, "with_newcomers", lambda candidates_df, _: candidates_df
    )
    assert edges_with_skipping and edges_with_skipping == rows(
        search.links(cloud[0]).pairs, "node", "other"
    )
    assert retained_fractions[0] == 1 and retained_fractions[-1] < 0.5


@pytest.mark.parametrize("spread", [0.08, 0.24], ids=["all linked", "partly linked"])
def test_dense_core_edges_are_only_counted_and_boundary_edges_are_exact(spark, spread):
    rng = np.random.default_rng(3)
    spreads = np.concatenate([np.full(500, spread), np.linspace(0.15, 0.5, 40)])[
        :, None
    ]
    vectors = np.vstack(
        [1 + spreads * rng.normal(size=(540, 24)), rng.normal(size=(200, 24))]
    )
    pairs_df, cores_df, recall = NNDescent(0.93, tile_size=30).links(
        make_nodes_df(spark, vectors)
    )
    members, core_ids = zip(*rows(cores_df, "node", "core"))
    assert len(set(core_ids)) == 1 and len(members) >= 500 and recall == 1

    adjacency = reference_adjacency_matrix(vectors, np.zeros(740), 0.93)
    in_core = np.isin(range(740), members)
    copies = 1 + np.arange(740) % 3
    core_adjacency = adjacency & in_core & in_core[:, None]
    expected_counts = [
        (node, core_adjacency[node].sum(), core_adjacency[node] @ copies)
        for node in members
    ]
    assert rows(cores_df, "node", "links", "linked_copies") == expected_counts
    assert rows(pairs_df, "node", "other") == list(
        map(tuple, np.argwhere(adjacency & ~core_adjacency).tolist())
    )


def add_near_duplicates(vectors, count, cosine):
    """Normalise the vectors and append a near-duplicate of each of the first ``count`` at the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(4).normal(size=unit_vectors[:count].shape)
    orthogonal -= (orthogonal * unit_vectors[:count]).sum(
        1, keepdims=True
    ) * unit_vectors[:count]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [
            unit_vectors,
            cosine * unit_vectors[:count] + math.sqrt(1 - cosine**2) * orthogonal,
        ]
    )


@pytest.mark.parametrize(
    "offset, options",
    [(0, {"leaf_size": 1, "tile_size": 64}), (1, {"leaf_size": 512, "tile_size": 128})],
    ids=["deep trees", "overfull leaves"],
)
def test_initial_forest_finds_isolated_pairs_at_threshold(spark, offset, options):
    vectors = add_near_duplicates(
        offset + np.random.default_rng(5).normal(size=(1800, 64)), 500, 0.931
    )
    pairs_df = (
        NNDescent(0.93, **options, **SINGLE_ATTEMPT_OPTIONS, max_passes=0)
        .links(make_nodes_df(spark, vectors))
        .pairs
    )
    assert pairs_df.filter("other = node + 1800").count() >= 0.97 * 500


def test_small_audit_detects_missed_rare_pairs_despite_dense_core_and_exact_fallback_recovers_them(
    spark,
):
    rng = np.random.default_rng(6)
    background = add_near_duplicates(rng.normal(size=(600, 24)), 10, 0.935)
    nodes_df = make_nodes_df(
        spark, np.vstack([background, 1 + rng.normal(0, 0.02, (1200, 24))])
    )
    approximate, exact = (
        NNDescent(
            0.93,
            **SMALL_FOREST_OPTIONS | {"finish_exactly": exact_fallback},
            max_passes=0,
            audit_size=40,
            tile_size=256
        ).links(nodes_df)
        for exact_fallback in (False, True)
    )
    assert (
        approximate.cores.count() >= 1100
        and approximate.recall < 0.9
        and exact.recall == 1
    )
    is_injected_pair = "other = node + 600 AND node < 10"
    assert (
        approximate.pairs.filter(is_injected_pair).count()
        < exact.pairs.filter(is_injected_pair).count()
        == 10
    )


def test_input_without_near_duplicates_reports_recall_from_one_bounded_sample(
    spark, monkeypatch
):
    audits, original_draw = [], RecallAudit.draw
    monkeypatch.setattr(
        RecallAudit,
        "draw",
        lambda *args: audits.append(original_draw(*args)) or audits[-1],
    )
    nodes_df = make_nodes_df(spark, np.random.default_rng(7).normal(size=(3000, 64)))
    pairs_df, _, recall = NNDescent(
        0.93, leaf_size=8, tile_size=64, audit_size=300
    ).links(nodes_df)
    assert pairs_df.count() == 0 and 0.95 <= recall < 1
    assert [len(audit.free) for audit in audits] == [300]
