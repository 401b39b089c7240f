"""Tests for MinHash near-duplicate detection, compared with a brute-force search over all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from marketloop.llm import minhash, set_overlap, steps
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
    split_words,
)
from tests.support import rows

SETS_SCHEMA = "node long, root long, items array<long>"


def generate_texts():
    """Generate edited copies above and below the similarity threshold, a chain, a shared passage and one-third exact duplicates."""
    rng, texts = random.Random(1), []

    def replace_random_words(base, num_edits):
        edited = list(base)
        for position in rng.sample(range(len(edited)), num_edits):
            edited[position] = random_words(rng, 1)[0]
        return edited

    for length in (12, 40, 90, 90, 200):
        base = random_words(rng, length)
        texts += [
            replace_random_words(base, rng.randint(0, 1 + length // 35))
            for _ in range(25)
        ]
    chain = random_words(rng, 400)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 30_000)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + random_words(rng, rng.randint(3, 30)) for _ in range(120)]
    texts += [
        long_doc,
        long_doc[:25_000] + random_words(rng, 500),
        long_doc[:20_000] + random_words(rng, 10_000),
    ]
    texts += [
        passage[:7],
        passage[:8],
        passage[:8] + ["x", "y"],
        *[random_words(rng, 30)] * 150,
    ]
    corpus = [" ".join(text) for text in texts] + 2 * EDGE_CASE_TEXTS
    rng.shuffle(corpus)
    return corpus


def shingles(text, size):
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def is_near_duplicate(left, right):
    smaller, larger = sorted([left, right], key=len)
    return (
        bool(smaller)
        and 5 * len(smaller) >= 4 * len(larger)
        and 5 * len(left & right) >= 4 * len(left | right)
    )


def find_candidate_pairs(spark, records):
    prefix_df = set_overlap.get_prefix_items(
        create_local_df(spark, records, SETS_SCHEMA), 80
    )
    return set(rows(set_overlap.find_cross_component_pairs(prefix_df, prefix_df)))


def test_components_match_brute_force(spark):
    texts = generate_texts()
    shingle_sets = [shingles(text, 4) for text in texts]
    ids = range(len(texts))
    roots = reference_connected_components(
        ids,
        (
            pair
            for pair in combinations(ids, 2)
            if is_near_duplicate(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    result_df = minhash.find_near_duplicates(documents(spark, texts), shingle_words=4)
    assert rows(result_df) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in ids
    ]


def test_deduplication_keeps_one_row_per_group_and_id_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(steps, "BROADCAST_IDS", -1)
    text = " ".join(random_words(random.Random(2), 50))
    records = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (8, "a"),
        (8, "b"),
        (9, None),
        (10, None),
    ]
    docs_df = documents(
        spark, [text for _, text in records], [doc_id for doc_id, _ in records]
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (5, text),
        (8, "b"),
        (9, None),
        (10, None),
    ]


def test_min_max_signature_is_unbiased_with_lower_variance_than_min_only():
    rng = np.random.default_rng(3)
    half_permutations = minhash.generate_permutations(32)
    full_permutations = minhash.generate_permutations(64)
    min_max_estimates, min_only_estimates = [], []
    for _ in range(3000):
        union = rng.integers(1 << 64, size=4, dtype=np.uint64)
        min_max_estimates.append(
            np.mean(
                minhash.compute_signature(union[:3], half_permutations)
                == minhash.compute_signature(union[1:], half_permutations)
            )
        )
        min_only_estimates.append(
            np.mean(
                (
                    minhash.compute_signature(union[:3], full_permutations)
                    == minhash.compute_signature(union[1:], full_permutations)
                )[:64]
            )
        )
    assert np.mean(min_max_estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(min_max_estimates) < 0.8 * np.var(min_only_estimates)


def test_prefix_filter_keeps_all_similar_cross_component_pairs(spark):
    rng = random.Random(4)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    records = [(node, node % 40, list(items)) for node, items in enumerate(sets)]
    candidate_pairs = find_candidate_pairs(spark, records)
    cross_component_pairs = {
        (high, low)
        for low, high in combinations(range(len(sets)), 2)
        if (high - low) % 40
    }
    assert (
        {
            pair
            for pair in cross_component_pairs
            if is_near_duplicate(sets[pair[0]], sets[pair[1]])
        }
        <= candidate_pairs
        <= cross_component_pairs
    )


def test_common_passage_and_large_component_produce_no_candidate_pairs(spark):
    common_passage_records = [
        (node, node, [*range(70), *range(1000 + 10 * node, 1010 + 10 * node)])
        for node in range(300)
    ]
    same_component_records = [
        (node, 300, [*range(100, 200), -node]) for node in range(300, 600)
    ]
    assert not find_candidate_pairs(
        spark, common_passage_records + same_component_records
    )


def test_sparsely_connected_group_merges_through_representative_members(
    spark, monkeypatch
):
    """Each copy is similar to the original, which has the largest id, but rarely to another copy."""
    rng = random.Random(5)
    comparison_counts = []
    original_similar_pairs = set_overlap.similar_pairs

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(set_overlap, "FEW_PAIRS", 0)
    monkeypatch.setattr(set_overlap, "similar_pairs", count_comparisons)
    copies = [
        [*rng.sample(range(100), 92), *range(100 + 8 * node, 108 + 8 * node)]
        for node in range(500)
    ]
    sets_df = create_local_df(
        spark,
        [(node, node, items) for node, items in enumerate([*copies, list(range(100))])],
        SETS_SCHEMA,
    )
    roots_df = set_overlap.merge_similar_components(
        create_local_df(spark, [], "node long, root long"), sets_df, 80
    )
    assert rows(roots_df) == [(node, 0) for node in range(1, 501)]
    assert sum(comparison_counts) < 25 * len(copies)
