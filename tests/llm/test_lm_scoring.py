"""Tests for the n-gram automaton's scores, compared with a Counter-based implementation of the smoothing formula."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from marketloop.llm.count_exchange import build_count_requests, plan_routing
from marketloop.llm.lm_scoring import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words
from tests.support import rows


def reference_scores(texts, training_mask, priors):
    def iter_ngrams(text):
        tokens = ["<s>"] * len(priors) + split_words(text) + ["</s>"]
        for end in range(len(priors), len(tokens)):
            yield [
                tuple(tokens[end - context_len : end + 1])
                for context_len in range(len(priors) + 1)
            ]

    training_ngrams = [
        ngram
        for text, is_training in zip(texts, training_mask)
        if is_training
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    ]
    counts = Counter(training_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
    smoothed_total = context_counts[()] + 0.1 * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )
    for text, is_training in zip(texts, training_mask):
        ngrams_by_token, unigram_score, score = list(iter_ngrams(text)), 0, 0
        for unigram, *higher_order in ngrams_by_token:
            prob = (counts[unigram] + 0.1) / smoothed_total
            unigram_score += math.log10(prob)
            for ngram, prior in zip(higher_order, priors):
                prob = (counts[ngram] + prior * prob) / (
                    context_counts[ngram[:-1]] + prior
                )
            score += math.log10(prob)
        in_vocab_count = sum(ngrams[0] in counts for ngrams in ngrams_by_token)
        yield not is_training, len(ngrams_by_token), in_vocab_count, context_counts[
            ()
        ], pytest.approx(unigram_score, 1e-10), pytest.approx(score, 1e-10)


@pytest.mark.parametrize(
    "priors, routing",
    [
        ((), {}),
        ((5, 2), {}),
        ((3, 2, 1), {}),
        ((5,), {"fan_out": 2, "shard_grams": 4000}),
    ],
    ids=["words", "triples", "quadruples", "pairs through relays"],
)
def test_scores_match_reference_across_blocks_and_shards(spark, priors, routing):
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(300)]
    weights = [1 / (rank + 1) ** 1.5 for rank in range(300)]
    lengths = [rng.randint(0, 60) for _ in range(200)] + [20_000]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths
    ] + 2 * EDGE_CASE_TEXTS
    is_training = expr("if(doc_id % 7 = 0, NULL, doc_id % 5 > 0)")
    scored_df = score_documents(
        documents(spark, texts), is_training, priors=priors, block_bytes=5000, **routing
    )
    expected = reference_scores(
        texts, [doc_id % 7 and doc_id % 5 for doc_id in range(len(texts))], priors
    )
    assert rows(scored_df) == [(doc_id, *row) for doc_id, row in enumerate(expected)]


@pytest.mark.parametrize(
    "shards, expected_hops", [(67, 1), (6_700, 2), (100_000, 3), (13_000_000, 3)]
)
def test_requests_per_block_are_bounded_for_any_shard_count(shards, expected_hops):
    hops, fan_out = plan_routing(shards, 256)
    fingerprints = np.unique(
        np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    )
    assert (
        len(
            build_count_requests(
                0, fingerprints, np.ones(len(fingerprints), int), fan_out
            )
        )
        == fan_out
        <= 256
    )
    assert hops == expected_hops and shards <= fan_out**hops < 1.1 * shards


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, ["a b", "a b", None], [1, 1, None]), lit(False), priors=[1]
    )
    assert rows(scored_df) == [
        (None, True, 1, 0, 0, 0, 0),
        (1, True, 3, 0, 0, 0, 0),
        (1, True, 3, 0, 0, 0, 0),
    ]
