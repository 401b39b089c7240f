"""Test URL rules against hand-written cases and the classifier on held-out URLs. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from marketloop.llm.url_filter import fit_url_model, classify_urls
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import add_conflicting_columns, random_words
from tests.support import rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "a.org/": "allow",
    "org/xy": "block",
}
EXPECTED_DECISIONS = [
    (
        "http://WWW.Example.NET/en/Page?x=/de/#top",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://example.planet/", "example.planet", "/", None, "allow"),
    ("http://example.net?to=/a", "example.net", "", None, "allow"),
    ("http://example.com#/de/", "example.com", "", None, "allow"),
    ("http://u@É.example.com:80/de/", "u@É.example.com:80", "/de/", None, "allow"),
    (
        "x?://example.com/de/\nhttp://b",
        "example.com",
        "/de/\nhttp://b",
        "example.com/de/",
        "block",
    ),
    ("http://a.org/xy", "a.org", "/xy", "a.org/", "allow"),
    (
        "http://b.org/xy" + "z" * 100_000,
        "b.org",
        "/xy" + "z" * 100_000,
        "org/xy",
        "block",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = fit_url_model(
        create_local_df(
            spark, [(None, True), ("http://example.org/", None)], LABELLED_URL_SCHEMA
        )
    )
    pages = create_local_df(
        spark,
        [(i, row[0]) for i, row in enumerate(EXPECTED_DECISIONS)],
        "page_id long, url string",
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages), untrained_model, RULES
    )
    assert [
        row[1:]
        for row in rows(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == EXPECTED_DECISIONS
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, untrained_model, {"net/": "deny"})


def test_model_classifies_unseen_urls_by_host_and_path_unless_rule_matches(spark):
    """``poker`` is blocked in a host but allowed in a path; the reverse holds for ``banner``."""
    rng = random.Random(1)
    cases = [
        ("poker", "", True),
        ("", "banner", True),
        ("banner", "", False),
        ("", "poker", False),
        ("", "", False),
    ]

    def make_example():
        (site, page), (host_keyword, path_keyword, blocked) = random_words(
            rng, 2
        ), rng.choice(cases)
        return f"https://{site}{host_keyword}.example.org/{path_keyword}{page}", blocked

    model = fit_url_model(
        create_local_df(
            spark, [make_example() for _ in range(900)], LABELLED_URL_SCHEMA
        ),
        examples_per_label=300,
    )
    holdout_df = create_local_df(
        spark,
        [make_example() for _ in range(400)] + [("http://poker.example.org/", False)],
        LABELLED_URL_SCHEMA,
    )
    classified_df = classify_urls(holdout_df, model, {"poker.example.org/": "allow"})
    predictions = rows(classified_df, "rule", "blocked", "verdict", "block_chance")
    assert sum(
        blocked == (verdict == "block") for _, blocked, verdict, _ in predictions
    ) >= 0.98 * len(predictions)
    assert (
        predictions[-1][:3] == ("poker.example.org/", False, "allow")
        and predictions[-1][3] > 0.5
    )


def reference_features(host, path):
    """Return normalised counts of character 3- to 5-grams, keyed by field index and hash bucket."""
    features = Counter()
    for field_index, field in enumerate([f"^{host}$", f"^{path}$"]):
        ngrams = [
            field[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(field) - size + 1)
        ]
        for ngram in ngrams:
            hash_value = len(ngram)
            for char in ngram:
                hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
            features[field_index, hash_value >> 15] += len(ngrams) ** -0.5
    return features


def test_probabilities_match_dense_logistic_regression_solved_by_newtons_method(spark):
    rng = random.Random(2)
    url_parts = [
        (f"{site}.org", f"/{page}")
        for site, page in (random_words(rng, 2, "abé") for _ in range(50))
    ]
    labels = np.array(["ab" in host for host, _ in url_parts])
    sparse_features = [reference_features(*parts) for parts in url_parts]
    buckets = sorted(set().union(*sparse_features))
    matrix = np.array(
        [[1, *(features[bucket] for bucket in buckets)] for features in sparse_features]
    )
    x_train = matrix[:40]
    weights = np.zeros(matrix.shape[1])
    penalty = np.diag([0] + [0.01] * len(buckets))
    for _ in range(10):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (probs - labels[:40]) / 40 + penalty @ weights
        weights -= np.linalg.solve(
            (x_train.T * probs * (1 - probs)) @ x_train / 40 + penalty, gradient
        )

    examples = [
        (f"http://{host}{path}", label)
        for (host, path), label in zip(url_parts, labels.tolist())
    ]
    model = fit_url_model(
        create_local_df(spark, examples[:40], LABELLED_URL_SCHEMA), penalty=0.01
    )
    actual = dict(
        rows(
            classify_urls(create_local_df(spark, examples, LABELLED_URL_SCHEMA), model),
            "url",
            "block_chance",
        )
    )
    assert [actual[url] for url, _ in examples] == pytest.approx(
        1 / (1 + np.exp(-matrix @ weights)), abs=1e-5
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], LABELLED_URL_SCHEMA)
    assert rows(classify_urls(empty_df, fit_url_model(empty_df), RULES)) == []
