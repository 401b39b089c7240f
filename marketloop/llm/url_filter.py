"""URL filtering with allow/block rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from marketloop.llm.arrays import (
    to_code_points,
    hash_char_ngrams,
    lengths_to_offsets,
    rechunk_by_size,
    expand_spans,
)
from marketloop.llm.fitting import collect_balanced_sample
from marketloop.llm.steps import apply_arrow_udf, sanitize_text

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

NGRAM_SIZES = (3, 4, 5)

# Host and path each have a separate feature hash space of this many bits.
FEATURE_HASH_BITS = 17

CHUNK_BYTES = 1 << 20


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into host (ASCII lower-cased), path and query. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hashed feature.

    ``bias`` is the log odds of blocking an address that has no known n-grams.
    """

    weights: np.ndarray
    bias: float

    def block_chances(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the block probability for each address (a host followed by its path)."""
        for addresses in rechunk_by_size(arrays, CHUNK_BYTES):
            rows, features, values = _extract_features(addresses.to_pylist())
            yield pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(rows, self.weights[features] * values, len(addresses))
                )
            )


def fit_url_model(
    labelled_df: DataFrame,
    *,
    examples_per_label: int = 1000,
    penalty: float = 1e-4,
    steps: int = 300,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean label ``blocked``, using up to ``examples_per_label`` distinct rows each.

    Rows with a null label or with neither host nor path are skipped. With no examples, the model allows everything.
    Minimises the mean log loss with an L2 ``penalty``, using gradient descent with momentum.
    """
    host, path, _ = split_url("url")
    examples = labelled_df.select(concat(host, path).alias("address"), "blocked")
    valid_df = examples.filter("blocked IS NOT NULL AND address <> ''")
    sample = collect_balanced_sample(
        valid_df, "blocked", examples_per_label, 2 * examples_per_label
    )
    weights = np.zeros(2 << FEATURE_HASH_BITS, np.float32)
    if not len(sample):
        return UrlModel(weights, -np.inf)

    rows, features, values = _extract_features(sample["address"].to_pylist())
    (active_features, columns), labels = (
        np.unique(features, return_inverse=True),
        sample["blocked"].to_numpy(),
    )
    params, velocity = np.zeros((2, len(active_features) + 1))
    for _ in range(steps):
        logits = params[-1] + np.bincount(rows, params[columns] * values, len(sample))
        errors = (_sigmoid(logits) - labels) / len(sample)
        gradient = (
            np.bincount(columns, errors[rows] * values, len(active_features))
            + penalty * params[:-1]
        )
        velocity = 0.9 * velocity + np.append(gradient, errors.sum())
        params -= 2 * velocity
    weights[active_features] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` for each row's ``url``, without a shuffle.

    ``rules`` maps a host plus path prefix, such as ``example.org/ads/``, to ``allow`` or ``block``. A rule matches
    that host and its subdomains. The longest matching rule takes precedence, with ties going to the longer host.
    If no rule matches, ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``.

    A URL that is null or lacks ``://`` has an empty host and path, so the model scores it on the bias alone.
    URLs are never truncated. Duplicate rows are preserved, and empty input gives empty output. Existing columns with
    the output names are replaced; all others pass through.
    """
    rules = rules or {}
    if not {*rules.values()} <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    host, path, _ = split_url("url")
    parsed_df = pages.withColumns({"host": host, "path": path})
    null_rule = lit(None).cast("string")
    longest_first = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    scored_df = parsed_df.withColumns(
        {
            "rule": coalesce(
                *(when(_matches_rule(rule), rule) for rule in longest_first), null_rule
            ),
            "block_chance": apply_arrow_udf(
                model.block_chances, "double", concat("host", "path")
            ),
        }
    )
    blocked_by_rule = col("rule").isin([rule for rule in rules if rules[rule] == BLOCK])
    blocked = when(col("rule").isNotNull(), blocked_by_rule).otherwise(
        col("block_chance") > threshold
    )
    return scored_df.withColumn("verdict", when(blocked, BLOCK).otherwise(ALLOW))


def _matches_rule(rule: str) -> Column:
    host, slash, rest = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
        "path"
    ).startswith(slash + rest)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _extract_features(
    addresses: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every n-gram.

    Values are normalised per field so that long hosts or paths do not carry more weight.
    """
    address_parts = [address.partition("/") for address in addresses]
    fields = [
        f"^{field}$"
        for host, slash, rest in address_parts
        for field in (host, slash + rest)
    ]
    code_points = to_code_points("".join(fields))
    lengths = np.array(list(map(len, fields)))
    field_ids, hashes = [], []
    for size in NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        field_ids.append(np.repeat(np.arange(len(fields)), counts))
        hashes.append(
            hash_char_ngrams(code_points, size, FEATURE_HASH_BITS)[
                expand_spans(lengths_to_offsets(lengths)[:-1], counts)
            ]
        )
    field_ids = np.concatenate(field_ids)
    hashes = np.concatenate(hashes)
    return (
        field_ids // 2,
        (field_ids % 2) << FEATURE_HASH_BITS | hashes,
        np.bincount(field_ids)[field_ids] ** -0.5,
    )
