"""Byte bigram model for scoring how far a text deviates from a set of training examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pseudo-counts added to each byte's next-byte counts, distributed according to the unigram frequencies.
SMOOTHING_PRIOR_COUNT = 20.0

# Surprisal, in nats, subtracted from each text's total; roughly the cost of one or two unusual words.
SURPRISAL_ALLOWANCE = 40.0


class ByteBigramModel(NamedTuple):
    """Per-bigram surprisal in nats (``surprises``) and the baseline mean surprisal of the examples (``usual``)."""

    surprises: np.ndarray
    usual: float

    @classmethod
    def fit(
        cls, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> ByteBigramModel:
        """Fit on the bigram counts of all examples. The baseline is the highest per-class median of mean surprisal.

        Bigrams are scored leave-one-out, so that a small training set does not underestimate the baseline.
        """
        bigrams = _pairs(data, offsets)
        counts = np.bincount(bigrams, minlength=1 << 16).reshape(256, 256)
        prior = SMOOTHING_PRIOR_COUNT * (counts.sum(0) + 1) / (len(bigrams) + 256)
        totals = counts.sum(1, keepdims=True) + SMOOTHING_PRIOR_COUNT
        held_out_surprisal = -np.log(
            (np.maximum(counts - 1, 0) + prior) / (totals - 1)
        ).ravel()
        means = _segment_sums(held_out_surprisal[bigrams], offsets) / np.diff(offsets)
        baseline = max(np.median(means[labels == label]) for label in np.unique(labels))
        return cls(
            -np.log((counts + prior) / totals).ravel().astype(np.float32),
            float(baseline),
        )

    def relative_surprise(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's mean surprisal, after subtracting the allowance, as a multiple of the baseline."""
        excess = (
            _segment_sums(self.surprises[_pairs(data, offsets)], offsets)
            - SURPRISAL_ALLOWANCE
        )
        return excess / np.maximum(np.diff(offsets), 1) / self.usual


def _pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte and its predecessor as a 16-bit bigram. A text's first byte is paired with a space."""
    previous = np.insert(data, 0, 0).astype(np.uint16)
    previous[offsets] = ord(" ")
    return previous[:-1] << 8 | data


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(offsets) - 1)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
