"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each history seen in training is a state, and each observed n-gram is an outgoing arc from its history's state.
If a state has no arc for the next word, it follows its failure arc, backing off to the history without its oldest
word (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models", 2003).

Smoothing uses the shorter history as a Dirichlet prior of strength ``a`` (MacKay and Peto, 1995)::

    P(word | history) = (count(history, word) + a * P(word | shorter history)) / (count(history) + a)

A failure arc therefore has weight ``a / (count(history) + a)``, and each state's probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

# The end-of-text token id and the root (empty history) state.
END, ROOT = 0, 0

LANE_TOKENS = 128


class NgramLevel(NamedTuple):
    """The n-grams of a single order (n > 1) that occur in a token stream."""

    grams: np.ndarray  # id of the n-gram ending at each token position
    counts: np.ndarray  # count of each n-gram in the full training corpus
    prior: float


class BackoffAutomaton:
    """A backoff automaton restricted to the states and arcs reachable from one token stream."""

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        probs: np.ndarray,
        oov_prob: float,
        levels: Iterable[NgramLevel],
    ):
        """``counts`` and ``probs`` are unigram statistics; ``oov_prob`` is the out-of-vocabulary word probability."""
        self._words = len(counts)
        self._unseen = np.log10(oov_prob)
        *tables, start_state, self._memory = _build_transition_tables(
            tokens, counts, probs, levels
        )
        flat_tables = [np.concatenate(tables.pop(0)) for _ in range(len(tables))]
        labels, self._targets, self._weights, self._fallbacks, self._penalties = (
            flat_tables
        )
        self._targets[labels % self._words == END] = start_state
        self._labels = pd.Index(labels)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability in a single left-to-right pass. Each text must end with ``END``.

        The stream is split into fixed-size lanes that are processed in lockstep. A state depends only on the last few
        tokens, so warming up each lane on the tokens before it reproduces the previous lane's final state.
        """
        padded_tokens = np.concatenate(
            [np.full(self._memory, END), tokens, np.full(LANE_TOKENS, END)]
        )
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = np.stack(
            [
                self._advance(states, padded_tokens[lane_starts + step])
                for step in range(self._memory + LANE_TOKENS)
            ]
        )
        return weights[self._memory :].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Transition each state on its word, in place, and return the accumulated log10 weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._labels.get_indexer(
                states[pending] * self._words + words[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = pending[arcs < 0]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]
            weights[unmatched[states[unmatched] == ROOT]] += self._unseen
            pending = unmatched[states[unmatched] != ROOT]
            weights[pending] += self._penalties[states[pending]]
            states[pending] = self._fallbacks[states[pending]]
        return weights


def _build_transition_tables(
    tokens: np.ndarray,
    counts: np.ndarray,
    probs: np.ndarray,
    levels: Iterable[NgramLevel],
) -> tuple:
    """Build the arc labels, targets and weights, and the backoff targets and weights, for each n-gram order.

    Returns those five lists, followed by the start-of-text state and the context length in tokens.
    """
    labels = []
    targets = []
    weights = []
    backoff_targets = [np.zeros(1, np.int32)]
    backoff_weights = [np.zeros(1)]
    vocab_size = len(counts)
    num_texts = counts[END]
    start_state = ROOT
    state_offset = ROOT + 1
    ngram_ids, words, is_text_start = (
        tokens,
        np.arange(vocab_size),
        np.concatenate([[True], tokens[:-1] == END]),
    )
    source_states = suffix_states = np.full(vocab_size, ROOT, np.int32)

    def add_arcs(target_states: np.ndarray) -> None:
        is_observed = counts > 0
        labels.append(
            source_states[is_observed] * np.int64(vocab_size) + words[is_observed]
        )
        targets.append(target_states[is_observed])
        weights.append(np.log10(probs[is_observed]))

    for level in levels:
        # Each lower-order n-gram becomes a state, followed by one extra start-of-text state.
        history_counts = np.append(counts, num_texts)
        add_arcs(np.arange(state_offset, state_offset + len(counts), dtype=np.int32))
        backoff_targets.append(np.append(suffix_states, np.int32(start_state)))
        backoff_weights.append(np.log10(level.prior / (history_counts + level.prior)))
        positions = np.empty(len(level.counts), np.int32)
        positions[level.grams] = np.arange(len(tokens), dtype=np.int32)
        histories = np.where(
            is_text_start[positions], len(counts), ngram_ids[positions - 1]
        )
        probs = (level.counts + level.prior * probs[ngram_ids[positions]]) / (
            history_counts[histories] + level.prior
        )
        source_states, suffix_states, words = (
            state_offset + histories,
            state_offset + ngram_ids[positions],
            tokens[positions],
        )
        start_state = state_offset + len(counts)
        ngram_ids, counts, state_offset = level.grams, level.counts, start_state + 1
    add_arcs(suffix_states)
    return (
        labels,
        targets,
        weights,
        backoff_targets,
        backoff_weights,
        start_state,
        len(labels) - 1,
    )
