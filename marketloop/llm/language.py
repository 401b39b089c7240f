"""Language identification with a byte-level bidirectional GRU.

The network classifies every byte of the lower-cased text, and document probabilities are mean-pooled over all bytes.
Inference is map-only and needs no shuffle.

Texts are split into windows so that hundreds can be batched regardless of document length, and the hidden state is
carried between windows in both directions. Long texts are split into lanes that start speculatively in parallel. Each
lane then continues into the next, overwriting its speculative states until they converge, so the result matches a
single sequential pass.

A classifier assigns one of its languages to any input, even a hex dump. To detect out-of-distribution text, the model
also scores the surprisal of byte bigrams under the training languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from marketloop.llm.arrays import to_flat_array, rechunk_by_size, expand_spans
from marketloop.llm.byte_pairs import ByteBigramModel
from marketloop.llm.fitting import collect_balanced_sample, minimise_with_adam
from marketloop.llm.gru import PADDING, GruNetwork
from marketloop.llm.steps import apply_arrow_udf, sanitize_text

UNDETERMINED = "und"

WINDOW_BYTES = 64
WINDOWS_PER_UPDATE = 128
WINDOWS_PER_PASS = 512
CHUNK_BYTES = 4 << 20

# Lanes grow beyond WINDOWS_PER_LANE windows when a text would otherwise need more than MAX_LANES lanes.
WINDOWS_PER_LANE, MAX_LANES = 64, 256

# Hidden states have converged when no unit differs by more than this.
STATE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: its languages, GRU classifier and byte bigram model."""

    languages: tuple[str, ...]
    network: GruNetwork | None = None
    pairs: ByteBigramModel | None = None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        data, offsets = _to_lowercase_bytes(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_ids] + WINDOW_BYTES * expand_spans(
            np.zeros_like(window_counts), window_counts
        )
        ends = offsets[text_ids + 1]
        window_sums = np.zeros((len(text_ids), len(self.languages)))
        units = self.network.inputs.shape[2]

        def run_backward(
            reverse_indices: np.ndarray, initial_state: np.ndarray
        ) -> np.ndarray:
            return self.network.read_backwards(
                _build_padded_windows(
                    data, starts[-1 - reverse_indices], ends[-1 - reverse_indices]
                ),
                initial_state,
            )

        def run_forward(indices: np.ndarray, initial_state: np.ndarray) -> np.ndarray:
            probs, final_state = self.network.labelled(
                _build_padded_windows(data, starts[indices], ends[indices]),
                np.stack([initial_state, backward_states[indices]]),
            )
            window_sums[indices] = probs.sum(1).T
            return final_state

        backward_states = _compute_initial_states(
            window_counts[::-1], units, run_backward
        )[::-1]
        _compute_initial_states(window_counts, units, run_forward)
        totals = np.column_stack(
            [np.bincount(text_ids, column, len(texts)) for column in window_sums.T]
        )
        return totals / np.maximum(lengths, 1)[:, None]

    def predictions(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each text's most likely ``language`` (the first on a tie) and its probability as ``score``."""
        for texts in rechunk_by_size(arrays, CHUNK_BYTES):
            probs = self.pooled(texts)
            predicted = pa.array(self.languages).take(probs.argmax(1))
            yield pa.StructArray.from_arrays(
                [predicted, probs.max(1).round(6).clip(0, 1)], ["language", "score"]
            )

    def recognises(
        self, min_score: float, max_surprise: float, arrays: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        """Yield whether each text passes both the surprisal and the confidence threshold."""
        for texts in rechunk_by_size(arrays, CHUNK_BYTES):
            in_distribution = (
                self.pairs.relative_surprise(*_to_lowercase_bytes(texts))
                <= max_surprise
            )
            yield pa.array(in_distribution & (self.pooled(texts).max(1) >= min_score))


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    example_chars: int = 1024,
    units: int = 8,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is trained on a bounded sample: up to ``examples_per_language`` documents per language and
    ``max_examples`` in total, each cut to ``example_chars`` characters from a pseudo-random offset. Eight ``units``
    per direction suit a handful of languages; increase ``units`` and ``updates`` for more. Each training window starts
    from a zero state, a state from the same text or a state from another text, so the network learns both to retain
    context and to detect language switches.
    """
    text = sanitize_text()
    start = pmod(xxhash64(text), greatest(length(text) - example_chars + 1, lit(1))) + 1
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter())
    excerpts = valid_docs.select(
        "lang", substring(text, start.cast("int"), example_chars).alias("text")
    )
    sample = collect_balanced_sample(
        excerpts, "lang", examples_per_language, max_examples
    )
    if not len(sample):
        return LanguageModel(())

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = _to_lowercase_bytes(sample["text"].chunk(0))
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    sampling_probs = lengths / np.bincount(labels, lengths)[labels] / len(languages)
    network = GruNetwork.random(units, len(languages), rng)
    batch_indices = rng.choice(len(sample), WINDOWS_PER_UPDATE, p=sampling_probs)
    carry = np.zeros((2, WINDOWS_PER_UPDATE, units), np.float32)

    def compute_batch_gradients() -> GruNetwork:
        draws = rng.random(WINDOWS_PER_UPDATE)
        batch_indices[:] = np.where(
            draws < 2 / 3,
            rng.choice(len(sample), WINDOWS_PER_UPDATE, p=sampling_probs),
            batch_indices,
        )
        carry[:, draws < 1 / 3] = 0
        starts = offsets[batch_indices] + rng.integers(lengths[batch_indices])
        return network.gradients(
            _build_padded_windows(data, starts, offsets[batch_indices + 1]),
            labels[batch_indices],
            carry,
        )

    minimise_with_adam(network, compute_batch_gradients, updates, rate=0.06)
    return LanguageModel(
        tuple(languages), network, ByteBigramModel.fit(data, offsets, labels)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on the full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Each text
    is processed in a single task and needs a few times its size in memory. Duplicate rows are preserved, and empty
    input produces empty output. Existing ``lang_pred`` and ``score`` columns are overwritten; others pass through.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    max_surprise: float = 1.5,
) -> DataFrame:
    """Return, unchanged, the rows whose text has a letter and a top language probability of at least ``min_score``.

    Texts whose surprisal exceeds ``max_surprise`` times the typical value for the training languages are dropped as
    out of distribution. If the model has no languages, only texts without letters are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.filter(
        apply_arrow_udf(
            partial(model.recognises, min_score, max_surprise),
            "boolean",
            sanitize_text(),
        )
    )


def _predict_language(model: LanguageModel) -> Column:
    unknown = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    prediction = apply_arrow_udf(
        model.predictions, "struct<language: string, score: double>", sanitize_text()
    )
    return when(_has_letter(), prediction).otherwise(unknown)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_flat_array(pc.utf8_lower(texts), np.uint8)


def _compute_initial_states(
    counts: np.ndarray,
    units: int,
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute each window's initial hidden state, for consecutive texts with ``counts`` windows each.

    ``step_fn`` takes window indices and their initial states and returns their final states. It may process a window
    more than once; the last call uses the converged initial state.
    """
    positions = np.append(expand_spans(np.zeros_like(counts), counts), 0)
    lane_sizes = np.repeat(
        np.maximum(-(-counts // MAX_LANES), WINDOWS_PER_LANE), counts
    )
    initial_states = np.full((len(positions), units), np.inf, np.float32)
    pending = np.flatnonzero(positions[:-1] % lane_sizes == 0)
    initial_states[pending] = 0
    while len(pending):
        batches = np.array_split(pending, -(-len(pending) // WINDOWS_PER_PASS))
        final_states = np.concatenate(
            [step_fn(batch, initial_states[batch]) for batch in batches]
        )
        needs_update = (positions[pending + 1] > 0) & (
            np.abs(final_states - initial_states[pending + 1]).max(1) > STATE_TOLERANCE
        )
        pending = pending[needs_update] + 1
        initial_states[pending] = final_states[needs_update]
    return initial_states[:-1]


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a matrix with one byte window per column, beginning at ``starts`` and padded from ``ends`` onwards."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
