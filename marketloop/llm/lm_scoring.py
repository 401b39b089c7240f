"""Score documents with an unpruned n-gram language model trained on the whole corpus.

The model is too large for one machine, so each block of documents fetches only the counts its own text needs.
A block sends each distinct n-gram once, with its training count, to the shard that owns the n-gram's 64-bit
fingerprint. The shard responds with the corpus totals; :mod:`marketloop.llm.count_exchange` handles both directions.
The block then builds a backoff automaton and scores its tokens. A frequent n-gram costs only one entry per block,
which avoids hot shards, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from marketloop.llm.arrays import (
    compress_integers,
    decompressed,
    iter_rows,
    extend_fingerprints,
    hash_words,
    rebatch_by_size,
    split_words,
)
from marketloop.llm.automaton import END, BackoffAutomaton, NgramLevel
from marketloop.llm.count_exchange import (
    REQUEST_SCHEMA,
    exchange_counts,
    build_count_requests,
    plan_routing,
    decode_totals,
)
from marketloop.llm.steps import materialize_with_metrics, estimate_task_count

# Fingerprints of the beginning-of-text and end-of-text markers.
BEGINNING_PRINT = np.uint64(1)
END_PRINT = np.uint64(2)

BLOCKS = "doc_ids array<long>, training array<boolean>, prints binary, tokens binary, n_tokens long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    priors: Sequence[float] = (1000.0, 300.0),
    added_count: float = 0.1,
    block_bytes: int = 4 << 20,
    shard_grams: int = 2_000_000,
    fan_out: int = 256,
) -> DataFrame:
    """Train on the rows where ``training`` is true and compute the log10 probability of each full ``text``.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended. Unigrams, including
    the unknown word, use additive smoothing with ``added_count``. ``priors`` holds the smoothing strength for bigrams,
    trigrams and so on, and so sets the model order. Each block sends at most ``fan_out`` messages per n-gram length.

    Returns ``doc_id``, ``held_out`` (not used for training), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram score) and ``score``. A null text is treated as empty and has only the
    end-of-text token. A null ``training`` is treated as false; with no training rows, all scores are 0. Duplicate rows
    are each counted and scored, and ids may be null. Other columns are ignored, and empty input produces empty output.
    A text longer than ``block_bytes`` forms its own block and must fit in a single task's memory.
    """
    if min([added_count, *priors]) <= 0 or fan_out < 2:
        raise ValueError(
            "added_count and all priors must be positive, and fan_out at least 2"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(training, lit(False)).alias("training"),
    )
    tokenized = texts.mapInArrow(partial(_blocks, block_bytes), BLOCKS).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks, metrics = materialize_with_metrics(tokenized, tokens=F.sum("n_tokens"))
    hops, hop_fan_out = plan_routing(
        estimate_task_count(docs, metrics["tokens"] or 0, shard_grams), fan_out
    )
    responses, totals = zip(
        *(
            _count_corpus_ngrams(blocks, length, hops, hop_fan_out)
            for length in range(1, len(priors) + 2)
        )
    )
    train_tokens = totals[0]["occurrences"]
    vocab_size = totals[0]["kinds"]

    def group_by_block(df: DataFrame):
        return df.repartition(
            estimate_task_count(docs, metrics["rows"], 1), "block"
        ).groupBy("block")

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block.to_pylist()[0], counts, priors, added_count, train_tokens, vocab_size
        )

    return (
        group_by_block(blocks)
        .cogroup(group_by_block(reduce(DataFrame.union, responses)))
        .applyInArrow(score_group, SCORES)
    )


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, hops: int, fan_out: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return corpus counts for each block's n-grams of one length, plus total ``occurrences`` and distinct ``kinds``."""
    responses, totals = exchange_counts(
        blocks.drop("doc_ids").mapInArrow(
            partial(_requests, length, fan_out), REQUEST_SCHEMA
        ),
        hops,
        fan_out,
    )
    return (
        responses.select("block", lit(length).alias("length"), "shard", "counts"),
        totals,
    )


def _blocks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its documents, its word fingerprints, and its tokens as indices into them."""
    for batch in rebatch_by_size(batches, "text", size):
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.indexes + 1, words.offsets[1:], END)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "training": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["training"]
                ),
                "prints": [
                    np.insert(hash_words(words.vocabulary), END, END_PRINT)
                    .astype("<u8")
                    .tobytes()
                ],
                "tokens": [compress_integers(tokens)],
                "n_tokens": [len(tokens)],
            }
        )


def _unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's word fingerprints, its tokens, and the token offset of each text."""
    tokens = decompressed(block["tokens"]).astype(np.int32)
    return (
        np.frombuffer(block["prints"], "<u8"),
        tokens,
        np.append(0, np.flatnonzero(tokens == END) + 1),
    )


def _ngram_fingerprints(
    prints: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute the fingerprint of the n-gram ending at each token from the token fingerprints ``prints``."""
    ngrams = prints
    for _ in range(length - 1):
        histories = np.roll(ngrams, 1)
        histories[offsets[:-1]] = BEGINNING_PRINT
        ngrams = extend_fingerprints(histories, prints)
    return ngrams


def _requests(
    length: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield count requests containing each block's distinct n-grams and their training counts."""
    for block in iter_rows(batches):
        fingerprints, tokens, offsets = _unpack_block(block)
        ngrams = _ngram_fingerprints(fingerprints[tokens], offsets, length)
        distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
        held_out_ngrams, held_out_counts = np.unique(
            ngrams[~np.repeat(block["training"], np.diff(offsets))], return_counts=True
        )
        counts[np.searchsorted(distinct_ngrams, held_out_ngrams)] -= held_out_counts
        yield build_count_requests(block["block"], distinct_ngrams, counts, ranges)


def _score_block(
    block: dict,
    responses: pa.Table,
    priors: Sequence[float],
    added_count: float,
    train_tokens: int,
    vocabulary: int,
) -> pa.Table:
    fingerprints, tokens, offsets = _unpack_block(block)

    def get_corpus_counts(length: int) -> np.ndarray:
        return decode_totals(responses.filter(pc.equal(responses["length"], length)))

    def build_level(length: int, prior: float) -> NgramLevel:
        _, ngram_ids = np.unique(
            _ngram_fingerprints(fingerprints[tokens], offsets, length),
            return_inverse=True,
        )
        return NgramLevel(ngram_ids.astype(np.int32), get_corpus_counts(length), prior)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    unigram_counts = get_corpus_counts(1)[
        np.unique(fingerprints, return_inverse=True)[1]
    ]
    smoothed_total = train_tokens + added_count * (vocabulary + 1)
    unigram_probs = (unigram_counts + added_count) / smoothed_total
    levels = (build_level(*entry) for entry in enumerate(priors, 2))
    automaton = BackoffAutomaton(
        tokens, unigram_counts, unigram_probs, added_count / smoothed_total, levels
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": ~np.array(block["training"]),
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text(np.sign(unigram_counts)[tokens]),
            "train_tokens": np.full(len(offsets) - 1, train_tokens),
            "base_score": sum_per_text(np.log10(unigram_probs)[tokens]),
            "score": sum_per_text(automaton.log_probabilities(tokens)),
        }
    )
