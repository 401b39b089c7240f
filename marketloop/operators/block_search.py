"""Exact top-k search for long questions, pruned by each term's maximum weight in each block of documents.

Long questions share little work with each other, and no single term dominates their score: the maximum weights of
their common terms add up to more than any real document scores. Within a small block of similar documents, these upper
bounds are much tighter. In each block, the most frequent terms are skipped while their cumulative maxima stay below
the question's score threshold (``bar``), and the whole block is skipped if the maxima of all terms do. This is
Block-Max MaxScore (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).

Documents are hash-partitioned into shards and questions into batches (``lot``). Each shard-batch pair is a *tile*,
processed in one task. Shards and batches are bounded in size, and a common term's postings are spread over all shards.
The search takes two passes. The first (``scout``) finds candidates using the rare terms, and the best candidates across
all shards set the threshold. The second finds every document that reaches it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, size
from pyspark.sql.types import StructType

from marketloop.operators.ranking import RANK_DECIMALS, TIE_MARGIN, rank_hits
from marketloop.session import register_pickle_by_value
from marketloop.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

POSTINGS_PER_SHARD = 300_000
TERMS_PER_LOT = 1_000_000
DOCUMENTS_PER_BLOCK = 16

# A term is common if it occurs in at least this fraction of a shard's documents. Its weights are also stored in a dense
# array for lookup by document, which takes at most 1 / COMMON_SHARE values per posting.
COMMON_SHARE = 1 / 64

# Number of documents per shard that the first pass fully scores for each requested hit.
SCOUTED_PER_HIT = 3

# When there are few tiles, hash them over up to this many partitions so that they rarely collide in the same task.
SPARE_PARTITIONS = 64


class BlockSearchResult(NamedTuple):
    """The ``hits`` and the number of question-posting pairs scanned in the first and second pass."""

    hits: DataFrame
    postings_scouted: int
    postings_met: int


def search_blocks(
    weights: DataFrame, question_terms: DataFrame, limit: int
) -> BlockSearchResult:
    """Return each question's top ``limit`` documents as ``call_id``, ``hit_rank``, ``id`` and ``relevance``.

    ``question_terms`` has ``call_id``, ``term`` and document frequency ``df``. ``weights`` has the ``weight`` of each
    ``term`` in each document ``id``.
    """
    weights, posting_metrics = materialize_with_metrics(
        weights.select("term", "id", "weight"), size=count("*")
    )
    terms_by_frequency = expr(
        "sort_array(collect_list(struct(df, term)), false).term AS terms"
    )
    questions, term_metrics = materialize_with_metrics(
        question_terms.groupBy("call_id").agg(terms_by_frequency),
        size=F.sum(size("terms")),
    )
    num_shards = max(-(-posting_metrics["size"] // POSTINGS_PER_SHARD), 1)
    num_lots = max(-(-(term_metrics["size"] or 0) // TERMS_PER_LOT), 1)
    candidate_schema = (
        StructType([question_terms.schema["call_id"], weights.schema["id"]])
        .add("relevance", "double")
        .add("met", "long")
    )

    def run_pass(
        questions_with_threshold: DataFrame, search_fn: Callable
    ) -> tuple[DataFrame, int]:
        def process_tile(shard: pa.Table, lot: pa.Table) -> pa.Table:
            return _search_tile(shard, lot, search_fn, limit)

        tiles = _group_by_tile(weights, "id", shard=num_shards, lot=num_lots).cogroup(
            _group_by_tile(
                questions_with_threshold, "call_id", lot=num_lots, shard=num_shards
            )
        )
        candidates, metrics = materialize_with_metrics(
            tiles.applyInArrow(process_tile, candidate_schema.toNullable()),
            met=F.sum("met"),
        )
        return (
            rank_hits(candidates.filter("met IS NULL"), "call_id", limit),
            metrics["met"] or 0,
        )

    initial_hits, first_pass_postings = run_pass(
        questions.withColumn("bar", lit(0.0)), PostingsShard.scout
    )
    thresholds = initial_hits.filter(f"hit_rank = {limit}").selectExpr(
        "call_id", f"relevance - {TIE_MARGIN} AS bar"
    )
    hits, second_pass_postings = run_pass(
        questions.join(thresholds, "call_id", "left").fillna(0.0, ["bar"]),
        PostingsShard.search,
    )
    return BlockSearchResult(
        materialize(hits), first_pass_postings, second_pass_postings
    )


class PostingsShard:
    """In-memory inverted index for one shard, stored as *runs*: the postings of one term within one block.

    Documents are ordered by their most frequent term and their term count, so each block holds similar documents and
    its maxima are tight upper bounds. Term ids are assigned in descending order of document frequency.
    """

    def __init__(self, postings: pa.Table):
        term_counts = pc.value_counts(postings["term"]).sort("descending", by="counts")
        self.terms = term_counts.field("values")
        self.ids = pc.unique(postings["id"]).sort()
        term_ids = pc.index_in(postings["term"], self.terms).to_numpy().astype(np.int64)
        posting_id_ranks = pc.index_in(postings["id"], self.ids).to_numpy()
        most_frequent_term = np.full(len(self.ids), len(self.terms))
        np.minimum.at(most_frequent_term, posting_id_ranks, term_ids)
        self.id_ranks = np.lexsort((np.bincount(posting_id_ranks), most_frequent_term))
        doc_indices = np.argsort(self.id_ranks)[posting_id_ranks]
        order = np.argsort(term_ids * len(self.ids) + doc_indices)
        term_ids = term_ids[order]
        self._documents = doc_indices[order]
        self._weights = postings["weight"].to_numpy()[order]

        self._blocks = -(-len(self.ids) // DOCUMENTS_PER_BLOCK)
        run_keys, starts = np.unique(
            term_ids * self._blocks + self._documents // DOCUMENTS_PER_BLOCK,
            return_index=True,
        )
        self._run_starts, self._run_blocks = (
            np.append(starts, len(term_ids)),
            run_keys % self._blocks,
        )
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_starts = np.searchsorted(
            run_keys, self._blocks * np.arange(len(self.terms) + 1)
        )

        num_common = np.count_nonzero(
            term_counts.field("counts").to_numpy() >= COMMON_SHARE * len(self.ids)
        )
        self._by_document = np.zeros((num_common, len(self.ids)))
        is_common = term_ids < num_common
        self._by_document[term_ids[is_common], self._documents[is_common]] = (
            self._weights[is_common]
        )
        self.postings_met = 0

    def scout(
        self, term_ids: np.ndarray, bar: float, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the top candidates using the rarest term and all non-common terms, and return them fully scored."""
        skipped = np.append(term_ids[:-1] < len(self._by_document), False)
        partial_scores = self._walked(
            _expand_ranges(self._term_starts, term_ids[~skipped])[0]
        )
        matched = np.flatnonzero(partial_scores)
        candidates = matched[
            np.argsort(-partial_scores[matched])[: SCOUTED_PER_HIT * limit]
        ]
        return candidates, partial_scores[candidates] + self._by_document[
            np.ix_(term_ids[skipped], candidates)
        ].sum(0)

    def search(
        self, term_ids: np.ndarray, bar: float, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return fully scored candidates, including every matching document that reaches the threshold ``bar``."""
        runs, term_positions = _expand_ranges(self._term_starts, term_ids)
        block_maxima = np.zeros((len(term_ids), self._blocks))
        is_common = term_ids < len(self._by_document)
        block_maxima[term_positions, self._run_blocks[runs]] = self._run_maxima[runs]
        skipped = np.tile(block_maxima.sum(0) < bar, (len(term_ids), 1))
        skipped[is_common] = block_maxima[is_common].cumsum(0) < bar
        partial_scores = self._walked(
            runs[~skipped[term_positions, self._run_blocks[runs]]]
        )

        matched = np.flatnonzero(partial_scores)
        candidates = matched[
            partial_scores[matched]
            + (block_maxima * skipped).sum(0)[matched // DOCUMENTS_PER_BLOCK]
            >= bar
        ]
        common_weights = self._by_document[np.ix_(term_ids[is_common], candidates)]
        return candidates, partial_scores[candidates] + (
            common_weights * skipped[is_common][:, candidates // DOCUMENTS_PER_BLOCK]
        ).sum(0)

    def _walked(self, runs: np.ndarray) -> np.ndarray:
        """Sum each document's weights over ``runs``, adding the number of postings scanned to ``postings_met``."""
        posting_indices, _ = _expand_ranges(self._run_starts, runs)
        self.postings_met += len(posting_indices)
        return np.bincount(
            self._documents[posting_indices],
            self._weights[posting_indices],
            len(self.ids),
        )


def _expand_ranges(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``range(offsets[i], offsets[i + 1])`` for each ``i`` in ``indices``.

    Also return, for each value, the position in ``indices`` of the range it came from.
    """
    lengths = offsets[indices + 1] - offsets[indices]
    positions = np.repeat(np.arange(len(indices)), lengths)
    return (offsets[indices + 1] - lengths.cumsum())[positions] + np.arange(
        len(positions)
    ), positions


def _group_by_tile(rows: DataFrame, key: str, **axis_sizes: int) -> GroupedData:
    """Group rows by tile, hashing them on ``key`` along the first axis and replicating them along the second."""
    (hash_axis, num_buckets), (replica_axis, num_replicas) = axis_sizes.items()
    bucketed = rows.withColumn(
        hash_axis, expr(f"int(pmod(xxhash64({key}), {num_buckets}))")
    )
    replicated = bucketed.withColumn(
        replica_axis, expr(f"explode(sequence(0, {num_replicas - 1}))")
    )
    num_tiles = num_buckets * num_replicas
    return replicated.repartition(
        max(num_tiles, min(num_tiles**2, SPARE_PARTITIONS)), "shard", "lot"
    ).groupBy("shard", "lot")


def _search_tile(
    postings: pa.Table, lot: pa.Table, search_fn: Callable, limit: int
) -> pa.Table:
    """Return one tile's top documents per question. The first row only reports ``met``, the postings scanned."""
    question_indices = [None]
    ranks = [None]
    scores = [None]
    shard = PostingsShard(postings) if len(postings) and len(lot) else None
    if shard:
        flat_term_ids = (
            pc.index_in(pc.list_flatten(lot["terms"]), shard.terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_ids_by_question = np.split(
            flat_term_ids, pc.list_value_length(lot["terms"]).to_numpy().cumsum()[:-1]
        )
        for question_index, (term_ids, threshold) in enumerate(
            zip(term_ids_by_question, lot["bar"].to_pylist())
        ):
            if len(term_ids := term_ids[term_ids >= 0]):
                doc_indices, relevance = search_fn(shard, term_ids, threshold, limit)
                id_ranks = shard.id_ranks[doc_indices[relevance >= threshold]]
                relevance = relevance[relevance >= threshold]
                top_k = np.lexsort((id_ranks, -relevance.round(RANK_DECIMALS)))[:limit]
                question_indices += [question_index] * len(top_k)
                ranks += id_ranks[top_k].tolist()
                scores += relevance[top_k].tolist()
    return pa.table(
        {
            "call_id": lot["call_id"].take(pa.array(question_indices, pa.int64())),
            "id": (shard.ids if shard else postings["id"]).take(
                pa.array(ranks, pa.int64())
            ),
            "relevance": pa.array(scores, pa.float64()),
            "met": [shard.postings_met if shard else 0] + [None] * (len(scores) - 1),
        }
    )
