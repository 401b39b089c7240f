"""Batch keyword search over a table of queries.

Documents are scored with BM25 (Robertson and Zaragoza, 2009). Short queries share computation through
:mod:`marketloop.operators.probes` and are pruned with score bounds as in MaxScore (Turtle and Flood, 1995). Long
queries need the tighter bounds of :mod:`marketloop.operators.block_search`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from marketloop.operators.block_search import SCOUTED_PER_HIT, search_blocks
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import top_n_per_group
from marketloop.operators.postings import SearchIndex
from marketloop.operators.probes import (
    UP_TO_TERM,
    WHOLE_QUESTION,
    QueryProbes,
    lookup_query_postings,
    lookup_query_terms,
)
from marketloop.operators.ranking import TIE_MARGIN, rank_hits
from marketloop.session import run_concurrently
from marketloop.sources.scratch import materialize

BM25_K1 = 1.2
BM25_B = 0.75
HITS_PER_QUESTION = 10

# A threshold estimation pass pays off once the probes would match more postings than this fraction of corpus tokens.
SCOUTING_FROM = 1.0

# Threshold estimation probes the rarest terms that account for this share of a query's inverse document frequency.
SCOUTED_SHARE = 0.4

# Recall target for approximate search, and the number of queries sampled to measure it. With these values, an overall
# recall of 90% is more than four standard errors below the measured recall.
AUDITED_RECALL = 0.95
AUDITED_QUESTIONS = 400


def top_hits(
    index: SearchIndex,
    questions: DataFrame,
    limit: int = HITS_PER_QUESTION,
    among: DataFrame | None = None,
    terms: Column | None = None,
) -> DataFrame:
    """Return the exact top ``limit`` documents per query as ``call_id``, ``hit_rank``, ``id`` and ``relevance``.

    ``among`` restricts the hits to its IDs, while term weights still come from the whole corpus. ``terms`` overrides
    the query's tokens. The hits are materialized so that a downstream join knows their size and can avoid shuffling
    the corpus when they are small.
    """
    query_terms = lookup_query_terms(index, questions, terms)
    return _search_by_query_length(
        index,
        query_terms,
        limit,
        among,
        lambda short_terms: _search_exact(index, short_terms, limit, among),
    )


def approximate_top_hits(
    index: SearchIndex,
    questions: DataFrame,
    limit: int = HITS_PER_QUESTION,
    share: float = 0.4,
) -> DataFrame:
    """Return approximate top documents per query, with exact scores and as many hits as :func:`top_hits`.

    For a short query, candidates come only from its rarest terms, which together account for ``share`` of its
    inverse document frequency (IDF), or more if :func:`audited_share` requires it. The other terms still contribute
    to the candidates' scores. Long queries are not dominated by a few terms, so they use exact search.
    """

    def search_rarest_terms(short_terms: DataFrame) -> DataFrame:
        probes = _build_rare_term_probes(
            index,
            short_terms,
            limit,
            max(share, audited_share(index, short_terms, limit)),
        )
        return _search_probes(compute_term_weights(index, short_terms), probes, limit)

    return _search_by_query_length(
        index, lookup_query_terms(index, questions), limit, None, search_rarest_terms
    )


def audited_share(index: SearchIndex, query_terms: DataFrame, limit: int) -> float:
    """Return the smallest IDF share of rarest terms that reaches ``AUDITED_RECALL`` on a sample of queries."""
    sampled_ids = (
        query_terms.select("call_id")
        .distinct()
        .orderBy(xxhash64("call_id"))
        .limit(AUDITED_QUESTIONS)
    )
    sample = materialize(
        _with_rarer_term_share(
            index, query_terms.join(sampled_ids, "call_id", "left_semi"), limit
        )
    )
    exact_hits = _search_exact(index, sample, limit, None).join(sample, "call_id")
    matched_terms = exact_hits.join(
        lookup_query_postings(index, sample).select("term", "id"), ["term", "id"]
    )
    required_shares = matched_terms.groupBy("call_id", "id").agg(
        F.min("onset").alias("onset")
    )
    return (
        required_shares.selectExpr(
            f"percentile_disc({AUDITED_RECALL}) WITHIN GROUP (ORDER BY onset)"
        ).first()[0]
        or 0.0
    )


def idf_sql(index: SearchIndex) -> str:
    """Return SQL that computes the BM25 inverse document frequency from column ``df``."""
    return f"ln(1 + ({index.document_count}D - df + 0.5D) / (df + 0.5D))"


def compute_term_weights(
    index: SearchIndex, query_terms: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Compute the BM25 weight of each query term in each document that contains it."""
    postings = lookup_query_postings(index, query_terms)
    if among is not None:
        postings = postings.join(among.select("id"), "id", "left_semi")
    length_norm = f"{1 - BM25_B}D + {BM25_B}D * doc_length / {index.mean_length!r}D"
    weight = f"{idf_sql(index)} * tf * {BM25_K1 + 1}D / (tf + {BM25_K1}D * ({length_norm})) AS weight"
    return postings.selectExpr("term", "df", "id", weight)


def _search_by_query_length(
    index: SearchIndex,
    query_terms: DataFrame,
    limit: int,
    among: DataFrame | None,
    search_short: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``search_short`` on short queries and exact block search on long queries, then union the hits."""

    def search_long(long_terms: DataFrame) -> DataFrame | None:
        return (
            None
            if long_terms.isEmpty()
            else search_blocks(
                compute_term_weights(index, long_terms, among), long_terms, limit
            ).hits
        )

    searches = [
        lambda: search_short(query_terms.filter("NOT is_long")),
        lambda: search_long(query_terms.filter("is_long")),
    ]
    short_hits, long_hits = run_concurrently(
        query_terms.sparkSession, lambda search: search(), searches
    )
    return short_hits if long_hits is None else short_hits.union(long_hits)


def _search_exact(
    index: SearchIndex, query_terms: DataFrame, limit: int, among: DataFrame | None
) -> DataFrame:
    """Run an exact search with per-term bounds. If too many postings remain, probe rare terms to raise the threshold."""
    weights = materialize(compute_term_weights(index, query_terms, among))
    bounded_terms = lookup_join(
        query_terms, _compute_term_bounds(weights, limit), "term"
    )
    probes = QueryProbes.of(
        _with_pruning_threshold(bounded_terms.withColumn("scouted", lit(0.0)))
    )
    if probes.postings_met > SCOUTING_FROM * index.document_count * index.mean_length:
        initial_hits = _search_probes(
            weights,
            _build_rare_term_probes(index, query_terms, limit, SCOUTED_SHARE),
            limit,
            scouting=True,
        )
        kth_scores = initial_hits.filter(f"hit_rank = {limit}").selectExpr(
            "call_id", "relevance AS scouted"
        )
        probes = QueryProbes.of(
            _with_pruning_threshold(bounded_terms.join(kth_scores, "call_id", "left"))
        )
    return _search_probes(weights, probes, limit)


def _compute_term_bounds(weights: DataFrame, limit: int) -> DataFrame:
    """Compute each term's maximum weight (``best``) and its weight at rank ``limit`` (``assured``, 0 if none)."""
    top_weights = top_n_per_group(weights, "term", [desc("weight")], limit).groupBy(
        "term"
    )
    return top_weights.agg(
        F.max("weight").alias("best"),
        expr(f"max(if(position = {limit}, weight, 0)) AS assured"),
    )


def _with_pruning_threshold(bounded_terms: DataFrame) -> DataFrame:
    """Add the pruning threshold ``bar``, a lower bound on the scores of the query's top-k hits.

    The most frequent terms are marked ``dispensable`` as long as their summed upper bounds stay below the threshold.
    """
    threshold = (
        f"greatest(max(assured) OVER ({WHOLE_QUESTION}), scouted) - {TIE_MARGIN}"
    )
    return bounded_terms.selectExpr(
        "*",
        f"{threshold} AS bar",
        f"sum(best) OVER ({UP_TO_TERM}) < {threshold} AS dispensable",
    )


def _with_rarer_term_share(
    index: SearchIndex, query_terms: DataFrame, limit: int
) -> DataFrame:
    """Add ``onset``, the share of the query's IDF from rarer terms, or 0 if none of them has ``limit`` postings."""
    idf = idf_sql(index)
    rarer_share = (
        f"1 - sum({idf}) OVER ({UP_TO_TERM}) / sum({idf}) OVER ({WHOLE_QUESTION})"
    )
    return query_terms.withColumn(
        "onset",
        expr(
            f"if(lead(df, 1, 0) OVER ({UP_TO_TERM}) >= {limit}, round({rarer_share}, 9), 0)"
        ),
    )


def _build_rare_term_probes(
    index: SearchIndex, query_terms: DataFrame, limit: int, share: float
) -> QueryProbes:
    """Build probes for the rarest terms until they cover ``share`` of the query's IDF and one has ``limit`` postings."""
    return QueryProbes.of(
        _with_rarer_term_share(index, query_terms, limit).withColumn(
            "dispensable", col("onset") > share
        )
    )


def _search_probes(
    weights: DataFrame, probes: QueryProbes, limit: int, scouting: bool = False
) -> DataFrame:
    """Find the top documents per probe, then merge them into the top documents per query.

    A document gets its full score from the probe of the rarest query term it contains, and a partial score from any
    other. So if it is not in that probe's top ``limit``, it cannot be in the query's either. More frequent terms are
    looked up only for documents whose weight for the probe term lets them reach the threshold, and when ``scouting``
    only for the documents with the highest such weights.

    The number of probe-document pairs grows with the product of both table sizes. Probes for common terms are
    therefore broadcast, and pairs below the threshold are filtered map-side, before any sort or shuffle.
    """
    doc_entries = weights.groupBy("id").agg(
        expr("sort_array(collect_list(struct(df, term, weight)), false) AS entries")
    )
    documents = doc_entries.selectExpr(
        "*", "map_from_arrays(entries.term, entries.weight) AS held"
    )

    def shuffle_join_probes(
        probe_subset: QueryProbes, postings: DataFrame
    ) -> DataFrame:
        candidates = (
            probe_subset.meet(postings)
            .filter("weight >= needed")
            .select("probe", "id", "weight")
        )
        return probe_subset.describe(candidates, documents.drop("entries"))

    if scouting:
        pairs = shuffle_join_probes(
            probes,
            top_n_per_group(
                weights, "term", [desc("weight"), "id"], SCOUTED_PER_HIT * limit
            ),
        )
    else:
        common_probes, rare_probes = probes.divided()
        postings = documents.selectExpr("id", "held", "inline_outer(entries)")
        matched_postings = postings.join(
            broadcast(common_probes.drop("df")), "term"
        ).filter("weight >= needed")
        pairs = matched_postings.select(
            "probe", "id", "weight", "held", "commoner", "bar"
        )
        if rare_probes:
            pairs = pairs.unionByName(shuffle_join_probes(rare_probes, weights))
    relevance = "aggregate(array_intersect(map_keys(held), commoner), weight, (total, term) -> total + held[term])"
    probe_hits = rank_hits(
        pairs.withColumn("relevance", expr(relevance)).filter("relevance >= bar"),
        "probe",
        limit,
    )
    query_candidates = (
        probes.share_out(probe_hits)
        .groupBy("call_id", "id")
        .agg(F.max("relevance").alias("relevance"))
    )
    return materialize(rank_hits(query_candidates, "call_id", limit))
