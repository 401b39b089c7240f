"""Shared computation for batches of search queries.

Joining questions to postings on term pairs every question containing "the" with every document containing it,
so the output grows with the product of the two tables. Instead, a question's terms are sorted by descending
document frequency and each becomes a *probe*: the term plus the more frequent terms before it. For "the red
lamp" the probes are (the), (red | the) and (lamp | the, red). A probe reads only the documents that contain
its own term, and checks for the more frequent terms within each of them.

A rare term's probe is cheap. A frequent term's probe contains only other frequent terms, so many questions
share it and it is evaluated once for all of them.

Listing the more frequent terms for every term is quadratic in question length, and long questions share few
probes. They are handled by :mod:`marketloop.operators.block_search` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    expr,
    first,
    floor,
    lit,
    log2,
)

from marketloop.functions.text import tokenize_text
from marketloop.operators.joins import lookup_join
from marketloop.operators.postings import SearchIndex
from marketloop.sources.scratch import materialize, materialize_with_metrics

# Window specs over a question's terms: all terms, and those from the most frequent up to the current one.
WHOLE_QUESTION = "PARTITION BY call_id"
UP_TO_TERM = "PARTITION BY call_id ORDER BY df DESC, term"

# A question with more distinct terms than this is considered long.
SHORT_TERMS = 16

# Up to this many query terms are pushed down as a scan filter, which skips most of a sorted index.
MAX_PUSHED_TERMS = 500

# Probes or query terms up to this estimated size are broadcast to avoid shuffling the postings.
MAX_BROADCAST_BYTES = 32 << 20
PROBE_BYTES = "128 + 16 * size(commoner) + octet_length(concat_ws('', commoner, term))"

# Otherwise the join is salted, splitting a term's postings into slices of about this size. Adaptive execution cannot
# detect this skew: it looks at input size, while a frequent term's postings are multiplied by its probes in the output.
POSTINGS_PER_SLICE = 20_000


def lookup_query_terms(
    index: SearchIndex, questions: DataFrame, terms: Column | None = None
) -> DataFrame:
    """Return one row per ``call_id`` and distinct query ``term`` found in the vocabulary, with the term's ``df``.

    Each row also has an ``is_long`` flag for its question. ``terms`` defaults to the question's tokens.
    """
    with_terms = questions.withColumn(
        "terms", array_distinct(tokenize_text("question") if terms is None else terms)
    )
    query_terms = with_terms.selectExpr(
        "call_id",
        f"size(terms) > {SHORT_TERMS} AS is_long",
        "explode_outer(terms) AS term",
    )
    return materialize(
        lookup_join(query_terms, index.vocabulary.select("term", "df"), "term")
    )


def lookup_query_postings(index: SearchIndex, query_terms: DataFrame) -> DataFrame:
    """Return the postings for the terms from :func:`lookup_query_terms`, each with its term's ``df``.

    The size of the distinct terms is estimated first. If they are small enough to broadcast, the index is filtered
    without a shuffle, no matter how many questions repeat them.
    """
    terms = query_terms.select("term", "df").distinct()
    postings = index.postings
    term_count, size_in_bytes = terms.selectExpr(
        "count(*)", "nvl(sum(octet_length(term) + 32), 0)"
    ).first()
    if index.sorted_by_term and term_count <= MAX_PUSHED_TERMS:
        postings = postings.filter(
            col("term").isin(sorted(row.term for row in terms.collect()))
        )
    if size_in_bytes <= MAX_BROADCAST_BYTES:
        return postings.join(broadcast(terms), "term")
    return lookup_join(postings, terms, "term")


@dataclass(frozen=True)
class QueryProbes:
    """A batch's ``distinct`` probes, its question-to-probe mapping (``uses``) and the number of postings matched."""

    distinct: DataFrame
    uses: DataFrame
    postings_met: int
    size_in_bytes: int

    @classmethod
    def of(cls, query_terms: DataFrame) -> QueryProbes:
        """Build probes from the output of :func:`lookup_query_terms`, which may have three extra pruning columns.

        A ``dispensable`` term gets no probe but is still listed among the more frequent terms of the others; only
        the most frequent terms may be marked this way. A document is a candidate only if it can reach the
        question's score threshold (``bar``), with each term contributing at most its upper bound (``best``).
        A shared probe uses the lowest thresholds among its questions.
        """
        pruning_defaults = {
            "dispensable": lit(False),
            "bar": lit(0.0),
            "best": lit(0.0),
        }
        with_defaults = query_terms.select(
            "*",
            *(
                pruning_defaults[name].alias(name)
                for name in pruning_defaults
                if name not in query_terms.columns
            ),
        )
        probe_terms = with_defaults.selectExpr(
            "*",
            f"collect_list(term) OVER ({UP_TO_TERM} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS commoner",
            f"bar - (sum(best) OVER ({UP_TO_TERM}) - best) AS needed",
        ).filter("NOT dispensable")
        probe_key_expr = "unhex(sha1(concat_ws(' ', commoner, term))) AS probe"
        question_probes = materialize(
            probe_terms.selectExpr(
                "call_id", probe_key_expr, "term", "df", "commoner", "needed", "bar"
            )
        )
        first_values = (first(name).alias(name) for name in ("term", "df", "commoner"))
        deduplicated = question_probes.groupBy("probe").agg(
            F.min("needed").alias("needed"), F.min("bar").alias("bar"), *first_values
        )
        distinct_probes, metrics = materialize_with_metrics(
            deduplicated, postings=F.sum("df"), size=expr(f"sum({PROBE_BYTES})")
        )
        return cls(
            distinct_probes,
            question_probes.select("call_id", "probe"),
            metrics["postings"] or 0,
            metrics["size"] or 0,
        )

    def divided(self) -> tuple[DataFrame, QueryProbes | None]:
        """Split the ``distinct`` probes into those of the most frequent terms that fit in a broadcast, and any others."""
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            return self.distinct, None
        frequency_bucket = floor(4 * log2("df"))
        remaining_buckets = sorted(
            self.distinct.groupBy(frequency_bucket)
            .agg(F.sum("df"), expr(f"sum({PROBE_BYTES})"))
            .collect()
        )
        available_bytes = MAX_BROADCAST_BYTES
        while remaining_buckets[-1][2] <= available_bytes:
            available_bytes -= remaining_buckets.pop()[2]
        bucket_ids, posting_counts, byte_sizes = zip(*remaining_buckets)
        is_rare = frequency_bucket <= bucket_ids[-1]
        return self.distinct.filter(~is_rare), QueryProbes(
            self.distinct.filter(is_rare),
            self.uses,
            sum(posting_counts),
            sum(byte_sizes),
        )

    def meet(self, postings: DataFrame) -> DataFrame:
        """Join postings from :func:`lookup_query_postings` to each ``probe`` of their term and its ``needed`` weight."""
        probe_terms = self.distinct.select("probe", "term", "df", "needed")
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            return postings.join(broadcast(probe_terms.drop("df")), "term")
        max_salt_expr = f"df DIV {POSTINGS_PER_SLICE}"
        salted_postings = postings.withColumn(
            "slice", expr(f"pmod(xxhash64(id), {max_salt_expr} + 1)")
        )
        replicated_probes = probe_terms.withColumn(
            "slice", expr(f"explode(sequence(0, {max_salt_expr}))")
        ).drop("df")
        # Spark's size estimate ignores the explode, so without the hint it might broadcast all the replicated probes.
        return salted_postings.join(
            replicated_probes.hint("merge"), ["term", "slice"]
        ).drop("slice")

    def describe(self, candidates: DataFrame, documents: DataFrame) -> DataFrame:
        """Enrich (``probe``, ``id``) candidates with the probe's ``commoner`` and ``bar`` and the document's columns.

        If the probes are small enough, their term lists are broadcast rather than shuffled.
        """
        probe_details = self.distinct.select("probe", "commoner", "bar")
        if self.size_in_bytes > MAX_BROADCAST_BYTES:
            return lookup_join(candidates.join(probe_details, "probe"), documents, "id")
        return lookup_join(candidates, documents, "id").join(
            broadcast(probe_details), "probe"
        )

    def share_out(self, probe_results: DataFrame) -> DataFrame:
        """Fan out each probe's rows to every question that uses it, and repartition by question for later steps."""
        return lookup_join(self.uses, probe_results, "probe").repartition("call_id")
