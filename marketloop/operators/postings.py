"""The inverted index: which document holds which term, and how often."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, count, expr, lit, sort_array

from marketloop.functions.text import or_default, tokenize_text
from marketloop.operators.joins import lookup_join
from marketloop.operators.spreading import repartition_small_input
from marketloop.sources.scratch import materialize_with_metrics


def term_counts(documents: DataFrame) -> DataFrame:
    """One posting per term and document: ``term``, ``id``, ``tf`` and ``doc_length``.

    Sorting a document's tokens turns its repeats into runs, so they are counted within the row and the
    postings, by far the largest table here, need no shuffle.
    """
    words = documents.select(
        "id",
        sort_array(tokenize_text(concat_ws(" ", "title", "content"))).alias("words"),
    )
    run_ends = "array_compact(transform(words, (word, i) -> if(word <=> get(words, i + 1), NULL, i))) AS run_ends"
    runs = "transform(run_ends, (last, i) -> struct(words[last] AS term, last - nvl(get(run_ends, i - 1), -1) AS tf))"
    counted = words.selectExpr("*", run_ends).selectExpr(
        "id", "size(words) AS doc_length", f"{runs} AS runs"
    )
    postings = counted.selectExpr("id", "doc_length", "inline_outer(runs)").filter(
        "term IS NOT NULL"
    )
    return postings.selectExpr(
        "term", "id", "bigint(tf) AS tf", "bigint(doc_length) AS doc_length"
    )


def term_places(documents: DataFrame) -> DataFrame:
    """:func:`term_counts` with each posting's ``places``: the term's ``position`` and the word ``following`` there.

    A gap stands between title and content, so that no word of one follows a word of the other.
    """
    title, content = (tokenize_text(or_default(name)) for name in ("title", "content"))
    words = documents.select(
        "id", concat(title, array(lit(None)), content).alias("words")
    )
    entry = "struct(word AS term, struct(i AS position, get(words, i + 1) AS following) AS place)"
    placed = words.selectExpr(
        "id", f"sort_array(transform(words, (word, i) -> {entry})) AS placed"
    )
    run_ends = "array_compact(transform(placed, (x, i) -> if(x.term <=> get(placed, i + 1).term, NULL, i))) AS run_ends"
    before = "nvl(get(run_ends, i - 1), -1)"
    runs = f"transform(run_ends, (last, i) -> slice(placed, {before} + 2, last - {before})) AS runs"
    grouped = placed.selectExpr("*", run_ends).selectExpr(
        "id", "size(placed) - 1L AS doc_length", runs
    )
    postings = grouped.selectExpr(
        "id", "doc_length", "explode_outer(runs) AS run"
    ).filter("run[0].term IS NOT NULL")
    return postings.selectExpr(
        "run[0].term AS term",
        "id",
        "bigint(size(run)) AS tf",
        "doc_length",
        "run.place AS places",
    )


def build_vocabulary(postings: DataFrame) -> DataFrame:
    """Each ``term`` with the number of its documents (``df``) and of its occurrences (``total_tf``)."""
    return postings.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


@dataclass(frozen=True)
class SearchIndex:
    """Postings, the vocabulary (``term``, ``df``, ``total_tf``) and the two corpus figures that BM25 needs."""

    postings: DataFrame
    vocabulary: DataFrame
    document_count: int
    mean_length: float
    sorted_by_term: bool = False

    @classmethod
    def of(cls, documents: DataFrame) -> SearchIndex:
        """Index documents for this application only, in a single pass over them."""
        seen = Observation()
        counted = repartition_small_input(documents, "id").observe(
            seen, expr("count(*) AS documents")
        )
        postings, totals = materialize_with_metrics(
            term_counts(counted), tokens=F.sum("tf")
        )
        document_count = seen.get["documents"]
        return cls(
            postings,
            build_vocabulary(postings),
            document_count,
            (totals["tokens"] or 0) / max(document_count, 1),
        )

    def postings_with_df(self) -> DataFrame:
        """The postings, each with its term's document frequency."""
        return lookup_join(self.postings, self.vocabulary.select("term", "df"), "term")
