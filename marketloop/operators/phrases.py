"""Phrase search, in which quoted words match only as an exact phrase.

A phrase is treated as a single term whose frequency in a document is the number of times its words occur
consecutively. Its postings are computed from a positional index, once no matter how many questions contain it, and
are then ranked together with single-word postings.

Each position also stores the next word, so the index can locate every bigram (Williams, Zobel and Anderson,
"What's Next? Index Structures for Efficient Phrase Querying", 1999). Candidate matches come only from the positions
of a phrase's rarest bigram, which keeps the lookup cheap even when all its words are common. The remaining bigrams
are then verified at their expected positions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sha1,
    size,
    split,
    transform,
    when,
)

from marketloop.functions.text import evaluate_once, tokenize_text
from marketloop.operators.joins import lookup_join
from marketloop.operators.postings import SearchIndex
from marketloop.operators.probes import lookup_query_postings
from marketloop.operators.retrieval import HITS_PER_QUESTION, top_hits
from marketloop.sources.scratch import materialize

QUOTATION_MARK = '"'


def extract_question_terms(question: Column | str) -> Column:
    """Extract a question's distinct terms: one space-joined term per quoted phrase and one per unquoted token.

    Quotation marks are paired from left to right. An unmatched one acts only as a token separator.
    """

    def parse_segments(segments: Column) -> Column:
        def parse_segment(segment: Column, i: Column) -> Column:
            is_quoted = (i % 2 == 1) & (i < size(segments) - 1)
            return when(
                is_quoted, array(array_join(tokenize_text(segment), " "))
            ).otherwise(tokenize_text(segment))

        return flatten(transform(segments, parse_segment))

    return array_remove(
        array_distinct(evaluate_once(split(question, QUOTATION_MARK), parse_segments)),
        "",
    )


def phrase_hits(
    index: SearchIndex,
    questions: DataFrame,
    limit: int = HITS_PER_QUESTION,
    among: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`marketloop.operators.retrieval.top_hits` with support for any number of quoted phrases of any length.

    A phrase must lie entirely within a document's title or content, and its occurrences may overlap. As with single
    words, a document matches if it contains any term. Quoting a single word has no effect.
    """
    parsed_questions = materialize(
        questions.select("call_id", extract_question_terms("question").alias("terms"))
    )
    phrases = parsed_questions.select(explode("terms").alias("phrase")).filter(
        col("phrase").contains(" ")
    )
    phrase_postings = materialize(build_phrase_postings(index, phrases))
    extended_index = replace(
        index,
        postings=index.postings.select(phrase_postings.columns).union(phrase_postings),
        vocabulary=index.vocabulary.select("term", "df").union(
            phrase_postings.groupBy("term").count()
        ),
    )
    terms = transform(
        "terms",
        lambda term: when(term.contains(" "), encode_phrase_term(term)).otherwise(term),
    )
    return top_hits(extended_index, parsed_questions, limit, among, terms)


def encode_phrase_term(phrase: Column | str) -> Column:
    """Hash a phrase into a fixed-length term that cannot collide with a single-word term."""
    return concat(lit(QUOTATION_MARK), sha1(phrase))


def build_phrase_postings(index: SearchIndex, phrases: DataFrame) -> DataFrame:
    """Build postings (``term``, ``id``, ``tf``, ``doc_length``) for each ``phrase`` of two or more tokens.

    The ``term`` is the phrase as encoded by :func:`encode_phrase_term`.
    """
    if "places" not in index.postings.columns:
        raise ValueError("Phrases need an index with positions")
    tokenized = phrases.distinct().select(
        encode_phrase_term("phrase").alias("phrase"),
        split("phrase", " ").alias("words"),
    )
    bigrams_expr = "transform(sequence(0, size(words) - 2), i -> struct(i AS shift, words[i] || ' ' || words[i + 1] AS pair))"
    bigrams = materialize(
        tokenized.selectExpr(
            "phrase", "size(words) AS words", f"inline({bigrams_expr})"
        )
    )
    positions = materialize(
        _find_bigram_positions(index, bigrams.select("pair").distinct())
    )

    bigram_counts = lookup_join(
        bigrams, positions.groupBy("pair").count(), "pair", "left"
    )
    rarest_bigrams = bigram_counts.groupBy("phrase", "words").agg(
        expr("min(struct(nvl(count, 0), shift, pair)) AS rarest")
    )
    anchors = lookup_join(
        positions,
        rarest_bigrams.select("phrase", "words", "rarest.shift", "rarest.pair"),
        "pair",
    )
    candidates = anchors.selectExpr(
        "phrase", "words", "id", "doc_length", "position - shift AS start"
    )

    # Checking every second bigram plus the last one is enough to cover all words in the phrase.
    covering_bigrams = bigrams.filter(
        "words > 2 AND (shift % 2 = 0 OR shift = words - 2)"
    ).drop("words")
    expected_positions = (
        candidates.filter("words > 2")
        .join(covering_bigrams, "phrase")
        .withColumn("position", expr("start + shift"))
    )
    match_counts = (
        expected_positions.join(positions, ["id", "position", "pair"], "left_semi")
        .groupBy(candidates.columns)
        .count()
    )
    full_matches = (
        match_counts.filter("count = (words + 1) DIV 2")
        .drop("count")
        .union(candidates.filter("words = 2"))
    )
    postings = full_matches.groupBy(
        col("phrase").alias("term"), "id", "doc_length"
    ).agg(count("*").alias("tf"))
    return postings.select("term", "id", "tf", "doc_length")


def _find_bigram_positions(index: SearchIndex, bigrams: DataFrame) -> DataFrame:
    """Find every ``id`` and ``position`` where one of the bigrams occurs, reading only their first words' postings."""
    first_words = bigrams.selectExpr("substring_index(pair, ' ', 1) AS term").join(
        index.vocabulary, "term"
    )
    term_positions = lookup_query_postings(index, first_words).select(
        "term", "id", "doc_length", inline("places")
    )
    bigram_positions = term_positions.selectExpr(
        "term || ' ' || following AS pair", "id", "position", "doc_length"
    )
    return lookup_join(bigram_positions, bigrams, "pair", "left_semi")
