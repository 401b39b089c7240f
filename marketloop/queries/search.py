"""Document retrieval, reranking and evaluation for the advisor's questions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import (
    assessment,
    facets,
    prompts,
    retrieval,
    semantics,
    subjects,
)
from marketloop.operators.corpus import DocumentFilter
from marketloop.operators.joins import lookup_join
from marketloop.operators.postings import SearchIndex
from marketloop.plans.indexing import bucket_documents
from marketloop.plans.relevance import LabeledSearch
from marketloop.queries.agents import QUESTIONS_SQL
from marketloop.queries.corpus import (
    CORPUS_SQL,
    LOW_SCORED_REVIEWS,
    SEARCH_POSTINGS_SQL,
)
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.loading import VALID_ITEMS_SQL
from marketloop.session import run_concurrently
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store

# Train/test split: the reranker is trained on labels before this date and evaluated on questions labeled later.
GRADES_CUTOFF = date(2024, 11, 1)


def search_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per question by BM25 score."""
    inputs = QueryInputs(spark, data_dir)
    return retrieval.top_hits(SearchIndex.of(inputs.documents()), inputs.questions())


def approx_search_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top ten documents per question, retrieving candidates by its rarest terms only."""
    inputs = QueryInputs(spark, data_dir)
    return retrieval.approximate_top_hits(
        SearchIndex.of(inputs.documents()), inputs.questions()
    )


def filtered_search(
    spark: SparkSession, data_dir: str, wanted: DocumentFilter = LOW_SCORED_REVIEWS
) -> DataFrame:
    """Return each question's top ten hits that match a filter (default: low-scored reviews), with their ``score``."""
    questions, documents, index = QueryInputs(spark, data_dir).searchable()
    filtered_docs = documents.filter(wanted.condition()).select("id", "score")
    hits = retrieval.top_hits(index, questions, among=filtered_docs)
    return lookup_join(hits, filtered_docs, "id").select(*hits.columns, "score")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching documents by question and category."""
    questions, documents, index = QueryInputs(spark, data_dir).searchable()
    return facets.compute_facet_counts(index, questions, documents)


def search_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's hits as LLM context, reading only the buckets that contain those documents."""
    questions, documents, index = QueryInputs(spark, data_dir).searchable()
    tasks = [
        lambda: retrieval.top_hits(index, questions),
        lambda: bucket_documents(Store.temporary(spark), documents),
    ]
    hits, corpus = run_concurrently(spark, lambda task: task(), tasks)
    return prompts.with_context(questions, hits, corpus.holding(hits)).select(
        "call_id", "hit_count", "context"
    )


def semantic_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's top ten keyword hits by semantic similarity to the question."""
    inputs = QueryInputs(spark, data_dir)
    questions = materialize(inputs.questions())
    index = SearchIndex.of(inputs.documents())
    return semantics.semantic_rerank(
        index, questions, retrieval.top_hits(index, questions)
    )


def search_quality(
    spark: SparkSession, data_dir: str, reranked: bool = False
) -> DataFrame:
    """Compute ranking metrics per question against the relevance labels, optionally after semantic reranking."""
    inputs = QueryInputs(spark, data_dir)
    calls, documents, index = inputs.searchable()
    questions = assessment.deduplicate_questions(calls)
    hits = retrieval.top_hits(index, questions)
    if reranked:
        hits = semantics.semantic_rerank(index, questions, hits)
    relevant_docs = assessment.get_relevant_documents(
        inputs["relevance_labels"], documents
    )
    return assessment.compute_ranking_metrics(questions, hits, relevant_docs)


def product_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive terms per reviewed product, such as its brand and its name in each language."""
    inputs = QueryInputs(spark, data_dir)
    documents = materialize(inputs.documents())
    return subjects.product_subjects(
        SearchIndex.of(documents), inputs.product_links(documents)
    )


def linked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per question, expanding reviews with the purchased product's subject terms."""
    inputs = QueryInputs(spark, data_dir)
    questions, documents, index = inputs.searchable()
    return retrieval.top_hits(
        subjects.expand_index_with_subjects(index, inputs.product_links(documents)),
        questions,
    )


def learnt_rerank(
    spark: SparkSession, data_dir: str, cutoff: date = GRADES_CUTOFF
) -> DataFrame:
    """Return each question's top ten linked hits by predicted grade, training on labels from before ``cutoff``."""
    calls, labeled_search = _build_labeled_search(QueryInputs(spark, data_dir), cutoff)
    return labeled_search.hits(calls)


def ranking_comparison(
    spark: SparkSession, data_dir: str, cutoff: date = GRADES_CUTOFF
) -> DataFrame:
    """Compare the keyword, linked and learned rankings on questions first labeled on or after ``cutoff``."""
    calls, labeled_search = _build_labeled_search(QueryInputs(spark, data_dir), cutoff)
    return labeled_search.comparison(calls)


def _build_labeled_search(
    inputs: QueryInputs, cutoff: date
) -> tuple[DataFrame, LabeledSearch]:
    calls, documents, index = inputs.searchable()
    return calls, LabeledSearch(
        documents,
        index,
        inputs.product_links(documents),
        inputs["relevance_labels"],
        cutoff,
    )


SIZED_POSTINGS_SQL = f"""
SELECT *, (SELECT count(*) FROM ({CORPUS_SQL})) AS n, sum(tf) OVER () AS tokens FROM ({SEARCH_POSTINGS_SQL})"""

# SQL fragment: must follow a WITH clause that defines the postings as a CTE named "sized".
RELEVANCE_SQL = rf"""
     asked AS (SELECT DISTINCT call_id, unnest(regexp_extract_all(lower(question), '[\pL\pN]+')) AS term
               FROM ({QUESTIONS_SQL}))
SELECT call_id, id,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / (tokens / n))))
           AS relevance
FROM asked JOIN sized USING (term) GROUP BY call_id, id"""

MATCHES_SQL = f"WITH sized AS MATERIALIZED ({SIZED_POSTINGS_SQL}), {RELEVANCE_SQL}"

HIT_RANK = "(row_number() OVER (PARTITION BY call_id ORDER BY round(relevance, 6) DESC, id))::INTEGER AS hit_rank"

SEARCH_TOPK_SQL = f"SELECT call_id, {HIT_RANK}, id, relevance FROM ({MATCHES_SQL}) QUALIFY hit_rank <= 10"

PRODUCT_LINKS_SQL = f"""
WITH main AS (SELECT order_id, product_id FROM ({VALID_ITEMS_SQL}) GROUP BY order_id, product_id
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sum(price) DESC, product_id) = 1),
     known AS MATERIALIZED (SELECT id FROM ({CORPUS_SQL})),
     reviewed AS (SELECT left(sha256('review|' || coalesce(review_id, '') || '|' || order_id), 32) AS id, product_id
                  FROM raw_reviews JOIN main USING (order_id)),
     indexed AS (FROM reviewed SEMI JOIN known USING (id))
FROM (FROM indexed UNION SELECT left(sha256('product|' || product_id), 32), product_id FROM indexed)
SEMI JOIN known USING (id)"""

PRODUCT_SUBJECTS_SQL = f"""
WITH linked AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS document_count FROM ({PRODUCT_LINKS_SQL})),
     counted AS (SELECT product_id, term, document_count, document_count::DOUBLE * df / n AS expected,
                        count(*) AS mentions
                 FROM linked JOIN ({SIZED_POSTINGS_SQL}) USING (id) GROUP BY ALL)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(evidence, 6) DESC, term))::INTEGER AS subject_rank,
       term, mentions, document_count, evidence
FROM (SELECT *, mentions * ln(mentions / expected) - mentions + expected AS evidence FROM counted)
WHERE mentions > expected AND evidence >= 4 QUALIFY subject_rank <= 5"""

LINKED_POSTINGS_SQL = f"""
WITH own AS MATERIALIZED ({SIZED_POSTINGS_SQL}),
     inherited AS (SELECT term, id, 0.5::DOUBLE AS tf
                   FROM ({PRODUCT_LINKS_SQL}) JOIN ({PRODUCT_SUBJECTS_SQL}) USING (product_id))
SELECT *, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT term, id, sum(tf) AS tf FROM (FROM inherited UNION ALL SELECT term, id, tf FROM own) GROUP BY term, id)
JOIN (SELECT DISTINCT id, doc_length, n, tokens FROM own) USING (id)"""

LINKED_SEARCH_SQL = f"""
SELECT call_id, {HIT_RANK}, id, relevance FROM (WITH sized AS MATERIALIZED ({LINKED_POSTINGS_SQL}), {RELEVANCE_SQL})
QUALIFY hit_rank <= 10"""

FILTERED_SEARCH_SQL = f"""
SELECT call_id, {HIT_RANK}, id, relevance, score FROM ({MATCHES_SQL}) JOIN ({CORPUS_SQL}) USING (id)
WHERE doc_type = 'review' AND score BETWEEN 1 AND 2 QUALIFY hit_rank <= 10"""

SEARCH_FACETS_SQL = f"""
SELECT call_id, category, count(*) AS doc_count FROM ({MATCHES_SQL}) JOIN ({CORPUS_SQL}) USING (id) GROUP BY 1, 2"""

SEARCH_CONTEXT_SQL = rf"""
SELECT call_id, count(hit)::INTEGER AS hit_count,
       coalesce(string_agg(hit, E'\n---\n' ORDER BY hit_rank), 'No relevant documents found.') AS context
FROM ({QUESTIONS_SQL})
LEFT JOIN (SELECT call_id, hit_rank,
                  printf(E'[%s] %s | category=%s | score=%.1f\n%s', doc_type, title, category, score, content) AS hit
           FROM ({SEARCH_TOPK_SQL}) JOIN ({CORPUS_SQL}) USING (id)) USING (call_id)
GROUP BY call_id"""

SEARCH_QUALITY_SQL = f"""
WITH asked AS (SELECT lower(question) AS question, min(call_id) AS call_id, count(*) AS call_count
               FROM ({QUESTIONS_SQL}) GROUP BY 1),
     graded AS (SELECT question, document_id AS id, arg_max(grade, label_id) AS grade FROM relevance_labels
                WHERE grade IS NOT NULL GROUP BY ALL),
     relevant AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY grade DESC) AS ideal_rank
                  FROM graded WHERE grade > 0 AND id IN (SELECT id FROM ({CORPUS_SQL}))),
     hits AS MATERIALIZED ({SEARCH_TOPK_SQL})
SELECT question, call_count, count(*) AS relevant_count,
       (SELECT count(*) FROM hits WHERE call_id = asked.call_id)::INTEGER AS hit_count,
       count(hit_rank)::INTEGER AS relevant_hits, count(hit_rank) / count(*) AS recall,
       coalesce(1 / min(hit_rank), 0) AS reciprocal_rank,
       coalesce(sum(grade / log2(hit_rank + 1)), 0) / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10)
           AS ndcg
FROM asked JOIN relevant USING (question) LEFT JOIN hits USING (call_id, id)
GROUP BY question, call_count, asked.call_id"""
