"""Streaming jobs for review indexing and question context retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketloop.functions.text import is_blank, strip
from marketloop.operators import corpus, logs
from marketloop.operators.prompts import with_context
from marketloop.operators.retrieval import top_hits
from marketloop.plans.advisor import BLANK_QUESTIONS_TABLE
from marketloop.plans.indexing import StoredIndex
from marketloop.sources.bucketed import BucketedSnapshot
from marketloop.sources.keyed import KeyedTable
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store
from marketloop.streaming.runner import start_foreach_batch
from marketloop.streaming.state import InsertTarget, start_deduplicated_inserts

REVIEW_CORPUS = "review_corpus"
QUESTION_CONTEXTS = "question_contexts"
QUESTION_INSERTS = "question_inserts"
CONTEXT_SCHEMA = "call_id bigint, question string, hit_count int, context string"


def _get_review_corpus_table(store: Store) -> KeyedTable:
    return KeyedTable(store[REVIEW_CORPUS], "id", newest_by="line_no")


def index_reviews(
    raw_reviews: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert new and edited reviews as documents, keeping the highest ``line_no`` regardless of arrival order."""

    def render_documents(reviews_df: DataFrame) -> DataFrame:
        return corpus.render_reviews(corpus.get_latest_reviews(reviews_df))

    corpus_table = _get_review_corpus_table(store).create(
        render_documents(raw_reviews).schema
    )
    return start_foreach_batch(
        raw_reviews,
        store,
        REVIEW_CORPUS,
        lambda batch_df, _: corpus_table.upsert(render_documents(batch_df)),
        every,
    )


def read_indexed_reviews(store: Store) -> DataFrame:
    """Read the current documents written by :func:`index_reviews`."""
    return _get_review_corpus_table(store).read().drop("line_no")


def serve_questions(
    calls_df: DataFrame,
    store: Store,
    documents: BucketedSnapshot,
    stored_index: StoredIndex,
    every: str | None = None,
) -> StreamingQuery:
    """Append search context for each advisor question to ``question_contexts``, once per ``call_id``.

    Each batch reads the vocabulary, the postings for its query terms and the buckets that contain its hits;
    see :func:`marketloop.plans.indexing.bucket_documents`. Processed call IDs are tracked in the state store.
    """
    index = stored_index.open()
    store[QUESTION_CONTEXTS].create(CONTEXT_SCHEMA)

    def retrieve_context(batch_df: DataFrame) -> DataFrame:
        questions_df = materialize(
            logs.questions(batch_df).select("call_id", "question")
        )
        hits_df = top_hits(index, questions_df)
        return with_context(questions_df, hits_df, documents.holding(hits_df))

    is_advisor_call = col("kind") == "advisor"
    is_blank_question = is_blank(strip("question"))
    targets = [
        InsertTarget(
            QUESTION_CONTEXTS,
            "call_id",
            is_advisor_call & ~is_blank_question,
            retrieve_context,
        ),
        InsertTarget(
            BLANK_QUESTIONS_TABLE,
            "call_id",
            is_advisor_call & is_blank_question,
            logs.blank_questions,
        ),
    ]
    return start_deduplicated_inserts(calls_df, store, QUESTION_INSERTS, targets, every)
