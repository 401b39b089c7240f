"""Train a search reranker on relevance labels from before a cutoff date and evaluate it on questions labeled later."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_remove, col, lower, split

from marketloop.functions.dates import utc_date
from marketloop.models.relevance import RelevanceModel, retrieve_candidates
from marketloop.operators.assessment import (
    compare_rankings,
    deduplicate_questions,
    compute_ranking_metrics,
    get_relevant_documents,
)
from marketloop.operators.joins import lookup_join
from marketloop.operators.postings import SearchIndex
from marketloop.operators.retrieval import HITS_PER_QUESTION, top_hits
from marketloop.operators.subjects import expand_index_with_subjects
from marketloop.session import run_concurrently
from marketloop.sources.scratch import materialize

BASELINE = "keywords"
WORD_LIST_COLUMNS = ("asked", "written")


@dataclass(frozen=True)
class LabeledSearch:
    """A corpus with its ``index``, product ``links`` and relevance ``labels``. Labels before ``cutoff`` are training data."""

    documents: DataFrame
    index: SearchIndex
    links: DataFrame
    labels: DataFrame
    cutoff: date

    def hits(self, calls: DataFrame) -> DataFrame:
        """Return each call's top hits as ranked by the trained model. Each distinct question is searched and scored once."""
        questions = deduplicate_questions(calls)
        candidates = retrieve_candidates(
            expand_index_with_subjects(self.index, self.links),
            questions,
            self.documents,
        )
        reranked = RelevanceModel.fit(self.examples(questions, candidates)).rerank(
            candidates
        )
        hits_by_question = reranked.join(
            questions.select("call_id", "question"), "call_id"
        ).drop("call_id")
        call_questions = calls.select("call_id", lower("question").alias("question"))
        return lookup_join(call_questions, hits_by_question, "question").select(
            reranked.columns
        )

    def comparison(self, calls: DataFrame) -> DataFrame:
        """Measure the gain of each ``step`` from the keyword baseline to the trained model on held-out questions."""
        questions = materialize(
            deduplicate_questions(calls).join(
                _distinct_questions(self.labels), "question", "left_semi"
            )
        )
        test_questions = materialize(
            questions.join(
                _distinct_questions(self._earlier_labels()), "question", "left_anti"
            )
        )
        candidates = retrieve_candidates(
            expand_index_with_subjects(self.index, self.links),
            questions,
            self.documents,
        )
        train_df = self.examples(questions, candidates)
        test_df = candidates.join(test_questions, "call_id", "left_semi")
        first_stage_hits = test_df.withColumnRenamed("search_rank", "hit_rank").filter(
            col("hit_rank") <= HITS_PER_QUESTION
        )
        rankers = {
            BASELINE: lambda: top_hits(self.index, test_questions),
            "product_subjects": lambda: first_stage_hits,
            "shared_words_learnt": lambda: RelevanceModel.fit(
                train_df, max_cues=0
            ).rerank(test_df),
            "word_pairs_learnt": lambda: RelevanceModel.fit(train_df).rerank(test_df),
        }
        relevant_docs = get_relevant_documents(
            self.labels.join(test_questions, "question", "left_semi"), self.documents
        )

        def evaluate_ranker(name: str) -> tuple[str, DataFrame]:
            return name, materialize(
                compute_ranking_metrics(test_questions, rankers[name](), relevant_docs)
            )

        return compare_rankings(
            dict(run_concurrently(calls.sparkSession, evaluate_ranker, rankers)),
            BASELINE,
        )

    def examples(self, questions: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build training examples for questions with a relevant document before the cutoff. Candidates ungraded by then get 0."""
        relevant_docs = get_relevant_documents(self._earlier_labels(), self.documents)
        grades = relevant_docs.join(questions, "question").select(
            "call_id", "id", "grade"
        )
        train_pairs = candidates.select("call_id", "id").join(
            grades.select("call_id").distinct(), "call_id"
        )
        labeled_pairs = train_pairs.join(grades, ["call_id", "id"], "left").fillna(
            0, ["grade"]
        )
        # Pack each token array into one string to reduce shuffle size. This is safe because tokens contain no spaces.
        packed = candidates.withColumns(
            {name: array_join(name, " ") for name in WORD_LIST_COLUMNS}
        )
        unpack_exprs = {
            name: array_remove(split(name, " "), "") for name in WORD_LIST_COLUMNS
        }
        return materialize(
            packed.join(labeled_pairs, ["call_id", "id"]).withColumns(unpack_exprs)
        )

    def _earlier_labels(self) -> DataFrame:
        return self.labels.filter(utc_date("judged_at") < self.cutoff)


def _distinct_questions(labels: DataFrame) -> DataFrame:
    return labels.select("question").distinct()
