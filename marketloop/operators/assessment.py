"""Evaluate search rankings against graded relevance judgments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, lower, max_by

from marketloop.operators.ordering import top_n_per_group
from marketloop.operators.ranking import RANK_DECIMALS
from marketloop.operators.retrieval import HITS_PER_QUESTION
from marketloop.sources.scratch import materialize


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Return one row per lower-cased ``question``, with its first ``call_id`` and its ``call_count``."""
    by_question = questions.groupBy(lower("question").alias("question"))
    return materialize(
        by_question.agg(
            F.min("call_id").alias("call_id"), count("*").alias("call_count")
        )
    )


def get_relevant_documents(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``question``, ``id`` and ``grade`` for the corpus documents whose latest grade is above 0."""
    grouped_labels = labels.filter("grade IS NOT NULL").groupBy(
        "question", col("document_id").alias("id")
    )
    latest_grades = grouped_labels.agg(
        max_by("grade", "label_id").alias("grade")
    ).filter("grade > 0")
    return materialize(latest_grades.join(documents.select("id"), "id", "left_semi"))


def compute_ranking_metrics(
    questions: DataFrame, hits: DataFrame, relevant_docs: DataFrame
) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG for each question that has relevant documents.

    ``questions`` is the output of :func:`deduplicate_questions`, and ``hits`` is any ranking with ``call_id``,
    ``hit_rank`` and ``id``. A hit's gain is its grade, and the ideal ranking is cut off at ``HITS_PER_QUESTION``.
    All three metrics are 0 if no hit is relevant.
    """
    dcg_sql = "sum(grade / log2(hit_rank + 1))"
    relevant_counts = relevant_docs.groupBy("question").agg(
        count("*").alias("relevant_count")
    )
    ideal_ranking = top_n_per_group(
        relevant_docs, "question", [desc("grade")], HITS_PER_QUESTION, "hit_rank"
    )
    ideal_dcg = ideal_ranking.groupBy("question").agg(expr(f"{dcg_sql} AS ideal_gain"))
    graded_hits = questions.join(hits, "call_id", "left").join(
        relevant_docs, ["question", "id"], "left"
    )
    hit_stats = graded_hits.groupBy("question", "call_count").agg(
        expr("int(count(hit_rank)) AS hit_count"),
        expr("int(count(grade)) AS relevant_hits"),
        expr("min(hit_rank) FILTER (WHERE grade > 0) AS first_relevant"),
        expr(f"{dcg_sql} AS gain"),
    )
    return (
        hit_stats.join(relevant_counts, "question")
        .join(ideal_dcg, "question")
        .selectExpr(
            "question",
            "call_count",
            "relevant_count",
            "hit_count",
            "relevant_hits",
            "relevant_hits / relevant_count AS recall",
            "nvl(1 / first_relevant, 0) AS reciprocal_rank",
            "nvl(gain / ideal_gain, 0) AS ndcg",
        )
    )


def compare_rankings(
    metrics_by_ranking: Mapping[str, DataFrame], baseline: str
) -> DataFrame:
    """Average the :func:`compute_ranking_metrics` output of each named ranking over the same questions.

    ``step`` numbers the rankings in input order. ``ndcg_gain`` is the mean nDCG improvement over ``baseline``, and
    ``gain_error`` is its standard error, null for a single question. Both use paired per-question differences to
    control for question difficulty. The result is empty if there are no questions.
    """
    labelled_metrics = (
        metrics.withColumns({"step": lit(step), "ranking": lit(name)})
        for step, (name, metrics) in enumerate(metrics_by_ranking.items())
    )
    paired = reduce(DataFrame.union, labelled_metrics).join(
        metrics_by_ranking[baseline].selectExpr("question", "ndcg AS bar"), "question"
    )
    return (
        paired.withColumn("gain", expr("ndcg - bar"))
        .groupBy("step", "ranking")
        .agg(
            count("*").alias("question_count"),
            *(
                avg(metric).alias(metric)
                for metric in ("recall", "reciprocal_rank", "ndcg")
            ),
            expr("avg(gain) AS ndcg_gain"),
            expr("stddev(gain) / sqrt(count(*)) AS gain_error"),
            expr(f"count_if(round(gain, {RANK_DECIMALS}) > 0) AS better_count"),
            expr(f"count_if(round(gain, {RANK_DECIMALS}) < 0) AS worse_count"),
        )
    )
