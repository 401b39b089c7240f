"""Analyst jobs: answer business questions and append them to the result log, which enriches later advisor prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloop.operators import logs
from marketloop.operators.analyst import (
    AnalystAnswers,
    answer_business_questions,
    to_json_replies,
)
from marketloop.operators.loading import ORDER_TABLES
from marketloop.plans.sync import INSIGHTS
from marketloop.sources.datasets import create_local_df
from marketloop.sources.outbox import get_result_outbox
from marketloop.sources.store import Store

ANSWERS_TABLE = "analyst_answers"
FIGURES_TABLE = "analyst_figures"


def append_results(store: Store, calls: DataFrame) -> int:
    """Log the analyst calls with a successful recorded reply, and return the number of new entries."""
    return get_result_outbox(store).append(logs.build_result_entries(calls))


def store_answers(store: Store, answers: AnalystAnswers) -> None:
    """Write each new call's figures before its answer, so that a stored answer always has its figures."""
    store[FIGURES_TABLE].append_missing(answers.figures, "call_id")
    store[ANSWERS_TABLE].append_missing(answers.texts, "call_id")


def answer_and_write_back(
    transactional: Store,
    analytical: Store,
    calls: DataFrame,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Answer the analyst calls from the analytical store, log those that have an answer, and return all answers.

    The answers and their figures are also written to the analytical store. Without ``categories`` (``product_id``,
    ``category``), questions about a category are not answered.
    """
    spark = analytical.spark
    if categories is None:
        categories = create_local_df(spark, [], "product_id string, category string")
    insights_replica = analytical[INSIGHTS]
    insights = (
        insights_replica.read()
        if insights_replica.exists()
        else create_local_df(spark, [], "agent_name string, created_at timestamp")
    )
    orders, items, payments = (analytical[name].read() for name in ORDER_TABLES)

    questions = logs.questions(calls, "analyst").drop("reply")
    answers = answer_business_questions(
        questions, orders, items, payments, categories, insights
    )
    store_answers(analytical, answers)
    append_results(
        transactional, questions.join(to_json_replies(answers.texts), "call_id")
    )
    return answers.texts
