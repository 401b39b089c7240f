"""Queries that train a model on records before a cutoff date and score the remaining records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloop.plans import training
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.store import Store


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the late-delivery probability at purchase time and the outcome for orders on or after ``cutoff``."""
    inputs = QueryInputs(spark, data_dir)
    return training.predict_late_deliveries(
        Store.temporary(spark),
        inputs.orders(),
        inputs.valid_items(),
        inputs["raw_products"],
        cutoff,
    )


def review_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict a score from the text of each review that is unscored or not known to predate ``cutoff``."""
    inputs = QueryInputs(spark, data_dir)
    return training.predict_review_scores(
        inputs["raw_reviews"], inputs.orders(), cutoff
    )


def opportunity_win_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the win probability and expected value of each opportunity not closed before ``cutoff``."""
    return training.predict_wins(QueryInputs(spark, data_dir).opportunities(), cutoff)


def signal_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict the primary signal type of each text, excluding reviewed texts sent before ``cutoff``."""
    return training.predict_signal_types(
        QueryInputs(spark, data_dir)["work_texts"], cutoff
    )
