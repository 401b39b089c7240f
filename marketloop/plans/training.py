"""Train each model on the records before a cutoff date and score the remaining records."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from marketloop.functions.dates import utc_date
from marketloop.models.late_delivery import (
    LateDeliveryModel,
    aggregate_shipments,
    with_late_label,
)
from marketloop.models.learning import area_under_roc
from marketloop.models.opportunity_win import OpportunityWinModel
from marketloop.models.review_score import ReviewScoreModel, with_valid_score
from marketloop.models.signal_type import SignalTypeModel
from marketloop.operators.corpus import get_latest_reviews
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import last_per_key
from marketloop.session import run_concurrently
from marketloop.sources.scratch import materialize, materialize_with_metrics
from marketloop.sources.store import Store

logger = logging.getLogger(__name__)

LATE_DELIVERY_MODEL = "late_delivery_model"


def _train_test_split(df: DataFrame, is_train: Column) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets. Rows where ``is_train`` is false or null go to the test set."""
    return df.filter(is_train), df.filter(~is_train.eqNullSafe(True))


def predict_late_deliveries(
    store: Store,
    orders: DataFrame,
    items: DataFrame,
    raw_products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on delivered orders purchased before ``cutoff``, score the rest, and save the model with its test metrics."""
    labeled, shipments = run_concurrently(
        store.spark,
        materialize,
        [with_late_label(orders), aggregate_shipments(items, raw_products)],
    )
    train_df, test_df = _train_test_split(
        labeled, utc_date("order_purchase_timestamp") < cutoff
    )
    model = LateDeliveryModel.fit(train_df, shipments)
    predictions, metrics = materialize_with_metrics(
        model.score(test_df, shipments).select(
            "order_id", "is_late", "late_probability"
        ),
        orders=count("*"),
        brier_score=expr("avg(pow(late_probability - double(is_late), 2))"),
    )
    metrics["area_under_roc"] = area_under_roc(
        predictions, "late_probability", "is_late"
    )
    model.save(store[LATE_DELIVERY_MODEL], metrics)
    logger.info("Late delivery model on orders from %s: %s", cutoff, metrics)
    return predictions


def predict_review_scores(
    raw_reviews: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the scored reviews of orders purchased before ``cutoff`` and predict scores for the remaining reviews."""
    purchases = orders.select(
        "order_id", utc_date("order_purchase_timestamp").alias("purchase_date")
    )
    reviews = materialize(
        lookup_join(
            with_valid_score(get_latest_reviews(raw_reviews)),
            purchases,
            "order_id",
            "left",
        )
    )
    train_df, test_df = _train_test_split(
        reviews, isnotnull("score") & (col("purchase_date") < cutoff)
    )
    return (
        ReviewScoreModel.fit(train_df)
        .score(test_df)
        .select("id", "score", "predicted_score")
    )


def predict_wins(opportunities: DataFrame, cutoff: date) -> DataFrame:
    """Train on opportunities won or lost before ``cutoff`` and score the latest record of each remaining opportunity."""
    latest_records = last_per_key(opportunities, "id", "seq")
    train_df, test_df = _train_test_split(
        latest_records, expr("status <> 'open'") & (col("close_date") < cutoff)
    )
    predictions = OpportunityWinModel.fit(train_df).score(test_df)
    return predictions.select(
        "id", "status", "estimated_value", "win_probability", "expected_value"
    )


def predict_signal_types(texts: DataFrame, cutoff: date) -> DataFrame:
    """Train on the reviewed texts sent before ``cutoff`` and predict the signal type of the remaining texts."""
    train_df, test_df = _train_test_split(
        texts, isnotnull("reviewed_type") & (utc_date("sent_at") < cutoff)
    )
    return (
        SignalTypeModel.fit(train_df)
        .score(test_df)
        .select("seq", "reviewed_type", "predicted_type", "confidence")
    )
