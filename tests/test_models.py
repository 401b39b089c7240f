"""Test the models for held-out accuracy, data leakage and fallbacks when training data is insufficient."""

from datetime import date

import numpy as np
import pytest

from marketloop.models.late_delivery import LateDeliveryModel, aggregate_shipments
from marketloop.models.opportunity_win import OpportunityWinModel
from marketloop.models.review_score import ReviewScoreModel
from marketloop.models.signal_type import SignalTypeModel
from marketloop.operators import loading
from marketloop.operators.corpus import get_latest_reviews
from marketloop.operators.opportunities import flatten
from marketloop.plans import training
from marketloop.queries import predictions
from marketloop.queries.inputs import QueryInputs
from tests import records
from tests.support import column, rows, table


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_late_delivery_model_meets_auc_threshold(spark, data_dir):
    scored = predictions.late_delivery_model(spark, data_dir("sf0.01")).toPandas()
    assert scored.order_id.is_unique and scored.late_probability.between(0, 1).all()
    assert area_under_roc(scored.is_late, scored.late_probability) > 0.85


def test_saved_delivery_model_reproduces_scores_from_purchase_time_features(
    spark, store, data_dir
):
    inputs = QueryInputs(spark, data_dir("sf0.001"))
    orders_df = inputs.orders()
    items_df = inputs.valid_items()
    products_df = inputs["raw_products"]
    scored_df = training.predict_late_deliveries(
        store, orders_df, items_df, products_df, date(2024, 7, 1)
    )
    saved_model = store[training.LATE_DELIVERY_MODEL]
    assert saved_model.version().notes["quality"]["area_under_roc"] > 0.7

    holdout_df = orders_df.join(scored_df, "order_id")
    purchase_time_df = holdout_df.select(
        "order_id", "order_purchase_timestamp", "order_estimated_delivery"
    )
    rescored_df = LateDeliveryModel.load(saved_model).score(
        purchase_time_df, aggregate_shipments(items_df, products_df)
    )
    expected = column(scored_df, "late_probability", "order_id")
    assert column(rescored_df, "late_probability", "order_id") == pytest.approx(
        expected
    )


def test_review_score_model_beats_mean_baseline(spark, data_dir):
    scored = predictions.review_score_model(spark, data_dir("sf0.01")).toPandas()
    assert (
        scored.id.is_unique
        and scored.predicted_score.between(1, 5).all()
        and scored.score.isna().any()
    )
    assert (
        np.sqrt(((scored.predicted_score - scored.score) ** 2).mean())
        < 0.8 * scored.score.std()
    )


def test_opportunity_win_model_meets_auc_threshold(spark, data_dir):
    scored = predictions.opportunity_win_model(spark, data_dir("sf0.1")).toPandas()
    assert scored.id.is_unique and np.allclose(
        scored.expected_value, scored.win_probability * scored.estimated_value
    )
    closed = scored[scored.status != "open"]
    assert area_under_roc(closed.status == "won", closed.win_probability) > 0.68


def test_signal_type_model_meets_accuracy_threshold(spark, data_dir):
    scored = predictions.signal_type_model(spark, data_dir("sf0.1")).toPandas()
    assert scored.seq.is_unique and scored.confidence.between(0, 1).all()
    labeled = scored.dropna()
    assert (labeled.predicted_type == labeled.reviewed_type).mean() > 0.85


def test_slow_seller_increases_late_probability(spark, store):
    def make_order(order_id, year, delivery_days):
        return {
            "order_id": order_id,
            "order_purchase_timestamp": f"{year}-01-01 00:00:00",
            "order_estimated_delivery_date": f"{year}-01-10 00:00:00",
            "order_delivered_carrier_date": f"{year}-01-{1 + delivery_days:02d} 00:00:00",
        }

    train_orders = [
        (f"{seller}-{n}", 2023, days + n % 5)
        for seller, days in (("slow", 8), ("fast", 2))
        for n in range(30)
    ]
    holdout_orders = [
        (f"{seller}-new", 2025, 1) for seller in ("fast", "slow", "unseen")
    ]
    item_rows = [
        {"order_id": key, "seller_id": key.partition("-")[0], "freight_value": "-3"}
        for key, _, _ in train_orders + holdout_orders
    ]
    scored_df = training.predict_late_deliveries(
        store,
        loading.load_orders(
            records.raw_orders(
                spark,
                *(make_order(*o) for o in train_orders + holdout_orders),
                make_order("bare", 2025, 1),
            )
        ),
        loading.parse_valid_records(
            records.raw_items(spark, *item_rows), loading.ITEMS_SPEC
        ),
        table(spark, "raw_products", [{"product_id": "p1", "product_weight_g": "NaN"}]),
        date(2024, 1, 1),
    )
    late_probability = dict(rows(scored_df, "order_id", "late_probability"))
    assert (
        late_probability["fast-new"]
        < late_probability["unseen-new"]
        < late_probability["slow-new"]
        and 0 <= late_probability["bare"] <= 1
    )


def test_text_features_drive_review_and_win_predictions_on_unseen_rows(spark):
    def make_reviews(*examples):
        review_fields = (
            {"review_score": score, "review_comment_message": text}
            for score, text in examples
        )
        review_rows = (
            {"review_id": str(n), **review} for n, review in enumerate(review_fields)
        )
        return get_latest_reviews(records.raw_reviews(spark, *review_rows))

    def make_opportunities(*examples):
        field_names = ("statecode", "notes", "estimatedvalue")
        return flatten(
            records.crm_records(
                spark, *(dict(zip(field_names, values)) for values in examples)
            )
        )

    review_model = ReviewScoreModel.fit(
        make_reviews(*[("5", "lovely lamp"), ("1", "broken lamp")] * 50)
    )
    scored_df = review_model.score(
        make_reviews(("5", "Broken rug"), ("", "📦"), ("1", "LOVELY rug"))
    )
    assert column(scored_df, "predicted_score", "line_no") == pytest.approx(
        [1, 3, 5], abs=0.5
    )

    win_model = OpportunityWinModel.fit(
        make_opportunities(
            *[(1, "budget approved", 9.0), (2, "budget frozen", 9.0)] * 50
        )
    )
    scored_df = win_model.score(
        make_opportunities(
            (1, "frozen", float("nan")), (0, None, -5.0), (2, "approved", None)
        )
    )
    assert column(scored_df, "seq", "win_probability") == [1, 2, 3]


def test_saved_text_model_reproduces_predictions(spark, tmp_path):
    # Synthetic chat messages.
    examples = [
        {"text": "we won", "reviewed_type": "wins"},
        {"text": "system down", "reviewed_type": "escalations"},
    ]
    model = SignalTypeModel.fit(table(spark, "work_texts", examples * 5))
    model.save(spark, str(tmp_path / "model"))
    unseen_df = table(
        spark,
        "work_texts",
        [{"text": "WON!"}, {"text": "down again"}, {"text": None}, {"text": ""}],
    )
    scored_rows = rows(
        SignalTypeModel.load(spark, str(tmp_path / "model")).score(unseen_df),
        "seq",
        "predicted_type",
        "confidence",
    )
    assert scored_rows == rows(
        model.score(unseen_df), "seq", "predicted_type", "confidence"
    )
    assert [row[1] for row in scored_rows[:2]] == [
        "wins",
        "escalations",
    ] and scored_rows[2][1:] == scored_rows[3][1:]


def test_models_fall_back_on_empty_or_single_label_training_data(spark, store):
    texts_df = table(spark, "work_texts", [{"text": "hello", "reviewed_type": "ip"}])
    assert column(
        SignalTypeModel.fit(texts_df.limit(0)).score(texts_df), "predicted_type"
    ) == ["others"]
    assert column(SignalTypeModel.fit(texts_df).score(texts_df), "predicted_type") == [
        "ip"
    ]

    reviews_df = get_latest_reviews(records.raw_reviews(spark, {}))
    assert column(
        ReviewScoreModel.fit(reviews_df.limit(0)).score(reviews_df), "predicted_score"
    ) == [3.0]
    assert column(
        ReviewScoreModel.fit(reviews_df).score(reviews_df), "predicted_score"
    ) == [5.0]

    opportunities_df = flatten(
        records.crm_records(spark, {"statecode": 1, "estimatedvalue": 3.0})
    )
    assert column(
        OpportunityWinModel.fit(opportunities_df).score(opportunities_df),
        "expected_value",
    ) == [2.0]

    timestamps = dict.fromkeys(
        ["order_delivered_carrier_date", "order_estimated_delivery_date"],
        "2023-01-01 00:00:00",
    )
    orders_df = loading.load_orders(records.raw_orders(spark, timestamps))
    items_df = loading.parse_valid_records(records.raw_items(spark), loading.ITEMS_SPEC)
    products_df = table(spark, "raw_products", [])
    scored_df = training.predict_late_deliveries(
        store, orders_df, items_df, products_df, date(2020, 1, 1)
    )
    assert rows(scored_df) == [("o1", False, 0.5)]


def test_signal_type_model_supports_over_100_classes(spark):
    texts_df = table(
        spark,
        "work_texts",
        3 * [{"text": f"word{n}", "reviewed_type": f"type{n}"} for n in range(101)],
    )
    model = SignalTypeModel.fit(texts_df.coalesce(1))
    assert column(
        model.score(table(spark, "work_texts", [{"text": "word100"}])), "predicted_type"
    ) == ["type100"]


def test_signal_type_model_rejects_high_cardinality_labels(spark):
    texts_df = spark.range(5000).selectExpr(
        "'hello' AS text", "concat('note ', id) AS reviewed_type"
    )
    with pytest.raises(ValueError, match="over 256 values"):
        SignalTypeModel.fit(texts_df)
