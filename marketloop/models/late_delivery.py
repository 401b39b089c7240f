"""Predict which orders will miss their estimated delivery date, using only features known at purchase time.

The model is a logistic regression on promised lead time, shipment size and the sellers' historical delivery speed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr

from marketloop.models.learning import materialize_training_set
from marketloop.operators.corpus import build_product_catalogue
from marketloop.operators.delivery import is_delivered, is_on_time
from marketloop.operators.joins import lookup_join
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Table

# Smoothing prior: a seller's mean delay is shrunk towards the global mean by adding this many average orders.
PRIOR_ORDERS = 10
REG_PARAM = 1e-3


def _log_days_sql(column: str) -> str:
    return f"ln(1 + greatest(unix_seconds({column}) - unix_seconds(order_purchase_timestamp), 0) / 86400)"


FEATURES = {
    "promised_days": _log_days_sql("order_estimated_delivery"),
    "units": "ln(1 + nvl(units, 0))",
    "heaviest": "nvl(heaviest, 0)",
    "mean_weight": "nvl(mean_weight, 0)",
    "weight_unknown": "double(heaviest IS NULL)",
    "freight": "nvl(freight, 0)",
    "mean_pace": "nvl(mean_pace, 0)",
    "slowest_pace": "nvl(slowest_pace, 0)",
}


def with_late_label(orders: DataFrame) -> DataFrame:
    """Keep delivered orders with non-null purchase, estimated and actual delivery times, and add ``is_late``."""
    timestamp_cols = [
        "order_purchase_timestamp",
        "order_estimated_delivery",
        "order_delivered_timestamp",
    ]
    return (
        orders.filter(is_delivered())
        .dropna(subset=timestamp_cols)
        .withColumn("is_late", ~is_on_time())
    )


def aggregate_shipments(items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate items per order and seller into a unit count and log-scaled weight and freight."""
    grams_sql = "try_cast(product_weight_g AS decimal(12, 2))"
    weights = build_product_catalogue(raw_products, None).selectExpr(
        "product_id", f"ln(if({grams_sql} > 0, {grams_sql}, NULL)) AS weight"
    )
    items_with_weight = lookup_join(items, weights, "product_id", "left")
    return items_with_weight.groupBy("order_id", "seller_id").agg(
        expr("count(*) AS units"),
        expr("max(weight) AS heaviest"),
        expr("avg(weight) AS mean_weight"),
        expr("avg(ln(1 + greatest(freight_value, 0))) AS freight"),
    )


@dataclass(frozen=True)
class LateDeliveryModel:
    """Regression weights, plus each seller's ``past_orders`` and total ``delay`` relative to the global mean."""

    intercept: float
    weights: dict[str, float]
    sellers: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, shipments: DataFrame) -> LateDeliveryModel:
        """Fit on orders from :func:`with_late_label` and their shipments from :func:`aggregate_shipments`."""
        with_duration = history.withColumn(
            "took", expr(_log_days_sql("order_delivered_timestamp"))
        )
        with_duration, metrics = materialize_training_set(
            with_duration, usual=avg("took"), late=count_if("is_late")
        )
        delays = with_duration.select(
            "order_id", (col("took") - (metrics["usual"] or 0.0)).alias("own_delay")
        )
        shipment_delays = lookup_join(shipments, delays, "order_id")
        seller_stats = shipment_delays.groupBy("seller_id").agg(
            count("*").alias("past_orders"), F.sum("own_delay").alias("delay")
        )
        seller_stats = materialize(seller_stats)
        if metrics["late"] in (0, metrics["size"]):
            return cls(
                math.log(
                    (metrics["late"] + 1) / (metrics["size"] - metrics["late"] + 1)
                ),
                {},
                seller_stats,
            )

        # Leave-one-out encoding: exclude an order's own delay from its sellers' stats, as it would be for a new order.
        pace = expr(f"(delay - own_delay) / (past_orders - 1 + {PRIOR_ORDERS})")
        featurized = _build_features(
            with_duration,
            lookup_join(shipment_delays, seller_stats, "seller_id").withColumn(
                "pace", pace
            ),
        )
        features = array_to_vector(array(*map(expr, FEATURES.values())))
        examples = materialize(
            featurized.select(
                features.alias("features"), expr("double(is_late) AS label")
            )
        )
        model = LogisticRegression(regParam=REG_PARAM, maxIter=30, tol=1e-4).fit(
            examples
        )
        return cls(
            model.intercept,
            dict(zip(FEATURES, model.coefficients.toArray().tolist())),
            seller_stats,
        )

    def score(self, orders: DataFrame, shipments: DataFrame) -> DataFrame:
        """Add ``late_probability`` to orders. Unseen sellers and orders without items default to the average pace."""
        pace = expr(f"nvl(delay / (past_orders + {PRIOR_ORDERS}), 0)")
        featurized = _build_features(
            orders,
            lookup_join(shipments, self.sellers, "seller_id", "left").withColumn(
                "pace", pace
            ),
        )
        logit_terms = [
            f"{self.intercept!r}D",
            *(
                f"{weight!r}D * {FEATURES[name]}"
                for name, weight in self.weights.items()
            ),
        ]
        return featurized.selectExpr(
            *orders.columns,
            f"1 / (1 + exp(-({' + '.join(logit_terms)}))) AS late_probability",
        )

    def save(self, table: Table, quality: dict | None = None) -> None:
        """Save the seller stats, weights and optional evaluation metrics as a single table version."""
        table.replace(
            self.sellers,
            {"intercept": self.intercept, "weights": self.weights, "quality": quality},
        )

    @classmethod
    def load(cls, table: Table) -> LateDeliveryModel:
        """Load the most recently saved model from the table."""
        version = table.version()
        seller_stats = table.read(list(version.parts))
        return cls(version.notes["intercept"], version.notes["weights"], seller_stats)


def _build_features(orders: DataFrame, shipments_with_pace: DataFrame) -> DataFrame:
    order_features = shipments_with_pace.groupBy("order_id").agg(
        expr("sum(units) AS units"),
        expr("max(heaviest) AS heaviest"),
        expr("avg(mean_weight) AS mean_weight"),
        expr("avg(freight) AS freight"),
        expr("sum(pace * units) / sum(units) AS mean_pace"),
        expr("max(pace) AS slowest_pace"),
    )
    return orders.join(order_features, "order_id", "left")
