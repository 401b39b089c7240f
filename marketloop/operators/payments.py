"""Payment method analytics and reconciliation of payments against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marketloop.operators.joins import lookup_join
from marketloop.operators.sales import with_purchase_calendar
from marketloop.sources.scratch import materialize_with_metrics


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Aggregate transaction count, value and instalment statistics by payment method."""
    return payments.groupBy("payment_type").agg(
        expr("count(*) AS transaction_count"),
        expr("double(sum(payment_value)) AS total_value"),
        expr("double(sum(payment_value)) / count(*) AS avg_value"),
        expr("avg(payment_installments) AS avg_installments"),
        expr("max(payment_installments) AS max_installments"),
    )


def payment_distribution(payments: DataFrame) -> DataFrame:
    """Count payments by method and number of instalments, with percentages of the method and of all payments."""
    distribution = payments.groupBy("payment_type", "payment_installments").agg(
        expr("count(*) AS transaction_count"),
        expr("double(sum(payment_value)) AS total_value"),
    )
    distribution, metrics = materialize_with_metrics(
        distribution, payments=F.sum("transaction_count")
    )
    return distribution.withColumns(
        {
            "pct_of_type": expr(
                "100 * transaction_count / sum(transaction_count) OVER (PARTITION BY payment_type)"
            ),
            "pct_of_all": 100 * col("transaction_count") / (metrics["payments"] or 1),
        }
    )


def payment_trend(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each method's share of payments per purchase month and its count change since its last active month."""
    order_months = (
        with_purchase_calendar(orders)
        .selectExpr("order_id", "purchase_month AS month")
        .filter("month IS NOT NULL")
    )
    by_month_and_type = lookup_join(payments, order_months, "order_id").groupBy(
        "month", "payment_type"
    )
    return by_month_and_type.agg(
        expr("count(*) AS transaction_count"),
        expr("double(sum(payment_value)) AS total_value"),
        expr("avg(payment_installments) AS avg_installments"),
    ).selectExpr(
        "*",
        "100 * transaction_count / sum(transaction_count) OVER (PARTITION BY month) AS pct_of_month",
        "transaction_count - lag(transaction_count) OVER (PARTITION BY payment_type ORDER BY month) AS count_change",
    )


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments do not match their item prices plus freight to the cent.

    Items and payments are unioned and aggregated together instead of joined, which avoids join fan-out.
    """
    billed_amounts = items.selectExpr("order_id", "price + freight_value AS billed")
    paid_amounts = payments.selectExpr("order_id", "payment_value AS paid")
    entries = billed_amounts.unionByName(paid_amounts, allowMissingColumns=True)
    balances = entries.groupBy("order_id").agg(
        expr("count(billed) AS item_count"),
        expr("coalesce(sum(billed), 0) AS billed"),
        expr("count(paid) AS payment_count"),
        expr("coalesce(sum(paid), 0) AS paid"),
    )
    mismatched_orders = balances.filter("paid <> billed").join(orders, "order_id")
    return mismatched_orders.selectExpr(
        "order_id",
        "order_status",
        "item_count",
        "double(billed) AS billed",
        "payment_count",
        "double(paid) AS paid",
        "double(paid - billed) AS difference",
    )
