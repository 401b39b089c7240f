"""Queries for payment methods, installments and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import payments
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.loading import (
    LOAD_ORDER_ITEMS_SQL,
    LOAD_ORDERS_SQL,
    LOAD_PAYMENTS_SQL,
)


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, value and installment statistics by payment method."""
    return payments.payment_analysis(QueryInputs(spark, data_dir).payments())


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage breakdown of payments by method and number of installments."""
    return payments.payment_distribution(QueryInputs(spark, data_dir).payments())


def payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly payment method mix and its month-over-month change."""
    inputs = QueryInputs(spark, data_dir)
    return payments.payment_trend(inputs.orders(), inputs.valid_payments())


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose total payments differ from their item prices plus freight."""
    inputs = QueryInputs(spark, data_dir)
    return payments.payment_reconciliation(
        inputs.orders(), inputs.valid_items(), inputs.valid_payments()
    )


PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_type, count(*) AS transaction_count, sum(payment_value)::DOUBLE AS total_value,
       total_value / transaction_count AS avg_value, avg(payment_installments) AS avg_installments,
       max(payment_installments) AS max_installments
FROM ({LOAD_PAYMENTS_SQL}) GROUP BY payment_type"""

PAYMENT_DISTRIBUTION_SQL = f"""
SELECT payment_type, payment_installments, count(*) AS transaction_count, sum(payment_value)::DOUBLE AS total_value,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS pct_of_type,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM ({LOAD_PAYMENTS_SQL}) GROUP BY 1, 2"""

PAYMENT_TREND_SQL = f"""
SELECT month, payment_type, count(*) AS transaction_count, sum(payment_value)::DOUBLE AS total_value,
       avg(payment_installments) AS avg_installments,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS pct_of_month,
       count(*) - lag(count(*)) OVER (PARTITION BY payment_type ORDER BY month) AS count_change
FROM ({LOAD_PAYMENTS_SQL})
JOIN (SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM ({LOAD_ORDERS_SQL})) USING (order_id)
WHERE month IS NOT NULL GROUP BY 1, 2"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT order_id, order_status, coalesce(i.n, 0) AS item_count, coalesce(i.total, 0)::DOUBLE AS billed,
       coalesce(p.n, 0) AS payment_count, coalesce(p.total, 0)::DOUBLE AS paid,
       (coalesce(p.total, 0) - coalesce(i.total, 0))::DOUBLE AS difference
FROM ({LOAD_ORDERS_SQL})
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price + freight_value) AS total
           FROM ({LOAD_ORDER_ITEMS_SQL}) GROUP BY 1) i USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS total
           FROM ({LOAD_PAYMENTS_SQL}) GROUP BY 1) p USING (order_id)
WHERE difference <> 0"""
