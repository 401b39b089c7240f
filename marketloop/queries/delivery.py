"""Queries for delivery times and on-time rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import delivery
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.loading import LOAD_ORDERS_SQL


def delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and estimated delivery days and an on-time flag for each delivered order."""
    return delivery.build_delivery_facts(QueryInputs(spark, data_dir).orders())


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delivery times and the on-time percentage per purchase month."""
    return delivery.delivery_performance(QueryInputs(spark, data_dir).orders())


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance for the five most recent months."""
    return delivery.latest_delivery(delivery_performance(spark, data_dir))


def delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month changes in delivery count, average delivery time and on-time percentage."""
    return delivery.delivery_trend(delivery_performance(spark, data_dir))


def delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 delivery days per month, since averages hide the long tail."""
    return delivery.delivery_percentiles(QueryInputs(spark, data_dir).orders())


DELIVERY_FACTS_SQL = f"""
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
       (order_delivered_timestamp::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days,
       (order_estimated_delivery::DATE - order_purchase_timestamp::DATE)::INTEGER AS estimated_days,
       (order_delivered_timestamp <= order_estimated_delivery) IS TRUE AS on_time
FROM ({LOAD_ORDERS_SQL}) WHERE order_status = 'delivered'"""

DELIVERY_PERFORMANCE_SQL = f"""
SELECT month, count(*) AS deliveries, avg(delivery_days) AS avg_delivery_days,
       avg(estimated_days) AS avg_estimated_days, count(*) FILTER (on_time) AS on_time_count,
       round((on_time_count / deliveries * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS on_time_pct
FROM ({DELIVERY_FACTS_SQL}) GROUP BY month"""

LATEST_DELIVERY_SQL = (
    f"FROM ({DELIVERY_PERFORMANCE_SQL}) ORDER BY month DESC NULLS LAST LIMIT 5"
)

DELIVERY_TREND_SQL = f"""
SELECT month, deliveries, avg_delivery_days, on_time_pct, lag(month) OVER w AS previous_month,
       deliveries - lag(deliveries) OVER w AS deliveries_change,
       avg_delivery_days - lag(avg_delivery_days) OVER w AS delivery_days_change,
       round(on_time_pct - lag(on_time_pct) OVER w, 1) AS on_time_pct_change
FROM ({DELIVERY_PERFORMANCE_SQL}) WHERE month IS NOT NULL WINDOW w AS (ORDER BY month)"""

DELIVERY_PERCENTILES_SQL = f"""
SELECT month, count(*) AS deliveries, quantile_disc(delivery_days, 0.5) AS p50_days,
       quantile_disc(delivery_days, 0.9) AS p90_days, quantile_disc(delivery_days, 0.99) AS p99_days
FROM ({DELIVERY_FACTS_SQL}) WHERE delivery_days IS NOT NULL GROUP BY month"""
