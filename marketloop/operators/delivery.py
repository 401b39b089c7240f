"""Delivery time and on-time metrics for orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, desc, expr, lag

from marketloop.functions.dates import month_label, utc_date


def is_delivered() -> Column:
    """Return true for orders whose status is exactly ``delivered``."""
    return expr("order_status = 'delivered'")


def is_on_time() -> Column:
    """Return true if the delivery timestamp is at or before the estimate. A null in either counts as late."""
    return expr(
        "coalesce(order_delivered_timestamp <= order_estimated_delivery, false)"
    )


def days_after_purchase(column: str) -> Column:
    """Return the number of UTC calendar days from the purchase to the timestamp in ``column``."""
    return datediff(utc_date(column), utc_date("order_purchase_timestamp"))


def build_delivery_facts(orders: DataFrame) -> DataFrame:
    """Return the purchase month, actual and estimated delivery days, and on-time flag of each delivered order."""
    return orders.filter(is_delivered()).select(
        "order_id",
        month_label(utc_date("order_purchase_timestamp")).alias("month"),
        days_after_purchase("order_delivered_timestamp").alias("delivery_days"),
        days_after_purchase("order_estimated_delivery").alias("estimated_days"),
        is_on_time().alias("on_time"),
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Compute the delivery count, average actual and estimated days, and on-time percentage per purchase month."""
    by_month = build_delivery_facts(orders).groupBy("month")
    monthly_stats = by_month.agg(
        count("*").alias("deliveries"),
        avg("delivery_days").alias("avg_delivery_days"),
        avg("estimated_days").alias("avg_estimated_days"),
        count_if("on_time").alias("on_time_count"),
    )
    return monthly_stats.withColumn(
        "on_time_pct", expr("round(on_time_count / deliveries * 100, 1)")
    )


def latest_delivery(performance: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent months from the output of :func:`delivery_performance`."""
    return performance.orderBy(desc("month")).limit(limit)


def delivery_trend(performance: DataFrame) -> DataFrame:
    """Compute each month's change from the previous month with data. The unpartitioned window has one row per month."""
    month_window = Window.orderBy("month")

    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(month_window)

    return performance.filter("month IS NOT NULL").select(
        "month",
        "deliveries",
        "avg_delivery_days",
        "on_time_pct",
        lag("month").over(month_window).alias("previous_month"),
        diff_from_previous("deliveries").alias("deliveries_change"),
        diff_from_previous("avg_delivery_days").alias("delivery_days_change"),
        F.round(diff_from_previous("on_time_pct"), 1).alias("on_time_pct_change"),
    )


def delivery_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of delivery days per month.

    Delivery days are integers, so a monthly histogram is as compact as a quantile sketch and gives exact values.
    """
    deliveries = build_delivery_facts(orders).filter("delivery_days IS NOT NULL")
    histogram = deliveries.groupBy("month", "delivery_days").agg(
        count("*").alias("orders")
    )
    month_window = Window.partitionBy("month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("orders").over(month_window.orderBy("delivery_days")),
            "total": F.sum("orders").over(month_window),
        }
    )
    percentile_exprs = [
        expr(
            f"min(delivery_days) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}_days"
        )
        for p in percentiles
    ]
    return cumulative.groupBy("month").agg(
        F.sum("orders").alias("deliveries"), *percentile_exprs
    )
