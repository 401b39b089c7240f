"""Sales, reach and service quality metrics per seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, hll_sketch_estimate

from marketloop.operators.delivery import is_delivered, is_on_time
from marketloop.operators.joins import lookup_join

VALID_RATINGS = ("1", "2", "3", "4", "5")


def top_sellers(items: DataFrame) -> DataFrame:
    """Compute units, revenue and exact distinct product and order counts per seller.

    Spark shuffles distinct counts by seller and value together, which mitigates skew from a dominant seller.
    """
    return items.groupBy("seller_id").agg(
        expr("count(*) AS items_sold"),
        expr("double(sum(price)) AS total_revenue"),
        expr("count(DISTINCT product_id) AS unique_products"),
        expr("count(DISTINCT order_id) AS unique_orders"),
    )


def estimate_seller_reach(sales_facts: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Estimate distinct products, orders and customers per seller from the sales fact table.

    Tasks shuffle one HyperLogLog sketch per seller instead of the raw values. Twelve bits give a standard
    error of about 1.6%, and low cardinalities are counted almost exactly.
    """

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, sketch_bits))

    return sales_facts.groupBy("seller_id").agg(
        count("*").alias("items_sold"),
        estimate_distinct("product_id").alias("approx_products"),
        estimate_distinct("order_id").alias("approx_orders"),
        estimate_distinct("customer_id").alias("approx_customers"),
    )


def get_latest_order_ratings(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest valid rating (an integer from 1 to 5) for each order, whether or not the review has text."""
    rated_reviews = raw_reviews.filter(col("review_score").isin(*VALID_RATINGS))
    return rated_reviews.groupBy("order_id").agg(
        expr("max_by(int(review_score), line_no) AS rating")
    )


def seller_scorecard(
    orders: DataFrame, items: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Compute revenue, on-time delivery and rating metrics per seller. An order counts once for each of its sellers."""
    order_outcomes = orders.select(
        "order_id", is_delivered().alias("delivered"), is_on_time().alias("on_time")
    )
    order_outcomes = order_outcomes.join(
        get_latest_order_ratings(raw_reviews), "order_id", "left"
    )
    seller_order_revenue = items.groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("revenue")
    )
    by_seller = lookup_join(seller_order_revenue, order_outcomes, "order_id").groupBy(
        "seller_id"
    )
    return by_seller.agg(
        expr("double(sum(revenue)) AS total_revenue"),
        expr("count(*) AS unique_orders"),
        expr("count_if(delivered) AS deliveries"),
        expr("count_if(delivered AND on_time) AS on_time_count"),
        expr("count(rating) AS rated_orders"),
        expr("avg(rating) AS avg_rating"),
        expr("avg(rating) FILTER (WHERE delivered AND NOT on_time) AS avg_rating_late"),
    )
