"""Revenue reports by day, month, product and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import bridge, sales, sellers
from marketloop.queries.corpus import TRANSLATE_CATEGORIES_SQL
from marketloop.queries.delivery import DELIVERY_FACTS_SQL
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.loading import (
    LOAD_ORDER_ITEMS_SQL,
    LOAD_ORDERS_SQL,
    VALID_ITEMS_SQL,
)


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their UTC purchase date and month."""
    return sales.with_purchase_calendar(QueryInputs(spark, data_dir).orders())


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per unit sold, with the order's customer, status and purchase date."""
    inputs = QueryInputs(spark, data_dir)
    return sales.order_revenue(inputs.orders(), inputs.valid_items())


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, freight and average price by purchase date and order status."""
    inputs = QueryInputs(spark, data_dir)
    return sales.sales_summary(inputs.orders(), inputs.valid_items())


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows of the daily sales summary."""
    return sales.latest_sales(sales_summary(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and freight by month, product category and order status."""
    inputs = QueryInputs(spark, data_dir)
    return sales.monthly_sales(
        inputs.orders(), inputs.valid_items(), inputs.categories()
    )


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, category and customer region, using the star schema as shop files have no region."""
    inputs = QueryInputs(spark, data_dir)
    star_tables = ("lineitem", "orders", "part", "customer", "nation", "region")
    return sales.monthly_sales_by_region(**{name: inputs[name] for name in star_tables})


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into new and lost products, volume, mix and price."""
    inputs = QueryInputs(spark, data_dir)
    return bridge.revenue_bridge(
        inputs.orders(), inputs.valid_items(), inputs.categories()
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and average price by product, without the cost of a global ranking."""
    return sales.product_revenue(QueryInputs(spark, data_dir).items())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue."""
    return sales.top_products(QueryInputs(spark, data_dir).items())


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return sales.top_n_products(QueryInputs(spark, data_dir).items(), 10)


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category, with their share of category revenue."""
    inputs = QueryInputs(spark, data_dir)
    return sales.category_top_products(inputs.items(), inputs.categories())


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and exact distinct counts of products and orders by seller."""
    return sellers.top_sellers(QueryInputs(spark, data_dir).items())


def approx_seller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of products, orders and customers per seller."""
    return sellers.estimate_seller_reach(order_revenue(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, on-time delivery metrics and review ratings per seller."""
    inputs = QueryInputs(spark, data_dir)
    return sellers.seller_scorecard(
        inputs.orders(), inputs.valid_items(), inputs["raw_reviews"]
    )


PURCHASE_CALENDAR_SQL = f"""
SELECT *, order_purchase_timestamp::DATE AS purchase_date, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month
FROM ({LOAD_ORDERS_SQL})"""

SOLD_UNITS_SQL = (
    f"FROM ({VALID_ITEMS_SQL}) JOIN ({PURCHASE_CALENDAR_SQL}) USING (order_id)"
)

ORDER_REVENUE_SQL = f"""
SELECT line_no, order_id, customer_id, order_status, purchase_date, purchase_month, product_id, seller_id,
       price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
FROM ({SOLD_UNITS_SQL})"""

SALES_SUMMARY_SQL = f"""
SELECT purchase_date, order_status, count(*) AS order_count, sum(price)::DOUBLE AS total_revenue,
       sum(freight_value)::DOUBLE AS total_freight, total_revenue / order_count AS avg_item_price
FROM ({SOLD_UNITS_SQL}) GROUP BY 1, 2"""

LATEST_SALES_SQL = f"FROM ({SALES_SUMMARY_SQL}) ORDER BY purchase_date DESC NULLS LAST, order_status LIMIT 5"

MONTHLY_SALES_SQL = f"""
SELECT purchase_month AS month, coalesce(category, 'unknown') AS category, order_status, count(*) AS item_count,
       sum(price)::DOUBLE AS total_revenue, sum(freight_value)::DOUBLE AS total_freight,
       total_revenue / item_count AS avg_item_price
FROM ({SOLD_UNITS_SQL}) LEFT JOIN ({TRANSLATE_CATEGORIES_SQL}) USING (product_id) GROUP BY 1, 2, 3"""

MONTHLY_SALES_BY_REGION_SQL = """
SELECT strftime(o_orderdate, '%Y-%m') AS month, p_type AS category, r_name AS region, count(*) AS item_count,
       sum(l_extendedprice) AS total_revenue, avg(l_extendedprice) AS avg_item_price
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2, 3"""

REVENUE_BRIDGE_SQL = f"""
WITH sold AS MATERIALIZED (
         SELECT product_id, date_trunc('month', purchase_date) AS month, (100 * price::DECIMAL(18, 2))::BIGINT AS cents
         FROM ({SOLD_UNITS_SQL})),
     sides AS (SELECT *, true AS later FROM sold
               UNION ALL SELECT product_id, month + INTERVAL 1 YEAR, cents, false FROM sold),
     dated AS (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y')]) AS period FROM sides
               WHERE month IN (SELECT month FROM sides GROUP BY month HAVING count(DISTINCT later) = 2)),
     products AS (
         SELECT period, product_id, count(*) FILTER (later) AS units, count(*) FILTER (NOT later) AS old_units,
                sum(if(later, cents, 0)) AS became, sum(if(later, 0, cents)) AS was, units * old_units > 0 AS steady
         FROM dated GROUP BY 1, 2),
     sums AS (
         SELECT period, coalesce(category, 'unknown') AS category, sum(was) AS earlier, sum(became) AS total,
                sum(if(steady, was, 0)) AS kept, sum(if(steady, became, 0)) AS kept_now,
                coalesce(sum(units) FILTER (steady) * kept // sum(old_units) FILTER (steady), 0) AS at_old_mix,
                coalesce(sum(units * was // nullif(old_units, 0)), 0) AS at_old_prices
         FROM products LEFT JOIN ({TRANSLATE_CATEGORIES_SQL}) USING (product_id) GROUP BY 1, 2)
SELECT period, category, earlier / 100 AS earlier_revenue, (total - kept_now) / 100 AS new_products,
       (kept - earlier) / 100 AS lost_products, (at_old_mix - kept) / 100 AS volume_effect,
       (at_old_prices - at_old_mix) / 100 AS mix_effect, (kept_now - at_old_prices) / 100 AS price_effect,
       total / 100 AS total_revenue
FROM sums"""

PRODUCT_REVENUE_SQL = f"""
SELECT product_id, count(*) AS times_sold, sum(price)::DOUBLE AS total_revenue, total_revenue / times_sold AS avg_price
FROM ({LOAD_ORDER_ITEMS_SQL}) GROUP BY product_id"""

TOP_PRODUCTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_id) AS revenue_rank FROM ({PRODUCT_REVENUE_SQL})"""

TOP_TEN_PRODUCTS_SQL = f"""
SELECT revenue_rank, product_id, total_revenue, times_sold FROM ({TOP_PRODUCTS_SQL}) WHERE revenue_rank <= 10"""

CATEGORY_TOP_PRODUCTS_SQL = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue_rank))::INTEGER AS category_rank,
       product_id, times_sold, total_revenue,
       100 * total_revenue / nullif(round(sum(total_revenue) OVER (PARTITION BY category), 2), 0) AS pct_of_category
FROM (SELECT p.*, coalesce(c.category, 'unknown') AS category
      FROM ({TOP_PRODUCTS_SQL}) p LEFT JOIN ({TRANSLATE_CATEGORIES_SQL}) c USING (product_id))
QUALIFY category_rank <= 10"""

TOP_SELLERS_SQL = f"""
SELECT seller_id, count(*) AS items_sold, sum(price)::DOUBLE AS total_revenue,
       count(DISTINCT product_id) AS unique_products, count(DISTINCT order_id) AS unique_orders
FROM ({LOAD_ORDER_ITEMS_SQL}) GROUP BY seller_id"""

SELLER_SCORECARD_SQL = f"""
SELECT seller_id, total_revenue, unique_orders, count(on_time) AS deliveries,
       count(*) FILTER (on_time) AS on_time_count,
       count(rating) AS rated_orders, avg(rating) AS avg_rating, avg(rating) FILTER (NOT on_time) AS avg_rating_late
FROM ({TOP_SELLERS_SQL})
JOIN (SELECT DISTINCT seller_id, order_id FROM ({LOAD_ORDER_ITEMS_SQL})) USING (seller_id)
LEFT JOIN ({DELIVERY_FACTS_SQL}) USING (order_id)
LEFT JOIN (SELECT order_id, arg_max(review_score, line_no)::INTEGER AS rating FROM raw_reviews
           WHERE review_score IN ('1', '2', '3', '4', '5') GROUP BY order_id) USING (order_id)
GROUP BY 1, 2, 3"""
