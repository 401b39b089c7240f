"""Revenue aggregations by day, month, product and category.

Amounts are summed as decimals and cast to double only in the output, so totals and ranks are exact and do
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, to_date

from marketloop.functions.dates import month_label, utc_date
from marketloop.functions.text import or_default
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import with_row_number, top_n_per_group, top_n
from marketloop.sources.scratch import materialize

SUMMARY_KEYS = ("purchase_date", "order_status")
ITEM_SUM_COLUMNS = ("order_count", "revenue", "freight")
UNKNOWN_CATEGORY = "unknown"


def with_purchase_calendar(orders: DataFrame) -> DataFrame:
    """Add the UTC ``purchase_date`` and ``purchase_month`` to orders."""
    dated_orders = orders.withColumn(
        "purchase_date", utc_date("order_purchase_timestamp")
    )
    return dated_orders.withColumn("purchase_month", month_label("purchase_date"))


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per item, with its order's customer, status and purchase date."""
    return lookup_join(items, with_purchase_calendar(orders), "order_id").selectExpr(
        "line_no",
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "purchase_month",
        "product_id",
        "seller_id",
        "double(price) AS price",
        "double(freight_value) AS freight_value",
    )


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Aggregate units, revenue and freight to one row per order, so large orders cannot skew downstream stages."""
    return items.groupBy("order_id").agg(
        count("*").alias("order_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def with_order_date_and_status(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Add purchase date and status to :func:`aggregate_items_by_order` output, dropping rows with no matching order."""
    return sums.join(
        with_purchase_calendar(orders).select("order_id", *SUMMARY_KEYS), "order_id"
    )


def daily_sums(dated_sums: DataFrame) -> DataFrame:
    """Compute exact sums per purchase date and status. The sums are additive across batches."""
    return dated_sums.groupBy(*SUMMARY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ITEM_SUM_COLUMNS)
    )


def with_summary_figures(sums: DataFrame) -> DataFrame:
    """Add the reporting metrics as doubles to :func:`daily_sums` output, keeping the exact sums."""
    return sums.selectExpr(
        "*",
        "double(revenue) AS total_revenue",
        "double(freight) AS total_freight",
        "double(revenue) / order_count AS avg_item_price",
    )


def format_sales_summary(summary: DataFrame) -> DataFrame:
    """Drop the exact decimal sums from the daily summary for reporting."""
    return summary.drop("revenue", "freight")


def sales_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue, freight and mean price per purchase date and status. ``order_count`` counts units sold."""
    return format_sales_summary(
        with_summary_figures(
            daily_sums(
                with_order_date_and_status(aggregate_items_by_order(items), orders)
            )
        )
    )


def latest_sales(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest ``limit`` rows of the daily summary."""
    return summary.orderBy(desc("purchase_date"), "order_status").limit(limit)


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each product's ``category``, defaulting to ``UNKNOWN_CATEGORY`` for products missing from the catalogue."""
    joined = lookup_join(
        df, categories.select("product_id", "category"), "product_id", "left"
    )
    return joined.withColumn("category", or_default("category", UNKNOWN_CATEGORY))


def monthly_sales(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and freight by purchase month, product category and order status."""
    order_months = with_purchase_calendar(orders).selectExpr(
        "order_id", "purchase_month AS month", "order_status"
    )
    enriched_items = with_category(
        lookup_join(items, order_months, "order_id"), categories
    )
    return enriched_items.groupBy("month", "category", "order_status").agg(
        expr("count(*) AS item_count"),
        expr("double(sum(price)) AS total_revenue"),
        expr("double(sum(freight_value)) AS total_freight"),
        expr("double(sum(price)) / count(*) AS avg_item_price"),
    )


def monthly_sales_by_region(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Aggregate a star schema's revenue by month, part type and region. Unmatched dimension keys yield null groups."""
    nation_regions = nation.join(region, expr("n_regionkey = r_regionkey"))
    customer_regions = customer.join(nation_regions, expr("c_nationkey = n_nationkey"))
    enriched_orders = orders.join(
        customer_regions, expr("o_custkey = c_custkey"), "left"
    ).select(
        "o_orderkey",
        month_label(to_date("o_orderdate")).alias("month"),
        col("r_name").alias("region"),
    )
    enriched_items = lineitem.join(part, expr("l_partkey = p_partkey"), "left").join(
        enriched_orders, expr("l_orderkey = o_orderkey")
    )
    return enriched_items.groupBy(
        "month", col("p_type").alias("category"), "region"
    ).agg(
        count("*").alias("item_count"),
        F.sum("l_extendedprice").alias("total_revenue"),
        avg("l_extendedprice").alias("avg_item_price"),
    )


def _aggregate_items_by_product(items: DataFrame) -> DataFrame:
    product_totals = items.groupBy("product_id").agg(
        count("*").alias("times_sold"), F.sum("price").alias("revenue")
    )
    return product_totals.selectExpr(
        "*",
        "double(revenue) AS total_revenue",
        "double(revenue) / times_sold AS avg_price",
    )


def _revenue_sort_order() -> list:
    return [desc("revenue"), "product_id"]


def product_revenue(items: DataFrame) -> DataFrame:
    """Compute units, revenue and mean price for each product sold."""
    return _aggregate_items_by_product(items).drop("revenue")


def top_products(items: DataFrame) -> DataFrame:
    """Return :func:`product_revenue` output with a ``revenue_rank``, breaking ties by ascending product ID."""
    return with_row_number(
        _aggregate_items_by_product(items), _revenue_sort_order(), "revenue_rank"
    ).drop("revenue")


def top_n_products(items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products, ranked as in :func:`top_products` but without a full sort."""
    top_ranked = top_n(
        _aggregate_items_by_product(items), _revenue_sort_order(), limit, "revenue_rank"
    )
    return top_ranked.selectExpr(
        "bigint(revenue_rank) AS revenue_rank",
        "product_id",
        "total_revenue",
        "times_sold",
    )


def category_top_products(
    items: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their percentage of the category's revenue."""
    products = materialize(
        with_category(_aggregate_items_by_product(items), categories)
    )
    category_totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_ranked = top_n_per_group(
        products, "category", _revenue_sort_order(), limit, "category_rank"
    )
    return top_ranked.join(category_totals, "category").selectExpr(
        "category",
        "category_rank",
        "product_id",
        "times_sold",
        "total_revenue",
        "try_divide(100 * total_revenue, double(category_revenue)) AS pct_of_category",
    )
