"""Queries that populate the analytical store: table syncs, data marts and sample data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloop.operators import retail_sample
from marketloop.plans import marts, sample, sync
from marketloop.queries import agents, corpus, delivery, loading, payments, sales
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.outbox import get_insight_outbox
from marketloop.sources.store import Store


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six marts from the loaded tables and the insight log, and return each table's row count."""
    store = Store.temporary(spark)
    QueryInputs(spark, data_dir).write_mart_sources(store)
    return marts.build_marts(store)


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, order and delivery metrics by period and dimension member.

    The output includes revenue share, prior-year revenue and revenue ranks.
    """
    inputs = QueryInputs(spark, data_dir)
    return marts.publish_metrics(
        Store.temporary(spark),
        inputs.orders(),
        inputs.valid_items(),
        inputs.categories(),
    )


def order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cancellation and late delivery rates by period, seller, category and payment type."""
    inputs = QueryInputs(spark, data_dir)
    tables = (
        inputs.orders(),
        inputs.valid_items(),
        inputs.valid_payments(),
        inputs.categories(),
    )
    return marts.publish_rates(Store.temporary(spark), *tables)


def sync_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*sync.SYNCED_TABLES, "refunds"),
    runs: int = 2,
) -> DataFrame:
    """Sync the requested tables into an empty analytical store ``runs`` times, and return the report for each run.

    The default ``tables`` includes an unsupported table name, which is reported as skipped.
    """
    inputs = QueryInputs(spark, data_dir)
    source = inputs.store_with_logs()
    target = Store.temporary(spark)
    inputs.write_order_tables(source)
    reports = (
        sync.sync_tables(source, target, tables).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no in range(1, runs + 1)
    )
    return reduce(DataFrame.unionByName, reports)


def sync_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync pending insights, and return the analytical table with newly appended rows flagged as ``is_new``."""
    outbox = get_insight_outbox(QueryInputs(spark, data_dir).store_with_logs())
    replica = Store.temporary(spark)[sync.INSIGHTS]
    sync.bootstrap_insight_replica(outbox, replica)
    sync.sync_insights(outbox, replica)
    initial_part, *new_parts = replica.version().parts
    return (
        replica.read([initial_part])
        .selectExpr("*", "false AS is_new")
        .union(replica.read(new_parts).selectExpr("*", "true"))
    )


def drain_insight_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the insight backlog in batches of 5,000 rows, and return each row's batch number and position."""
    outbox = get_insight_outbox(QueryInputs(spark, data_dir).store_with_logs())
    replica = Store.temporary(spark)[sync.INSIGHTS]
    sync.drain_insight_backlog(outbox, replica)
    return replica.read().select(
        "id", "round_no", "position", "created_at", "agent_name"
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the ``part`` table, with sequential business keys."""
    parts = QueryInputs(spark, data_dir)["part"]
    products = parts.selectExpr(
        "p_partkey",
        "p_name AS name",
        "p_type AS category",
        "p_retailprice AS base_price",
    )
    return retail_sample.build_product_dimension(products, "p_partkey")


def generate_sales(
    spark: SparkSession,
    data_dir: str,
    per_product: int = 20,
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Write 90 days of deterministic sample sales for the product dimension, and return the transactions."""
    store = Store.temporary(spark)
    product_dim = product_dimension(spark, data_dir)
    sample.generate_sales(
        store, product_dim, per_product * product_dim.count(), end_date=end_date
    )
    return store[sample.TRANSACTIONS_TABLE].read()


ORDER_TABLES_SQL = {
    "orders": loading.LOAD_ORDERS_SQL,
    "order_items": loading.LOAD_ORDER_ITEMS_SQL,
    "order_payments": loading.LOAD_PAYMENTS_SQL,
}

MART_SOURCES_SQL = {**ORDER_TABLES_SQL, "agent_insights": agents.INSIGHTS_SQL}

MARTS_SQL = {
    "sales_summary": sales.SALES_SUMMARY_SQL,
    "delivery_performance": delivery.DELIVERY_PERFORMANCE_SQL,
    "payment_analysis": payments.PAYMENT_ANALYSIS_SQL,
    "top_sellers": sales.TOP_SELLERS_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "agent_interaction_stats": agents.AGENT_INTERACTION_STATS_SQL,
}

BUILD_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{role}' AS table_role, count(*) AS row_count FROM ({query})"
    for role, tables in (("source", MART_SOURCES_SQL), ("derived", MARTS_SQL))
    for name, query in tables.items()
)

SYNC_TABLES_SQL = f"""
SELECT run_no, table_name, CASE WHEN n IS NULL THEN 'skipped' WHEN copied = 0 THEN 'empty' ELSE 'success' END AS status,
       copied AS rows_copied, coalesce(n, 0) AS rows_in_target
FROM (SELECT *, if(table_name = 'agent_insights' AND run_no = 2, 0, coalesce(n, 0)) AS copied
      FROM (SELECT *, unnest([1, 2]) AS run_no
            FROM (SELECT 'orders' AS table_name, count(*) AS n FROM ({loading.LOAD_ORDERS_SQL})
                  UNION ALL SELECT 'order_items', count(*) FROM ({loading.LOAD_ORDER_ITEMS_SQL})
                  UNION ALL SELECT 'order_payments', count(*) FROM ({loading.LOAD_PAYMENTS_SQL})
                  UNION ALL SELECT 'agent_insights', count(*) FROM agent_insights WHERE NOT synced
                  UNION ALL SELECT 'refunds', NULL)))"""

SYNC_INSIGHTS_SQL = f"""
SELECT id, created_at, agent_name, question, answer, NOT synced AS is_new
FROM ({agents.INSIGHTS_SQL}) WHERE synced IS NOT NULL"""

DRAIN_INSIGHT_BACKLOG_SQL = f"""
SELECT id, (place // 5000 + 1)::INTEGER AS round_no, (place % 5000 + 1)::INTEGER AS position, created_at, agent_name
FROM (SELECT *, row_number() OVER (ORDER BY created_at, id) - 1 AS place
      FROM ({agents.INSIGHTS_SQL}) WHERE NOT synced)"""

PRODUCT_DIMENSION_SQL = """
SELECT printf('PRD-%03d', row_number() OVER (ORDER BY p_partkey)) AS product_id,
       p_name AS name, p_type AS category, p_retailprice AS base_price
FROM part"""

BUSINESS_METRICS_SQL = f"""
WITH sold AS (SELECT order_id, order_status, purchase_month, price, 'all' AS "all", seller_id, product_id,
                     if(price IS NULL, NULL, coalesce(category, 'unknown')) AS category
              FROM ({sales.PURCHASE_CALENDAR_SQL}) LEFT JOIN ({loading.VALID_ITEMS_SQL}) USING (order_id)
              LEFT JOIN ({corpus.TRANSLATE_CATEGORIES_SQL}) USING (product_id)),
     entries AS (SELECT *, unnest(['all', purchase_month[:4], purchase_month]) AS period
                 FROM sold UNPIVOT (member FOR dimension IN ("all", order_status, category, seller_id, product_id))),
     shares AS (SELECT dimension, member, period, order_id, coalesce(sum(price), 0) AS price FROM entries
                WHERE period IS NOT NULL GROUP BY ALL),
     sums AS MATERIALIZED (
         SELECT dimension, member, period, sum(price) AS revenue, count(*) AS order_count, count(on_time) AS deliveries,
                avg(delivery_days) AS avg_delivery_days, avg(100 * on_time::INTEGER) AS on_time_pct
         FROM shares LEFT JOIN ({delivery.DELIVERY_FACTS_SQL}) USING (order_id) GROUP BY ALL)
SELECT dimension, member, period, revenue::DOUBLE AS total_revenue, order_count, deliveries, avg_delivery_days,
       on_time_pct,
       100 * revenue::DOUBLE / (SELECT nullif(revenue, 0) FROM sums WHERE dimension = 'all' AND period = s.period)
           AS revenue_pct,
       (SELECT revenue::DOUBLE FROM sums WHERE dimension = s.dimension AND member = s.member
        AND period = printf('%04d', try_cast(s.period[:4] AS INTEGER) - 1) || s.period[5:]) AS revenue_year_before,
       row_number() OVER (PARTITION BY dimension, period ORDER BY revenue DESC, member) AS top_rank,
       row_number() OVER (PARTITION BY dimension, period ORDER BY revenue, member) AS bottom_rank
FROM sums s"""

ORDER_RATES_SQL = f"""
WITH members AS (SELECT order_id, 'all' AS dimension, 'all' AS member FROM ({loading.LOAD_ORDERS_SQL})
                 UNION SELECT order_id, 'seller_id', seller_id FROM ({loading.VALID_ITEMS_SQL})
                 UNION SELECT order_id, 'category', coalesce(category, 'unknown')
                 FROM ({loading.VALID_ITEMS_SQL}) LEFT JOIN ({corpus.TRANSLATE_CATEGORIES_SQL}) USING (product_id)
                 UNION SELECT order_id, 'payment_type', payment_type FROM ({loading.LOAD_PAYMENTS_SQL})),
     periods AS (SELECT order_id, order_status, unnest(['all', purchase_month[:4], purchase_month]) AS period
                 FROM ({sales.PURCHASE_CALENDAR_SQL})),
     rates AS (SELECT dimension, member, period, count(*) AS order_count,
                      count(*) FILTER (order_status = 'canceled') AS canceled_count, count(on_time) AS deliveries,
                      count(*) FILTER (NOT on_time) AS late_count, 100 * canceled_count / order_count AS canceled_pct,
                      100 * late_count / nullif(deliveries, 0) AS late_pct
               FROM members JOIN periods USING (order_id) LEFT JOIN ({delivery.DELIVERY_FACTS_SQL}) USING (order_id)
               WHERE period IS NOT NULL GROUP BY dimension, member, period)
SELECT *, row_number() OVER (PARTITION BY dimension, period ORDER BY canceled_pct DESC, member) AS canceled_rank,
       if(late_pct IS NULL, NULL,
          row_number() OVER (PARTITION BY dimension, period ORDER BY late_pct DESC NULLS LAST, member)) AS late_rank
FROM rates"""
