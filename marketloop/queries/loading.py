"""Queries that load and validate order, item and payment records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloop import schemas
from marketloop.operators import loading
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.csv_files import (
    SPLIT_BYTES,
    find_csv_files,
    read_records,
    write_csv,
)
from marketloop.sources.scratch import scratch_folder
from marketloop.sources.store import Store, count_rows_by_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV to show that free text is preserved. Nulls are read back as ''.

    When there are fewer files than cores, each file is split at record boundaries and read by multiple tasks.
    """
    csv_dir = scratch_folder(spark, "reviews")
    write_csv(QueryInputs(spark, data_dir)["raw_reviews"], csv_dir)
    bytes_per_core = (
        sum(file.size for file in find_csv_files(spark, csv_dir))
        // spark.sparkContext.defaultParallelism
    )
    return read_records(
        spark, csv_dir, split_bytes=min(bytes_per_core + 1, SPLIT_BYTES)
    ).fillna("")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each invalid order, item and payment value and its reason to a quarantine table, and return the table."""
    inputs = QueryInputs(spark, data_dir)
    specs = {
        "raw_orders": loading.ORDERS_SPEC,
        "raw_order_items": loading.ITEMS_SPEC,
        "raw_payments": loading.PAYMENTS_SPEC,
    }
    violations = (
        loading.find_violations(inputs[name], spec) for name, spec in specs.items()
    )
    quarantine = Store.temporary(spark)["constraint_violations"]
    quarantine.replace(reduce(DataFrame.unionByName, violations))
    return quarantine.read()


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders, deduplicated by keeping the first valid record for each order."""
    return QueryInputs(spark, data_dir).orders()


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order records dropped during loading, each paired with the retained record."""
    return loading.find_duplicate_orders(QueryInputs(spark, data_dir)["raw_orders"])


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed items of loaded orders, with sequential surrogate keys."""
    return loading.with_surrogate_ids(QueryInputs(spark, data_dir).items())


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed payments of loaded orders, with sequential surrogate keys."""
    return loading.with_surrogate_ids(QueryInputs(spark, data_dir).payments())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items and payments that reference an unknown or invalid order."""
    inputs = QueryInputs(spark, data_dir)
    return loading.find_orphan_records(
        inputs["raw_orders"], inputs["raw_order_items"], inputs["raw_payments"]
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each marketplace input table."""
    inputs = QueryInputs(spark, data_dir)
    return count_rows_by_table(
        {name: inputs[name] for name in schemas.SCHEMAS_BY_TABLE}
    )


CSV_SCAN_SQL = (
    "SELECT line_no, coalesce(COLUMNS(* EXCLUDE line_no), '') FROM raw_reviews"
)

CONSTRAINT_VIOLATIONS_SQL = r"""
SELECT table_name, line_no, column_name, reason, raw_value FROM (
    SELECT *, coalesce(cell, '') AS raw_value, CASE
        WHEN column_name SIMILAR TO '.*_(timestamp|at|date)' THEN CASE
            WHEN raw_value <> '' AND (cell < '0001'
                OR strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM cell)
            THEN 'malformed' END
        WHEN raw_value = '' THEN 'missing'
        WHEN column_name = 'payment_installments' THEN CASE
            WHEN NOT regexp_full_match(cell, ' *-?[0-9]+ *') THEN 'malformed'
            WHEN try_cast(cell AS INTEGER) IS NULL THEN 'overflow' END
        WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN CASE
            WHEN NOT regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'malformed'
            WHEN coalesce(abs(round(try_cast(cell AS DECIMAL(38, 18)), 2)) >= 100000000, true) THEN 'overflow' END
        END AS reason
    FROM (
        SELECT 'orders' AS table_name, line_no, column_name, cell FROM raw_orders
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, customer_id, order_status,
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_estimated_delivery_date))
        UNION ALL
        SELECT 'order_items', line_no, column_name, cell FROM raw_order_items
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, product_id, seller_id, price, freight_value))
        UNION ALL
        SELECT 'order_payments', line_no, column_name, cell FROM raw_payments
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, payment_type, payment_installments, payment_value))))
WHERE reason IS NOT NULL"""

VALID_ORDERS_SQL = f"""
SELECT line_no, order_id, customer_id, order_status,
       try_cast(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(order_approved_at AS TIMESTAMP) AS order_approved_at,
       try_cast(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_timestamp,
       try_cast(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery
FROM raw_orders ANTI JOIN (FROM ({CONSTRAINT_VIOLATIONS_SQL}) WHERE table_name = 'orders') USING (line_no)"""

VALID_ITEMS_SQL = f"""
SELECT line_no, order_id, product_id, seller_id,
       try_cast(price AS DECIMAL(10, 2)) AS price, try_cast(freight_value AS DECIMAL(10, 2)) AS freight_value
FROM raw_order_items ANTI JOIN (FROM ({CONSTRAINT_VIOLATIONS_SQL}) WHERE table_name = 'order_items') USING (line_no)"""

VALID_PAYMENTS_SQL = f"""
SELECT line_no, order_id, payment_type, try_cast(payment_installments AS INTEGER) AS payment_installments,
       try_cast(payment_value AS DECIMAL(10, 2)) AS payment_value
FROM raw_payments ANTI JOIN (FROM ({CONSTRAINT_VIOLATIONS_SQL}) WHERE table_name = 'order_payments') USING (line_no)"""

LOAD_ORDERS_SQL = f"""
SELECT * EXCLUDE line_no FROM ({VALID_ORDERS_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1"""

REPEATED_ORDERS_SQL = f"""
SELECT order_id, line_no, order_status,
       first(line_no) OVER earliest AS kept_line_no, first(order_status) OVER earliest AS kept_status
FROM ({VALID_ORDERS_SQL})
WINDOW earliest AS (PARTITION BY order_id ORDER BY line_no)
QUALIFY line_no > kept_line_no"""

LOAD_ORDER_ITEMS_SQL = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) AS id, * EXCLUDE line_no
FROM ({VALID_ITEMS_SQL}) SEMI JOIN ({LOAD_ORDERS_SQL}) USING (order_id)"""

LOAD_PAYMENTS_SQL = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) AS id, * EXCLUDE line_no
FROM ({VALID_PAYMENTS_SQL}) SEMI JOIN ({LOAD_ORDERS_SQL}) USING (order_id)"""

ORPHAN_ROWS_SQL = f"""
SELECT *, if(order_id IN (SELECT order_id FROM raw_orders), 'order_invalid', 'order_unknown') AS cause
FROM (SELECT 'order_items' AS table_name, line_no, order_id FROM ({VALID_ITEMS_SQL})
      UNION ALL SELECT 'order_payments', line_no, order_id FROM ({VALID_PAYMENTS_SQL}))
ANTI JOIN ({LOAD_ORDERS_SQL}) USING (order_id)"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in schemas.SCHEMAS_BY_TABLE
)
