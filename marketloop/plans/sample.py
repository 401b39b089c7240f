"""Populate an analytical store with sample sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marketloop.functions.dates import utc_today
from marketloop.operators.retail_sample import sales_transactions
from marketloop.plans.sync import LOAD_REPORT
from marketloop.sources.datasets import create_local_df
from marketloop.sources.store import Store

PRODUCTS_TABLE = "products"
TRANSACTIONS_TABLE = "sales_transactions"


def generate_sales(
    store: Store,
    product_dim: DataFrame,
    num_rows: int = 1000,
    days: int = 90,
    end_date: date | None = None,
    seed: int = 42,
) -> DataFrame:
    """Overwrite the product dimension and the sales table, generating ``num_rows`` sales, and return a load report."""
    product_count = store[PRODUCTS_TABLE].replace(product_dim)
    sales = sales_transactions(
        store[PRODUCTS_TABLE].read(), num_rows, days, end_date or utc_today(), seed
    )
    report = [
        (TRANSACTIONS_TABLE, store[TRANSACTIONS_TABLE].replace(sales), "success"),
        (PRODUCTS_TABLE, product_count, "success"),
    ]
    return create_local_df(store.spark, report, LOAD_REPORT)
