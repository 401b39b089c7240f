"""Build the analytical data marts, either as a full refresh or incrementally."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from marketloop.operators import (
    delivery,
    loading,
    metrics,
    payments,
    sales,
    sellers,
    usage,
)
from marketloop.operators.loading import ITEMS_SPEC, ORDERS_SPEC, PAYMENTS_SPEC
from marketloop.plans.sync import INSIGHTS, SYNCED_TABLES
from marketloop.session import run_concurrently
from marketloop.sources.catalog import Catalog
from marketloop.sources.store import Store, count_rows_by_table
from marketloop.sources.totals import update_totals

logger = logging.getLogger(__name__)


class Mart(NamedTuple):
    """A data mart definition: its build function and the names of its source tables."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


MARTS = {
    "sales_summary": Mart(sales.sales_summary, (ORDERS_SPEC.table, ITEMS_SPEC.table)),
    "delivery_performance": Mart(delivery.delivery_performance, (ORDERS_SPEC.table,)),
    "payment_analysis": Mart(payments.payment_analysis, (PAYMENTS_SPEC.table,)),
    "top_sellers": Mart(sellers.top_sellers, (ITEMS_SPEC.table,)),
    "top_products": Mart(sales.top_products, (ITEMS_SPEC.table,)),
    "agent_interaction_stats": Mart(usage.agent_interaction_stats, (INSIGHTS,)),
}
ORDER_RATES_TABLE = "order_rates"
BUSINESS_METRICS_TABLE = "business_metrics"
DELIVERED_ITEMS_TABLE = "delivered_items"
RUNNING_SUMMARY_TABLE = "running_sales_summary"
PREVIEW_ROWS = 20


def build_marts(store: Store | Catalog) -> DataFrame:
    """Rebuild the six marts from the store's synced tables and return the row count of each source table and mart.

    The agent statistics mart is skipped if the insight table does not exist. Previews of the marts are logged.
    """
    mart_names = [
        name
        for name, mart in MARTS.items()
        if INSIGHTS not in mart.sources or store[INSIGHTS].exists()
    ]
    write_marts(store, mart_names)
    table_names = [name for name in SYNCED_TABLES if store[name].exists()] + mart_names
    role = when(col("table_name").isin(*MARTS), "derived").otherwise("source")
    counts = count_rows_by_table({name: store[name].read() for name in table_names})
    return counts.select("table_name", role.alias("table_role"), "row_count")


def write_marts(store: Store | Catalog, names: Sequence[str]) -> None:
    """Overwrite the named marts concurrently and log their previews. The other marts must already exist."""

    def write_mart(name: str) -> None:
        store[name].replace(
            MARTS[name].build(*(store[source].read() for source in MARTS[name].sources))
        )

    run_concurrently(store.spark, write_mart, names)
    run_concurrently(
        store.spark,
        _log_preview,
        [
            preview
            for preview in get_mart_previews(store).items()
            if preview[0] in names
        ],
    )


def publish_metrics(
    store: Store | Catalog, orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Overwrite and return the table of business metrics by period, status, category, seller and product."""
    store[BUSINESS_METRICS_TABLE].replace(
        metrics.business_metrics(orders, items, categories)
    )
    return store[BUSINESS_METRICS_TABLE].read()


def publish_rates(
    store: Store | Catalog,
    orders: DataFrame,
    items: DataFrame,
    order_payments: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Overwrite and return the table of cancellation and late delivery rates by period, seller, category and payment type."""
    store[ORDER_RATES_TABLE].replace(
        metrics.order_rates(orders, items, order_payments, categories)
    )
    return store[ORDER_RATES_TABLE].read()


def get_mart_previews(store: Store | Catalog) -> dict[str, DataFrame]:
    """Return previews of the stored marts: the latest sales and delivery rows, payment methods and top products."""
    top_products = (
        store["top_products"]
        .read()
        .filter("revenue_rank <= 10")
        .orderBy("revenue_rank")
    )
    return {
        "sales_summary": sales.latest_sales(store["sales_summary"].read()),
        "delivery_performance": delivery.latest_delivery(
            store["delivery_performance"].read()
        ),
        "payment_analysis": store["payment_analysis"]
        .read()
        .orderBy(desc("total_value"), "payment_type"),
        "top_products": top_products.select(
            "revenue_rank", "product_id", "total_revenue", "times_sold"
        ),
    }


def _log_preview(named: tuple[str, DataFrame]) -> None:
    name, preview = named
    lines = [preview.columns, *preview.take(PREVIEW_ROWS)]
    logger.info("%s\n%s", name, "\n".join(" | ".join(map(str, line)) for line in lines))


def refresh_sales_summary(store: Store, raw_items: DataFrame) -> DataFrame:
    """Merge a batch of item records into the running daily summary and return the summary.

    The store's ``orders`` table determines which items are included. These are appended to a ledger, deduplicated
    on ``line_no`` so that replayed records count only once. Only the new ledger rows are aggregated into the summary.
    """
    ledger = store[DELIVERED_ITEMS_TABLE]
    new_items = ledger.missing(
        loading.parse_valid_records(raw_items, ITEMS_SPEC), "line_no"
    ).dropDuplicates(["line_no"])
    item_measures = new_items.selectExpr(
        "line_no",
        "order_id",
        "1L AS order_count",
        "price AS revenue",
        "freight_value AS freight",
    )
    ledger.append(
        sales.with_order_date_and_status(
            item_measures, store[ORDERS_SPEC.table].read()
        ).drop("order_id")
    )
    update_totals(
        store[RUNNING_SUMMARY_TABLE],
        ledger,
        sales.SUMMARY_KEYS,
        sales.daily_sums,
        sales.with_summary_figures,
    )
    return read_running_sales_summary(store)


def read_running_sales_summary(store: Store) -> DataFrame:
    """Read the daily summary maintained by :func:`refresh_sales_summary`."""
    return sales.format_sales_summary(store[RUNNING_SUMMARY_TABLE].read())
