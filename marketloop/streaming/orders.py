"""Streaming jobs for raw orders and order items.

Duplicate orders can arrive arbitrarily late, and items can arrive arbitrarily long before their order. Per-order state
is kept in the state store (see :mod:`marketloop.streaming.state`), so batches never rescan previously written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from marketloop.operators import loading, sales
from marketloop.operators.loading import ITEMS_SPEC, ORDERS_SPEC
from marketloop.sources.datasets import create_local_df
from marketloop.sources.scratch import materialize
from marketloop.sources.store import Store
from marketloop.sources.totals import merge_totals
from marketloop.streaming.state import (
    InsertTarget,
    start_deduplicated_inserts,
    start_stateful_query,
)

REJECTED_ORDERS = "rejected_orders"
ORDER_INSERTS = "order_inserts"
ORDER_LEDGER = "order_ledger"
STREAMED_SUMMARY = "streamed_sales_summary"
LAST_BATCH_KEY = "last_batch"


def load_orders(
    raw_orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert each order's first valid record into ``orders``, and quarantine invalid records with their errors.

    Within a batch, the record with the lowest ``line_no`` is kept. Orders already in the table, for example from a
    reload, are treated as inserted.
    """

    def build_rejected_records(invalid_df: DataFrame) -> DataFrame:
        return invalid_df.dropDuplicates(["line_no"]).withColumn(
            "faults", ORDERS_SPEC.faults()
        )

    targets = [
        InsertTarget(
            ORDERS_SPEC.table, "order_id", ORDERS_SPEC.is_valid(), loading.load_orders
        ),
        InsertTarget(
            REJECTED_ORDERS, "line_no", ~ORDERS_SPEC.is_valid(), build_rejected_records
        ),
    ]
    return start_deduplicated_inserts(
        ORDERS_SPEC.complete(raw_orders), store, ORDER_INSERTS, targets, every
    )


def summarise_sales(
    raw_orders: DataFrame, raw_items: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a daily sales summary from separate order and item streams.

    The state holds one row per order regardless of item count: the date and status of its first record, and its
    running totals. The batch in which an order first arrives adds those totals to the summary; later batches add only
    their own items. An append-only ledger tracks unmatched items. The ledger and the summary each record their last
    batch ID, so replays are idempotent.
    """
    orders_df = sales.with_purchase_calendar(
        loading.parse_valid_records(raw_orders, ORDERS_SPEC)
    )
    items_df = loading.parse_valid_records(raw_items, ITEMS_SPEC).select(
        "order_id", "price", "freight_value"
    )
    order_struct = struct(
        current_timestamp().alias("batch_time"), "line_no", *sales.SUMMARY_KEYS
    ).alias("placed")
    events_df = orders_df.select("order_id", order_struct).unionByName(
        items_df, allowMissingColumns=True
    )
    cumulative_df = events_df.groupBy("order_id").agg(
        struct(F.min("placed").alias("placed"), *_order_aggregates()).alias("ever")
    )
    combined_df = events_df.unionByName(cumulative_df, allowMissingColumns=True)

    empty_states_df = _build_order_states(
        create_local_df(store.spark, [], combined_df.schema)
    )
    ledger = store[ORDER_LEDGER].create(_build_ledger_entries(empty_states_df).schema)
    summary = store[STREAMED_SUMMARY].create(
        sales.with_summary_figures(sales.daily_sums(ledger.read([]))).schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.version().notes.get(LAST_BATCH_KEY, -1) >= batch_id:
            return
        states_df = materialize(_build_order_states(batch_df))
        if summary.version().notes.get(LAST_BATCH_KEY, -1) < batch_id:
            delta_df = states_df.filter(
                "order_status IS NOT NULL AND due.order_count > 0"
            ).select(*sales.SUMMARY_KEYS, "due.*")
            totals_df = merge_totals(
                summary.read(), sales.daily_sums(delta_df), sales.SUMMARY_KEYS
            )
            summary.replace(
                sales.with_summary_figures(totals_df), {LAST_BATCH_KEY: batch_id}
            )
        ledger.append(_build_ledger_entries(states_df), {LAST_BATCH_KEY: batch_id})

    return start_stateful_query(
        combined_df, store, STREAMED_SUMMARY, merge_batch, every
    )


def read_streamed_sales_summary(store: Store) -> DataFrame:
    """Read the daily summary maintained by :func:`summarise_sales`."""
    return sales.format_sales_summary(store[STREAMED_SUMMARY].read())


def read_unmatched_items(store: Store) -> DataFrame:
    """Return item units, revenue and freight for each order that :func:`summarise_sales` has not received yet."""
    ledger_df = store[ORDER_LEDGER].read()
    unmatched_df = ledger_df.join(
        ledger_df.filter("order_status IS NOT NULL").select("order_id"),
        "order_id",
        "left_anti",
    )
    return unmatched_df.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in sales.ITEM_SUM_COLUMNS)
    )


def _order_aggregates() -> list[Column]:
    """Return the per-order aggregates: the order record count (``records``) and the item totals (``sums``)."""
    sums_expr = "struct(count(price) AS order_count, sum(price) AS revenue, sum(freight_value) AS freight) AS sums"
    return [count("placed").alias("records"), expr(sums_expr)]


def _build_order_states(batch_df: DataFrame) -> DataFrame:
    """Return one row per order with the date and status of its first record.

    ``known`` is true if the order arrived in an earlier batch, ``fresh`` holds this batch's item totals, and ``due``
    holds the totals not yet added to the summary.
    """
    return (
        batch_df.groupBy("order_id")
        .agg(F.max("ever").alias("ever"), *_order_aggregates())
        .selectExpr(
            "order_id",
            *(f"ever.placed.{name}" for name in sales.SUMMARY_KEYS),
            "ever.records > records AS known",
            "sums AS fresh",
            "if(ever.records > records, sums, ever.sums) AS due",
        )
    )


def _build_ledger_entries(states_df: DataFrame) -> DataFrame:
    """Return one row per newly arrived order, and one row of item totals per order that has not arrived yet."""
    entries_df = states_df.filter("NOT known").withColumn(
        "fresh", expr("if(order_status IS NULL, fresh, NULL)")
    )
    return entries_df.select("order_id", *sales.SUMMARY_KEYS, "fresh.*")
