"""Reload the transactional order tables from the shop's CSV files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from marketloop.operators import loading
from marketloop.operators.loading import (
    ITEMS_SPEC,
    ORDER_TABLES,
    ORDERS_SPEC,
    PAYMENTS_SPEC,
    TableSpec,
)
from marketloop.operators.ordering import first_per_key_low_shuffle
from marketloop.session import run_concurrently
from marketloop.sources.csv_files import read_records
from marketloop.sources.datasets import create_local_df
from marketloop.sources.scratch import materialize, materialize_with_metrics
from marketloop.sources.shop_files import ShopFiles
from marketloop.sources.store import Store

QUARANTINE_TABLE = "rejected_records"
REPORT_SCHEMA = """table_name string, rows_read bigint, rows_invalid bigint, rows_duplicate bigint,
    rows_orphan bigint, rows_loaded bigint"""

# Broadcast the ids of unknown and invalid orders if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 64 << 20


class RejectedRecordsError(ValueError):
    """Raised when a strict reload finds invalid or orphan records. They are listed in the quarantine table."""


@dataclass(frozen=True)
class _ValidatedRecords:
    """One file's raw records with a ``valid`` flag and an orphan ``cause``, plus counts of read and invalid rows."""

    layout: TableSpec
    records: DataFrame
    counts: Counter

    @classmethod
    def of(cls, raw_df: DataFrame, spec: TableSpec) -> _ValidatedRecords:
        records = spec.complete(raw_df).select(
            "line_no", *spec.columns, spec.is_valid().alias("valid")
        )
        records, counts = materialize_with_metrics(
            records, read=count("*"), invalid=expr("count_if(NOT valid)")
        )
        return cls(
            spec, records.withColumn("cause", expr("string(NULL)")), Counter(counts)
        )

    def accepted(self) -> DataFrame:
        return self.layout.typed(self.records.filter("valid AND cause IS NULL"))

    def rejected(self) -> DataFrame:
        record_json = to_json(
            struct(*self.layout.columns), {"ignoreNullFields": "false"}
        )
        orphan_errors = expr(
            "array(struct('order_id' AS column_name, cause AS reason, order_id AS raw_value))"
        )
        return self.records.filter("NOT valid OR cause IS NOT NULL").select(
            lit(self.layout.table).alias("table_name"),
            "line_no",
            when(col("valid"), orphan_errors)
            .otherwise(self.layout.faults())
            .alias("faults"),
            record_json.alias("record"),
        )

    def report(self, loaded: int, quarantine_counts: Counter) -> tuple:
        read = self.counts["read"]
        invalid = self.counts["invalid"]
        rejected = quarantine_counts[self.layout.table]
        return (
            self.layout.table,
            read,
            invalid,
            read - rejected - loaded,
            rejected - invalid,
            loaded,
        )


def reload_tables(
    store: Store,
    data_folder: str,
    strict: bool = False,
    names: ShopFiles = ShopFiles(),
    multiline: bool = True,
    order_layout: TableSpec = ORDERS_SPEC,
    tables: Collection[str] = ORDER_TABLES,
) -> DataFrame:
    """Overwrite the order, item and payment ``tables`` from a folder of CSV files; see :func:`replace_order_tables`."""
    prefixes = zip(ORDER_TABLES, (names.orders, names.items, names.payments))
    read_csv = partial(read_records, store.spark, data_folder, multiline=multiline)
    raw_dfs = [
        read_csv(prefix) if table in tables else None for table, prefix in prefixes
    ]
    return replace_order_tables(
        store, *raw_dfs, strict=strict, order_layout=order_layout
    )


def replace_order_tables(
    store: Store,
    raw_orders: DataFrame | None,
    raw_items: DataFrame | None,
    raw_payments: DataFrame | None,
    strict: bool = False,
    order_layout: TableSpec = ORDERS_SPEC,
) -> DataFrame:
    """Overwrite the three tables from raw records and report the read, invalid, duplicate, orphan and loaded counts.

    All records are validated before any table is written. Invalid and orphan records are quarantined in full, along
    with their validation errors. With ``strict`` they also fail the job, leaving the existing tables unchanged. If an
    input is ``None``, its table and its quarantined records are retained from the previous reload.
    """
    spark = store.spark
    orders = (
        [] if raw_orders is None else [_ValidatedRecords.of(raw_orders, order_layout)]
    )
    order_records = (
        orders[0].records if orders else _read_stored_order_ids(store, order_layout)
    )
    child_inputs = [
        pair
        for pair in ((raw_items, ITEMS_SPEC), (raw_payments, PAYMENTS_SPEC))
        if pair[0] is not None
    ]
    children = _flag_orphans(
        run_concurrently(spark, lambda pair: _ValidatedRecords.of(*pair), child_inputs),
        order_records,
    )

    batches = [*orders, *children]
    rejected_dfs = [batch.rejected() for batch in batches]
    if len(batches) < len(ORDER_TABLES) and store[QUARANTINE_TABLE].exists():
        is_reloaded = col("table_name").isin([batch.layout.table for batch in batches])
        rejected_dfs.append(store[QUARANTINE_TABLE].read().filter(~is_reloaded))
    store[QUARANTINE_TABLE].replace(reduce(DataFrame.unionByName, rejected_dfs))
    quarantine_counts = Counter(
        dict(store[QUARANTINE_TABLE].read().groupBy("table_name").count().collect())
    )
    if strict and (
        rejected_count := sum(
            quarantine_counts[batch.layout.table] for batch in batches
        )
    ):
        raise RejectedRecordsError(
            f"{rejected_count} records cannot be loaded; see {store[QUARANTINE_TABLE].folder}"
        )

    output_dfs = [
        *(
            first_per_key_low_shuffle(batch.accepted(), "order_id", "line_no").drop(
                "line_no"
            )
            for batch in orders
        ),
        *run_concurrently(
            spark,
            lambda batch: loading.with_surrogate_ids(batch.accepted(), stored=True),
            children,
        ),
    ]
    report = [
        batch.report(store[batch.layout.table].replace(df), quarantine_counts)
        for batch, df in zip(batches, output_dfs)
    ]
    return create_local_df(spark, report, REPORT_SCHEMA)


def _flag_orphans(
    children: list[_ValidatedRecords], order_records: DataFrame
) -> list[_ValidatedRecords]:
    """Set ``cause`` on item and payment records whose order is unknown or invalid.

    Only the distinct order ids are shuffled, provided the unknown and invalid ids are small enough to broadcast.
    """
    if not children:
        return []
    child_ids = (
        child.records.selectExpr("order_id", "boolean(NULL) AS valid")
        for child in children
    )
    grouped_ids = reduce(
        DataFrame.union, child_ids, order_records.select("order_id", "valid")
    ).groupBy("order_id")
    unloaded_ids = grouped_ids.agg(F.max("valid").alias("loaded")).filter(
        "loaded IS NOT TRUE"
    )
    causes = unloaded_ids.selectExpr(
        "order_id", "if(loaded IS NULL, 'order_unknown', 'order_invalid') AS cause"
    )
    causes, metrics = materialize_with_metrics(
        causes, size=expr("nvl(sum(octet_length(order_id) + 32), 0)")
    )

    def with_orphan_cause(records: DataFrame) -> DataFrame:
        if metrics["size"] <= MAX_BROADCAST_BYTES:
            return records.join(broadcast(causes), "order_id", "left")
        return materialize(records.join(causes, "order_id", "left"))

    return [
        replace(child, records=with_orphan_cause(child.records.drop("cause")))
        for child in children
    ]


def _read_stored_order_ids(store: Store, spec: TableSpec) -> DataFrame:
    """Return the ``order_id`` and ``valid`` flag of each order that the previous reload loaded or rejected."""
    rejected = store[QUARANTINE_TABLE].read().filter(col("table_name") == spec.table)
    loaded = store[spec.table].read().selectExpr("order_id", "true AS valid")
    return loaded.union(
        rejected.selectExpr("get_json_object(record, '$.order_id')", "false")
    )
