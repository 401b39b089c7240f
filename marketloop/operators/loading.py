"""Validate and cast raw order, item and payment records.

Raw records have string columns plus a ``line_no`` that orders them. Strings are never trimmed or case-folded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from marketloop.functions.cells import (
    AMOUNT,
    OPTIONAL_TIME,
    REQUIRED_TEXT,
    WHOLE_NUMBER,
    CellType,
)
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import (
    first_per_key,
    with_row_number_by_bitmap,
    with_row_number,
)


@dataclass(frozen=True)
class FieldSpec:
    """A raw column's type, its output name, and the default value to use if it is missing from the input."""

    column: str
    kind: CellType
    loaded_as: str | None = None
    if_absent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and validation rules of one transactional table."""

    table: str
    fields: tuple[FieldSpec, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the raw columns."""
        return [field.column for field in self.fields]

    def complete(self, raw_df: DataFrame) -> DataFrame:
        """Add missing optional columns with their defaults; raise ``ValueError`` if a required column is missing."""
        missing_fields = [
            field for field in self.fields if field.column not in raw_df.columns
        ]
        if missing_required := [
            field.column for field in missing_fields if field.if_absent is None
        ]:
            raise ValueError(
                f"The {self.table} input lacks the columns {missing_required}"
            )
        return (
            raw_df.withColumns(
                {field.column: lit(field.if_absent) for field in missing_fields}
            )
            if missing_fields
            else raw_df
        )

    @property
    def checks(self) -> str:
        """The SQL predicate for a valid record, in a form that Spark can partly push down to the scan."""
        return " AND ".join(field.kind.accepts(field.column) for field in self.fields)

    def is_valid(self) -> Column:
        """Return true if every field of the record is valid, otherwise false (never null)."""
        return expr(f"({self.checks}) IS TRUE")

    def faults(self) -> Column:
        """Return an array of the record's violations, each with ``column_name``, ``reason`` and ``raw_value``."""
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name, {field.kind.fault(name)} AS reason, nvl(`{name}`, '') AS raw_value)"
            for name, field in zip(self.columns, self.fields)
        )
        return expr(f"filter(array({struct_exprs}), cell -> cell.reason IS NOT NULL)")

    def typed(self, valid_df: DataFrame) -> DataFrame:
        """Cast the columns of valid records to their output types and apply their output names."""
        cast_exprs = (
            f"{field.kind.value(field.column)} AS {field.loaded_as or field.column}"
            for field in self.fields
        )
        return valid_df.selectExpr("line_no", *cast_exprs)


def build_order_spec(
    delivered_column: str = "order_delivered_carrier_date",
) -> TableSpec:
    """Build the orders table spec. By default an order counts as delivered when it is handed to the carrier."""
    return TableSpec(
        "orders",
        (
            FieldSpec("order_id", REQUIRED_TEXT),
            FieldSpec("customer_id", REQUIRED_TEXT),
            FieldSpec("order_status", REQUIRED_TEXT),
            FieldSpec("order_purchase_timestamp", OPTIONAL_TIME, if_absent=""),
            FieldSpec("order_approved_at", OPTIONAL_TIME, if_absent=""),
            FieldSpec(
                delivered_column,
                OPTIONAL_TIME,
                "order_delivered_timestamp",
                if_absent="",
            ),
            FieldSpec(
                "order_estimated_delivery_date",
                OPTIONAL_TIME,
                "order_estimated_delivery",
                if_absent="",
            ),
        ),
    )


ORDERS_SPEC = build_order_spec()

ITEMS_SPEC = TableSpec(
    "order_items",
    (
        FieldSpec("order_id", REQUIRED_TEXT),
        FieldSpec("product_id", REQUIRED_TEXT),
        FieldSpec("seller_id", REQUIRED_TEXT),
        FieldSpec("price", AMOUNT, if_absent="0"),
        FieldSpec("freight_value", AMOUNT, if_absent="0"),
    ),
)

PAYMENTS_SPEC = TableSpec(
    "order_payments",
    (
        FieldSpec("order_id", REQUIRED_TEXT),
        FieldSpec("payment_type", REQUIRED_TEXT),
        FieldSpec("payment_installments", WHOLE_NUMBER, if_absent="1"),
        FieldSpec("payment_value", AMOUNT, if_absent="0"),
    ),
)

ORDER_TABLES = (ORDERS_SPEC.table, ITEMS_SPEC.table, PAYMENTS_SPEC.table)

# Columns that are only meaningful inside the transactional store.
SURROGATE_COLUMNS = ("id", "line_no")


def parse_valid_records(raw_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Filter to valid records and cast their columns. Key uniqueness and foreign keys are not checked here."""
    return layout.typed(layout.complete(raw_df).filter(layout.checks))


def find_violations(raw_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Return one row per invalid value, with the reason and the raw value."""
    invalid_df = layout.complete(raw_df).filter(~layout.is_valid())
    return invalid_df.select(
        lit(layout.table).alias("table_name"), "line_no", inline(layout.faults())
    )


def load_orders(raw_orders: DataFrame, layout: TableSpec = ORDERS_SPEC) -> DataFrame:
    """Return each order's first valid record. Validation runs first so an invalid record cannot mask a later valid one."""
    return first_per_key(
        parse_valid_records(raw_orders, layout), "order_id", "line_no"
    ).drop("line_no")


def find_duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the valid records dropped by deduplication, each with the line number and status of the retained record."""
    records = parse_valid_records(raw_orders, ORDERS_SPEC).select(
        "order_id", "line_no", "order_status"
    )
    first_records = first_per_key(records, "order_id", "line_no").toDF(
        "order_id", "kept_line_no", "kept_status"
    )
    return lookup_join(records, first_records, "order_id").filter(
        "line_no <> kept_line_no"
    )


def filter_by_loaded_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items or payments that belong to a loaded order."""
    return lookup_join(
        records, orders.select("order_id"), "order_id", "left_semi"
    ).select(records.columns)


def with_surrogate_ids(records: DataFrame, stored: bool = False) -> DataFrame:
    """Add a sequential ``id`` starting at 1 in file order. If ``stored``, the input is scanned twice instead of sorted."""
    numbered = (
        with_row_number_by_bitmap(records, "line_no", "id")
        if stored
        else with_row_number(records, ["line_no"], "id")
    )
    return numbered.select("line_no", "id", *records.drop("line_no").columns)


def get_order_id_validity(
    raw_orders: DataFrame, layout: TableSpec = ORDERS_SPEC
) -> DataFrame:
    """Return each ``order_id`` in the raw file and whether it has at least one valid record."""
    return (
        layout.complete(raw_orders)
        .groupBy("order_id")
        .agg(F.max(layout.is_valid()).alias("order_loaded"))
    )


def with_orphan_reason(records: DataFrame, order_id_validity: DataFrame) -> DataFrame:
    """Add ``cause``: why a record's order is not loaded according to :func:`get_order_id_validity`, or null if it is."""
    cause_expr = "CASE WHEN order_loaded IS NULL THEN 'order_unknown' WHEN NOT order_loaded THEN 'order_invalid' END"
    return (
        lookup_join(records, order_id_validity, "order_id", "left")
        .withColumn("cause", expr(cause_expr))
        .drop("order_loaded")
    )


def find_orphan_records(
    raw_orders: DataFrame, raw_items: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Return the valid items and payments whose order is not loaded."""
    items, payments = (
        parse_valid_records(raw_df, layout).select(
            lit(layout.table).alias("table_name"), "line_no", "order_id"
        )
        for raw_df, layout in ((raw_items, ITEMS_SPEC), (raw_payments, PAYMENTS_SPEC))
    )
    records_with_cause = with_orphan_reason(
        items.unionByName(payments), get_order_id_validity(raw_orders)
    )
    return records_with_cause.filter("cause IS NOT NULL").select(
        "table_name", "line_no", "order_id", "cause"
    )
