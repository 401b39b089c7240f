"""Test record validation and reloads of the transactional tables."""

from decimal import Decimal

import pytest

from marketloop.operators import loading
from marketloop.plans.reload import (
    QUARANTINE_TABLE,
    RejectedRecordsError,
    reload_tables,
    replace_order_tables,
)
from tests import records
from tests.support import SimulatedCrash, rows, utc

# Synthetic shop files covering valid, invalid, duplicate and orphaned records.
FILES = {
    "raw_orders.csv": "order_id,customer_id,order_status\na,,created\na,c,shipped\na,c,delivered\nb,c,\n",
    "raw_order_items.csv": "price,order_id,product_id,seller_id\n5,a,p,s\n5,b,p,s\nfree,zz,,s\n5,A,p,s\n5,a,p,s\n",
    "raw_payments.csv": "order_id,payment_type\na,voucher\n",
}
EXPECTED_REPORT = [
    ("order_items", 5, 1, 0, 2, 2),
    ("order_payments", 1, 0, 0, 0, 1),
    ("orders", 4, 2, 1, 0, 1),
]


@pytest.fixture
def shop_files(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def test_deduplication_keeps_first_valid_record(spark):
    duplicates = [
        {"order_approved_at": "n/a"},
        {"order_status": " Shipped"},
        {"order_status": "canceled"},
    ]
    raw_df = records.raw_orders(spark, *duplicates, {"order_id": "O1"})
    assert rows(loading.load_orders(raw_df), "order_id", "order_status") == [
        ("O1", "delivered"),
        ("o1", " Shipped"),
    ]
    assert rows(loading.find_duplicate_orders(raw_df)) == [
        ("o1", 3, "canceled", 2, " Shipped")
    ]


def test_delivery_timestamp_source_column_is_configurable(spark):
    raw_df = records.raw_orders(
        spark,
        {
            "order_delivered_carrier_date": "n/a",
            "order_delivered_customer_date": "2024-01-09 08:00:00",
        },
    )
    customer_delivery_df = loading.load_orders(
        raw_df, loading.build_order_spec("order_delivered_customer_date")
    )
    assert rows(loading.load_orders(raw_df)) == []
    assert rows(customer_delivery_df, "order_delivered_timestamp") == [
        (utc("2024-01-09 08:00"),)
    ]


def test_find_violations_reports_every_invalid_field(spark):
    raw_df = records.raw_items(
        spark, {}, {"seller_id": None, "price": "100000000", "freight_value": "1,5"}
    )
    assert rows(loading.find_violations(raw_df, loading.ITEMS_SPEC)) == [
        ("order_items", 2, "freight_value", "malformed", "1,5"),
        ("order_items", 2, "price", "overflow", "100000000"),
        ("order_items", 2, "seller_id", "missing", ""),
    ]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="seller_id"):
        loading.parse_valid_records(
            records.raw_items(spark).drop("seller_id"), loading.ITEMS_SPEC
        )


def test_reload_accounts_for_every_record_after_crash(store, shop_files, stop_before):
    stop_before("order_payments")
    with pytest.raises(SimulatedCrash):
        reload_tables(store, str(shop_files))
    assert rows(reload_tables(store, str(shop_files))) == EXPECTED_REPORT

    five, zero = Decimal(5), Decimal(0)
    assert rows(store["orders"].read()) == [
        ("a", "c", "shipped", None, None, None, None)
    ]
    assert rows(store["order_items"].read()) == [
        (1, 1, "a", "p", "s", five, zero),
        (5, 2, "a", "p", "s", five, zero),
    ]
    assert rows(store["order_payments"].read()) == [(1, 1, "a", "voucher", 1, zero)]
    assert rows(
        store[QUARANTINE_TABLE].read(), "table_name", "line_no", "faults.reason"
    ) == [
        ("order_items", 2, ["order_invalid"]),
        ("order_items", 3, ["missing", "malformed"]),
        ("order_items", 4, ["order_unknown"]),
        ("orders", 1, ["missing"]),
        ("orders", 4, ["missing"]),
    ]


def test_strict_reload_preserves_tables_on_rejection_and_allows_duplicates(
    spark, store, shop_files
):
    store["orders"].replace(loading.load_orders(records.raw_orders(spark, {})))
    with pytest.raises(RejectedRecordsError, match="5 records"):
        reload_tables(store, str(shop_files), strict=True)
    assert rows(store["orders"].read(), "order_id") == [("o1",)]
    assert not store["order_items"].exists()

    (shop_files / "raw_orders.csv").write_text(
        "order_id,customer_id,order_status\na,c,shipped\na,c,shipped\n"
    )
    (shop_files / "raw_order_items.csv").write_text("order_id,product_id,seller_id\n")
    reload_tables(store, str(shop_files), strict=True)
    assert (
        rows(store["orders"].read(), "order_id"),
        store[QUARANTINE_TABLE].row_count(),
    ) == ([("a",)], 0)


def test_reload_does_not_shuffle_items_or_payments(spark, store, shuffles):
    child_dfs = (
        make_raw(spark, {}, {"order_id": "unknown"}, {})
        for make_raw in (records.raw_items, records.raw_payments)
    )
    replace_order_tables(store, records.raw_orders(spark, {}), *child_dfs)
    assert rows(store["order_items"].read(), "line_no", "id") == [(1, 1), (3, 2)]
    assert shuffles and not any(
        {"price", "payment_value"} & columns for _, columns in shuffles
    )


def test_reload_produces_same_tables_with_broadcast_disabled(
    store, shop_files, monkeypatch
):
    reload_tables(store, str(shop_files))
    expected = [rows(store[name].read()) for name in store.names()]
    monkeypatch.setattr("marketloop.plans.reload.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("marketloop.operators.ordering.MAX_BROADCAST_WORDS", 0)
    assert rows(reload_tables(store, str(shop_files))) == EXPECTED_REPORT
    assert [rows(store[name].read()) for name in store.names()] == expected
