"""Tests for the year-over-year revenue bridge, using hand-calculated expected values."""

import pytest

from marketloop.operators import loading
from marketloop.operators.bridge import revenue_bridge
from marketloop.sources.datasets import create_local_df
from tests import records
from tests.support import rows

SALES = {
    "2023-03": [
        ("cheap", "10"),
        ("cheap", "10"),
        ("cheap", "10"),
        ("dear", "50"),
        ("retired", "7"),
    ],
    "2024-03": [
        ("cheap", "12"),
        ("cheap", "12"),
        ("dear", "50"),
        ("dear", "50"),
        ("dear", "53"),
        ("novel", "9"),
    ],
    "2023-04": [("unlisted", "0.01"), ("unlisted", "0.01"), ("unlisted", "0.02")],
    "2024-04": [("unlisted", "0.05"), ("retired", "8")],
    "2024-05": [("cheap", "1000")],
    None: [("cheap", "1000")],
}


@pytest.fixture(scope="module")
def bridge(spark):
    orders = (
        {
            "order_id": str(month),
            "order_purchase_timestamp": month and f"{month}-01 00:00:00",
        }
        for month in SALES
    )
    items = (
        {"order_id": str(month), "product_id": product_id, "price": price}
        for month, line_items in SALES.items()
        for product_id, price in line_items
    )
    products = [
        (product_id, "lamps") for product_id in ("cheap", "dear", "retired", "novel")
    ]
    bridge_df = revenue_bridge(
        loading.load_orders(records.raw_orders(spark, *orders)),
        loading.parse_valid_records(
            records.raw_items(spark, *items, {"order_id": "orphan"}), loading.ITEMS_SPEC
        ),
        create_local_df(spark, products, "product_id string, category string"),
    )
    return {row[:2]: row[2:] for row in rows(bridge_df)}


def test_decomposes_change_into_product_volume_mix_and_price_effects(bridge):
    assert bridge["2024-03", "lamps"] == (87, 9, -7, 20, 70, 7, 186)
    assert bridge["2024-04", "lamps"] == (0, 8, 0, 0, 0, 0, 8)


def test_yearly_bridge_uses_comparable_months_and_does_not_count_returning_products_as_lost(
    bridge,
):
    assert {period for period, _ in bridge} == {"2024", "2024-03", "2024-04"}
    assert bridge["2024", "lamps"] == (87, 9, 0, 17.4, 72.6, 8, 194)


def test_components_sum_to_total_when_average_price_has_fractional_cents(bridge):
    assert bridge["2024-04", "unknown"] == (0.04, 0, 0, -0.03, 0, 0.04, 0.05)
    for *components, total in bridge.values():
        assert sum(round(100 * component) for component in components) == round(
            100 * total
        )
