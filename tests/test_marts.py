"""Test sales, delivery, payment and seller metrics against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from marketloop.operators import (
    delivery,
    loading,
    payments,
    retail_sample,
    sales,
    sellers,
)
from marketloop.plans import marts
from marketloop.plans.sample import generate_sales
from marketloop.queries import sales as sales_queries
from marketloop.queries import warehouse
from marketloop.sources.catalog import Catalog
from marketloop.sources.datasets import create_local_df
from tests import records
from tests.support import SimulatedCrash, column, connect_duckdb, rows

NEW_YEAR = date(2024, 1, 1)


def orders(spark, *overrides):
    return loading.load_orders(records.raw_orders(spark, *overrides))


def items(spark, *overrides):
    return loading.parse_valid_records(
        records.raw_items(spark, *overrides), loading.ITEMS_SPEC
    )


def make_valid_payments(spark, *overrides):
    return loading.parse_valid_records(
        records.raw_payments(spark, *overrides), loading.PAYMENTS_SPEC
    )


def test_daily_summary_counts_units_and_keeps_undated_orders(spark):
    orders_df = orders(
        spark,
        {},
        {"order_id": "empty"},
        {"order_id": "undated", "order_purchase_timestamp": ""},
    )
    items_df = items(
        spark,
        {},
        {"price": "30"},
        {"order_id": "undated", "price": "-1"},
        {"order_id": "orphan"},
    )
    expected = [
        (None, "delivered", 1, -1.0, 1.0, -1.0),
        (NEW_YEAR, "delivered", 2, 40.0, 2.0, 20.0),
    ]
    assert rows(sales.sales_summary(orders_df, items_df)) == expected


def test_revenue_ranking_uses_exact_amounts(spark):
    prices = [("b", "0.10"), ("b", "0.20"), ("a", "0.30"), ("c", "0.31")]
    items_df = items(
        spark, *({"product_id": product, "price": price} for product, price in prices)
    )
    assert column(sales.top_products(items_df), "product_id", "revenue_rank") == [
        "c",
        "a",
        "b",
    ]
    assert column(sales.top_n_products(items_df, 2), "product_id", "revenue_rank") == [
        "c",
        "a",
    ]


def test_revenue_share_is_null_for_zero_revenue_category(spark):
    items_df = items(
        spark,
        {"price": "5"},
        {"product_id": "p2", "price": "-5"},
        {"product_id": "unlisted"},
    )
    categories_df = create_local_df(
        spark, [("p1", ""), ("p2", "")], "product_id string, category string"
    )
    top_products_df = sales.category_top_products(items_df, categories_df, limit=1)
    expected = [("", "p1", None), ("unknown", "unlisted", 100.0)]
    assert (
        rows(top_products_df, "category", "product_id", "pct_of_category") == expected
    )


def test_delivery_days_uses_dates_and_on_time_uses_timestamps(spark):
    timestamps = {
        "order_purchase_timestamp": "2024-01-31 23:59:00",
        "order_estimated_delivery_date": "2024-02-01 00:00:00",
    }
    delivery_times = {"a": "2024-02-01 00:00:00", "b": "2024-02-01 00:00:01", "c": ""}
    overrides = [
        {"order_id": order_id, "order_delivered_carrier_date": ts, **timestamps}
        for order_id, ts in delivery_times.items()
    ]
    orders_df = orders(spark, *overrides)
    assert rows(
        delivery.build_delivery_facts(orders_df), "order_id", "delivery_days", "on_time"
    ) == [
        ("a", 1, True),
        ("b", 1, False),
        ("c", None, False),
    ]
    assert rows(delivery.delivery_performance(orders_df)) == [
        ("2024-01", 3, 1.0, 1.0, 1, 33.3)
    ]


def test_on_time_percentage_is_rounded_from_floating_point_value(spark):
    on_time_fields = dict.fromkeys(
        ["order_delivered_carrier_date", "order_estimated_delivery_date"],
        "2024-01-02 00:00:00",
    )
    orders_df = orders(
        spark,
        *(
            {"order_id": str(n), **(on_time_fields if n < 23 else {})}
            for n in range(80)
        ),
    )
    assert column(delivery.delivery_performance(orders_df), "on_time_pct") == [28.7]


def test_reconciliation_avoids_join_fan_out_between_items_and_payments(spark):
    orders_df = orders(
        spark, {}, {"order_id": "short"}, {"order_id": "unbilled"}, {"order_id": "idle"}
    )
    items_df = items(spark, {}, {}, {"order_id": "short"}, {"order_id": "short"})
    payments_df = make_valid_payments(
        spark,
        {},
        {},
        {"order_id": "short", "payment_value": "21.99"},
        {"order_id": "unbilled"},
    )
    assert rows(
        payments.payment_reconciliation(orders_df, items_df, payments_df).drop(
            "order_status"
        )
    ) == [
        ("short", 2, 22.0, 1, 21.99, -0.01),
        ("unbilled", 0, 0.0, 1, 11.0, 11.0),
    ]


def test_scorecard_uses_latest_integer_score_per_order(spark):
    review_without_comment = {"review_score": "2", "review_comment_message": ""}
    reviews_df = records.raw_reviews(
        spark, {}, review_without_comment, {"review_score": "3.5"}
    )
    scorecard_df = sellers.seller_scorecard(
        orders(spark, {}), items(spark, {}, {}), reviews_df
    )
    assert rows(scorecard_df) == [("s1", 20.0, 1, 1, 0, 1, 2.0, 2.0)]


def test_seller_reach_approximates_exact_distinct_counts(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT product_id), count(DISTINCT order_id), count(DISTINCT customer_id)"
    with connect_duckdb(data_dir("sf0.1")) as conn:
        exact_rows = conn.sql(
            f"SELECT seller_id, {counts_sql} FROM ({sales_queries.ORDER_REVENUE_SQL}) GROUP BY 1"
        ).fetchall()
    estimated_rows = rows(sales_queries.approx_seller_reach(spark, data_dir("sf0.1")))
    for estimate, exact in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_duplicate_items_do_not_change_reach_estimates(spark):
    items_df = spark.range(30_000).selectExpr(
        "if(id = 0, '', 'dominant') AS seller_id",
        "string(id % 7) AS product_id",
        "string(id) AS order_id",
        "if(id % 2 = 0, 'c', 'C') AS customer_id",
    )
    baseline, with_duplicates = (
        rows(sellers.estimate_seller_reach(df).drop("items_sold"))
        for df in (items_df, items_df.union(items_df))
    )
    assert (
        baseline
        == with_duplicates
        == [("", 1, 1, 1), ("dominant", 7, pytest.approx(29_999, rel=0.05), 2)]
    )


def test_marts_build_without_insights_and_are_overwritten_on_rerun(spark, store):
    store["orders"].replace(orders(spark, {}))
    store["order_payments"].replace(make_valid_payments(spark, {}))
    for item_overrides in (
        [{"product_id": "gone"}],
        [{}, {"seller_id": "s2", "price": "2.50"}],
    ):
        store["order_items"].replace(items(spark, *item_overrides))
        report = marts.build_marts(store)
    assert rows(report.where("table_role = 'derived'"), "table_name", "row_count") == [
        ("delivery_performance", 1),
        ("payment_analysis", 1),
        ("sales_summary", 1),
        ("top_products", 1),
        ("top_sellers", 2),
    ]
    for name in ("sales_summary", "top_sellers", "top_products"):
        assert sum(column(store[name].read(), "total_revenue")) == 12.5
    assert rows(marts.get_mart_previews(store)["top_products"]) == [(1, "p1", 12.5, 2)]


def test_marts_support_spark_catalog_as_source_and_target(spark, tmp_path):
    spark.sql(f"CREATE DATABASE lake LOCATION '{tmp_path}'")
    lake = Catalog(spark, "lake", str(tmp_path), "orc")
    sources = {
        "orders": orders(spark, {}),
        "order_items": items(spark, {}),
        "order_payments": make_valid_payments(spark, {}),
    }
    lake["top_sellers"].replace(spark.range(3))
    for name, df in {**sources, "agent_insights": records.insights(spark, {})}.items():
        lake[name].replace(df)
    assert column(marts.build_marts(lake), "row_count") == [1] * 10
    assert rows(spark.sql("SELECT seller_id, total_revenue FROM lake.top_sellers")) == [
        ("s1", 10.0)
    ]

    spark.range(1).write.saveAsTable("lake.managed")
    with pytest.raises(ValueError, match="managed table"):
        lake["managed"].replace(spark.range(2))


def test_summary_refresh_is_idempotent_across_overlaps_replays_and_crashes(
    spark, store, stop_before
):
    store["orders"].replace(
        orders(
            spark,
            {},
            {"order_id": "old", "order_purchase_timestamp": "2020-05-05 00:00:00"},
        )
    )
    first_batch = records.raw_items(
        spark, {"line_no": 1}, {"line_no": 2}, {"line_no": 2}
    )
    second_batch = records.raw_items(
        spark,
        {"line_no": 2},
        {"line_no": 3, "order_id": "old"},
        {"line_no": 4, "price": "x"},
    )
    marts.refresh_sales_summary(store, first_batch)
    stop_before(marts.RUNNING_SUMMARY_TABLE)
    with pytest.raises(SimulatedCrash):
        marts.refresh_sales_summary(store, second_batch)
    assert rows(
        marts.read_running_sales_summary(store), "purchase_date", "order_count"
    ) == [(NEW_YEAR, 2)]
    for batch in (second_batch, first_batch):
        summary_df = marts.refresh_sales_summary(store, batch)
        assert rows(summary_df, "purchase_date", "total_revenue") == [
            (date(2020, 5, 5), 10.0),
            (NEW_YEAR, 20.0),
        ]


def test_product_keys_are_zero_padded_without_truncation(spark):
    products_df = spark.range(0, 3000, 3).selectExpr(
        "id", "string(id) AS name", "'c' AS category", "1D AS base_price"
    )
    keys = dict(
        rows(
            retail_sample.build_product_dimension(products_df, "id"),
            "name",
            "product_id",
        )
    )
    assert (keys["0"], keys["18"], keys["2997"]) == ("PRD-001", "PRD-007", "PRD-1000")


def test_sample_depends_on_seed_and_not_on_partitioning(spark, store, monkeypatch):
    product_rows = [
        ("PRD-001", "lamp", "home", 100.0),
        ("PRD-002", "unpriced", None, None),
    ]
    dimension_df = create_local_df(
        spark,
        product_rows,
        "product_id string, name string, category string, base_price double",
    )

    def generate_sample(seed):
        report = generate_sales(store, dimension_df, 400, 3, NEW_YEAR, seed)
        assert rows(report) == [
            ("products", 2, "success"),
            ("sales_transactions", 400, "success"),
        ]
        return rows(store["sales_transactions"].read())

    baseline = generate_sample(42)
    monkeypatch.setattr(retail_sample, "ROWS_PER_TASK", 17)
    assert generate_sample(42) == baseline != generate_sample(43)
    for _, _, product, _, quantity, price, total, _, _ in baseline:
        if product == "lamp":
            assert 90 <= price <= 110 and total == round(price * quantity, 2)
        else:
            assert price is None and total is None


def test_sample_draws_are_uniform_and_independent(spark, data_dir):
    sample = warehouse.generate_sales(spark, data_dir("sf0.01")).toPandas()
    assert sorted(sample.transaction_id) == [f"TXN-{n:05d}" for n in range(1, 40_001)]
    assert (sample.sale_date.min(), sample.sale_date.max()) == (
        date(2024, 10, 3),
        date(2024, 12, 31),
    )
    for draws, cardinality in (
        (sample.sale_date, 90),
        (zip(sample.region, sample.customer_segment, sample.quantity), 160),
    ):
        counts, expected_count = Counter(draws), len(sample) / cardinality
        assert len(counts) == cardinality
        assert (
            sum(
                (count - expected_count) ** 2 / expected_count
                for count in counts.values()
            )
            < 1.5 * cardinality
        )
