"""Test which tables an incremental cycle rebuilds, using synthetic shop files and calls."""

import pytest

from marketloop.plans.cycle import run_cycle
from marketloop.plans.freshness import fingerprint_files, refresh
from marketloop.plans.reload import QUARANTINE_TABLE, reload_tables
from marketloop.sources.store import Store
from tests import records
from tests.support import SimulatedCrash, rows

SHOP_CSV_CONTENTS = {
    "raw_orders": "order_id,customer_id,order_status\na,c,delivered\nfaulty,,delivered\n",
    "raw_order_items": "order_id,product_id,seller_id,price\na,p,s,5\nb,p,s,7\n",
    "raw_payments": "order_id,payment_type,payment_value\na,voucher,5\nb,card,7\n",
    "raw_products": "product_id\np\n",
    "raw_reviews": "review_id,order_id,review_comment_message\nr,a,Bright lamp\n",
}


@pytest.fixture
def shop(tmp_path):
    for name, text in SHOP_CSV_CONTENTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


def test_only_stale_tables_are_built(spark, store):
    def run_refresh(inputs, crash=False):
        built_tables = []

        def build(stale_tables):
            built_tables.extend(stale_tables)
            for name in stale_tables:
                store[name].replace(spark.range(1))
            if crash:
                raise SimulatedCrash

        refresh(store, inputs, build)
        return built_tables

    initial_inputs = {"one": {"x": "1"}, "both": {"x": "1", "y": "1"}}
    updated_inputs = initial_inputs | {"both": {"x": "1", "y": "2"}}
    assert [
        run_refresh(initial_inputs),
        run_refresh(initial_inputs),
        run_refresh(updated_inputs),
    ] == [["one", "both"], [], ["both"]]
    assert run_refresh(updated_inputs | {"missing": {"x": "1"}}) == ["missing"]

    # A table written by an interrupted build is stale, even if its inputs revert to those of the last completed build.
    with pytest.raises(SimulatedCrash):
        run_refresh(initial_inputs, crash=True)
    assert run_refresh(updated_inputs) == ["both"]

    store["one"].append(spark.range(1))
    assert run_refresh(updated_inputs) == ["one"]


def test_added_modified_or_deleted_file_changes_only_its_dataset_fingerprint(
    spark, shop
):
    def get_fingerprints():
        return fingerprint_files(spark, str(shop), "raw_orders", "raw_order_items")

    snapshots = [get_fingerprints()]
    (shop / "raw_orders-2.csv").write_text(SHOP_CSV_CONTENTS["raw_orders"])
    snapshots.append(get_fingerprints())
    (shop / "raw_orders-2.csv").write_text("order_id\n")
    snapshots.append(get_fingerprints())
    (shop / "raw_orders.csv").unlink()
    snapshots.append(get_fingerprints())
    assert [
        len({snapshot[name] for snapshot in snapshots}) for name in snapshots[0]
    ] == [4, 1]


def test_payments_only_reload_matches_full_reload(spark, store, shop):
    full_reload_store = Store(spark, str(shop / "whole"))
    reload_tables(store, str(shop))
    (shop / "raw_payments-2.csv").write_text(
        "order_id,payment_type\na,card\nfaulty,card\na,\n"
    )
    report = reload_tables(store, str(shop), tables=["order_payments"])
    assert rows(report) == rows(
        reload_tables(full_reload_store, str(shop)).filter(
            "table_name = 'order_payments'"
        )
    )
    for name in (QUARANTINE_TABLE, "order_payments"):
        assert rows(store[name].read()) == rows(full_reload_store[name].read())


def test_incremental_cycle_rewrites_only_tables_downstream_of_changes(
    spark, store, shop, stop_before
):
    lake = Store(spark, str(shop / "lake"))

    def get_table_parts():
        return {
            (table_store, name): table_store[name].version().parts
            for table_store in (store, lake)
            for name in table_store.names()
        }

    def run_and_track_writes(*calls, crash_before=None):
        parts_before = get_table_parts()
        cycle_args = (store, lake, str(shop), records.calls(spark, {}, *calls))
        if crash_before:
            stop_before(crash_before)
            with pytest.raises(SimulatedCrash):
                run_cycle(*cycle_args)
        report = run_cycle(*cycle_args)
        return {
            name
            for (table_store, name), parts in get_table_parts().items()
            if parts != parts_before.get((table_store, name))
        }, report

    run_and_track_writes()
    assert run_and_track_writes()[0] == set()

    (shop / "raw_reviews-2.csv").write_text(
        "review_id,order_id,review_comment_message\nq,a,Soft rug\n"
    )
    (shop / "raw_payments-2.csv").write_text(
        "order_id,payment_type,payment_value\na,voucher,1\n"
    )
    assert run_and_track_writes(crash_before="payment_analysis")[0] == {
        *(
            "corpus",
            "corpus_rejected",
            "corpus_postings",
            "corpus_vocabulary",
            "corpus_statistics",
        ),
        *("order_payments", "payment_analysis", QUARANTINE_TABLE),
    }
    assert rows(lake["payment_analysis"].read(), "payment_type", "total_value") == [
        ("voucher", 6)
    ]

    (shop / "raw_orders-2.csv").write_text(
        "order_id,customer_id,order_status\nb,c,shipped\n"
    )
    written_tables, report = run_and_track_writes({"question": "rug?"})
    assert not any(name.startswith("corpus") for name in written_tables)
    assert dict(rows(report.filter("refreshed"), "item", "row_count")) == {
        **dict.fromkeys(
            ["orders", "order_items", "sales_summary", "payment_analysis"], 2
        ),
        **dict.fromkeys(
            [
                "delivery_performance",
                "top_sellers",
                "top_products",
                "agent_interaction_stats",
            ],
            1,
        ),
        **{
            "order_payments": 3,
            "prompts": 2,
            "agent_insights": 2,
            "synced_insights": 2,
        },
    }
