"""Tests for the analytical store sync and the end-to-end cycle, including recovery from crashes between writes."""

import pytest

from marketloop.operators.logs import SYNCED_COLUMNS
from marketloop.plans import sync
from marketloop.plans.cycle import run_cycle
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from marketloop.sources.store import Store
from tests import records
from tests.support import SimulatedCrash, column, rows, utc


@pytest.fixture
def analytical(spark, tmp_path):
    return Store(spark, str(tmp_path / "analytical"))


@pytest.fixture
def log(spark, store, tmp_path):
    """Return an insight outbox where IDs 1-5 are pending (5 is the oldest), 6 is synced and 7 has a null flag."""
    edge_case = {
        "question": "",
        "answer": 'None\r\n"two", lines\\',
        "created_at": utc("2024-01-01 00:00:00.000001"),
    }
    insights_df = records.insights(
        spark, {}, {}, {}, {}, edge_case, {"synced": True}, {"synced": None}
    )
    insights_df.write.parquet(str(tmp_path / "insights"))
    return get_insight_outbox(store).start_from(str(tmp_path / "insights"))


def test_sync_reports_status_per_table(spark, store, analytical, log):
    pending_rows = rows(log.pending(), *SYNCED_COLUMNS)
    store["orders"].replace(spark.range(0).selectExpr("string(id) AS order_id"))
    store["order_items"].replace(
        spark.range(2).selectExpr("id", "'o' AS order_id", "double(NULL) AS price")
    )
    analytical["orders"].replace(spark.range(9))
    analytical["order_items"].replace(spark.range(9))
    assert rows(
        sync.sync_tables(store, analytical, [*sync.SYNCED_TABLES, "refunds"])
    ) == [
        ("agent_insights", "success", 5, 5),
        ("order_items", "success", 2, 2),
        ("order_payments", "error", 0, 0),
        ("orders", "empty", 0, 9),
        ("refunds", "skipped", 0, 0),
    ]
    assert rows(analytical["order_items"].read()) == [("o", None)] * 2
    assert (rows(analytical["agent_insights"].read()), log.pending().count()) == (
        pending_rows,
        0,
    )


def test_insights_sync_exactly_once_with_crash_before_or_after_append(
    analytical, log, stop_before
):
    replica = analytical["copy"]
    sync.bootstrap_insight_replica(log, replica)
    stop_before("copy", "agent_insights_synced")
    for expected_count in (1, 6):
        with pytest.raises(SimulatedCrash):
            sync.sync_insights(log, replica)
        assert (replica.row_count(), log.pending().count()) == (expected_count, 5)
    assert sync.sync_insights(log, replica) == 0
    assert column(replica.read(), "id") == [1, 2, 3, 4, 5, 6]
    assert column(log.read(), "synced", "id") == [*[True] * 6, None]

    versions = replica.version(), log.done.version()
    sync.sync_insights(log, replica)
    assert (replica.version(), log.done.version()) == versions


def test_backlog_drains_oldest_first_across_restart(analytical, log, stop_before):
    replica = analytical["copy"]
    stop_before("agent_insights_synced")
    with pytest.raises(SimulatedCrash):
        sync.drain_insight_backlog(log, replica, round_size=2, rounds_per_write=1)
    assert column(replica.read(), "id") == [1, 5]
    assert (
        sync.drain_insight_backlog(log, replica, round_size=2, rounds_per_write=1) == 3
    )
    assert rows(replica.read(), "round_no", "position", "id") == [
        (1, 1, 5),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 3),
        (3, 1, 4),
    ]
    assert log.pending().count() == 0


def test_cycle_row_counts_are_unaffected_by_repeated_crashes(
    spark, store, analytical, log, tmp_path, stop_before
):
    # Synthetic shop CSV files and agent calls.
    csv_files = {
        "raw_orders": "order_id,customer_id,order_status\na,c,delivered\n",
        "raw_order_items": "order_id,product_id,seller_id,price\na,p,s,5\na,q,s,6\nb,p,s,7\n",
        "raw_payments": "order_id,payment_type\n",
        "raw_products": "product_id\np\n",
        "raw_reviews": "review_id,order_id,review_comment_message\nr,a,Bright lamp\n",
    }
    for name, text in csv_files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    calls_df = records.calls(
        spark,
        {"agent_name": "new"},
        {"reply": None},
        *[{"kind": "analyst", "reply": "{}"}] * 12,
    )

    stop_before("agent_insights_synced", "analytical_results_consumed")
    for _ in range(2):
        with pytest.raises(SimulatedCrash):
            run_cycle(store, analytical, str(tmp_path), calls_df)
    assert dict(
        rows(run_cycle(store, analytical, str(tmp_path), calls_df), "item", "row_count")
    ) == {
        **{
            "orders": 1,
            "order_items": 2,
            "order_payments": 0,
            "corpus": 2,
            "prompts": 2,
        },
        **{"agent_insights": 8, "synced_insights": 7, "pending_insights": 0},
        **{"sales_summary": 1, "delivery_performance": 1, "payment_analysis": 0},
        **{"top_sellers": 1, "top_products": 2, "agent_interaction_stats": 2},
        **{"analytical_results": 12, "next_enrichment": 5, "pending_results": 7},
    }
    run_cycle(store, analytical, str(tmp_path), calls_df)
    assert column(get_result_outbox(store).pending(), "id") == list(range(1, 8))


def test_temporary_exports_are_compressed_and_lossless(
    spark, store, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sync, "scratch_folder", lambda *_: str(tmp_path / "passing [1]")
    )
    store["orders"].replace(
        log.read().selectExpr(
            "question", "answer", "created_at", "string(NULL) AS note"
        )
    )
    for dir_name, export_dir, suffix in [
        ("passing [1]", None, ".gz"),
        ("kept", str(tmp_path / "kept"), ".csv"),
    ]:
        target = Store.temporary(spark)
        assert rows(sync.sync_tables(store, target, ["orders"], export_dir)) == [
            ("orders", "success", 7, 7)
        ]
        assert rows(target["orders"].read()) == rows(store["orders"].read())
        assert {file.suffix for file in (tmp_path / dir_name).glob("*/part-*")} == {
            suffix
        }
