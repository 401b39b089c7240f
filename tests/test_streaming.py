"""Tests for streaming jobs with late, duplicate and out-of-order records, and recovery from mid-batch failures."""

import itertools
import os
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, expr, lit, sequence

from marketloop.operators import loading
from marketloop.operators.keywords import build_standard_rules
from marketloop.plans.advisor import BLANK_QUESTIONS_TABLE
from marketloop.plans.indexing import StoredIndex, bucket_documents
from marketloop.plans.marts import refresh_sales_summary, read_running_sales_summary
from marketloop.sources.store import Store, Table
from marketloop.streaming import agents, orders, search, signals
from marketloop.streaming.runner import get_checkpoint_location, read_stream
from tests import records
from tests.support import column, rows, table, utc


class FileStreamSource:
    """A directory-backed stream that delivers each DataFrame sent to it as one micro-batch."""

    def __init__(self, spark, folder, name):
        self.folder = folder / name
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), name, files_per_batch=1)
        self.clock = itertools.count(int(time.time()) - 1000)

    def send(self, *batches):
        for batch_df, mtime in zip(batches, self.clock):
            path = self.folder / f"{mtime}.parquet"
            pq.write_table(batch_df.toArrow(), path)
            os.utime(path, (mtime, mtime))
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: FileStreamSource(spark, tmp_path, name)


@pytest.fixture
def run(stop_before):
    """Return a runner that fails a query once before the write to each named table, then runs it to completion."""

    def run_with_failures(start_query, *table_names):
        for name in table_names:
            stop_before(name, error=ConnectionError)
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_failures


def test_ingest_keeps_duplicates_and_late_events_across_restarts(
    spark, store, feed, run
):
    source = feed("agent_calls")
    run(
        lambda: agents.ingest_calls(
            source.send(records.calls(spark, {}), records.calls(spark, {})), store
        )
    )
    late_df = records.calls(spark, {"call_id": 2, "called_at": utc("2020-01-01")})
    run(lambda: agents.ingest_calls(source.send(late_df), store))
    expected = [(1, date(2024, 7, 1)), (1, date(2024, 7, 1)), (2, date(2020, 1, 1))]
    assert rows(agents.read_ingested_calls(store), "call_id", "call_date") == expected


def test_each_pending_row_is_delivered_once_per_queue(spark, store, feed, run):
    first_df = records.insights(spark, {}, {"synced": True}, {"synced": None})
    insights = feed("agent_insights").send(
        first_df, records.insights(spark, {"id": 1}, {"id": 4}, {"id": 4})
    )
    results = feed("analytical_results").send(records.results(spark, {}))
    run(
        lambda: agents.deliver_pending(insights, store, "insights"),
        "delivered_insights",
    )
    run(lambda: agents.deliver_pending(results, store, "results"))
    assert rows(agents.read_delivered(store), "queue", "id", "body") == [
        ("insights", 1, "Because."),
        ("insights", 4, "Because."),
        ("results", 1, "Steady"),
    ]


def test_orders_are_inserted_once_and_invalid_records_rejected_once(
    spark, store, feed, run
):
    stream = feed("raw_orders").send(
        records.raw_orders(
            spark, {"order_status": "first"}, {}, {"order_id": "o2", "customer_id": ""}
        ),
        records.raw_orders(
            spark,
            {"line_no": 4},
            {"line_no": 5, "order_id": "o2", "order_purchase_timestamp": None},
        ),
    )
    run(lambda: orders.load_orders(stream, store), "orders")
    assert rows(store["orders"].read(), "order_id", "order_status") == [
        ("o1", "first"),
        ("o2", "delivered"),
    ]
    assert rows(store[orders.REJECTED_ORDERS].read(), "line_no", "faults") == [
        (3, [("customer_id", "missing", "")])
    ]


def test_replaying_written_but_uncommitted_batch_is_idempotent(spark, store, feed, run):
    stream = feed("raw_orders").send(records.raw_orders(spark, {}, {"order_id": None}))
    run(lambda: orders.load_orders(stream, store), orders.REJECTED_ORDERS)
    assert store["orders"].row_count() == store[orders.REJECTED_ORDERS].row_count() == 1


def test_orders_written_by_another_job_are_not_reinserted(
    spark, store, feed, run, stop_before
):
    def make_orders(status, *order_ids):
        return records.raw_orders(
            spark, *({"order_id": key, "order_status": status} for key in order_ids)
        )

    def start_query():
        return orders.load_orders(source.stream, store)

    source = feed("raw_orders")
    store["orders"].replace(loading.load_orders(make_orders("reloaded", "a", "b")))
    source.send(make_orders("streamed", "a", "c"), make_orders("streamed", "b"))
    run(start_query)

    # Another job appends two orders while a failed batch containing one of them awaits replay.
    source.send(
        make_orders("streamed", "d", "f"),
        make_orders("streamed", "a"),
        make_orders("streamed", "e"),
    )
    stop_before("orders", error=ConnectionError)
    with pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    store["orders"].append(loading.load_orders(make_orders("added", "d", "e")))
    run(start_query)
    statuses = ["reloaded", "reloaded", "streamed", "added", "added", "streamed"]
    assert rows(store["orders"].read(), "order_id", "order_status") == list(
        zip("abcdef", statuses)
    )


def test_order_removed_by_reload_is_reinserted_on_redelivery(spark, store, feed, run):
    source = feed("raw_orders")

    def make_orders(status, *order_ids):
        return records.raw_orders(
            spark, *({"order_id": key, "order_status": status} for key in order_ids)
        )

    def load_and_count_state_rows(*batches):
        stream = source.send(*batches)
        run(lambda: orders.load_orders(stream, store))
        return (
            spark.read.format("statestore")
            .load(get_checkpoint_location(store, orders.ORDER_INSERTS))
            .count()
        )

    assert load_and_count_state_rows(make_orders("first", "a", "b")) == 2
    store["orders"].replace(loading.load_orders(make_orders("reloaded", "a", "b", "c")))
    assert load_and_count_state_rows(make_orders("ignored", "a")) == 3

    store["orders"].replace(loading.load_orders(make_orders("kept", "c")))
    load_and_count_state_rows(
        make_orders("ignored", "c"), make_orders("back", "a", "c")
    )
    load_and_count_state_rows(make_orders("later", "a", "b", "c"))
    assert rows(store["orders"].read(), "order_id", "order_status") == [
        ("a", "back"),
        ("b", "later"),
        ("c", "kept"),
    ]


def test_reads_per_batch_stay_constant_as_history_grows(
    spark, store, feed, monkeypatch
):
    source = feed("raw_orders")
    read_paths = []
    original_read = Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda self, *args: read_paths.append(self.folder)
        or original_read(self, *args),
    )
    template_df = records.raw_orders(spark, {})

    def load_and_get_metrics(first, last):
        batch_df = template_df.withColumn(
            "line_no", explode(sequence(lit(first).cast("long"), lit(last)))
        )
        query = orders.load_orders(
            source.send(batch_df.withColumn("order_id", expr("md5('' || line_no)"))),
            store,
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        return (
            query.lastProgress.numInputRows,
            state.numRowsUpdated,
            state.customMetrics["rocksdbGetCount"],
        )

    load_and_get_metrics(1, 10_000)
    baseline_metrics = load_and_get_metrics(9_001, 14_000)
    load_and_get_metrics(14_001, 100_000)
    assert (
        load_and_get_metrics(99_001, 104_000) == baseline_metrics
        and baseline_metrics[1] == 4000
    )
    assert read_paths == [] and store["orders"].row_count() == 104_000


def test_item_is_counted_once_whether_it_arrives_before_or_after_its_order(
    spark, store, feed, run
):
    order_source = feed("raw_orders")
    item_source = feed("raw_order_items")
    order_date = date(2024, 1, 1)

    def start_query():
        return orders.summarise_sales(
            order_source.stream,
            item_source.stream,
            Store(spark, store.folder, keep_versions=2),
        )

    item_source.send(records.raw_items(spark, {}, {"order_id": "never"}))
    run(start_query)
    assert rows(orders.read_streamed_sales_summary(store)) == []

    store["orders"].replace(loading.load_orders(records.raw_orders(spark, {})))
    refresh_sales_summary(store, records.raw_items(spark, {"price": "7"}))

    order_source.send(
        records.raw_orders(spark, {}),
        records.raw_orders(spark, {"line_no": 2, "order_status": "repeat"}),
    )
    item_source.send(
        records.raw_items(spark, {"line_no": 3}),
        records.raw_items(spark, {"line_no": 4, "price": "40"}),
    )
    run(start_query, orders.STREAMED_SUMMARY, orders.ORDER_LEDGER)
    assert rows(orders.read_streamed_sales_summary(store)) == [
        (order_date, "delivered", 3, 60.0, 3.0, 20.0)
    ]
    assert rows(read_running_sales_summary(store)) == [
        (order_date, "delivered", 1, 7.0, 1.0, 7.0)
    ]
    assert rows(orders.read_unmatched_items(store), "order_id", "order_count") == [
        ("never", 1)
    ]


def test_batch_does_not_scan_ledger_or_rewrite_other_unmatched_items(
    spark, store, feed, run, monkeypatch
):
    read_dfs, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    unmatched_df = records.raw_items(
        spark, *({"order_id": f"early{i}"} for i in range(20))
    )
    item_stream = feed("raw_order_items").send(
        unmatched_df, records.raw_items(spark, {"line_no": 21})
    )
    run(lambda: orders.summarise_sales(feed("raw_orders").stream, item_stream, store))
    assert not any(
        orders.ORDER_LEDGER in path for df in read_dfs for path in df.inputFiles()
    )
    assert list(store[orders.ORDER_LEDGER].version().parts.values()) == [20, 1]


def test_items_join_first_arriving_order_even_if_duplicate_has_lower_line_no(
    spark, store, feed, run
):
    first_df = records.raw_orders(spark, {"line_no": 9})
    duplicate_df = records.raw_orders(spark, {"order_status": "late"})
    item_stream = feed("raw_order_items").send(
        records.raw_items(spark, {}), records.raw_items(spark, {"line_no": 2})
    )
    run(
        lambda: orders.summarise_sales(
            feed("raw_orders").send(first_df, duplicate_df), item_stream, store
        )
    )
    assert rows(
        orders.read_streamed_sales_summary(store), "order_status", "order_count"
    ) == [("delivered", 2)]


def test_latest_review_edit_is_indexed_regardless_of_arrival_order(
    spark, store, feed, run
):
    edits = [(5, "Newest"), (2, "Stale"), (9, "No comment")]
    batches = (
        records.raw_reviews(spark, {"line_no": n, "review_comment_message": text})
        for n, text in edits
    )
    stream = feed("raw_reviews").send(*batches)
    run(lambda: search.index_reviews(stream, store), search.REVIEW_CORPUS)
    assert column(search.read_indexed_reviews(store), "content") == [
        "Review (score 5.0/5): No title. Newest"
    ]


def test_each_question_is_served_once(spark, store, feed, run):
    documents_df = records.documents(spark, {"a": "A lamp"})
    index = StoredIndex(store)
    index.rebuild(documents_df)
    calls_df = records.calls(
        spark, {"question": " lamp "}, {"question": "\t"}, {"question": "sofa"}
    )
    stream = feed("agent_calls").send(calls_df, calls_df)
    corpus = bucket_documents(store, documents_df)
    run(
        lambda: search.serve_questions(stream, store, corpus, index),
        search.QUESTION_CONTEXTS,
    )
    assert rows(store[search.QUESTION_CONTEXTS].read()) == [
        (1, "lamp", 1, "[review]  | category=review | score=4.0\nA lamp"),
        (3, "sofa", 0, "No relevant documents found."),
    ]
    assert column(store[BLANK_QUESTIONS_TABLE].read(), "call_id") == [2]


def test_late_texts_are_counted_once_by_event_date(spark, store, feed, run):
    def make_batch(*events):
        # A synthetic chat message with two keywords of the same signal type.
        return table(
            spark,
            "work_texts",
            [{"seq": seq, "sent_at": ts} for seq, ts in events],
            text="Urgent and blocked",
        )

    old_ts = utc("2020-01-01")
    stream = feed("work_texts").send(
        make_batch((1, old_ts), (2, None)),
        make_batch((3, records.NOON)),
        make_batch((4, old_ts), (1, old_ts)),
    )
    run(
        lambda: signals.count_signals(stream, store, build_standard_rules(spark)),
        signals.DAILY_COUNTS,
    )
    assert rows(store[signals.DAILY_COUNTS].read().drop("signal_type")) == [
        (None, 2, 1),
        (date(2020, 1, 1), 4, 2),
        (date(2024, 7, 1), 2, 1),
    ]


def test_latest_crm_record_overwrites_all_columns(spark, store, feed, run):
    latest_df = records.crm_records(
        spark, {"seq": 9, "statecode": 2, "name": None}, {"seq": 8}
    )
    stale_df = records.crm_records(spark, {"seq": 1, "estimatedvalue": 5.0})
    stream = feed("crm_opportunities").send(latest_df, stale_df, latest_df)
    run(
        lambda: signals.track_opportunities(stream, store, build_standard_rules(spark)),
        signals.OPPORTUNITY_STATE,
    )
    assert rows(signals.read_opportunity_state(store)) == [
        ("x", 9, "", "Unknown", "lost", 0.0, None, "losses", "Lost: ")
    ]
