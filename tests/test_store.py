"""Tests for versioned table storage, including table state after a crash."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketloop.session import run_concurrently
from marketloop.sources import store as store_module
from marketloop.sources.datasets import create_local_df
from marketloop.sources.keyed import MIN_PARTS_TO_COMPACT, KeyedTable
from marketloop.sources.outbox import get_result_outbox
from marketloop.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from marketloop.sources.store import Store
from marketloop.sources.totals import update_totals
from marketloop.sources.views import register_views
from tests import records
from tests.support import SimulatedCrash, column, rows


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store["t"].replace(spark.range(3))
    snapshot_df = store["t"].read()
    assert store["t"].replace(spark.range(10, 12)) == 2
    assert (column(snapshot_df, "id"), column(store["t"].read(), "id")) == (
        [0, 1, 2],
        [10, 11],
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, store, stop_before):
    store["t"].replace(spark.range(3))
    with pytest.raises(PySparkException):
        store["t"].replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    stop_before("t")
    with pytest.raises(SimulatedCrash):
        store["t"].append(spark.range(5))
    assert column(store["t"].read(), "id") == [0, 1, 2]


def test_two_writers_cannot_publish_the_same_version(spark, store):
    store["t"].replace(spark.range(1))
    with pytest.raises(FileExistsError):
        store["t"]._publish(store["t"].version())


def test_append_matches_columns_by_name_and_ignores_empty_batches(spark, store):
    table = store["t"].create("a int, b string")
    assert table.append(create_local_df(spark, [("x", 1)], "b string, a int")) == 1
    version = table.version()
    assert table.append(table.read().filter("a > 1")) == 0
    assert (table.version(), rows(table.read())) == (version, [(1, "x")])


def test_registered_views_expose_current_table_state(spark, store):
    store["stock"].replace(spark.range(4))
    for _ in range(2):
        KeyedTable(store["shelves"], "id").upsert(spark.range(3))
    get_result_outbox(store).append(
        records.results(spark, {}).withColumnRenamed("id", "call_id")
    )
    get_result_outbox(store).mark(spark.range(2))
    register_views(store)
    assert store.names() == [
        "analytical_results",
        "analytical_results_consumed",
        "shelves",
        "stock",
    ]
    assert rows(spark.sql("SELECT sum(id) FROM stock JOIN shelves USING (id)")) == [
        (3,)
    ]
    assert rows(spark.sql("SELECT consumed FROM analytical_results")) == [(True,)]
    with pytest.raises(FileNotFoundError):
        store["absent"].read()


def test_store_is_readable_after_directory_is_moved(spark, store, tmp_path):
    store["t"].replace(spark.range(2))
    new_path = Path(store.folder).rename(tmp_path / "moved [1]")
    assert column(Store(spark, str(new_path))["t"].read(), "id") == [0, 1]


@pytest.mark.parametrize("large_from", [0, 1000])
def test_only_missing_keys_are_appended(spark, store, monkeypatch, large_from):
    monkeypatch.setattr(store_module, "LARGE_TABLE_ROWS", large_from)
    counts = [
        store["t"].append_missing(spark.range(*span), "id")
        for span in [(0, 9, 2), (3, 7), (3, 7), (0, 0)]
    ]
    assert (counts, column(store["t"].read(), "id")) == (
        [5, 2, 0, 0],
        [0, 2, 3, 4, 5, 6, 8],
    )


def sums_by_parity(ledger):
    return ledger.groupBy(expr("id % 2 AS odd")).agg(F.sum("id").alias("total"))


def test_incremental_totals_stay_correct_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    for i in range(7):
        store["ledger"].append(spark.range(i, i + 1, 1, 1))
        update_totals(store["totals"], store["ledger"], ["odd"], sums_by_parity)
    assert len(store["ledger"].version().parts) <= 4
    assert (column(store["ledger"].read(), "id"), rows(store["totals"].read())) == (
        list(range(7)),
        [(0, 12), (1, 9)],
    )


def test_totals_are_recomputed_when_ledger_is_replaced(spark, store):
    for end in (10, 3):
        store["ledger"].replace(spark.range(end))
        update_totals(store["totals"], store["ledger"], ["odd"], sums_by_parity)
    assert rows(store["totals"].read()) == [(0, 2), (1, 1)]


def test_upsert_keeps_last_write_before_and_after_compaction(spark, store):
    keyed_table = KeyedTable(store["t"], "id")
    for batch_id in range(MIN_PARTS_TO_COMPACT + 1):
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 2, 1, 1).withColumn(
                "upload", lit(batch_id)
            )
        )
    assert len(store["t"].version().parts) == 2
    assert rows(keyed_table.read()) == [
        (key, min(key, MIN_PARTS_TO_COMPACT)) for key in range(MIN_PARTS_TO_COMPACT + 2)
    ]


def test_upsert_keeps_latest_record_regardless_of_write_order(spark, store):
    keyed_table = KeyedTable(store["t"], "id", newest_by="seq")
    for record in [("a", 2, "old"), ("a", 5, None), ("a", 3, "late"), ("a", 5, None)]:
        keyed_table.upsert(
            create_local_df(spark, [record], "id string, seq int, text string")
        )
    assert rows(keyed_table.read()) == [("a", 5, None)]


@pytest.mark.parametrize("large_from", [0, 1000])
def test_outbox_persists_flags_and_ignores_unknown_and_duplicate_ids(
    spark, store, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr("marketloop.sources.outbox.LARGE_TABLE_ROWS", large_from)
    flags = [False, None, True, False, None]
    records.results(spark, *({"consumed": flag} for flag in flags)).write.parquet(
        str(tmp_path / "log")
    )
    outbox = get_result_outbox(store).start_from(str(tmp_path / "log"))
    ids_df = create_local_df(
        spark, [(1,), (1,), (2,), (3,), (6,), (None,)], "id bigint"
    )
    assert (outbox.mark(ids_df), outbox.mark(ids_df)) == (2, 0)

    outbox.append(records.results(spark, {}).withColumnRenamed("id", "call_id"))
    assert column(get_result_outbox(store).read(), "consumed", "id") == [
        True,
        True,
        True,
        False,
        None,
        False,
    ]
    assert column(get_result_outbox(store).pending(), "id") == [4, 6]
    outbox.mark(outbox.pending())
    assert rows(outbox.pending()) == []


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    assert scratch_folder(spark, "x").startswith(get_checkpoint_dir(spark))
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, materialize, [spark.range(3)])
        scratch_files = [
            Path(uri.removeprefix("file:")) for uri in scoped_df.inputFiles()
        ]
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_retention_deletes_only_files_created_by_the_same_writer(
    spark, store, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    Store(spark, store.folder, keep_versions=2)["t"].adopt(
        str(tmp_path / "given"), "id bigint"
    )
    Store(spark, store.folder, keep_versions=2)["t"].append(spark.range(5, 6))
    paths_before = set(Path(store["t"].folder).glob("[pv]*"))
    new_store = Store(spark, store.folder, keep_versions=2)
    for i in range(6, 9):
        new_store["t"].append(spark.range(i, i + 1))
    assert column(store["t"].read(), "id") == list(range(9))
    for i in range(3):
        new_store["t"].replace(new_store["t"].read().filter(f"id > {i}"))
    paths_after = set(Path(store["t"].folder).glob("[pv]*"))
    assert paths_before <= paths_after and len(paths_after - paths_before) == 4
    assert column(store["t"].read(), "id") == list(range(3, 9))
    assert spark.read.parquet(str(tmp_path / "given")).count() == 5


@pytest.mark.parametrize(
    "pushed_keys, pushed", [(10, "In(id"), (1, "GreaterThanOrEqual(id,3)")]
)
def test_key_filter_is_pushed_down_to_large_table_scan(
    spark, store, monkeypatch, configure, pushed_keys, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(store_module, "LARGE_TABLE_ROWS", 0)
    monkeypatch.setattr(store_module, "MAX_PUSHED_KEYS", pushed_keys)
    store["t"].replace(spark.range(50))
    matched_df = store["t"].matching(
        create_local_df(spark, [(3,), (3,), (40,), (77,)], "id bigint"), "id"
    )
    assert pushed in matched_df._jdf.queryExecution().executedPlan().toString()
    assert column(matched_df, "id") == [3, 40]
