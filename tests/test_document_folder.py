"""Test incremental document refresh against a full read of the folder, using synthetic notes."""

import os
import time

import pytest

from marketloop.plans import document_folder
from marketloop.plans.indexing import (
    FILE_DOCUMENTS_TABLE,
    get_corpus_table,
    index_markdown,
)
from marketloop.sources.markdown import list_markdown, read_markdown
from tests.support import SimulatedCrash, rows


@pytest.fixture
def folder(tmp_path):
    notes_dir = tmp_path / "notes [1]"
    notes_dir.mkdir()
    for name in (
        "kept",
        "edited",
        "same size",
        "restored",
        "deleted",
        "emptied",
        "_hidden",
    ):
        (notes_dir / f"{name}.md").write_text(f"# {name}\nfirst")
    return notes_dir


def refresh(store, folder):
    return document_folder.refresh_documents(store, str(folder), clock_tick=0.01)


def read_stored_documents(store):
    return rows(get_corpus_table(store, FILE_DOCUMENTS_TABLE).read())


def test_incremental_refresh_matches_full_read_after_crash(
    spark, store, folder, stop_before
):
    index_markdown(store, str(folder))
    for name, text in {
        "edited": "more text",
        "same size": "# same size\nFIRST",
        "emptied": "",
        "new": "x",
    }.items():
        (folder / f"{name}.md").write_text(text)
    (folder / "restored.md").write_text("# restored\nolder")
    os.utime(folder / "restored.md", (1e9, 1e9))
    (folder / "deleted.md").unlink()

    stop_before(FILE_DOCUMENTS_TABLE)
    with pytest.raises(SimulatedCrash):
        refresh(store, folder)
    assert refresh(store, folder) == (4, 2, 2)
    assert read_stored_documents(store) == rows(read_markdown(spark, str(folder)))

    version = store[FILE_DOCUMENTS_TABLE].version()
    assert (
        refresh(store, folder) == (0, 6, 0)
        and store[FILE_DOCUMENTS_TABLE].version() == version
    )

    (folder / "deleted.md").write_text("back again")
    (folder / "_hidden.md").unlink()
    assert refresh(store, folder) == (1, 5, 1)
    get_corpus_table(store, FILE_DOCUMENTS_TABLE).compact()
    assert (
        read_stored_documents(store) == rows(read_markdown(spark, str(folder)))
        and store[FILE_DOCUMENTS_TABLE].row_count() == 6
    )


def test_refresh_skips_file_with_unchanged_size_and_mtime(store, folder):
    assert refresh(store, folder) == (7, 0, 0)
    original_stat = (folder / "kept.md").stat()
    (folder / "kept.md").write_text("# kept\nFIRST")
    os.utime(
        folder / "kept.md", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (folder / "new.md").write_text("x")
    assert refresh(store, folder) == (1, 7, 0) and "FIRST" not in str(
        read_stored_documents(store)
    )


def test_refresh_waits_one_clock_tick_after_last_modification(
    store, folder, monkeypatch
):
    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    document_folder.refresh_documents(store, str(folder), clock_tick=1000)
    assert 900 < max(sleep_durations) <= 1000


def test_empty_folder_yields_empty_table_and_missing_folder_deletes_nothing(
    store, tmp_path, folder
):
    assert refresh(store, tmp_path) == (0, 0, 0) and read_stored_documents(store) == []
    refresh(store, folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh(store, tmp_path / "unmounted")
    assert len(read_stored_documents(store)) == 7


@pytest.mark.parametrize("scan", [list_markdown, read_markdown])
def test_partition_count_is_bounded_for_many_small_files(spark, tmp_path, scan):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(100 * parallelism):
        (tmp_path / f"{i}.md").write_text("note")
    files_df = scan(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= parallelism
    assert rows(files_df, "file_name") == sorted(
        (f"{i}.md",) for i in range(100 * parallelism)
    )


@pytest.mark.parametrize("scan", [list_markdown, read_markdown])
def test_mounted_folder_scan_matches_spark_reader(spark, folder, monkeypatch, scan):
    mounted_rows = rows(scan(spark, str(folder)))
    monkeypatch.setattr("marketloop.sources.markdown._is_mounted", lambda *_: False)
    assert len(mounted_rows) == 7 and mounted_rows == rows(scan(spark, str(folder)))
