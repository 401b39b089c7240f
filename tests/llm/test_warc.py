"""Test WARC files with standard library readers and the index against a plain sort. All pages are synthetic."""

import gzip
import random
from collections import Counter
from datetime import timedelta
from http.client import parse_headers

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloop.llm import warc, wide_joins
from marketloop.llm.capture_index import (
    add_capture_history,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import rows, utc

PAGES_SCHEMA = "page_id long, url string, html string, captured_at timestamp"


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_runs_in_sorted_order(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_loser_tree_compares_once_per_level():
    comparisons = []

    class CountingInt(int):
        def __lt__(self, other):
            comparisons.append(1)
            return int(self) < int(other)

    assert list(
        loser_tree_merge([map(CountingInt, range(run, 1600, 16)) for run in range(16)])
    ) == list(range(1600))
    assert len(comparisons) <= 15 + 4 * 1600


def test_url_key_canonicalises_urls(spark):
    expected = {
        "http://www.Example.org/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "https://me@blog.example.org:443": "org,example,blog)/",
        "http://example.org:8080/a/": "org,example:8080)/a/",
        None: ")/",
    }
    assert (
        dict(
            rows(
                create_local_df(spark, zip(expected), "url string").select(
                    "url", url_key("url")
                )
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Return the pages, output directory and index of a crawl where a third share a URL and a third a payload."""
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("crawl")
    bodies = (
        [f"<p>page {i}</p>" for i in range(150)]
        + ["<p>same</p>"] * 90
        + 2 * EDGE_CASE_TEXTS
        + ["é" * 10**6]
    )
    urls = [f"http://s{i % 7}.example.org/{i}" for i in range(40)] + [
        "http://example.org/"
    ] * 20
    pages = [
        (
            page_id,
            rng.choice(urls),
            body,
            utc("2024-01-01")
            + timedelta(days=rng.randint(0, 5), microseconds=page_id % 2),
        )
        for page_id, body in enumerate(rng.sample(bodies, len(bodies)))
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, rng.sample(pages, len(pages)), PAGES_SCHEMA)
    )
    return (
        pages,
        output_dir,
        warc.write_archives(
            pages_df, str(output_dir), min_revisit_bytes=4, archive_bytes=4000
        ),
    )


def test_pages_with_skewed_payload_are_written_by_multiple_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(wide_joins, "BYTES_PER_SALT", 2000)
    pages_df = spark.range(900).selectExpr(
        "id AS page_id", "string(id) AS url", "if(id % 3 = 0, NULL, url) AS html"
    )
    captures = rows(
        warc.write_archives(pages_df, str(tmp_path)),
        "page_id",
        "record_type",
        "archive",
    )
    assert [
        page_id for page_id, record_type, _ in captures if record_type == "revisit"
    ] == list(range(3, 900, 3))
    assert (
        len(captures) == 900
        and max(Counter(archive for *_, archive in captures).values()) < 180
    )


def test_records_round_trip_with_deduplicated_payloads(crawl):
    pages, output_dir, index = crawl
    records_df = warc.read_records(index, str(output_dir))
    records = rows(
        records_df,
        "page_id",
        "url",
        "captured_at",
        "record_type",
        "payload",
        "refers_to_id",
        "record_id",
    )
    first_id_by_payload = {}
    for (page_id, url, html, captured_at), record in zip(pages, records, strict=True):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 4
            else page_id
        )
        content = (
            ("response", payload, None)
            if original_id == page_id
            else ("revisit", b"", records[original_id][-1])
        )
        assert record[:-1] == (page_id, url, captured_at, *content)


def test_index_sorts_captures_and_numbers_them_per_url(crawl):
    pages, _, index = crawl
    history_df = add_capture_history(index)
    entries = rows(
        history_df,
        "url_key",
        "captured_at",
        "page_id",
        "position",
        "capture_no",
        "n_captures",
    )
    assert [entry[3] for entry in entries] == list(range(len(pages)))
    total_counts = Counter(entry[0] for entry in entries)
    running_counts = Counter()
    for key, *_, capture_no, n_captures in entries:
        running_counts[key] += 1
        assert (capture_no, n_captures) == (running_counts[key], total_counts[key])


def test_archives_follow_warc_format(crawl):
    pages, output_dir, index = crawl
    parsed_records = []
    for archive in (output_dir / "archives").iterdir():
        with gzip.open(archive) as stream:
            while version := stream.readline():
                headers = parse_headers(stream)
                stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Record-ID"].startswith("<urn:uuid:") and headers[
                    "WARC-Date"
                ].endswith("Z")
                parsed_records.append((archive.name, headers["WARC-Type"]))
    assert sorted(entry for entry in parsed_records if entry[1] != "warcinfo") == rows(
        index, "archive", "record_type"
    )
    assert len(parsed_records) - len(pages) == len(dict(parsed_records)) > 10


def test_handles_edge_case_ids_urls_and_timestamps(spark, tmp_path):
    pages = (
        [(1, "http://é/a b\r\nX: y", None, None)] * 2
        + [(None, None, "", None)]
        + [(None, "", "x", None)] * 2
    )
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA)
    records_df = warc.read_records(
        warc.write_archives(pages_df, str(tmp_path)), str(tmp_path)
    )
    empty_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    x_digest = warc.payload_digest(b"x")
    epoch = utc("1970-01-01")
    assert rows(
        records_df, "page_id", "url", "record_type", "payload_digest", "captured_at"
    ) == [
        (None, "", "response", x_digest, epoch),
        (None, "", "response", x_digest, epoch),
        (None, "", "revisit", empty_digest, epoch),
        (1, "http://%C3%A9/a%20b%0D%0AX:%20y", "response", empty_digest, epoch),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_each_recrawl_gets_its_own_record(spark, tmp_path):
    home_url = "http://example.org/"
    moved_url = "http://example.org/moved"
    day1, day2, day3 = (utc(f"2024-01-0{day}") for day in (1, 2, 3))
    pages = [
        (1, home_url, "a", day1),
        (1, home_url, "b", day1),
        (1, home_url, "a", day2),
        (1, moved_url, "a", day1),
    ]
    pages_df = create_local_df(
        spark, [*pages, pages[0], (2, home_url, "b", day3)], PAGES_SCHEMA
    )
    index = warc.write_archives(add_conflicting_columns(pages_df), str(tmp_path))
    records_df = warc.read_records(index, str(tmp_path))
    records = rows(
        records_df,
        "page_id",
        "url",
        "captured_at",
        "payload",
        "refers_to_id",
        "record_id",
    )
    record_ids = [record[-1] for record in records]
    assert len(set(record_ids)) == 5
    assert [record[:-1] for record in records] == [
        (1, home_url, day1, b"a", None),
        (1, home_url, day1, b"b", None),
        (1, home_url, day2, b"", record_ids[0]),
        (1, moved_url, day1, b"", record_ids[0]),
        (2, home_url, day3, b"", record_ids[1]),
    ]
    assert rows(add_capture_history(index), "n_captures", "capture_no") == [
        (1, 1),
        (4, 1),
        (4, 2),
        (4, 3),
        (4, 4),
    ]


def test_captures_with_identical_sort_keys_are_merged_by_multiple_tasks(spark):
    sort_key_exprs = (
        "'org,example)/' AS url_key",
        "timestamp_micros(0) AS captured_at",
        "bigint(NULL) AS page_id",
    )
    runs = spark.range(900).selectExpr(
        "id", *sort_key_exprs, "string(id div 300) AS archive", "id % 300 AS rank"
    )
    merged = merge_runs(runs, captures_per_task=100)
    assert rows(merged, "position", "id") == [(i, i) for i in range(900)]
    counts_per_task = (
        merged.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert counts_per_task.groupBy().max("count").first()[0] <= 200
