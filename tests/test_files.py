"""Test CSV, JSON and Markdown I/O, file landing and table loads."""

import csv
import json
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from marketloop.operators.opportunities import flatten
from marketloop.plans.indexing import index_markdown
from marketloop.plans.sync import load_csv_table
from marketloop.sources.csv_files import read_csv, read_records, read_typed, write_csv
from marketloop.sources.datasets import create_local_df
from marketloop.sources.json_files import read_crm_pages
from marketloop.sources.landing import land_files
from tests import records
from tests.support import column, rows, utc

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_VALUES = [
    "a\r\nb",
    "\r",
    "x\n",
    " a ",
    "",
    None,
    '"',
    '""',
    "a\\",
    '\\"',
    "#x",
]
EDGE_CASE_VALUES += ["\ufeffa", "NULL", "None", '",', "📦\0", "a,\0b"]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a,"\\\r\n #é\t\0', max_size=6), min_size=100, max_size=100))
@example(EDGE_CASE_VALUES)
def test_csv_round_trip_preserves_text_and_matches_stdlib_reader(
    spark, tmp_path_factory, texts
):
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    df = create_local_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    assert write_csv(df, str(output_dir)) == len(texts)
    assert rows(read_typed(spark, str(output_dir), df.schema)) == rows(df)

    stdlib_values = {}
    for path in output_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_values |= {
                int(record["n"]): record["last"] for record in csv.DictReader(file)
            }
    assert stdlib_values == {n: text or "" for n, text in enumerate(texts)}


def test_csv_round_trip_preserves_types(spark, tmp_path):
    values = [
        (utc("2024-07-01 01:02:03.000004"), Decimal("-0.05"), True),
        (None, None, None),
    ]
    df = create_local_df(
        spark, values, "at timestamp, amount decimal(10,2), flag boolean"
    )
    write_csv(df, str(tmp_path / "out"))
    assert rows(read_typed(spark, str(tmp_path / "out"), df.schema)) == rows(df)


@pytest.mark.parametrize("few_files", [1, 100])
def test_read_records_uses_per_file_headers_and_numbers_rows_in_order(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr("marketloop.sources.csv_files.FEW_FILES", few_files)
    (tmp_path / "data-1.csv").write_bytes(
        '\ufeffa,b\r\n"x\r\ny",1\r\nshort\r\n'.encode()
    )
    (tmp_path / "data-2 [late].csv").write_bytes(b'b,"a"\n2,z\n')
    (tmp_path / "data-3.csv").write_bytes(b"")
    (tmp_path / "other.csv").write_bytes(b"a,b\nno,no\n")
    records_df = read_records(spark, str(tmp_path), "data")
    assert rows(records_df, "line_no", "a", "b") == [
        (1, "x\r\ny", "1"),
        (2, "short", None),
        (3, "z", "2"),
    ]
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path), "absent")


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "big.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(2000)))
    assert column(
        read_records(spark, str(tmp_path), multiline=False), "n", "line_no"
    ) == list(map(str, range(2000)))


def test_csv_load_overwrites_table_and_parses_none_as_null_except_in_strings(
    spark, store, tmp_path
):
    store["t"].replace(spark.range(5))
    (tmp_path / "export.csv").write_text(
        "at,name\nNone,None\n,b\n2024-01-01 03:00:00+02:00,c\n2024-01-01 01:00:00,d\n"
    )
    assert rows(
        load_csv_table(store, "t", str(tmp_path), "name string, at timestamp")
    ) == [("t", 4, "success")]
    expected_ts = utc("2024-01-01 01:00")
    assert rows(store["t"].read()) == [
        ("None", None),
        ("b", None),
        ("c", expected_ts),
        ("d", expected_ts),
    ]

    (tmp_path / "export.csv").write_text("at,name\nsoon,a\n")
    with pytest.raises(PySparkException, match="at is not a timestamp: soon"):
        load_csv_table(store, "t", str(tmp_path), "name string, at timestamp")
    assert store["t"].row_count() == 4


def test_crm_records_are_read_in_page_order_with_defaults(spark, tmp_path):
    contacts = [{"fullname": "Bo"}, {}, None, {"fullname": "Bo"}]
    first = {
        "opportunityid": "b",
        "statecode": 7,
        "parentaccountid": None,
        "opportunity_customer_contacts": contacts,
    }
    second = {
        "opportunityid": "a",
        "statecode": 2,
        "parentaccountid": {"name": ""},
        "estimatedvalue": 5,
    }
    for name, page in {
        "1": {"value": [first, second]},
        "2": {"value": []},
        "3": {},
        "4": {"value": [second]},
    }.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(page, indent=1))
    flattened_df = flatten(
        read_crm_pages(spark, str(tmp_path), page_per_file=True, numbered=False)
    )
    assert rows(
        flattened_df,
        "seq",
        "id",
        "account",
        "stage",
        "status",
        "estimated_value",
        "contacts",
    ) == [
        (1, "b", "Unknown", "Unknown", "open", 0.0, ["Bo", "", "", "Bo"]),
        (2, "a", "", "Unknown", "lost", 5.0, []),
        (3, "a", "", "Unknown", "lost", 5.0, []),
    ]


def test_markdown_indexing_stores_one_document_per_file_with_stable_ids(
    spark, store, tmp_path
):
    folder = tmp_path / "notes"
    folder.mkdir()
    texts = {
        "a b.md": "intro\r# no\n## no\n#  Título\xa0\r\n# later\n",
        "plain.md": "#no",
        "bare.md": "# \nx",
    }
    for name, text in {**texts, "empty.md": "", "other.txt": "# skip"}.items():
        (folder / name).write_bytes(text.encode())
    ids = column(index_markdown(store, str(folder)), "id")
    (folder / "plain.md").write_text("edited")
    indexed_df = index_markdown(store, str(folder))
    expected = [
        ("a b.md", "Título", texts["a b.md"]),
        ("bare.md", "", "# \nx"),
        ("plain.md", "plain.md", "edited"),
    ]
    assert (
        rows(indexed_df, "file_name", "title", "content"),
        column(indexed_df, "id"),
    ) == (expected, ids)
    assert all(
        path.endswith(f"/{name}")
        for name, path in rows(indexed_df, "file_name", "metadata_storage_path")
    )


def test_landing_copies_csv_bytes_and_overwrites_older_copies(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    raw_dir = tmp_path / "zone" / "raw"
    with pytest.raises(FileNotFoundError, match="drop folder"):
        land_files(spark, str(drop_dir), str(raw_dir))
    drop_dir.mkdir()
    for name, content in {
        "a.csv": b"old and longer",
        "_empty.csv": b"",
        "readme.txt": b"hello",
    }.items():
        (drop_dir / name).write_bytes(content)
    land_files(spark, str(drop_dir), str(raw_dir))
    (drop_dir / "a.csv").write_bytes(b"\xff\r\n")
    assert rows(land_files(spark, str(drop_dir), str(raw_dir))) == [
        ("_empty.csv", 0),
        ("a.csv", 3),
    ]
    assert {path.name: path.read_bytes() for path in raw_dir.iterdir()} == {
        "a.csv": b"\xff\r\n",
        "_empty.csv": b"",
    }


def test_markdown_indexing_includes_hidden_files(spark, store, tmp_path):
    folder = tmp_path / "my notes"
    (folder / "_folder.md").mkdir(parents=True)
    texts = {".draft.md": "dot", "_index 1.md": "# Start", "a.md": "plain"}
    for name, text in {**texts, "_empty.md": "", "_other.txt": "no"}.items():
        (folder / name).write_text(text)
    assert (
        dict(rows(index_markdown(store, str(folder)), "file_name", "content")) == texts
    )
