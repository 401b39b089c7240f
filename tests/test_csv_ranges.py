"""Tests that byte-range reads of large CSV files match unsplit reads, using synthetic edge-case data."""

import csv
import io
import random
import tracemalloc
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from marketloop.sources import csv_ranges
from marketloop.sources.csv_files import find_csv_files, read_csv, read_records
from marketloop.sources.csv_ranges import PEEK_BYTES, scan_range, split_records
from tests.support import rows

ALPHABET = 'ab,,""\\\r\n\n #é\t\0📦﻿'


def encode_record(fields, ending):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return (buffer.getvalue().removesuffix("\r\n") + ending).encode()


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.text(ALPHABET, max_size=4), max_size=3), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
)
def test_scan_finds_next_record_boundary_from_any_offset(csv_rows, ending):
    records = [encode_record(fields, ending) for fields in csv_rows]
    data = b"".join(records)
    boundaries = list(accumulate(map(len, records)))
    file = pa.BufferReader(data)
    for start in range(len(data)):
        in_quotes = next(scan_range(file, 0, start, ending.encode()))[0]
        next_boundary = min(boundary for boundary in boundaries if boundary > start)
        assert list(scan_range(file, start, len(data), ending.encode()))[in_quotes] == (
            0,
            next_boundary,
            True,
        )


def reference_record_boundaries(text):
    """Return each record's end offset according to ``csv.reader``, excluding an unterminated final record."""
    buffer = io.StringIO(f"{text}x", newline="")
    return [buffer.tell() for _ in csv.reader(buffer)][:-1]


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.text('a,"""\n', max_size=40), st.integers(1, 9))
def test_quote_state_propagates_across_ranges_with_unescaped_quotes(text, range_size):
    file = pa.BufferReader(text.encode())
    boundaries = reference_record_boundaries(text)
    in_quotes = 0
    for start in range(0, len(text), range_size):
        stop = min(start + range_size, len(text))
        in_quotes, first_boundary, _ = list(scan_range(file, start, stop, b"\n"))[
            in_quotes
        ]
        assert first_boundary == min(
            (boundary for boundary in boundaries if start < boundary <= stop),
            default=None,
        )


@pytest.mark.parametrize("marks", [3 * PEEK_BYTES, 3 * PEEK_BYTES + 1])
def test_long_quote_run_is_counted_in_its_starting_range(marks):
    file = pa.BufferReader(b"a," + b'"' * marks + b"\n")
    assert [result[0] for result in scan_range(file, 0, 5, b"\n")] == [
        marks % 2,
        1 - marks % 2,
    ]
    assert [result[0] for result in scan_range(file, 5, 10, b"\n")] == [0, 1]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_preserves_rows_and_order(spark, tmp_path, ending):
    rng = random.Random(1)
    field_counts = rng.choices([0, 1, 2, 3, 4], [1, 1, 1, 20, 1], k=1500)
    csv_rows = [
        ["".join(rng.choices(ALPHABET, k=rng.randint(0, 5))) for _ in range(count)]
        for count in field_counts
    ]
    csv_rows[700] = ["spans", 'x,"y"\r\n' * 1500, "ranges"]
    lines = [
        encode_record(fields, ending)
        for fields in [["﻿a", "b c", "d,e"], *csv_rows, [" "], ["last"]]
    ]
    (tmp_path / "data 2.csv").write_bytes(b"".join(lines).removesuffix(ending.encode()))
    for name in ("data 1.csv", "data 3.csv"):
        (tmp_path / name).write_bytes(lines[0] + encode_record([name], ending))

    input_dir = str(tmp_path)
    unsplit_rows = rows(read_records(spark, input_dir), "line_no", "a", "b c", "d,e")
    assert (
        rows(
            read_records(spark, input_dir, split_bytes=4000),
            "line_no",
            "a",
            "b c",
            "d,e",
        )
        == unsplit_rows
    )
    assert [row[1] or "" for row in unsplit_rows[1:-3]] == [
        fields[0] for fields in csv_rows if fields
    ]
    partition_counts_df = (
        read_csv(spark, input_dir, split_bytes=4000)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() >= 4


@pytest.mark.parametrize("ending, letters", [("\n", 'a," \r\n'), ("\r\n", 'a" ')])
def test_unescaped_quotes_do_not_prevent_splitting(spark, tmp_path, ending, letters):
    fragments = (
        "".join(chars)
        for length in range(6)
        for chars in product(letters, repeat=length)
    )
    prefix = "" if ending == "\n" else "x"
    lines = [
        "a,b,c",
        *(
            f'{prefix}{fragment}{ending}5" disk,1{ending}"two\nlines"'
            for fragment in fragments
        ),
    ]
    (tmp_path / "data.csv").write_bytes(data := ending.join(lines).encode())
    input_dir = str(tmp_path)
    split_bytes = len(data) // 23
    assert (
        split_records(
            spark, find_csv_files(spark, input_dir), lines[0] + ending, split_bytes
        )[1]
        == set()
    )
    assert rows(read_records(spark, input_dir, split_bytes=split_bytes)) == rows(
        read_records(spark, input_dir)
    )


@pytest.mark.parametrize(
    "ending, whole", [("\n", ["open"]), ("\r\n", ["open", "after", "mixed"])]
)
def test_falls_back_to_unsplit_read_when_splitting_is_unsafe(
    spark, tmp_path, ending, whole
):
    fragments = {
        "sound": "",
        "inch": f'5" disk,1{ending}',
        "after": f'1,"a"b{ending}',
        "open": f'a,"1{ending}',
    }
    valid_records = f'"two\nlines",1{ending}' * 20
    for name, fragment in {**fragments, "mixed": "a,1\r\nb,2\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(
            f"a,b{ending}{valid_records}{fragment}{valid_records * (name != 'open')}".encode()
        )
    input_dir = str(tmp_path)
    _, unsplittable_paths = split_records(
        spark, find_csv_files(spark, input_dir), f"a,b{ending}", 250
    )
    assert {path.rpartition("/")[2] for path in unsplittable_paths} == {
        f"{name}.csv" for name in whole
    }
    assert rows(read_records(spark, input_dir, split_bytes=250)) == rows(
        read_records(spark, input_dir)
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.text('a,"""\r\n\n', min_size=1, max_size=40),
    st.integers(1, 9),
    st.sampled_from([b"\n", b"\r\n"]),
)
def test_chunked_scan_matches_full_range_scan(text, chunk_size, ending):
    file = pa.BufferReader(text.encode())
    ((_, _, boundaries),) = csv_ranges._pieces(file, 0, len(text))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_ranges, "PIECE_BYTES", chunk_size)
        assert csv_ranges._scan_range_in_chunks(file, 0, len(text), ending) == list(
            scan_range(file, 0, len(text), ending)
        )
        chunks = list(csv_ranges._pieces(file, 0, len(text)))
    assert b"".join(data.tobytes() for _, data, _ in chunks) == text.encode()
    assert [
        start + offset for start, _, offsets in chunks for offset in offsets
    ] == list(boundaries)


@pytest.mark.parametrize("step, count", [("_examined", 1), ("_records", 320_000)])
def test_task_peak_memory_is_below_half_of_range_size(tmp_path, step, count):
    file_size = (tmp_path / "data.csv").write_bytes(
        encode_record(["two\nlines", "x" * 87], "\n") * 320_000
    )
    range_batch = pa.record_batch(
        {"uri": ["data"], "name": ["data.csv"], "start": [0], "stop": [file_size]}
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                map(
                    len,
                    getattr(csv_ranges, step)(
                        fs.LocalFileSystem(), str(tmp_path), b"\n", [range_batch]
                    ),
                )
            )
            == count
        )
        assert tracemalloc.get_traced_memory()[1] < file_size / 2
    finally:
        tracemalloc.stop()
