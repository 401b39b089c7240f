"""Split large CSV files into records in parallel, even when quoted fields contain line breaks.

A line break ends a record unless it is inside a quoted field, which a task starting mid-file cannot know. The first pass
therefore scans each byte range for both initial quote states and reports the resulting final state. A prefix scan over
those results gives each range its actual initial state, and with it the first record boundary (Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019, also describe this two-pass approach).

Counting quotes is not enough, because a literal quote, as in ``5" disk``, does not open a field. Only odd-length runs of
quotes change the state. Inside a quoted field such a run closes it; outside, it opens one only at the start of a field.

With CRLF line endings, Spark's reader has special handling for a lone CR or LF and for text after a closing quote.
Files containing either are reported as unsplittable and read whole, as are files with an unterminated quoted field.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from marketloop.session import register_pickle_by_value
from marketloop.sources import files
from marketloop.sources.datasets import create_local_df
from marketloop.sources.scratch import materialize

register_pickle_by_value(__name__)

QUOTE, COMMA, RETURN, LINE_FEED = b'",\r\n'

PEEK_BYTES = 4096

# Tasks process their range in chunks of this size, since a chunk needs many times its size in working memory.
PIECE_BYTES = 1 << 20

RANGES = "uri string, name string, start long, stop long"

# Each array is indexed by the range's initial quote state: 0 is outside a quoted field, 1 is inside.
EXAMINED = (
    f"{RANGES}, ends_inside array<int>, borders array<long>, regular array<boolean>"
)

EARLIER_RANGES = (
    "PARTITION BY name ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def split_records(
    spark: SparkSession,
    found: Sequence[files.FileStatus],
    header: str,
    split_bytes: int,
) -> tuple[DataFrame, set[str]]:
    """Return the records after the ``header`` line of the given files, and the paths of any unsplittable files.

    The files must be in one folder. Each row holds the ``record`` without its line ending, the file's ``uri`` and the
    record's ``start`` byte offset.
    """
    folder = found[0].path.rpartition("/")[0]
    ending = header[len(header.rstrip("\r\n")) :].encode()
    system, directory = files.resolve_arrow_path(spark, folder)
    file_rows = [(files.uri(spark, file.path), file.name, file.size) for file in found]
    offsets_df = create_local_df(
        spark, file_rows, "uri string, name string, size long"
    ).selectExpr("*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start")
    num_partitions = -(-sum(file.size for file in found) // split_bytes)
    ranges_df = offsets_df.selectExpr(
        "uri", "name", "start", f"least(start + {split_bytes}, size) AS stop"
    ).repartition(num_partitions)
    scanned_df = ranges_df.mapInArrow(
        partial(_examined, system, directory, ending), EXAMINED
    )

    # A range preserves the quote state, flips it, or resets it to a fixed value. Count flips from the last reset.
    flips_df = scanned_df.selectExpr(
        "*", f"nvl(sum(ends_inside[0]) OVER ({EARLIER_RANGES}), 0) AS flips"
    )
    flips_at_reset = f"nvl(max(if(ends_inside[0] = ends_inside[1], flips, 0)) OVER ({EARLIER_RANGES}), 0)"
    states_df = flips_df.selectExpr(
        "*", f"int((flips - {flips_at_reset}) % 2) AS inside"
    )
    boundaries_df = materialize(
        states_df.selectExpr(
            "uri",
            "name",
            "borders[inside] AS start",
            "max(stop) OVER (PARTITION BY name) AS size",
            """every(regular[inside]) OVER (PARTITION BY name)
                AND max_by(ends_inside[inside], stop) OVER (PARTITION BY name) = 0 AS sound""",
        )
    )
    unsplittable_paths = {
        f"{folder}/{name}"
        for (name,) in boundaries_df.filter("NOT sound")
        .select("name")
        .distinct()
        .collect()
    }
    splits_df = boundaries_df.filter("sound AND start < size").selectExpr(
        "uri",
        "name",
        "start",
        "nvl(lead(start) OVER (PARTITION BY name ORDER BY start), size) AS stop",
    )
    extract_records = partial(_records, system, directory, ending)
    return (
        splits_df.repartition(num_partitions).mapInArrow(
            extract_records, "uri string, start long, record binary"
        ),
        unsplittable_paths,
    )


class QuotedRegions:
    """The quoted regions of a byte buffer, given whether it starts ``inside`` a quoted field.

    ``closings`` holds the offset immediately after each closing quote.
    """

    def __init__(self, data: np.ndarray, inside: bool) -> None:
        run_starts, run_stops = (
            np.flatnonzero(np.diff(data == QUOTE, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        at_field_start = np.isin(data[run_starts - 1], (COMMA, LINE_FEED)) | (
            run_starts == 0
        )
        is_odd = (run_stops - run_starts) % 2 == 1
        flips = inside + is_odd.cumsum()
        flips_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~at_field_start, flips, 0)
        )
        self._runs = run_starts
        self._inside = np.append(inside, (flips - flips_at_reset) % 2 == 1)
        self.closings = run_stops[
            (self._inside[:-1] | at_field_start) & ~self._inside[1:]
        ]

    def cover(self, offsets: np.ndarray | int) -> np.ndarray:
        """Return whether each offset is inside a quoted field. Offsets must not point at a quote character."""
        return self._inside[np.searchsorted(self._runs, offsets)]


def scan_range(
    file: pa.NativeFile, start: int, stop: int, ending: bytes
) -> Iterator[tuple[int, int | None, bool]]:
    """Yield a byte range's (final quote state, first record boundary, is well-formed) for each initial quote state.

    A run of quotes belongs entirely to the range in which it starts.
    """
    range_bytes = (
        file.read_at(stop - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(stop, 0)
    )
    range_bytes = range_bytes.lstrip(b'"').rjust(len(range_bytes))
    overflow_quotes = (
        _count_consecutive_quotes(file, stop) if range_bytes.endswith(b'"') else 0
    )
    data = np.frombuffer(
        range_bytes
        + b'"' * (overflow_quotes % 2)
        + file.read_at(2, stop + overflow_quotes).ljust(2, b","),
        np.uint8,
    )
    lf_offsets, cr_offsets = (
        np.flatnonzero(data[1:-2] == byte) + 1 for byte in (LINE_FEED, RETURN)
    )
    unpaired_offsets = np.append(
        cr_offsets[data[cr_offsets + 1] != LINE_FEED],
        lf_offsets[data[lf_offsets - 1] != RETURN],
    )
    for inside in (False, True):
        regions = QuotedRegions(data[:-2], inside)
        record_ends = lf_offsets[~regions.cover(lf_offsets)]
        is_well_formed = (
            regions.cover(unpaired_offsets).all()
            and np.isin(data[regions.closings], (COMMA, RETURN)).all()
        )
        boundary = start + int(record_ends[0]) if len(record_ends) else None
        yield int(regions.cover(len(data) - 2)), boundary, len(ending) == 1 or bool(
            is_well_formed
        )


def _count_consecutive_quotes(file: pa.NativeFile, start: int) -> int:
    """Count the consecutive quote characters beginning at byte offset ``start``."""
    for offset in range(start, file.size(), PEEK_BYTES):
        chunk = file.read_at(PEEK_BYTES, offset)
        if remainder := chunk.lstrip(b'"'):
            return offset + len(chunk) - len(remainder) - start
    return file.size() - start


def _scan_range_in_chunks(
    file: pa.NativeFile, start: int, stop: int, ending: bytes
) -> list[tuple[int, int | None, bool]]:
    """Apply :func:`scan_range` to a range of any size, carrying the quote state from each chunk to the next."""
    results = [(0, None, True), (1, None, True)]
    for offset in range(start, stop, PIECE_BYTES):
        chunk_results = list(
            scan_range(file, offset, min(offset + PIECE_BYTES, stop), ending)
        )
        for initial_state, (inside, boundary, is_well_formed) in enumerate(results):
            ends_inside, chunk_boundary, chunk_is_well_formed = chunk_results[inside]
            results[initial_state] = (
                ends_inside,
                boundary or chunk_boundary,
                is_well_formed and chunk_is_well_formed,
            )
    return results


def _examined(
    system: fs.FileSystem,
    directory: str,
    ending: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with system.open_input_file(f"{directory}/{byte_range['name']}") as file:
            ends_inside, boundaries, is_well_formed = zip(
                *_scan_range_in_chunks(
                    file, byte_range["start"], byte_range["stop"], ending
                )
            )
        scan_columns = {
            "ends_inside": pa.array([ends_inside], pa.list_(pa.int32())),
            "borders": pa.array([boundaries], pa.list_(pa.int64())),
            "regular": [is_well_formed],
        }
        yield pa.record_batch(
            {name: [value] for name, value in byte_range.items()} | scan_columns
        )


def _records(
    system: fs.FileSystem,
    directory: str,
    ending: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's non-empty records. Records and line endings alternate, so every other segment is a record."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with system.open_input_file(f"{directory}/{split['name']}") as file:
            for start, data, boundaries in _pieces(file, split["start"], split["stop"]):
                offsets = np.column_stack(
                    [
                        np.append(0, boundaries),
                        np.append(boundaries - len(ending), len(data)),
                    ]
                )
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                segments = pa.Array.from_buffers(
                    pa.large_binary(), offsets.size - 1, buffers
                )
                non_empty_indices = np.flatnonzero(offsets[:, 0] < offsets[:, 1])
                yield pa.record_batch(
                    {
                        "uri": pa.repeat(split["uri"], len(non_empty_indices)),
                        "start": start + offsets[non_empty_indices, 0],
                        "record": segments.take(2 * non_empty_indices).cast(
                            pa.binary()
                        ),
                    }
                )


def _pieces(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (start offset, data, record boundaries) for chunks of whole records. ``start`` must be a record boundary."""
    chunk_size = PIECE_BYTES
    while start < stop:
        data = np.frombuffer(
            file.read_at(min(chunk_size, stop - start), start), np.uint8
        )
        lf_offsets = np.flatnonzero(data == LINE_FEED)
        boundaries = (
            lf_offsets[~QuotedRegions(data, inside=False).cover(lf_offsets)] + 1
        )
        if start + chunk_size >= stop:
            yield start, data, boundaries
            return
        if len(boundaries):
            yield start, data[: boundaries[-1]], boundaries
            start = start + int(boundaries[-1])
            chunk_size = PIECE_BYTES
        else:
            chunk_size *= 2
