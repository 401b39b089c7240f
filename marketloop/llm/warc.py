"""Write pages to WARC 1.1 archives with payload deduplication, and read records back through an index.

An output folder contains ``archives``, where each record is a separate gzip member, and a Parquet ``index`` sorted
by URL key and capture time. Only archives referenced by the index are valid: a retried task writes under a new
file name, and the index is committed only after all archives are complete.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import chain, islice
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloop.llm.arrays import iter_rows, rebatch_by_size
from marketloop.llm.capture_index import merge_runs, sort_keys, url_key
from marketloop.llm.steps import (
    prepare_id_lookup,
    stored,
    estimate_task_count,
    sanitize_text,
)
from marketloop.llm.wide_joins import size_aware_salted_join
from marketloop.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

# The zlib wbits value that selects the gzip format.
GZIP = 31

CHUNK_BYTES = 4 << 20
ARCHIVE_RECORDS = 100_000

# Approximate header size per record in bytes, incurred even when the payload is empty.
RECORD_OVERHEAD = 500

# Records that start in the same byte range of this size are fetched with a single read.
STRETCH_BYTES = 4 << 20
READ_BYTES_PER_TASK = 128 << 20

CAPTURE = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD = pa.schema(
    {
        "position": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the first by id, time and URL is written as
    a response and the rest as revisits of it. The optional ``captured_at`` column defaults to the Unix epoch.
    ``level`` is the gzip compression level. Output rolls over to a new archive after ``archive_bytes``.

    Null html and URLs are treated as empty. Whitespace and non-ASCII characters in URLs are percent-encoded.
    A page with a null id is written and can be a revisit, but never a revisit's target. Rows with the same id are
    deduplicated only if URL, time and html also match. Other columns are ignored. Empty input produces no archives
    and an empty index. Even a very large page is held fully in one task's memory, along with its compressed copy.
    Pages with a very common payload are spread across tasks to avoid skew.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds archives")
    capture_micros = (
        unix_micros(col("captured_at").try_cast("timestamp"))
        if "captured_at" in pages.columns
        else lit(0)
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    normalized = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        coalesce(capture_micros, lit(0)).cast("long").alias("captured_at"),
        payload.alias("payload"),
    )
    derived_cols = {"url_key": url_key("url"), "content": unhex(sha2("payload", 256))}
    captures = _deduplicate_captures(normalized).withColumns(derived_cols)
    revisit_candidates = captures.where(octet_length("payload") >= min_revisit_bytes)
    original = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "captured_at", "url"))
    )
    total_bytes = F.sum(octet_length("payload").cast("long") + RECORD_OVERHEAD).alias(
        "bytes"
    )
    payload_stats = revisit_candidates.groupBy("content").agg(
        original.alias("original"), count("*").alias("copies"), total_bytes
    )
    duplicate_payloads = payload_stats.where("copies > 1").drop("copies")
    with_original = size_aware_salted_join(
        captures,
        duplicate_payloads,
        "content",
        xxhash64("page_id", "captured_at", "url"),
    )
    write_partition = partial(
        _archived,
        *files.resolve_arrow_path(spark, f"{folder}/archives"),
        uuid.uuid4(),
        archive_bytes,
        level,
    )
    sorted_runs = with_original.mapInArrow(
        write_partition, from_arrow_schema(CAPTURE).add("rank", "long")
    )
    merge_runs(sorted_runs).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each capture's URL key, time, type, digest, archive location and ``position`` in (key, time) order."""
    return spark.read.schema(
        from_arrow_schema(CAPTURE).add("position", "long")
    ).parquet(f"{folder}/index")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows. A payload digest mismatch raises an error.

    A revisit has an empty ``payload``, and its ``refers_to_id`` is the ``record_id`` of the original response.
    """
    num_tasks = estimate_task_count(
        captures, captures.agg(F.sum("length")).first()[0] or 0, READ_BYTES_PER_TASK
    )
    locations = captures.selectExpr(
        "position",
        "archive",
        "offset",
        "length",
        f"offset div {STRETCH_BYTES} AS stretch",
    )
    by_range = locations.repartition(num_tasks, "archive", "stretch").groupBy(
        "archive", "stretch"
    )
    read_ranges = by_range.agg(
        sort_array(collect_list(struct("offset", "length", "position"))).alias(
            "records"
        )
    )
    read_partition = partial(
        _fetch_record_batches,
        *files.resolve_arrow_path(captures.sparkSession, f"{folder}/archives"),
    )
    return read_ranges.mapInArrow(read_partition, from_arrow_schema(RECORD))


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Drop exact duplicates among rows with a non-null id. Only rows with a duplicate id are compared."""
    id_counts = captures.where("page_id IS NOT NULL").groupBy("page_id").count()
    duplicate_ids = prepare_id_lookup(id_counts.where("count > 1").select("page_id"))
    if duplicate_ids.isEmpty():
        return captures
    unique_id_rows, duplicate_id_rows = (
        captures.join(duplicate_ids, "page_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_id_rows.union(duplicate_id_rows.distinct())


def _build_gzip_member(headers: dict[str, object], block: bytes, level: int) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, level, GZIP
    )


def _make_record_id(crawl: uuid.UUID, capture: dict, content: bytes) -> str:
    """Derive a record id from the page id, time, URL and payload hash, so a revisit can reference its response."""
    name = f"{capture['page_id']} {capture['captured_at']} {content.hex()} {capture['url']}"
    return f"<{(uuid.uuid4() if capture['page_id'] is None else uuid.uuid5(crawl, name)).urn}>"


def _format_warc_date(microseconds: int) -> str:
    return (
        f"{(datetime(1970, 1, 1) + timedelta(microseconds=microseconds)).isoformat()}Z"
    )


def _build_page_record(page: dict, crawl: uuid.UUID, level: int) -> tuple[bytes, dict]:
    """Return a page's gzip member and its index entry, without the archive location."""
    record_id = _make_record_id(crawl, page, page["content"])
    digest = payload_digest(page["payload"])
    original_id = (
        _make_record_id(crawl, page["original"], page["content"])
        if page["original"]
        else record_id
    )
    is_revisit = original_id != record_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_warc_date(page["captured_at"]),
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": original_id if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEAD.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    index_fields = {name: page[name] for name in ("url_key", "captured_at", "page_id")}
    return _build_gzip_member(headers, block, level), {
        **index_fields,
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
    }


def _build_warcinfo_record(archive: str, timestamp_micros: int, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(timestamp_micros),
        "WARC-Filename": archive,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: marketloop\r\nformat: WARC File Format 1.1\r\n", level
    )


def _archived(
    system: fs.FileSystem,
    folder: str,
    crawl: uuid.UUID,
    size: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages to archives and yield each archive's index entries as a sorted run."""
    pages = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_size(batches, "payload", CHUNK_BYTES)
    )
    for first_page in pages:
        archive = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        system.create_dir(folder)
        with system.open_output_stream(
            f"{folder}/{archive}", compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            offset = out.write(
                _build_warcinfo_record(archive, first_page["captured_at"], level)
            )
            for page in chain([first_page], islice(pages, ARCHIVE_RECORDS - 1)):
                member, entry = _build_page_record(page, crawl, level)
                entries.append(
                    {
                        **entry,
                        "archive": archive,
                        "offset": offset,
                        "length": len(member),
                    }
                )
                offset += out.write(member)
                if offset >= size:
                    break
        captures = pa.Table.from_pylist(entries, CAPTURE)
        sorted_run = captures.take([key[-1] for key in sorted(sort_keys(captures))])
        yield from sorted_run.append_column(
            "rank", pa.array(np.arange(len(sorted_run)))
        ).to_batches()


def _parse_record(member: bytes) -> dict:
    header_bytes, _, body = zlib.decompress(member, GZIP).partition(BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(BLANK_LINE)[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "captured_at": datetime.fromisoformat(headers["WARC-Date"]),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_id": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _fetch_record_batches(
    system: fs.FileSystem, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for read_range in iter_rows(batches):
        start = read_range["records"][0]["offset"]
        last_location = read_range["records"][-1]
        with system.open_input_file(f"{folder}/{read_range['archive']}") as source:
            data = source.read_at(
                last_location["offset"] + last_location["length"] - start, start
            )
        for location in read_range["records"]:
            offset = location["offset"] - start
            records.append(
                {
                    "position": location["position"],
                    **_parse_record(data[offset : offset + location["length"]]),
                }
            )
            buffered_bytes += location["length"] + len(records[-1]["payload"])
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD)
