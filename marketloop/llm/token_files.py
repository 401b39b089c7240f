"""Read and write token ids as Huffman-coded binary files, ordered by document id.

A single Huffman code is built from the token frequencies of the whole corpus. The output folder contains the files,
each named after the global offset of its first token, and a Parquet ``manifest`` that is committed once they are
complete. Each file is self-contained. Integers are little-endian::

    file    magic, tokens per block (u32), vocabulary size (u32), one code length per token id (u8), frames
    frame   offset of the first token (u64), document count (u32), block count (u32), bitstream bytes (u32),
            CRC-32 of the rest of the frame (u32),
            per document: id (i64), non-null id flag (u8) and token count (u32),
            per block: bit offset in the bitstream (u64), then the bitstream
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from marketloop.llm.arrays import (
    ROW_BYTES,
    compress_integers,
    decompressed,
    iter_rows,
    to_flat_array,
    lengths_to_offsets,
    pack_token_ids,
    rebatch_by_size,
)
from marketloop.llm.huffman import CanonicalCode, compute_code_lengths
from marketloop.llm.steps import (
    compute_range_offset,
    stored,
    estimate_task_count,
    sanitize_text,
)
from marketloop.llm.tokenizing import PreTokenizer, make_library_encoder, load_tokenizer
from marketloop.sources import files

MAGIC = b"HUFTOK01"
FILE_HEAD, FRAME_HEAD = "<8sII", "<QIIII"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

FRAME_TEXT_BYTES = 4 << 20

FRAMES = "part int, offset long, n_tokens long, documents binary, ids binary, counts array<struct<id: int, times: long>>"
MANIFEST = "file string, start long, n_documents long, n_tokens long, bytes long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_bits: int = 18,
    block_ids: int = 1024,
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, write the tokens to a new folder, and return its manifest.

    Uses one task per ``task_bytes`` of text. A heavily skewed ``doc_id`` is split across several tasks.

    Null text is treated as empty and produces only ``end_id``. Every row is written: null ``doc_id`` values sort
    first, and duplicates are ordered by the ``xxhash64`` of their text. Other columns are ignored.
    Each text and its token ids must fit in the memory of a single task.
    Empty input gives no files and an empty manifest. The driver collects only one count per token id and one per task.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    ordered = _partition_by_range(docs, task_bytes)
    frames = stored(
        ordered.mapInArrow(
            partial(_tokenise_batches, tokenizer, PreTokenizer(tokenizer), end_id),
            FRAMES,
        )
    )

    totals = (
        frames.select(inline("counts"))
        .groupBy("id")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    counts = np.zeros(max(end_id, *tokenizer.get_vocab().values()) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["times"].to_numpy()

    start = compute_range_offset(frames, "part", col("n_tokens")) + col("offset")
    write = partial(
        _written,
        *files.resolve_arrow_path(spark, folder),
        compute_code_lengths(counts, max_bits),
        block_ids,
    )
    frames_with_start = frames.select("part", start.alias("start"), "documents", "ids")
    frames_with_start.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and packed ``ids``.

    Corrupt files raise an error.
    """
    file_names = _read_manifest(spark, folder).select("file")
    partitioned = file_names.repartitionByRange(
        estimate_task_count(file_names, file_names.count(), 1), "file"
    )
    return partitioned.mapInArrow(
        partial(_read_token_batches, *files.resolve_arrow_path(spark, folder)),
        DOCUMENTS,
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _partition_by_range(docs: DataFrame, task_bytes: int) -> DataFrame:
    """Range-partition and sort the ids and texts, adding the partition id as ``part``.

    The source partition id is part of the range key, so identical rows can be split across tasks.
    """
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or 0
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    keyed = texts.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(
        estimate_task_count(docs, total_bytes, task_bytes), "doc_id", "digest", "origin"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "digest")
    return ordered.select("doc_id", "text", spark_partition_id().alias("part"))


def _tokenise_batches(
    tokenizer: Tokenizer,
    cutter: PreTokenizer,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per frame with its token ids, their frequencies and its token offset within the task."""
    encode = make_library_encoder(tokenizer, cutter)
    offset = 0
    for batch in rebatch_by_size(batches, "text", FRAME_TEXT_BYTES):
        terminated = pc.binary_join_element_wise(
            encode(batch["text"]), struct.pack("<I", end_id), b""
        )
        ids, offsets = to_flat_array(terminated, "<u4")
        doc_ids = batch["doc_id"]
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(False),
            np.diff(offsets),
        ]
        frequencies = np.bincount(ids)
        unique_ids = np.flatnonzero(frequencies).astype(np.int32)
        counts = pa.StructArray.from_arrays(
            [unique_ids, frequencies[unique_ids]], ["id", "times"]
        )
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "documents": [np.rec.fromarrays(columns, DOCUMENT).tobytes()],
                "ids": [compress_integers(ids)],
                "counts": pa.ListArray.from_arrays([0, len(unique_ids)], counts),
            }
        )
        offset += len(ids)


def _written(
    system: fs.FileSystem,
    folder: str,
    lengths: np.ndarray,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each run of frames with the same ``part`` to one file and yield its manifest entry.

    Writes are idempotent: a retried task atomically replaces the file with an identical one.
    """
    code = CanonicalCode(lengths)
    for _, frames in groupby(iter_rows(batches), lambda frame: frame["part"]):
        first = next(frames)
        entry = {
            "file": f"tokens-{first['start']:020d}.bin",
            "start": first["start"],
            "n_documents": 0,
            "n_tokens": 0,
        }
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        system.create_dir(folder)
        with system.open_output_stream(temp_path) as out:
            out.write(
                struct.pack(FILE_HEAD, MAGIC, block_ids, len(lengths))
                + lengths.tobytes()
            )
            for frame in chain([first], frames):
                ids, num_docs = (
                    decompressed(frame["ids"]).view(np.int64),
                    len(frame["documents"]) // DOCUMENT.itemsize,
                )
                stream, block_offsets = code.encode(ids, block_ids)
                body = (
                    frame["documents"] + block_offsets.astype("<u8").tobytes() + stream
                )
                header = (
                    frame["start"],
                    num_docs,
                    len(block_offsets),
                    len(stream),
                    zlib.crc32(body),
                )
                out.write(struct.pack(FRAME_HEAD, *header) + body)
                entry["n_documents"] += num_docs
                entry["n_tokens"] += len(ids)
            entry["bytes"] = out.tell()
        system.move(temp_path, f"{folder}/{entry['file']}")
        yield pa.RecordBatch.from_pylist([entry])


def _read_token_batches(
    system: fs.FileSystem, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name in (row["file"] for row in iter_rows(batches)):
        with system.open_input_file(f"{folder}/{file_name}") as source:
            magic, block_ids, vocab_size = struct.unpack(
                FILE_HEAD, source.read(struct.calcsize(FILE_HEAD))
            )
            if magic != MAGIC:
                raise ValueError(f"{file_name} is not a token file")
            code = CanonicalCode(np.frombuffer(source.read(vocab_size), np.uint8))
            while header := source.read(struct.calcsize(FRAME_HEAD)):
                start, num_docs, num_blocks, stream_bytes, checksum = struct.unpack(
                    FRAME_HEAD, header
                )
                doc_index, block_offsets, stream = map(
                    source.read,
                    [num_docs * DOCUMENT.itemsize, 8 * num_blocks, stream_bytes],
                )
                if zlib.crc32(doc_index + block_offsets + stream) != checksum:
                    raise ValueError(
                        f"{file_name} is damaged in the frame that starts at id {start}"
                    )
                documents = np.frombuffer(doc_index, DOCUMENT)
                offsets = lengths_to_offsets(documents["n_tokens"])
                ids = code.decode(
                    stream, np.frombuffer(block_offsets, "<u8"), block_ids
                ).ravel()[: offsets[-1]]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_token_ids(ids, offsets),
                    }
                )
