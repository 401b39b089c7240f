"""Vectorized NumPy and Arrow helpers for code that runs in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Per-row overhead added to the text size, so that batches of very short texts also stay small.
ROW_BYTES = 64

# Odd hash multipliers with good bit mixing: the 32-bit and 64-bit golden ratio constants.
GOLDEN_32 = np.uint32(0x9E3779B1)
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def to_flat_array(values: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret string or binary values as one flat ``dtype`` array and return it with each value's offset."""
    data = b"".join(values.cast(pa.large_binary()).drop_null().to_pylist())
    return (
        np.frombuffer(data, dtype),
        lengths_to_offsets(byte_lengths(values)) // np.dtype(dtype).itemsize,
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids in each ``offsets`` range into one binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join_binary_parts(
    parts: pa.Array, indices, offsets: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Join the ``parts`` selected by ``indices`` into one binary value per ``offsets`` range."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), parts.take(indices)),
        separator,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row at a time as a dict. Intended for tables with a small number of large rows."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``column`` each. Larger values are never split.

    Python workers are reused across tasks, so freed memory is released to the OS after each batch.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(byte_lengths(batch[column]) + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
                _release_freed_memory()
    if pending:
        yield pa.concat_batches(pending)
        _release_freed_memory()


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rechunk_by_size(
    arrays: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Apply :func:`rebatch_by_size` to a single column."""
    for batch in rebatch_by_size(
        (pa.record_batch({"value": array}) for array in arrays), "value", target_bytes
    ):
        yield batch["value"]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by a numeric key so that all rows with the same key are in one batch."""
    carryover = None
    for batch in filter(len, batches):
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        last_key_start = int(find_run_boundaries(batch[key].to_numpy())[-2])
        carryover = batch[last_key_start:]
        if last_key_start:
            yield batch[:last_key_start]
    if carryover is not None:
        yield carryover


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[indexes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null, empty and whitespace-only texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )


def extend_fingerprints(
    fingerprints: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return each sequence's fingerprint after appending one more word."""
    mixed = (fingerprints ^ (fingerprints >> np.uint64(29))) * GOLDEN_64
    return ((mixed ^ (mixed >> np.uint64(32))) + word_hashes) * GOLDEN_64


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_char_ngrams(
    code_points: np.ndarray, ngram_size: int, num_bits: int
) -> np.ndarray:
    """Return a ``num_bits``-bit hash of each character n-gram of length ``ngram_size``."""
    num_ngrams = max(len(code_points) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size, np.uint32)
    for offset in range(ngram_size):
        hashes ^= code_points[offset : offset + num_ngrams]
        hashes *= GOLDEN_32
    return hashes >> np.uint32(32 - num_bits)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard.

    Values are split into byte planes first, because bytes of the same significance compress well together.
    """
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def decompressed(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()
