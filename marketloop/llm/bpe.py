"""Byte-pair encoding (BPE) and decoding, using an inverted index of pair occurrences.

Each task concatenates the distinct pre-tokenized pieces of its texts and maps every mergeable pair to its
positions. It then processes the ranks present in ascending order, merges all occurrences of a rank at once,
and indexes only the new pairs created by those merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from marketloop.llm.arrays import (
    to_code_points,
    to_flat_array,
    join_binary_parts,
    lengths_to_offsets,
    pack_token_ids,
    find_run_boundaries,
    rechunk_by_size,
)
from marketloop.llm.steps import apply_arrow_udf, sanitize_text
from marketloop.llm.tokenizing import BYTE_OF, PreTokenizer, load_tokenizer

# Bytes of text per pair index. This bounds task memory regardless of partition size.
INDEXED_BYTES = 4 << 20
DECODED_BYTES = 1 << 20

NO_SYMBOL = -1


class PairIndex:
    """Stores pieces as doubly linked lists of symbols and indexes the positions of mergeable pairs by rank."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        """``merges`` holds the left, right and merged id for each rank. Pieces must be non-empty."""
        self._merges, self._offsets = merges, offsets
        self._ranks = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        sentinel = len(symbols)
        self._symbols = np.append(symbols, NO_SYMBOL).astype(np.int64)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(sentinel))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the remaining symbols with each piece's offset into them."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != NO_SYMBOL)
        return self._symbols[remaining], np.searchsorted(remaining, self._offsets)

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        ranks = self._ranks.get_indexer(
            self._symbols[positions] << 32 | self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = find_run_boundaries(ranks)
        for rank, (start, stop) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        """Merge all occurrences of this rank's pair, skipping those invalidated by earlier merges."""
        left_id, right_id, merged_id = self._merges[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank), dtype=np.intp)
        positions = positions[
            (self._symbols[positions] == left_id)
            & (self._symbols[self._next[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged_id, NO_SYMBOL
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        prev_positions = self._previous[positions]
        self._enter(
            np.concatenate(
                [positions, prev_positions[self._symbols[prev_positions] != merged_id]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.concatenate(
            [[False], self._next[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


class BytePairCodec:
    """Encoder and decoder whose output matches the ``tokenizers`` library for a byte-level BPE tokenizer file.

    Special tokens are neither added nor skipped. Any that appear in the input are encoded to their ids.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        vocab = tokenizer.get_vocab()
        self._cutter = PreTokenizer(tokenizer)
        model = config["model"]
        _check_supported(config, self._cutter)
        merges = [
            [vocab[left], vocab[right], vocab[left + right]]
            for left, right in model["merges"]
        ]
        self._merges = np.array(merges, np.int64).reshape(-1, 3)
        self._inner, self._final = (
            np.array(
                [
                    vocab.get(chr(code_point) + suffix, NO_SYMBOL)
                    for code_point in range(max(BYTE_OF) + 1)
                ]
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(vocab.values()) + 1)
        ]
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = pa.array(
            map(_token_to_bytes if config["decoder"] else str.encode, tokens),
            pa.binary(),
        )

    def encoded(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode a task's texts into packed token ids."""
        return map(
            self._cutter.encoder(self._merged), rechunk_by_size(arrays, INDEXED_BYTES)
        )

    def decoded(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Decode packed token ids, yielding struct arrays of the original ``ids`` and the ``decoded`` text."""
        for packed_ids in rechunk_by_size(arrays, DECODED_BYTES):
            ids, offsets = to_flat_array(packed_ids, "<u4")
            valid_indices = np.flatnonzero(ids < len(self._spellings))
            decoded_bytes = join_binary_parts(
                self._spellings,
                ids[valid_indices],
                np.searchsorted(valid_indices, offsets),
                self._separator,
            )
            texts = pa.array(
                [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
                pa.string(),
            )
            yield pa.StructArray.from_arrays([packed_ids, texts], ["ids", "decoded"])

    def _merged(self, pieces: pa.Array) -> pa.Array:
        code_points = to_code_points("".join(pieces.to_numpy(False)))
        offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
        symbols = self._inner[code_points]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[code_points[last_positions]]
        return pack_token_ids(*PairIndex(symbols, offsets, self._merges).merged())


def encode_texts(
    docs_df: DataFrame, codec: BytePairCodec, *, decode: bool = False
) -> DataFrame:
    """Encode ``text`` in full, adding ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    If ``decode`` is set, the same pass also adds the ``decoded`` text. Null text is treated as empty and produces no
    ids. Each text and its ids must fit in one task's memory. Duplicate rows are preserved, and empty input produces
    empty output. Existing columns with these names are overwritten; all others pass through.
    """
    if decode:
        round_trip = apply_arrow_udf(
            lambda texts: codec.decoded(codec.encoded(texts)),
            "ids binary, decoded string",
            sanitize_text(),
        )
        encoded_df = docs_df.withColumns(
            {"ids": round_trip["ids"], "decoded": round_trip["decoded"]}
        )
    else:
        encoded_df = docs_df.withColumn(
            "ids", apply_arrow_udf(codec.encoded, "binary", sanitize_text())
        )
    return encoded_df.withColumn("n_tokens", expr("octet_length(ids) div 4"))


def decode_ids(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or overwrite ``decoded`` with the text of packed ``ids``. Null is treated as empty; unknown ids are skipped."""
    ids = coalesce("ids", lit(b""))
    return docs_df.withColumn(
        "decoded",
        apply_arrow_udf(codec.decoded, "ids binary, decoded string", ids)["decoded"],
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        token.translate(BYTE_OF).encode("latin-1")
        if {*map(ord, token)} <= BYTE_OF.keys()
        else token.encode()
    )


def _check_supported(config: dict, pre_tokenizer: PreTokenizer) -> None:
    """Raise ``ValueError`` for tokenizer configs whose output would differ from the ``tokenizers`` library's."""
    model = config["model"]
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    step_types = {
        step.get("type")
        for step in pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config])
    }
    if model["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported_options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model[name]
    ]
    unsupported_options += pre_tokenizer.unsupported
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported_options.append("decoder")
    if unsupported_options:
        raise ValueError(
            f"Unsupported tokenizer settings: {', '.join(unsupported_options)}"
        )
    rank_by_token = {
        left + right: rank for rank, (left, right) in enumerate(model["merges"])
    }
    has_forward_reference = any(
        rank_by_token.get(part, -1) >= rank
        for rank, pair in enumerate(model["merges"])
        for part in pair
    )
    if has_forward_reference or len(rank_by_token) < len(model["merges"]):
        raise ValueError("Each merge must make a new token from earlier ones")
