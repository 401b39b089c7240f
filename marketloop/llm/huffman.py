"""Canonical length-limited Huffman coding with independently decodable blocks."""

from __future__ import annotations

import numpy as np

from marketloop.llm.arrays import lengths_to_offsets, find_run_boundaries

# The decoding table grows exponentially with the maximum code length, so codes must stay short.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of at most ``max_bits`` for each id, or 0 for ids that never occur.

    Uses package-merge (Larmore and Hirschberg, 1990). On equal counts, the lower id gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in {max_bits} bits; at most {MAX_CODE_BITS} bits are allowed"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_count]
    lengths = np.zeros(len(counts), np.uint8)
    leaf_masks, packages = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        leaf_masks.append(order < len(weights))
        packages = merged[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(1)
    n_selected = max(2 * len(weights) - 2, len(weights))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths: codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._lengths = lengths
        self._longest = int(lengths.max(initial=1))
        slot_counts = 1 << (self._longest - lengths[sorted_ids].astype(np.int64))
        self._leading_bits = np.zeros(len(lengths), np.uint64)
        self._leading_bits[sorted_ids] = lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        self._table = np.repeat(
            (sorted_ids << 8 | lengths[sorted_ids]).astype(np.uint32), slot_counts
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bit stream (MSB first) and the starting bit offset of each block of ``block_size`` ids."""
        bit_offsets = lengths_to_offsets(self._lengths[ids])[:-1].view(np.uint64)
        shifted_codes = self._leading_bits[ids] >> (bit_offsets & np.uint64(31))
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, find_run_boundaries(bit_offsets >> np.uint64(5))[:-1]
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::block_size].copy()

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ids per block offset. A partial last block is padded with arbitrary ids.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        words = np.concatenate(
            [np.frombuffer(stream, ">u4"), np.zeros(block_size + 1, np.uint64)]
        )
        word_pairs = words[:-1] << np.uint64(32) | words[1:]
        ids = np.empty((block_size, len(block_offsets)), np.uint32)
        bit_offsets = block_offsets.astype(np.int64)
        for step in range(block_size):
            lookahead = (
                word_pairs[bit_offsets >> 5]
                << (bit_offsets & 31).view(np.uint64)
                >> np.uint64(64 - self._longest)
            )
            entries = self._table[lookahead.view(np.int64)]
            ids[step] = entries >> 8
            bit_offsets += entries & 255
        return ids.T
