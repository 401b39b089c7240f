"""Tokenizer loading, BPE pre-tokenisation, and per-task caching of word encodings.

Each document's token ids are packed into one binary value of little-endian unsigned 32-bit integers. Training
code memory-maps this format, and Spark can move it without processing individual ids.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from marketloop.llm.arrays import join_binary_parts, rechunk_by_size, split_words

# Per-task word cache size. No eviction is needed because frequent words are among the first encountered.
REMEMBERED_WORDS = 500_000

# Bytes of text to pre-tokenise per chunk.
CUT_BYTES = 1 << 20

# Covers letters, digits, punctuation and a contraction next to every kind of ASCII whitespace.
SPACING_PROBE = " The\tcat  's\n\n12 3\x0b.\x0c,\r\né of the "

# Byte-level vocabularies map these bytes to themselves, and all others, in order, to code points from U+0100.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {byte: byte for byte in PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*PRINTABLE}), 0x100)
)
SPELLINGS = "".join(map(chr, sorted(BYTE_OF, key=BYTE_OF.get)))

# Latin words without combining marks are already NFC, with the same categories and casing in every Unicode version.
LATIN_WORD = r"\A[\x21-\x7E\xA1-\x{17F}]+\z"

Encoder = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingWordEncoder:
    """Encodes texts word by word, calling the wrapped encoder only for cache misses."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts.cast(pa.string()))
        cache_indices = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.vocabulary.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return join_binary_parts(ids.take(cache_indices), words.indexes, words.offsets)


class PreTokenizer:
    """Reproduces a tokenizer's preprocessing: splits on added tokens, then normalises and pre-tokenises.

    The library's normaliser and pre-tokeniser track character offsets, which costs several times more than the model
    itself. When they reduce to lower-casing and a single regex, a fast path splits Latin words in bulk with that regex.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        flags = ["single_word", "lstrip", "rstrip"] + (
            ["normalized"] if config["normalizer"] else []
        )
        self.unsupported = [
            flag for flag in flags if any(token[flag] for token in added_tokens)
        ]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._splitter = regex.compile(
            f"({'|'.join(map(regex.escape, self._added)) or '(?!)'})"
        )

        probes = [SPACING_PROBE, *SPACING_PROBE.split()]
        text_ids, *words = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in probes
        )
        self.ignores_spacing = text_ids == list(chain(*words)) and all(
            token.split() == [token] for token in self._added
        )
        self.pattern = (
            _build_fast_path_pattern(config)
            if self.ignores_spacing and not self.unsupported
            else None
        )

    def encoder(self, encode_pieces: Encoder) -> Encoder:
        """Build a per-task text encoder from an encoder of distinct, non-empty pieces in the byte-level alphabet."""
        encode = partial(self._encoded, encode_pieces)
        return CachingWordEncoder(encode) if self.ignores_spacing else encode

    def _encoded(self, encode_pieces: Encoder, texts: pa.Array) -> pa.Array:
        """Pre-tokenise the texts and encode each distinct piece once.

        An empty piece terminates each text. Added tokens are prefixed with a space, which is not in the byte-level
        alphabet.
        """
        fast_mask = self._in_bulk(texts)
        piece_lists = chain(
            [["", *(f" {token}" for token in self._added)]],
            map(
                self._bulk_pieces, rechunk_by_size([texts.filter(fast_mask)], CUT_BYTES)
            ),
            map(self._pieces, rechunk_by_size([texts.filter(~fast_mask)], CUT_BYTES)),
        )
        dict_array = pa.concat_arrays(
            [pa.array(pieces, pa.string()) for pieces in piece_lists]
        ).dictionary_encode()
        reserved_ids = pack_id_lists(
            [[], *([token_id] for token_id in self._added.values())]
        )
        ids = pa.concat_arrays(
            [reserved_ids, encode_pieces(dict_array.dictionary[len(reserved_ids) :])]
        )
        piece_indices = dict_array.indices.to_numpy()[len(reserved_ids) :]
        input_order = (
            np.where(
                fast_mask, np.cumsum(fast_mask), fast_mask.sum() + np.cumsum(~fast_mask)
            )
            - 1
        )
        return join_binary_parts(
            ids, piece_indices, np.append(0, np.flatnonzero(piece_indices == 0) + 1)
        ).take(input_order)

    def _in_bulk(self, texts: pa.Array) -> np.ndarray:
        if self.pattern is None:
            return np.zeros(len(texts), bool)
        eligible = pc.match_substring_regex(texts, LATIN_WORD)
        if self._added:
            eligible = pc.and_not(
                eligible, pc.match_substring_regex(texts, self._splitter.pattern)
            )
        return eligible.to_numpy(False)

    def _bulk_pieces(self, words: pa.Array) -> list[str]:
        pieces = self.pattern.findall("\n".join(words.to_numpy(False)).lower() + "\n")
        return codecs.charmap_decode(" ".join(pieces).encode(), "strict", SPELLINGS)[
            0
        ].split(SPELLINGS[ord(" ")])

    def _pieces(self, texts: pa.Array) -> Iterator[str]:
        for text in texts.to_numpy(False):
            for segment in filter(None, self._splitter.split(text)):
                if segment in self._added:
                    yield f" {segment}"
                else:
                    normalized = (
                        self._normalizer.normalize_str(segment)
                        if self._normalizer is not None
                        else segment
                    )
                    yield from (
                        piece
                        for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                    )
            yield ""


def pack_id_lists(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    return pa.array(
        (struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists), pa.binary()
    )


def make_library_encoder(tokenizer: Tokenizer, pre_tokenizer: PreTokenizer) -> Encoder:
    """Build a per-task encoder backed by the tokenizers library. Supports any tokenizer type."""
    model = tokenizer.model

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        return pack_id_lists(
            [token.id for token in model.tokenize(piece)]
            for piece in pieces.to_numpy(False)
        )

    def encode(texts: pa.Array) -> pa.Array:
        return pack_id_lists(
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_numpy(False)
        )

    if pre_tokenizer.pattern is not None:
        return pre_tokenizer.encoder(encode_pieces)
    return CachingWordEncoder(encode) if pre_tokenizer.ignores_spacing else encode


def _build_fast_path_pattern(config: dict) -> regex.Pattern | None:
    """Return the fast-path regex if pre-tokenisation reduces to matching one pattern on lower-cased text, else None.

    The regex also matches line feeds, which yield empty pieces.
    """
    match (config["normalizer"] or {}).get("normalizers"), (
        config["pre_tokenizer"] or {}
    ).get("pretokenizers"):
        case (
            [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}},
                {"type": "Lowercase"},
            ],
            [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
        ) if not regex.compile(pattern).groups:
            return regex.compile(f"({pattern})|\n")
    return None
