"""Tests for the array utilities used inside tasks, compared with plain Python references."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloop.llm import arrays

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\xa0é", max_size=40), max_size=12
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_integer_compression_round_trips(numbers):
    assert (
        arrays.decompressed(
            arrays.compress_integers(np.array(numbers, np.uint64))
        ).tolist()
        == numbers
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(texts, pa.string()))
    flat_words = words.vocabulary.take(words.indexes).to_pylist()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert [
        flat_words[start:stop] for start, stop in pairwise(words.offsets)
    ] == expected


@settings(deadline=None)
@given(st.lists(TEXTS_STRATEGY, max_size=4), st.integers(1, 400))
def test_rechunk_preserves_texts_and_bounds_chunk_size(batches, size):
    chunks = list(
        arrays.rechunk_by_size(
            (pa.array(texts, pa.string()) for texts in batches), size
        )
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == sum(batches, [])
    assert all(
        len(chunk) and (arrays.byte_lengths(chunk[:-1]) + arrays.ROW_BYTES).sum() < size
        for chunk in chunks
    )


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ] == [[1, 1, 1, 2], [3, 3], [4]]
