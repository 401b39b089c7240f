"""Tests for byte-pair encoding and decoding, compared with the tokenizers library."""

import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloop.llm import bpe, tokenizing
from marketloop.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import rows

FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    " ",
    "\n",
    "́",
    "Σ",
    "İ",
    "the",
    "aa",
    "..",
    "7",
    "가",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.BytePairCodec(path), load_tokenizer(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_merges_apply_by_rank_left_to_right_within_each_pre_token():
    merges = np.array([[1, 2, 3], [0, 0, 4], [0, 1, 5], [4, 4, 6]])
    index = bpe.PairIndex(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 1, 0, 1]), np.array([0, 3, 8, 9, 11]), merges
    )
    assert [part.tolist() for part in index.merged()] == [
        [0, 3, 6, 0, 1, 5],
        [0, 2, 4, 5, 6],
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_round_trip_matches_library_for_arbitrary_text(both, texts):
    codec, tokenizer = both
    actual = pa.concat_arrays(list(codec.decoded(codec.encoded([pa.array(texts)]))))
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        reference_round_trip(tokenizer, text) for text in texts
    ]


def test_bulk_pre_tokenization_of_latin_text_matches_library_ids():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    chars = list(map(chr, range(0x20, 0x190)))
    texts = [
        " ".join(f"{first}{second} a{first}{second}s" for second in "'.7Sé" + first)
        for first in chars
    ]
    pre_tokenizer = tokenizing.PreTokenizer(tokenizer)
    expected = [reference_round_trip(tokenizer, text)[0] for text in texts]
    assert pre_tokenizer.pattern is not None
    assert (
        tokenizing.make_library_encoder(tokenizer, pre_tokenizer)(
            pa.array(texts)
        ).to_pylist()
        == expected
    )
    assert (
        next(bpe.BytePairCodec(path).encoded([pa.array(texts)])).to_pylist() == expected
    )


def test_encode_texts_matches_library_with_multiple_indexes_and_full_cache(
    spark, both, monkeypatch
):
    monkeypatch.setattr(bpe, "INDEXED_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    (codec, tokenizer), rng = both, random.Random(1)
    texts = [
        " ".join(random_words(rng, length, "aehnrst"))
        for length in [200] * 20 + [20_000]
    ] + 2 * EDGE_CASE_TEXTS
    encoded_df = bpe.encode_texts(documents(spark, texts), codec, decode=True)
    expected = [reference_round_trip(tokenizer, text) for text in texts]
    assert rows(encoded_df, "doc_id", "n_tokens", "ids", "decoded", "size") == [
        (doc_id, len(ids) // 4, ids, decoded, "extra")
        for doc_id, (ids, decoded) in enumerate(expected)
    ]


def test_byte_level_ids_decode_to_original_text(spark):
    codec = bpe.BytePairCodec(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoded_df = bpe.encode_texts(documents(spark, EDGE_CASE_TEXTS), codec).select(
        "doc_id", "ids"
    )
    invalid_df = create_local_df(
        spark,
        [(98, None), (99, struct.pack("<3I", 64, 10**9, 127))],
        "doc_id long, ids binary",
    )
    expected = [
        *((doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (98, ""),
        (99, "a�"),
    ]
    assert (
        rows(bpe.decode_ids(encoded_df.union(invalid_df), codec), "doc_id", "decoded")
        == expected
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    overrides_by_error = {
        "dropout": {"dropout": 0.1},
        "earlier": {"merges": config["model"]["merges"][::-1]},
    }
    for error_pattern, overrides in overrides_by_error.items():
        (tmp_path / "changed.json").write_text(
            json.dumps({**config, "model": config["model"] | overrides})
        )
        with pytest.raises(ValueError, match=error_pattern):
            bpe.BytePairCodec(str(tmp_path / "changed.json"))
