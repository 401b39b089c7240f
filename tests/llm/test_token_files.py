"""Test Huffman codes against brute-force search and token files against the tokenizers library."""

import random
import struct
from itertools import accumulate, product

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from marketloop.llm import token_files
from marketloop.llm.huffman import CanonicalCode, compute_code_lengths
from marketloop.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import column, rows


def signed_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 10**12), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    optimal_cost = (candidates[(0.5**candidates).sum(1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array([0, *counts]), max_length).astype(int)
    assert lengths[0] == 0 and lengths.max() <= max_length
    assert (0.5 ** lengths[1:]).sum() == 1 and lengths[1:] @ counts == optimal_cost


def test_codes_are_canonical():
    stream, checkpoints = CanonicalCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(
        np.array([0, 1, 2, 4]), 3
    )
    assert f"{int.from_bytes(stream[:2]):016b}" == "10" "0" "110" "111" "0000000"
    assert checkpoints.tolist() == [0, 6]


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="5 ids in 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize(
    "counts",
    [[0, 9], [2**power for power in range(40)]],
    ids=["one id", "longest codes"],
)
def test_blocks_decode_independently(counts):
    code = CanonicalCode(compute_code_lengths(np.array(counts), 20))
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 1000)
    stream, checkpoints = code.encode(ids, 64)
    assert code.decode(stream, checkpoints, 64).ravel()[:1000].tolist() == ids.tolist()
    assert (
        code.decode(stream, checkpoints[7:8], 64)[0].tolist() == ids[448:512].tolist()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_in_document_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 3000)
    rng = random.Random(2)
    tokenizer_path = resolve_tokenizer_path(name)
    output_dir = str(tmp_path / "tokens")
    texts = [
        " ".join(random_words(rng, length)) for length in [150] * 60 + [20_000]
    ] + EDGE_CASE_TEXTS
    tied_docs = [(-4, text) for text in sorted("aabcd", key=signed_hash)]
    ordered_docs = [
        (None, "first"),
        *tied_docs,
        *((7 * i, text) for i, text in enumerate(texts)),
    ]
    doc_ids, shuffled_texts = zip(*rng.sample(ordered_docs, len(ordered_docs)))
    manifest = token_files.write_token_files(
        documents(spark, shuffled_texts, doc_ids),
        output_dir,
        tokenizer_path,
        2,
        block_ids=100,
    )

    tokenizer = load_tokenizer(tokenizer_path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in ordered_docs
    ]
    offsets = list(accumulate(map(len, expected_ids), initial=0))
    assert rows(
        token_files.read_token_files(spark, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    ) == [
        (offset, doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for offset, (doc_id, _), ids in zip(offsets, ordered_docs, expected_ids)
    ]
    file_sizes = sorted(
        (file.name, file.stat().st_size)
        for file in (tmp_path / "tokens").iterdir()
        if file.is_file()
    )
    assert rows(manifest, "file", "bytes") == file_sizes
    assert manifest.groupBy().sum("n_documents", "n_tokens").first() == (
        len(ordered_docs),
        offsets[-1],
    )


@pytest.mark.parametrize(
    "key, text", [("NULL", "string(id)"), ("7", "'same'")], ids=["no ids", "equal rows"]
)
def test_rows_with_same_id_are_written_by_multiple_tasks(spark, tmp_path, key, text):
    docs = spark.range(0, 600, 1, 6).selectExpr(
        f"bigint({key}) AS doc_id", f"{text} AS text"
    )
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    counts = column(
        token_files.write_token_files(
            docs, str(tmp_path), tokenizer_path, 2, task_bytes=7000
        ),
        "n_documents",
    )
    assert sum(counts) == 600 and max(counts) <= 200
    offsets, lengths = zip(
        *rows(token_files.read_token_files(spark, str(tmp_path)), "start", "n_tokens")
    )
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    args = (
        documents(spark, ["some words"]),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    token_file = tmp_path / token_files.write_token_files(*args).first().file
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*args)
    # Deliberately corrupt the last byte.
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_files(spark, str(tmp_path)).collect()
