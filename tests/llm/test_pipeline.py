"""Tests for each pipeline stage on documents with injected data quality issues."""

import random

import corpus_pipeline
from marketloop.llm.steps import stored
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import add_conflicting_columns, random_words
from tests.support import column


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(random_words(rng, 100)) for _ in range(6)]
    benchmark_text = " ".join(random_words(rng, 25))
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    bad_texts = {
        10: None,
        11: "12 34",
        20: clean_texts[0],
        21: f"{clean_texts[1].upper()} and more",
        30: f"{clean_texts[2][:99]} {benchmark_text}",
    }
    id_text_pairs = [
        *enumerate(clean_texts[:5]),
        (4, clean_texts[4]),
        (None, clean_texts[5]),
        *bad_texts.items(),
    ]
    records = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in id_text_pairs
    ]
    docs_df = add_conflicting_columns(
        create_local_df(
            spark,
            records,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )

    input_columns = docs_df.columns
    remaining_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        remaining_ids_by_stage[name] = column(docs_df, "doc_id")
    assert remaining_ids_by_stage == {
        "language_id": [None, 0, 1, 2, 3, 4, 4, 20, 21, 30],
        "near_dedup": [None, 0, 1, 2, 3, 4, 30],
        "decontamination": [None, 0, 1, 2, 3, 4],
        "bpe_encoding": [None, 0, 1, 2, 3, 4],
    }
