"""Convert raw documents to token ids: language filtering, near-deduplication, decontamination and BPE encoding.

Each stage writes its output as Parquet to shared storage and the next stage reads it back, so losing an executor
only reruns that executor's tasks. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketloop.llm.bpe import BytePairCodec, encode_texts
from marketloop.llm.decontamination import drop_contaminated
from marketloop.llm.language import fit_language_model, filter_by_language_confidence
from marketloop.llm.minhash import drop_near_duplicates
from marketloop.llm.queries import TOKENIZER, held_out
from marketloop.llm.tokenizing import resolve_tokenizer_path
from marketloop.operators.spreading import repartition_small_input
from marketloop.session import build_session
from marketloop.sources.datasets import read_dataset
from marketloop.sources.scratch import scratch_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages found in the ``lang`` column.

    Drops null texts, texts with no letters, other languages and encoded data. Duplicate rows are kept or dropped
    together, and ties between languages do not affect the result.
    """
    docs = repartition_small_input(docs, "doc_id")
    return filter_by_language_confidence(
        docs, fit_language_model(docs.filter(~held_out(5)))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles), with one row per id.

    Documents with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` dataset. Null and empty texts are kept.

    The filter depends only on each row's text, so duplicate rows are kept or dropped together and there are no ties.
    """
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ``ids``, token count and SHA-256 of the decoded text.

    Null text is treated as empty. ``doc_id``, ``lang`` and ``source`` are required and passed through. Duplicate rows
    are preserved. Among pairs of equal rank, the leftmost is merged first.
    """
    encoded_df = encode_texts(
        docs, BytePairCodec(resolve_tokenizer_path(TOKENIZER)), decode=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, releasing each stage's intermediate data when it finishes.

    Extra columns reach the last stage unchanged, regardless of name. Empty input produces empty output. Every stage
    loads each text in full within one task, using up to a few dozen times the text's size in memory.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
