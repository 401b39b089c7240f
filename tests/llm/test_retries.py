"""Test that results are unchanged when tasks fail after producing output and are retried, as on executor loss."""

import random
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketloop.llm import (
    clustering,
    lm_scoring,
    minhash,
    secret_scan,
    token_files,
    warc,
    whitening,
)
from marketloop.llm.tokenizing import resolve_tokenizer_path
from marketloop.sources.store import Store
from tests.llm.corpus import documents, random_words
from tests.support import rows


def archived(docs, folder):
    pages = docs.selectExpr(
        "doc_id AS page_id",
        "concat('http://example.org/', doc_id % 5) AS url",
        "text AS html",
    )
    return warc.read_records(warc.write_archives(pages, folder), folder).drop(
        "record_id", "refers_to_id"
    )


def tokenised(docs, folder):
    token_files.write_token_files(
        docs, folder, resolve_tokenizer_path("word_bpe_49k.json"), 2
    )
    return token_files.read_token_files(docs.sparkSession, folder)


def scored(docs, _):
    scores = lm_scoring.score_documents(docs, expr("doc_id % 3 > 0"), block_bytes=2000)
    return scores.withColumns(
        {name: F.round(name, 6) for name in ("base_score", "score")}
    )


def grouped(docs, _):
    return minhash.find_near_duplicates(docs)


def make_embeddings(docs):
    return docs.selectExpr(
        "doc_id AS vec_id",
        "transform(sequence(1, 4), axis -> hash(text, axis) % 99) AS embedding",
    )


def whitened(docs, _):
    whitened_df = whitening.whiten(
        make_embeddings(docs), whitening.fit_whitening(make_embeddings(docs))
    )
    return whitened_df.selectExpr(
        "vec_id", "transform(whitened, entry -> round(entry, 6)) AS whitened"
    )


def clustered(docs, _):
    centroids = clustering.fit_centroids(
        make_embeddings(docs), "embedding", 4, clusters=3, rounds=1
    )
    return clustering.assign_clusters(make_embeddings(docs), centroids, "embedding")


def searched(docs, folder):
    # Append a fake secret to each text.
    docs_with_secrets = docs.withColumn(
        "text", expr("concat(text, ' token=', md5(text))")
    )
    return secret_scan.scan_secrets(
        docs_with_secrets, Store(docs.sparkSession, folder)["ledger"]
    ).rows


@pytest.mark.parametrize(
    "job, module, step",
    [
        (archived, warc, "_archived"),
        (tokenised, token_files, "_written"),
        (scored, lm_scoring, "_blocks"),
        (grouped, minhash, "_sketches"),
        (whitened, whitening, "_centred_products"),
        (clustered, clustering, "_cluster_sums"),
        (searched, secret_scan, "_scanned"),
    ],
    ids=[
        "archives",
        "token files",
        "scores",
        "near duplicates",
        "whitening",
        "clusters",
        "secrets",
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, job, module, step
):
    rng = random.Random(1)
    docs = documents(spark, 2 * [" ".join(random_words(rng, 40)) for _ in range(20)])
    expected = rows(job(docs, str(tmp_path / "undisturbed")))
    original_step = getattr(module, step)

    def fail_first_attempt(*args):
        yield from original_step(*args)
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"{uuid.uuid4().hex}.failed").touch()
            raise OSError("This failure is made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(
            module,
            "partial",
            patch_partial(original_step, fail_first_attempt, module.partial),
        )
        assert rows(job(docs, str(tmp_path / "disturbed"))) == expected
    assert len(expected) == 40 and any(tmp_path.glob("*.failed"))


def patch_partial(target, replacement, partial):
    """Wrap ``partial`` to bind ``replacement`` instead of ``target``, which tasks must still resolve by name."""
    return lambda func, *args: partial(replacement if func is target else func, *args)
