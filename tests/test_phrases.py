"""Compare phrase search with a brute-force sliding-window reference in plain Python. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from marketloop.operators import phrases, retrieval
from marketloop.operators.postings import SearchIndex, term_counts, term_places
from marketloop.plans.indexing import StoredIndex
from marketloop.sources.datasets import create_local_df
from tests import records
from tests.support import column, rows


def generate_texts():
    """Use a tiny vocabulary so that phrases repeat, overlap, and often mismatch only on their last token."""
    rng = random.Random(5)

    def random_text(length):
        return rng.choice([" ", ", ", "-"]).join(
            rng.choices("aAbcd", [4, 1, 3, 2, 1], k=length)
        )

    fields = [
        (random_text(rng.randint(0, 3)), random_text(rng.randint(0, 30)))
        for _ in range(120)
    ]
    fields += [
        ("red", "lamp"),
        ("", "red lamp"),
        (None, None),
        ("x y z", "x y z " * 400),
        *[("a b", "a b")] * 15,
    ]
    questions = [
        f'{random_text(rng.randint(0, 1))} "{random_text(rng.randint(2, 7))}" "{random_text(rng.randint(0, 3))}"'
        for _ in range(60)
    ]
    questions += [
        '"red lamp"',
        '"lamp red"',
        '"red lamp',
        '"a a a"',
        '"a unheard" d',
        '""',
        "",
        f'"{"x y z " * 300}"',
    ]
    questions.append(" ".join(f'"{random_text(4)}"' for _ in range(40)))
    return {f"d{i:03d}": pair for i, pair in enumerate(fields)}, questions


FIELDS, QUESTIONS = generate_texts()


def words(text):
    return tuple(re.findall(r"\w+", (text or "").lower()))


def reference_hits(question):
    quoted = re.findall('"([^"]*)"', question)
    unquoted = re.sub('"[^"]*"', " ", question)
    fields = {doc_id: list(map(words, pair)) for doc_id, pair in FIELDS.items()}
    lengths = {doc_id: sum(map(len, pair)) for doc_id, pair in fields.items()}
    scores = Counter()
    for term in {*map(words, quoted), *zip(words(unquoted))} - {()}:
        ngrams = (
            (doc_id, tokens[i : i + len(term)])
            for doc_id in fields
            for tokens in fields[doc_id]
            for i in range(len(tokens))
        )
        counts = Counter(doc_id for doc_id, ngram in ngrams if ngram == term)
        idf = math.log(1 + (len(fields) - len(counts) + 0.5) / (len(counts) + 0.5))
        for doc_id, tf in counts.items():
            scores[doc_id] += (
                idf
                * tf
                * 2.2
                / (
                    tf
                    + 0.3
                    + 0.9 * lengths[doc_id] * len(fields) / sum(lengths.values())
                )
            )
    top_ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[
        :10
    ]
    return [
        (rank, doc_id, pytest.approx(scores[doc_id]))
        for rank, doc_id in enumerate(top_ids, 1)
    ]


@pytest.fixture(scope="module")
def documents(spark):
    return create_local_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in FIELDS.items()],
        "id string, title string, content string",
    )


def test_quotes_pair_left_to_right_and_terms_are_deduplicated(spark):
    expected_terms = {
        'A "Red, lamp" a "red LAMP" b': ["a", "red lamp", "b"],
        'a "b c" d "e f': ["a", "b c", "d", "e", "f"],
        '"a""b c"d"" "?"': ["a", "b c", "d"],
        '"': [],
        None: None,
    }
    questions_df = records.questions(spark, *expected_terms).withColumn(
        "terms", phrases.extract_question_terms("question")
    )
    assert column(questions_df, "terms", "call_id") == list(expected_terms.values())


def test_adding_positions_does_not_change_postings(documents):
    postings_df = term_places(documents)
    assert rows(postings_df.drop("places")) == rows(term_counts(documents))
    assert rows(
        postings_df.filter("term IN ('red', 'lamp')"), "id", "term", "places"
    ) == [
        ("d120", "lamp", [(2, None)]),
        ("d120", "red", [(0, None)]),
        ("d121", "lamp", [(2, None)]),
        ("d121", "red", [(1, "lamp")]),
    ]


def test_stored_index_phrase_hits_match_reference_after_upsert(spark, store, documents):
    stale_df = records.documents(spark, dict.fromkeys(list(FIELDS)[::2], "lamp red"))
    StoredIndex(store, positions=True).rebuild(stale_df)
    StoredIndex(store).upload(documents)
    hits_df = phrases.phrase_hits(
        StoredIndex(store).open(), records.questions(spark, *QUESTIONS)
    )
    assert rows(hits_df) == [
        (call_id, *hit)
        for call_id, text in enumerate(QUESTIONS, 1)
        for hit in reference_hits(text)
    ]


def test_query_without_phrases_matches_keyword_search(spark, store, documents):
    index = StoredIndex(store, positions=True).rebuild(documents)
    questions_df = records.questions(spark, '"red" "d" c')
    keyword_hits_df = retrieval.top_hits(index, questions_df)
    assert rows(phrases.phrase_hits(index, questions_df), "hit_rank", "id") == rows(
        keyword_hits_df, "hit_rank", "id"
    )


def test_rejects_index_without_positions(spark, documents):
    with pytest.raises(ValueError, match="positions"):
        phrases.phrase_hits(
            SearchIndex.of(documents), records.questions(spark, '"red lamp"')
        )
