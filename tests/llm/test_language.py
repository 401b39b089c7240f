"""Tests for the GRU against its reference equations, and for language identification on synthetic languages."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from marketloop.llm import language as language_id
from marketloop.llm.gru import PADDING, SYMBOLS, GruNetwork
from marketloop.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from marketloop.sources.datasets import read_dataset, create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns, documents
from tests.support import column, rows

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "forth": ["abc", "def", "ghi"],
    "back": ["cba", "fed", "ihg"],
    "greek": ["αβ", "γδ", "ω"],
}


def generate_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture
def network():
    return GruNetwork(
        *(
            weights.astype(float)
            for weights in GruNetwork.random(3, 4, np.random.default_rng(1))
        )
    )


def test_byte_probabilities_are_bidirectional_and_ignore_padding(network):
    def reference_logits(text, direction):
        state = np.zeros(3)
        for byte in text:
            input_term = network.inputs[:, direction * SYMBOLS + byte]
            recurrent_term = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_term[:2] - recurrent_term[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_term[2] + reset * recurrent_term[2]
            )
            yield network.outputs[direction] @ state

    exp_logits = np.exp(
        np.array(list(reference_logits(b"text", 0)))
        + list(reference_logits(b"txet", 1))[::-1]
    )
    actual = network.probabilities(np.array([*b"text", PADDING, PADDING])[:, None])[
        :, :, 0
    ].T
    assert actual == pytest.approx(
        np.vstack([exp_logits / exp_logits.sum(1, keepdims=True), np.zeros((2, 4))])
    )


def test_gradients_match_finite_differences(network):
    symbols = np.array([[1, 2, 0, 1, 2], [2, 2, 1, PADDING, PADDING]]).T
    classes = np.array([3, 0])

    def compute_loss():
        true_class_probs = network.probabilities(symbols)[classes, :, [0, 1]]
        return -np.log(true_class_probs[symbols.T != PADDING]).mean()

    rng = np.random.default_rng(2)
    for weights, gradient in zip(network, network.gradients(symbols, classes)):
        for step in rng.normal(0, 1e-7, (5, *weights.shape)):
            loss_before = compute_loss()
            weights += step
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * step).sum(), rel=1e-3, abs=1e-13
            )
            weights -= step


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    labelled_records = [
        (generate_text(rng, language, 40), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    invalid_records = [(None, "void"), ("123", "void"), ("abc", None)]
    return fit_language_model(
        add_conflicting_columns(
            create_local_df(
                spark, labelled_records + invalid_records, "text string, lang string"
            )
        ),
        updates=60,
    )


def test_classifies_unseen_texts_using_all_bytes(spark, model):
    rng = random.Random(4)
    languages = rng.choices(list(SYLLABLES), k=60)
    texts = [generate_text(rng, language, 12).upper() for language in languages]
    mixed_text = (
        f"{generate_text(rng, 'forth', 5000)} {generate_text(rng, 'back', 15_000)}"
    )
    *short_rows, mixed_row = rows(
        identify_languages(documents(spark, [*texts, mixed_text]), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in short_rows] == languages
    assert mixed_row[1:] == ("back", pytest.approx(0.75, abs=0.05))


@pytest.mark.parametrize("lane", [1, 3, 64])
def test_pooled_probabilities_match_single_pass_over_full_text(
    model, monkeypatch, lane
):
    monkeypatch.setattr(language_id, "WINDOWS_PER_LANE", lane)
    rng = random.Random(6)
    mixed_text = " ".join(
        generate_text(rng, language, rng.randint(1, 90))
        for language in rng.choices(list(SYLLABLES), k=25)
    )
    texts = [
        mixed_text,
        "a",
        "",
        "abc " * 16,
        mixed_text[:65],
        f"abc{' ' * 900}fed{'7' * 900}",
    ]
    sequences = [np.array([*text.encode(), PADDING])[:, None] for text in texts]
    expected = [
        model.network.probabilities(symbols).sum((1, 2)) / max(len(symbols) - 1, 1)
        for symbols in sequences
    ]
    assert model.pooled(pa.array(texts)) == pytest.approx(np.array(expected), abs=1e-4)


def test_filter_drops_unknown_languages_and_encoded_data_but_keeps_corpus(
    spark, data_dir
):
    corpus_df = read_dataset(spark, data_dir("sf0.01"), "documents")
    random_bytes = random.Random(7).randbytes(90)
    model = fit_language_model(corpus_df.filter("doc_id % 2 = 0"))
    out_of_distribution_texts = [
        "Вчера мы долго гуляли по старому городу и говорили о книгах.",
        "昨天我们在老城区散步了很久，还谈论了许多书。",
        "مشينا أمس طويلا في المدينة القديمة وتحدثنا عن الكتب.",
        "Wczoraj długo spacerowaliśmy po starym mieście i rozmawialiśmy o książkach.",
        random_bytes.hex(),
        random_bytes.hex(" "),
        base64.b64encode(random_bytes).decode(),
    ]
    assert (
        column(
            filter_by_language_confidence(
                documents(spark, out_of_distribution_texts), model
            ),
            "text",
        )
        == []
    )
    assert (
        filter_by_language_confidence(corpus_df, model).count()
        >= 0.995 * corpus_df.filter(r"text RLIKE r'\pL'").count()
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    has_letters = [any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    for doc_id, language, score in rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    ):
        assert (
            language in SYLLABLES and 0 < score <= 1
            if has_letters[doc_id]
            else (language, score) == ("und", 0)
        )
    assert (
        column(filter_by_language_confidence(docs_df, model, 0, math.inf), "doc_id")
        == np.flatnonzero(has_letters).tolist()
    )


def test_filter_drops_mixed_language_text_and_preserves_other_rows(spark, model):
    rng = random.Random(5)
    docs_df = documents(
        spark,
        [
            generate_text(rng, "back", 50),
            " ".join(generate_text(rng, language, 300) for language in SYLLABLES),
        ],
    )
    assert rows(filter_by_language_confidence(docs_df, model)) == rows(docs_df)[:1]


def test_model_without_labels_predicts_undetermined_and_skips_confidence_check(spark):
    untrained_model = fit_language_model(
        create_local_df(spark, [("abc", None)], "text string, lang string")
    )
    docs_df = documents(spark, ["abc", "1"])
    assert rows(identify_languages(docs_df, untrained_model), "lang_pred", "score") == [
        ("und", 0),
        ("und", 0),
    ]
    assert column(filter_by_language_confidence(docs_df, untrained_model), "text") == [
        "abc"
    ]
