"""Tests for the q-gram filter, compared with brute-force alignment of deliberately corrupted passages to full texts."""

import random

import numpy as np
import pytest

from marketloop.llm import decontamination
from marketloop.llm.decontamination import (
    PassageIndex,
    drop_contaminated,
    match_benchmark,
    matched_chars,
)
from marketloop.sources.datasets import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import rows

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        step_costs = np.minimum(
            costs + 1, np.append(len(passage), costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(step_costs - positions) + positions
    return costs.min()


def apply_random_edits(rng, text, num_edits, edit_types):
    chars = list(text)
    for position in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        chars[position : position + 1] = {
            "drop": [],
            "swap": ["#"],
            "add": ["#", text[position]],
        }[rng.choice(edit_types)]
    return "".join(chars)


@pytest.mark.parametrize(
    "gram_chars, percent, alphabet", [(8, 10, "abcdef"), (4, 20, "ab"), (5, 0, "abé")]
)
def test_filter_finds_exactly_the_matches_within_edit_budget(
    monkeypatch, gram_chars, percent, alphabet
):
    monkeypatch.setattr(
        decontamination, "HITS_PER_PASS", 40_000 if alphabet == "ab" else 200
    )
    rng = random.Random(1)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [random_text(length) for length in (40, 50, 64, 100, 130)] + ["ab" * 25]
    texts = [""]
    for passage in 12 * passages:
        edits = max(0, len(passage) * percent // 100 + rng.randint(-2, 1))
        edit_types = rng.choice([["drop"], ["add"], ["drop", "swap", "add"]])
        texts.append(
            random_text(rng.choice([0, 60]))
            + apply_random_edits(rng, passage, edits, edit_types)
            + random_text(rng.choice([0, 30]))
        )
    texts += [passages[3][:50], passages[3][50:], passages[0], passages[0]]
    distances = {
        (t, p): min_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) * percent // 100
    }
    assert len(expected) > 30
    assert PassageIndex(passages, gram_chars, percent).find(texts) == expected


@pytest.mark.parametrize(
    "index_chars", [10**6, 300], ids=["one index", "several indexes"]
)
def test_matches_full_partial_and_reformatted_items(spark, index_chars):
    rng = random.Random(2)
    short, long = (
        " ".join(random_words(rng, length))[: length - 1] + "." for length in (80, 300)
    )
    filler = " ".join(random_words(rng, 30_000))
    items = [(1, short), (1, short), (None, long), (3, "one"), (4, None), (5, "")]
    matches_by_text = {
        f"{filler} {short}": [(1, 0, 80, 0)],
        short.upper().replace(" ", " \n"): [(1, 0, 80, 0)],
        short[:20] + "##" + short[22:]: [(1, 0, 80, 2)],
        f"{long[100:200]} {short}": [
            (None, 100, 100, int(long[100] == " ")),
            (1, 0, 80, 0),
        ],
        "one": [(3, 0, 3, 0)],
        "ONE": [(3, 0, 3, 0)],
    }
    clean_texts = [
        short[:50],
        filler,
        *(text for text in 2 * EDGE_CASE_TEXTS if text not in matches_by_text),
    ]
    docs_df = documents(spark, [*matches_by_text, *clean_texts])
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
    matched_df = match_benchmark(docs_df, benchmark_df, index_chars=index_chars)
    assert rows(matched_df, "doc_id", "matches") == list(
        enumerate([*matches_by_text.values(), *[[]] * len(clean_texts)])
    )
    assert (
        rows(drop_contaminated(docs_df, benchmark_df, index_chars=index_chars))
        == rows(docs_df)[len(matches_by_text) :]
    )


def test_every_window_of_one_and_a_half_passage_lengths_contains_a_passage():
    for length in range(1, 120):
        spans = decontamination.passage_spans(length, 20)
        assert (spans[0][0], spans[-1][1]) == (0, length)
        assert all(min(length, 20) <= stop - start < 40 for start, stop in spans)
        for window_start in range(length - 29):
            assert any(
                window_start <= start and stop <= window_start + 30
                for start, stop in spans
            )


def test_matches_excerpt_at_any_offset_and_counts_overlaps_once(spark):
    rng = random.Random(3)
    short, long = ("".join(random_words(rng, length))[:length] for length in (199, 290))
    benchmark_df = create_local_df(spark, [(1, short), (2, long)], BENCHMARK_SCHEMA)
    excerpts = [
        f"see {item[offset : offset + 150]} here"
        for item in (short, long)
        for offset in range(len(item) - 149)
    ]
    assert rows(drop_contaminated(documents(spark, excerpts), benchmark_df)) == []

    matched_df = match_benchmark(
        documents(spark, [long, f"{long} {short} {long}", long[:100], "clean", None]),
        benchmark_df,
    )
    coverage_df = matched_df.select("doc_id", matched_chars().alias("covered"))
    assert rows(coverage_df) == list(enumerate([290, 489, 100, 0, 0]))


@pytest.mark.parametrize(
    "gram_chars, percent, alphabet", [(8, 10, "abcdef"), (4, 20, "ab")]
)
def test_sliding_count_finds_exactly_the_windows_within_edit_budget(
    monkeypatch, gram_chars, percent, alphabet
):
    monkeypatch.setattr(
        decontamination, "HITS_PER_PASS", 4000 if alphabet == "ab" else 100
    )
    monkeypatch.setattr(decontamination, "OPENINGS_PER_PASS", 70)
    rng = random.Random(4)

    def get_spans(length):
        return decontamination.passage_spans(length, 50, 30)

    items = ["".join(rng.choices(alphabet, k=length)) for length in (35, 70, 110)]
    excerpts = [
        item[rng.randrange(len(item) - 30) :][: rng.randint(30, 70)]
        for item in 5 * items
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 6), ["drop", "swap", "add"])
        for text in excerpts
    ]
    passages = [
        item[start:stop] for item in items for start, stop in get_spans(len(item))
    ]
    distances = {
        (t, p): min_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    budgets = [
        min(len(passage) * percent // 100, len(passage) // gram_chars - 1)
        for passage in passages
    ]
    expected = {
        pair: edits for pair, edits in distances.items() if edits <= budgets[pair[1]]
    }
    assert len(expected) > 100
    assert PassageIndex(items, gram_chars, percent, get_spans).find(texts) == expected


def test_matches_short_excerpt_at_any_offset(spark):
    rng = random.Random(5)
    item = "".join(random_words(rng, 290))[:290]
    benchmark_df = create_local_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    excerpts = [
        item[offset : offset + length]
        for length in (59, 95, 130)
        for offset in range(len(item) - length + 1)
    ]
    matched_df = match_benchmark(
        documents(spark, [f"... {text} ..." for text in excerpts]), benchmark_df
    )
    # A 95-character excerpt is within five edits of a 100-character passage, so the full passage counts as matched.
    expected_coverage = [100 if len(text) == 95 else len(text) for text in excerpts]
    assert rows(matched_df.select("doc_id", matched_chars().alias("covered"))) == list(
        enumerate(expected_coverage)
    )

    edited_excerpts = [
        apply_random_edits(rng, item[offset : offset + 59], 5, ["drop", "swap", "add"])
        for offset in range(len(item) - 58)
    ]
    assert (
        rows(drop_contaminated(documents(spark, edited_excerpts), benchmark_df)) == []
    )


def test_edit_budget_is_exact_for_each_item_length(spark):
    rng = random.Random(6)
    items = {
        length: "".join(random_words(rng, length))[:length] for length in range(10, 45)
    }
    texts = [
        f"<{apply_random_edits(rng, item, length // 10 + extra_edits, ['drop', 'swap', 'add'])}>"
        for length, item in items.items()
        for extra_edits in (0, 0, 1)
    ]
    expected = [
        [
            (length, 0, length, edits)
            for length, item in items.items()
            if (edits := min_edit_distance(item, text)) <= length // 10
        ]
        for text in texts
    ]
    matched_df = match_benchmark(
        documents(spark, texts), create_local_df(spark, items.items(), BENCHMARK_SCHEMA)
    )
    assert (
        rows(matched_df, "doc_id", "matches") == list(enumerate(expected))
        and expected.count([]) > 20
    )


def test_very_short_items_match_only_at_word_boundaries(spark):
    benchmark_df = create_local_df(
        spark, [(1, "7 x 8?"), (2, "red fox"), (3, "漢字"), (4, "q")], BENCHMARK_SCHEMA
    )
    contaminated_texts = [
        "so WHAT is\n7 X 8?56",
        "a bred fox, a (red fox)",
        "これは漢字です",
        "q",
    ]
    clean_texts = [
        "what is 17 x 8?",
        "what is 7 x 9?",
        "red foxes, a bred fox",
        "漢 字",
        "quite",
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, clean_texts + contaminated_texts), benchmark_df
    )
    assert rows(decontaminated_df, "doc_id", "text") == list(enumerate(clean_texts))


def test_repeated_character_runs_neither_cause_nor_prevent_matches(spark):
    template = "The capital of the northern province, founded on the river, is {}."
    benchmark_df = create_local_df(
        spark, [(1, template.format("_" * 60))], BENCHMARK_SCHEMA
    )
    texts = [
        "Name: " + "_" * 60,
        "_" * 2_000_000,
        template.format("_" * 60),
        template.format("_" * 9),
    ]
    assert rows(drop_contaminated(documents(spark, texts), benchmark_df), "doc_id") == [
        (0,),
        (1,),
    ]
    assert [
        len(decontamination.normalise_text("a" * length)) for length in (0, 7, 8, 9, 99)
    ] == [0, 7, 8, 8, 8]


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, ["a", "a", None], [1, 1, None])
    assert rows(
        drop_contaminated(docs_df, create_local_df(spark, [], BENCHMARK_SCHEMA))
    ) == rows(docs_df)
