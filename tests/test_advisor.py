"""Tests for prompt building, answer generation and the insight and result logs. All test data is synthetic."""

import json

import pytest

from marketloop.operators import logs, prompts, usage
from marketloop.operators.answers import (
    generate_model_answers,
    build_extractive_answers,
)
from marketloop.operators.postings import SearchIndex
from marketloop.plans import advisor, analyst
from marketloop.queries import answers as answer_queries
from marketloop.queries.corpus import CORPUS_SQL
from marketloop.queries.search import SEARCH_TOPK_SQL
from marketloop.sources.datasets import create_local_df
from marketloop.sources.outbox import get_insight_outbox, get_result_outbox
from tests import records
from tests.support import SimulatedCrash, column, connect_duckdb, rows, utc


@pytest.fixture
def documents(spark):
    return records.documents(
        spark, {"a": "Came late. The lamp is bright! Fine.", "b": "A lamp"}
    )


@pytest.fixture
def seeded(spark, store, tmp_path):
    """Return a store seeded with one existing insight (id 7) and seven pending results."""
    records.insights(spark, {"id": 7, "synced": True}).write.parquet(
        str(tmp_path / "insights")
    )
    records.results(
        spark, *[{}] * 7, {"consumed": None}, {"consumed": True}
    ).write.parquet(str(tmp_path / "results"))
    get_insight_outbox(store).start_from(str(tmp_path / "insights"))
    get_result_outbox(store).start_from(str(tmp_path / "results"))
    return store


def test_prompt_contains_context_results_and_question_in_order(spark, documents):
    questions_df = records.questions(spark, "Bright LAMP?", "sofa")
    pending_df = records.results(spark, {"result_summary": "Up\n2%"})
    prompts_df = advisor.build_grounded_prompts(
        questions_df, documents, SearchIndex.of(documents), pending_df
    )
    assert rows(prompts_df, "enriched", "prompt") == [
        (
            False,
            "## Search Results (Knowledge Base)\n\nNo relevant documents found.\n\n## User Question\n\nsofa",
        ),
        (
            True,
            "## Search Results (Knowledge Base)\n\n"
            "[review]  | category=review | score=4.0\nCame late. The lamp is bright! Fine.\n---\n"
            "[review]  | category=review | score=4.0\nA lamp\n\n"
            "\n\nRecent analytical insights:\n- [agent_query] Up\n2%\n## User Question\n\nBright LAMP?",
        ),
    ]


def test_assigns_latest_results_to_earliest_question(spark):
    calls_df = records.calls(spark, {}, {}, {"called_at": utc("2024-01-01")})
    pending_df = records.results(spark, {"created_at": utc("2025-01-01")}, {}, {})
    assert column(
        prompts.enrichment_blocks(calls_df, pending_df, each=2), "result_ids", "call_id"
    ) == [[2], [], [1, 3]]


def test_results_are_not_assigned_twice_after_crash(spark, seeded, stop_before):
    stop_before("analytical_results_consumed")
    with pytest.raises(SimulatedCrash):
        advisor.consume_results(seeded, records.questions(spark, "one"))
    blocks_df = advisor.consume_results(seeded, records.questions(spark, "one", "two"))
    assert rows(blocks_df, "call_id", "result_ids") == [
        (1, [7, 6, 5, 4, 3]),
        (2, [2, 1]),
    ]
    assert column(get_result_outbox(seeded).read(), "consumed", "id") == [
        *[True] * 7,
        None,
        True,
    ]


def test_skips_results_reserved_by_crashed_job(spark, seeded, stop_before):
    stop_before("analytical_results_consumed")
    with pytest.raises(SimulatedCrash):
        advisor.reserve_next_enrichment(seeded, 1)
    assert column(
        advisor.consume_results(seeded, records.questions(spark, "one")), "result_ids"
    ) == [[2, 1]]


def test_advisor_recovers_from_crashes_without_duplicates(
    spark, seeded, documents, stop_before
):
    call = {"call_id": 1, "question": "\xa0bright lamp\n", "reply": " ", "model": None}
    calls_df = records.calls(spark, call, call, {"question": " \t"}, {"kind": "probe"})
    index = SearchIndex.of(documents)
    stop_before("analytical_results_consumed", "agent_insights")
    for _ in range(2):
        with pytest.raises(SimulatedCrash):
            advisor.answer_questions(seeded, calls_df, documents, index)
    assert [
        advisor.answer_questions(seeded, calls_df, documents, index) for _ in range(2)
    ] == [1, 0]

    expected = (
        8,
        "bright lamp",
        " ",
        ["a", "b"],
        '{"model":null,"enriched":true}',
        False,
    )
    assert rows(
        get_insight_outbox(seeded)
        .logged_calls()
        .drop("call_id", "created_at", "agent_name")
    ) == [expected]
    assert column(get_result_outbox(seeded).pending(), "id") == [1, 2]
    assert (
        seeded[advisor.PROMPTS_TABLE].row_count(),
        column(seeded[advisor.BLANK_QUESTIONS_TABLE].read(), "call_id"),
    ) == (1, [3])


def test_logs_model_answers_and_skips_empty_replies(spark, store, documents):
    def fake_model(instructions, texts):
        return [
            None if "sofa" in text else f"{text.count('[review]')} sources"
            for text in texts
        ]

    def respond(prompts_df):
        return generate_model_answers(
            prompts_df, lambda: fake_model, tasks=1, prompts_per_request=2
        )

    calls_df = records.calls(
        spark, {"question": "lamp"}, {"question": "sofa"}, {"question": "late"}
    )
    advisor.answer_questions(store, calls_df, documents, respond=respond)
    assert rows(get_insight_outbox(store).read(), "id", "call_id", "answer") == [
        (1, 1, "2 sources"),
        (2, 3, "1 sources"),
    ]


def test_extractive_answer_cites_most_relevant_sentences(spark, documents):
    prompt_rows = [
        (1, "Is the lamp bright?", ["a", "b"], "\n- more"),
        (2, "sofa", [], ""),
    ]
    schema = "call_id bigint, question string, source_docs array<string>, block string"
    assert rows(
        build_extractive_answers(create_local_df(spark, prompt_rows, schema), documents)
    ) == [
        (
            1,
            'Review hits: 2, mean score 4.0. "The lamp is bright!" [a] "A lamp" [b]\n- more',
            ["a", "b"],
        ),
        (2, "No relevant documents found.", []),
    ]


def test_extractive_answer_deduplicates_quotes_and_limits_complaints_to_low_scores(
    spark,
):
    reviews = [
        ("Top marks!", 5.0),
        ("top marks", 5.0),
        ("Fine", 4.0),
        ("Unscored", 0.0),
        ("Late. The lamp broke", 1.0),
    ]
    doc_rows = [
        (doc_id, "", text, "review", "review", score, "f")
        for doc_id, (text, score) in zip("abcde", reviews)
    ]
    prompt_rows = [
        (1, "lamp?", list("abcde"), ""),
        (2, "COMPLAINTS?", list("abcde"), ""),
        (3, "Complaints?", ["a"], ""),
    ]
    prompts_df = create_local_df(
        spark,
        prompt_rows,
        "call_id bigint, question string, source_docs array<string>, block string",
    )
    assert column(
        build_extractive_answers(
            prompts_df, create_local_df(spark, doc_rows, records.DOCUMENT_SCHEMA)
        ),
        "reply",
        "call_id",
    ) == [
        'Review hits: 5, mean score 3.8. "The lamp broke" [e] "Top marks!" [a] "Fine" [c] "Unscored" [d]',
        'Review hits: 5, mean score 3.8. Hits that score 2 or less: 1. "Late." [e]',
        "Review hits: 1, mean score 5.0. Hits that score 2 or less: 0.",
    ]


def test_generate_answers_uses_model_when_provided(spark, data_dir):
    def create_fake_model():
        """Return a fake model that cites the second hit and echoes the prompt's question."""
        return lambda _, batch: [
            f"[2] {prompt.rpartition('## User Question')[2].strip()}"
            for prompt in batch
        ]

    answers_df = answer_queries.generate_answers(
        spark, data_dir("sf0.001"), create_fake_model, tasks=2
    )
    with connect_duckdb(data_dir("sf0.001")) as conn:
        second_hits = dict(
            conn.sql(
                f"SELECT call_id, [id] FROM ({SEARCH_TOPK_SQL}) WHERE hit_rank = 2"
            ).fetchall()
        )
    for call_id, question, answer, cited_docs in rows(
        answers_df, "call_id", "question", "answer", "cited_docs"
    ):
        assert (answer, cited_docs) == (f"[2] {question}", second_hits.get(call_id, []))


def test_generated_answers_quote_sources_verbatim(spark, data_dir):
    with connect_duckdb(data_dir("sf0.001")) as conn:
        content_by_id = dict(
            conn.sql(f"SELECT id, content FROM ({CORPUS_SQL})").fetchall()
        )
    answer_rows = rows(
        answer_queries.generate_answers(spark, data_dir("sf0.001")),
        "answer",
        "cited_docs",
    )
    assert any(cited_docs for _, cited_docs in answer_rows)
    for answer, cited_docs in answer_rows:
        assert cited_docs or answer.startswith(prompts.NO_HITS_MESSAGE)
        for doc_id in cited_docs:
            assert (
                answer[: answer.index(f'" [{doc_id}]')].rpartition(' "')[2]
                in content_by_id[doc_id]
            )


def test_append_results_is_idempotent_and_skips_failed_replies(spark, seeded):
    question = ' "Why"} ' + "é" * 300
    reply = json.dumps({"rows": {"error": 1}, "Error": 10**30, "text": "x" * 600})
    failed_replies = ['{"error": null}', '{"answer": "cut', "[1]", "{} {}", "", None]
    analyst_calls = [
        {"question": question, "reply": reply},
        {"reply": "{}", "called_at": utc("2024-01-01")},
    ]
    analyst_calls += [
        {"question": "", "reply": "{}"},
        *({"reply": text} for text in failed_replies),
    ]
    calls_df = records.calls(
        spark, *({"kind": "analyst", **call} for call in analyst_calls), {"reply": "{}"}
    )
    assert [
        analyst.append_results(seeded, calls_df.union(calls_df)) for _ in range(2)
    ] == [2, 0]

    logged_rows = rows(
        get_result_outbox(seeded).logged_calls(),
        "call_id",
        "id",
        "workspace",
        "result_summary",
        "result_data",
    )
    assert [row[:4] for row in logged_rows] == [
        (1, 11, "", f"Q: {question[:200]} | A: {reply[:500]}"),
        (2, 10, "", "Q: lamp? | A: {}"),
    ]
    assert json.loads(logged_rows[0][4]) == {
        "question": question,
        "response": json.loads(reply),
    }


def test_unconsumed_results_type_filter_is_optional(spark):
    results_df = records.results(
        spark, {}, {"analysis_type": "Agent_Query"}, {"consumed": None}
    )
    assert column(logs.get_unconsumed_results(results_df), "id", "position") == [2, 1]
    assert column(logs.get_unconsumed_results(results_df, "agent_query"), "id") == [1]


def test_finds_frequent_question_at_exact_threshold_in_long_tail(spark):
    question_expr = """CASE WHEN id % 3 = 1 THEN ' Hot?' WHEN id < 300 AND id % 3 = 0 THEN if(id % 2 = 0, '', ' ')
                       WHEN id < 297 THEN 'one short' ELSE string(id) END AS question"""
    frequent_df = usage.find_frequent_questions(
        spark.range(20_000).selectExpr(question_expr)
    )
    assert rows(frequent_df) == [("", 100, 20_000), ("hot?", 6667, 20_000)]


def test_usage_reads_only_well_typed_top_level_metadata(spark):
    invalid_metadata = [
        None,
        "[]",
        '{"model":"m"} x',
        '{"model":7,"enriched":"true"}',
        '{"in":{"model":"m","enriched":true}}',
    ]
    payloads = [
        '{"model":"m","enriched":true}',
        '{"model":"","enriched":1}',
        '{"Model":"m","enriched":true}',
        *invalid_metadata,
    ]
    insights_df = records.insights(
        spark,
        *(
            {"metadata": payload, "synced": False if payload else None}
            for payload in payloads
        ),
    )
    assert rows(
        usage.agent_usage_daily(insights_df).drop("usage_date", "agent_name")
    ) == [
        ("", 1, 0, 1),
        ("m", 1, 1, 1),
        ("unknown", 6, 1, 5),
    ]
