"""Answer grounded prompts with a language model or, without one, by extracting quotes from the sources."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    nullif,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marketloop.functions.text import (
    evaluate_once,
    or_default,
    strip,
    render_template,
    tokenize_text,
)
from marketloop.operators.joins import lookup_join
from marketloop.operators.prompts import NO_HITS_MESSAGE
from marketloop.sources.scratch import materialize

# Takes the system instructions and a batch of prompts; returns one reply per prompt.
LanguageModel = Callable[[str, Sequence[str]], Sequence[str | None]]

INSTRUCTIONS = (
    "Advise the staff of an online marketplace. Rely only on the search results and analytical insights in "
    "the message, cite each search result that you rely on by its place, as in [2], and keep to short answers "
    "with figures."
)

QUOTE_TEMPLATE = '"{sentence}" [{id}]'
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|[\r\n]+"

# Questions matching this pattern ask about complaints and are answered from reviews scored at or below the threshold.
COMPLAINT_PATTERN = (
    r"(?i)\b(complain\w*|problems?|wrong|worst|dislike\w*|disappoint\w*)\b"
)
LOW_SCORE_THRESHOLD = 2


def generate_model_answers(
    prompts: DataFrame,
    model_factory: Callable[[], LanguageModel],
    tasks: int,
    prompts_per_request: int = 16,
) -> DataFrame:
    """Generate a model ``reply`` for each ``call_id``'s prompt.

    ``model_factory`` is called once in each of ``tasks`` tasks, which limits concurrent load on the model. Replies
    are materialized immediately because model calls cost money and recomputing them would give different results.
    """
    instructions = INSTRUCTIONS

    def generate_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        for batch in batches:
            for start in range(0, len(batch), prompts_per_request):
                request = batch.slice(start, prompts_per_request)
                replies = model(instructions, request["prompt"].to_pylist())
                yield pa.record_batch(
                    {
                        "call_id": request["call_id"],
                        "reply": pa.array(replies, pa.string()),
                    }
                )

    requests = prompts.select("call_id", "prompt").repartition(tasks, "call_id")
    return materialize(
        requests.mapInArrow(generate_replies, "call_id bigint, reply string")
    )


def generate_cited_answers(
    prompts: DataFrame, model_factory: Callable[[], LanguageModel], tasks: int
) -> DataFrame:
    """Run :func:`generate_model_answers` and add ``cited_docs``, the ids of the hits cited by rank, as in ``[2]``."""
    answers = generate_model_answers(prompts, model_factory, tasks).join(
        prompts.select("call_id", "source_docs"), "call_id"
    )
    cited_docs_sql = "filter(source_docs, (id, place) -> contains(reply, '[' || (place + 1) || ']')) AS cited_docs"
    return answers.selectExpr("call_id", "reply", cited_docs_sql)


def build_extractive_answers(prompts: DataFrame, documents: DataFrame) -> DataFrame:
    """Build answers from each prompt's own context, returning ``call_id``, ``reply`` and ``cited_docs``.

    The reply summarizes the hits, quotes the sentence from each hit that shares the most words with the question,
    and appends the analytical insights. Quotes are deduplicated and ordered by best match. Questions about
    complaints only quote low-scored reviews. The reply contains no information beyond what is in the prompt.
    """
    hits = prompts.select(
        "call_id", "question", posexplode("source_docs").alias("place", "id")
    )
    scored_hits = lookup_join(hits, documents, "id").withColumns(
        {
            "closest": _closest_sentence(),
            "complaints": col("question").rlike(COMPLAINT_PATTERN),
            "low": expr(
                f"doc_type = 'review' AND score > 0 AND score <= {LOW_SCORE_THRESHOLD}"
            ),
        }
    )
    is_quotable = expr("low OR NOT complaints")
    dedup_window = Window.partitionBy(
        "call_id", is_quotable, tokenize_text("closest.sentence")
    ).orderBy("place")
    flagged_hits = scored_hits.repartition("call_id").withColumn(
        "quoted", is_quotable & (row_number().over(dedup_window) == 1)
    )
    quote_text = render_template(
        QUOTE_TEMPLATE, sentence=strip("closest.sentence")
    ).alias("text")
    quote = when(col("quoted"), struct("closest.distance", "place", "id", quote_text))
    evidence = flagged_hits.groupBy("call_id", "complaints").agg(
        sort_array(collect_list(quote)).alias("quotes"),
        expr("count_if(doc_type = 'product') AS products"),
        expr(
            "min_by(category, place) FILTER (WHERE doc_type = 'product' AND category <> '') AS first_category"
        ),
        expr("count_if(doc_type = 'review') AS reviews"),
        expr("count_if(low) AS low_reviews"),
        expr(
            "round(avg(cast(score AS decimal(9, 1))) FILTER (WHERE score > 0), 1) AS mean_score"
        ),
    )
    findings = expr(f"""concat_ws(' ',
        if(reviews > 0, 'Review hits: ' || reviews || nvl(', mean score ' || mean_score, '') || '.', NULL),
        if(products > 0, 'Product hits: ' || products || nvl(', led by ' || first_category, '') || '.', NULL),
        if(complaints, 'Hits that score {LOW_SCORE_THRESHOLD} or less: ' || low_reviews || '.', NULL),
        quotes.text)""")
    return prompts.join(evidence, "call_id", "left").select(
        "call_id",
        concat(or_default(nullif(findings, lit("")), NO_HITS_MESSAGE), "block").alias(
            "reply"
        ),
        coalesce("quotes.id", array()).alias("cited_docs"),
    )


def _closest_sentence() -> Column:
    """Return the ``sentence`` in ``content`` that shares the most words with the question, and its ``distance``.

    The distance is the number of distinct question tokens missing from the sentence. Ties go to the first sentence.
    """

    def find_closest(question_tokens: Column) -> Column:
        def score_sentence(sentence: Column, position: Column) -> Column:
            distance = size(array_except(question_tokens, tokenize_text(sentence)))
            return struct(
                distance.alias("distance"), position, sentence.alias("sentence")
            )

        return array_min(
            transform(split("content", SENTENCE_BREAK_PATTERN), score_sentence)
        )

    return evaluate_once(tokenize_text("question"), find_closest)
