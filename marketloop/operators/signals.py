"""Extract and aggregate work signals from opportunities, emails, chats and transcripts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    format_number,
    inline_outer,
    isnotnull,
    lit,
    nvl2,
    struct,
    substring,
    when,
)

from marketloop.functions.text import or_default, strip, render_template
from marketloop.operators.keywords import first_matched_keyword, with_keyword_matches
from marketloop.operators.ordering import with_row_number, with_group_row_number
from marketloop.sources.datasets import create_local_df
from marketloop.sources.scratch import materialize

# Signal types in reporting order. The last is the fallback and has no keywords.
SIGNAL_TYPES = (
    "wins",
    "losses",
    "escalations",
    "compete",
    "products",
    "ip",
    "people",
    "others",
)

# (confidence, summary template) for each kind of opportunity signal.
WON_SIGNAL = (0.95, "Won: {name} (${value})")
COMPETITIVE_LOSS_SIGNAL = (0.85, "Lost: {name} — competitive loss ({keyword})")
LOST_SIGNAL = (0.90, "Lost: {name}")
OPEN_KEYWORD_SIGNAL = (0.70, "{name}: {keyword} signal detected")
OPEN_SIGNAL = (0.50, "Active: {name} — {stage} stage")
OPPORTUNITY_SOURCE_TEMPLATE = "CRM:{account}"

# Confidence of a text signal with and without a keyword match, and the maximum summary length in code points.
MATCHED_TEXT_CONFIDENCE = 0.65
UNMATCHED_TEXT_CONFIDENCE = 0.30
SUMMARY_LENGTH = 200

SIGNAL_COLUMNS = ("signal_type", "keyword", "source", "summary", "confidence")
SIGNAL_SCHEMA = """origin string, seq bigint, rule_ord bigint, signal_type string, keyword string, source string,
    summary string, confidence double"""

# "opportunity" sorts before "text", so opportunities come first and each origin keeps its input order.
REPORT_ORDER = ("origin", "seq", "rule_ord")


def with_signal(opportunities: DataFrame, rules: DataFrame) -> DataFrame:
    """Add one signal per opportunity, plus ``risk_keyword`` if it is open and its notes match an escalation keyword.

    A closed deal is classified by its outcome, except that a loss mentioning a competitor is competitive. An open
    deal is classified by the first rule that matches its notes.
    """
    is_won, is_lost, is_open = (
        expr(f"status = '{status}'") for status in ("won", "lost", "open")
    )
    matched_df = with_keyword_matches(opportunities, "notes", rules).withColumns(
        {
            "keyword": when(is_lost, first_matched_keyword("compete")).when(
                is_open, expr("get(matches, 0).keyword")
            ),
            "risk_keyword": when(is_open, first_matched_keyword("escalations")),
        }
    )
    formatted_value = format_number("estimated_value", 0)
    has_keyword = isnotnull("keyword")

    def build_signal(signal_type: Column, spec: tuple[float, str]) -> Column:
        return struct(
            signal_type, lit(spec[0]), render_template(spec[1], value=formatted_value)
        ).cast("struct<signal_type: string, confidence: double, summary: string>")

    signal_col = (
        when(is_won, build_signal(lit("wins"), WON_SIGNAL))
        .when(
            is_lost & has_keyword, build_signal(lit("compete"), COMPETITIVE_LOSS_SIGNAL)
        )
        .when(is_lost, build_signal(lit("losses"), LOST_SIGNAL))
        .when(
            has_keyword,
            build_signal(expr("get(matches, 0).signal_type"), OPEN_KEYWORD_SIGNAL),
        )
        .otherwise(build_signal(lit("others"), OPEN_SIGNAL))
    )
    classified_df = matched_df.withColumns(
        {"_signal": signal_col, "source": render_template(OPPORTUNITY_SOURCE_TEMPLATE)}
    )
    return classified_df.select(
        *opportunities.columns, "keyword", "risk_keyword", "source", "_signal.*"
    )


def classify_opportunities(opportunities: DataFrame, rules: DataFrame) -> DataFrame:
    """Return exactly one signal per opportunity."""
    return with_signal(opportunities, rules).select("seq", "id", *SIGNAL_COLUMNS)


def classify_texts(
    texts: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one signal per text and matching rule, summarised by the first sentence containing the keyword.

    A text with no matches produces one signal of type ``others`` with ``rule_ord`` 0. The columns in
    ``keep`` are passed through from the input.
    """
    sentences_expr = r"""if(size(matches) = 0, NULL,
        transform(split(text, r'\.'), sentence -> struct(sentence AS original, lower(sentence) AS lowered)))"""
    sentences_df = with_keyword_matches(texts, "text", rules).withColumns(
        {
            "sentences": expr(sentences_expr),
            "opening": substring(or_default("text"), 1, SUMMARY_LENGTH),
        }
    )
    exploded_df = sentences_df.select(
        "seq", "source", "sentences", "opening", *keep, inline_outer("matches")
    )
    matched_sentence = expr(
        "coalesce(get(filter(sentences, s -> contains(s.lowered, keyword)), 0).original, keyword)"
    )
    return exploded_df.select(
        "seq",
        expr("coalesce(rule_ord, 0) AS rule_ord"),
        expr("coalesce(signal_type, 'others') AS signal_type"),
        "keyword",
        expr("coalesce(source, 'text') AS source"),
        coalesce(
            substring(strip(matched_sentence), 1, SUMMARY_LENGTH), "opening"
        ).alias("summary"),
        nvl2(
            "keyword", lit(MATCHED_TEXT_CONFIDENCE), lit(UNMATCHED_TEXT_CONFIDENCE)
        ).alias("confidence"),
        *keep,
    )


def extract_signals(
    rules: DataFrame,
    opportunities: DataFrame | None = None,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Return the union of the signals from the given inputs, tagged with their ``origin``."""
    signal_dfs = [create_local_df(rules.sparkSession, [], SIGNAL_SCHEMA)]
    if opportunities is not None:
        classified_df = classify_opportunities(opportunities, rules)
        signal_dfs.append(
            classified_df.selectExpr(
                "'opportunity' AS origin", "seq", "0L AS rule_ord", *SIGNAL_COLUMNS
            )
        )
    if texts is not None:
        signal_dfs.append(
            classify_texts(texts, rules).withColumn("origin", lit("text"))
        )
    return reduce(DataFrame.unionByName, signal_dfs)


def _materialize_signals(signals: DataFrame) -> DataFrame:
    """Materialize signals before sorting: a sort scans its input twice, and rule matching costs more than the write."""
    return materialize(signals.drop("keyword"))


def build_signal_report(signals: DataFrame) -> DataFrame:
    """Add each signal's ``position`` in the report to the output of :func:`extract_signals`."""
    materialized_df = _materialize_signals(signals)
    return with_row_number(materialized_df, REPORT_ORDER).select(
        "position", *materialized_df.drop("rule_ord").columns
    )


def signals_by_type(signals: DataFrame) -> DataFrame:
    """Number the signals within each type in report order, and add the signal count for that type."""
    materialized_df = _materialize_signals(signals)
    numbered_df = with_group_row_number(
        materialized_df, "signal_type", REPORT_ORDER, "position_in_type", "type_count"
    )
    return numbered_df.select(
        "signal_type",
        "position_in_type",
        "type_count",
        "summary",
        "source",
        "confidence",
    )


def aggregate_by_signal_type(signals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the count, ``extra_aggs`` and reporting position (null for custom types) of each signal type present."""
    counts = signals.groupBy("signal_type").agg(
        count("*").alias("signal_count"), *extra_aggs
    )
    type_ord_expr = (
        f"int(nullif(array_position(array{SIGNAL_TYPES}, signal_type), 0)) AS type_ord"
    )
    return counts.selectExpr("signal_type", type_ord_expr, *counts.columns[1:])


def signal_counts(signals: DataFrame) -> DataFrame:
    """Add the grand total to :func:`aggregate_by_signal_type`. The unpartitioned window has only one row per type."""
    return aggregate_by_signal_type(signals).withColumn(
        "total_signals", expr("sum(signal_count) OVER ()")
    )


def signal_total_aggregates() -> list[Column]:
    """Return aggregates over :func:`aggregate_by_signal_type`: ``total_signals`` and ``by_type`` (one entry per type)."""
    entry_expr = (
        "struct(type_ord IS NULL, type_ord, struct(signal_type, signal_count) AS entry)"
    )
    return [
        expr("coalesce(sum(signal_count), 0) AS total_signals"),
        expr(f"sort_array(collect_list({entry_expr})).entry AS by_type"),
    ]


def compute_signal_totals(signals: DataFrame) -> DataFrame:
    """Return a single row with the :func:`signal_total_aggregates`."""
    return aggregate_by_signal_type(signals).agg(*signal_total_aggregates())


def competitor_mentions(
    opportunities: DataFrame, texts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count competitive signals per keyword, broken down by origin, and how many of them are lost deals."""
    opportunity_signals = with_signal(opportunities, rules).select(
        "signal_type", "keyword", "status"
    )
    text_signals = classify_texts(texts, rules).select("signal_type", "keyword")
    competitive_signals = opportunity_signals.unionByName(
        text_signals, allowMissingColumns=True
    ).filter("signal_type = 'compete'")
    return competitive_signals.groupBy("keyword").agg(
        expr("count(status) AS opportunity_signals"),
        expr("count_if(status IS NULL) AS text_signals"),
        expr("count(*) AS total_signals"),
        expr("count_if(status = 'lost') AS lost_count"),
    )


def find_at_risk_opportunities(opportunities: DataFrame, rules: DataFrame) -> DataFrame:
    """Return open opportunities with an escalation keyword, even if an earlier rule assigned another signal type."""
    at_risk_df = with_signal(opportunities.filter("status = 'open'"), rules).filter(
        "risk_keyword IS NOT NULL"
    )
    return at_risk_df.selectExpr(
        "seq",
        "id",
        "name",
        "account",
        "estimated_value",
        "close_date",
        "risk_keyword AS keyword",
        "signal_type",
    )
