"""Work signals, actions and the daily digest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import digest, keywords, signals
from marketloop.plans.sales_team import export_daily_digest, export_signal_report
from marketloop.queries.agents import OUTER_SPACE
from marketloop.queries.inputs import QueryInputs
from marketloop.queries.opportunities import (
    CLOSING_SOON_SQL,
    OPPORTUNITIES_SQL,
    OUTCOME_TOTALS,
    REPORT_DATE,
)
from marketloop.sources.scratch import scratch_folder


def _opportunities_with_signal(inputs: QueryInputs) -> DataFrame:
    return signals.with_signal(inputs.opportunities(), inputs["signal_rules"])


def _extract_signals(inputs: QueryInputs) -> DataFrame:
    return signals.extract_signals(
        inputs["signal_rules"], inputs.opportunities(), inputs["work_texts"]
    )


def classify_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one signal per opportunity, based on its status and the first keyword rule that matches its notes."""
    inputs = QueryInputs(spark, data_dir)
    return signals.classify_opportunities(
        inputs.opportunities(), inputs["signal_rules"]
    )


def classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one signal per work text and matched keyword, with the sentence that contains the keyword."""
    inputs = QueryInputs(spark, data_dir)
    return signals.classify_texts(inputs["work_texts"], inputs["signal_rules"])


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts and opportunity notes that each rule matches."""
    inputs = QueryInputs(spark, data_dir)
    return keywords.keyword_hits(
        inputs["crm_opportunities"], inputs["work_texts"], inputs["signal_rules"]
    )


def signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all signals and their totals as JSON, and return the signals in report order."""
    inputs = QueryInputs(spark, data_dir)
    export_dir = scratch_folder(spark, "exports")
    return export_signal_report(
        inputs["signal_rules"], export_dir, inputs.opportunities(), inputs["work_texts"]
    ).rows


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals by type and include the overall total."""
    return signals.signal_counts(_extract_signals(QueryInputs(spark, data_dir)))


def signals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all signals with a row number within each signal type."""
    return signals.signals_by_type(_extract_signals(QueryInputs(spark, data_dir)))


def competitor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each competitor's mentions and the lost deals that mention it."""
    inputs = QueryInputs(spark, data_dir)
    return signals.competitor_mentions(
        inputs.opportunities(), inputs["work_texts"], inputs["signal_rules"]
    )


def risk_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open opportunities whose notes contain an escalation keyword."""
    inputs = QueryInputs(spark, data_dir)
    return signals.find_at_risk_opportunities(
        inputs.opportunities(), inputs["signal_rules"]
    )


def top_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten actions in the digest."""
    return digest.top_actions(_opportunities_with_signal(QueryInputs(spark, data_dir)))


def priority_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all actions by priority and flag the top three."""
    return digest.rank_actions_by_priority(
        _opportunities_with_signal(QueryInputs(spark, data_dir))
    )


def daily_digest(
    spark: SparkSession, data_dir: str, digest_date: date = REPORT_DATE
) -> DataFrame:
    """Export the day's totals, signal counts and top actions as JSON, and return them as a single row."""
    inputs = QueryInputs(spark, data_dir)
    export_dir = scratch_folder(spark, "exports")
    return export_daily_digest(
        inputs.opportunities(), inputs["signal_rules"], export_dir, digest_date
    ).rows


def account_briefing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize outcomes, open pipeline value, deals closing soon, risks and competitive signals per account."""
    return digest.account_briefing(
        _opportunities_with_signal(QueryInputs(spark, data_dir)), as_of
    )


CLASSIFY_OPPORTUNITIES_SQL = f"""
SELECT seq, id, coalesce(r.signal_type, CASE status WHEN 'won' THEN 'wins' WHEN 'lost' THEN 'losses' ELSE 'others' END)
           AS signal_type,
       keyword, 'CRM:' || account AS source,
       CASE status WHEN 'won' THEN printf('Won: %s ($%,d)', name, round_even(estimated_value, 0)::BIGINT)
                   WHEN 'lost' THEN concat('Lost: ', name, ' — competitive loss (' || keyword || ')')
                   ELSE coalesce(name || ': ' || keyword || ' signal detected',
                                 'Active: ' || name || ' — ' || stage || ' stage') END AS summary,
       CASE status WHEN 'won' THEN 0.95 WHEN 'lost' THEN if(keyword IS NULL, 0.9, 0.85)
                   ELSE if(keyword IS NULL, 0.5, 0.7) END::DOUBLE AS confidence
FROM ({OPPORTUNITIES_SQL})
LEFT JOIN signal_rules r
       ON contains(lower(notes), keyword) AND (status = 'open' OR status = 'lost' AND r.signal_type = 'compete')
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_ord) = 1"""

CLASSIFY_TEXTS_SQL = f"""
SELECT seq, coalesce(rule_ord, 0) AS rule_ord, coalesce(signal_type, 'others') AS signal_type, keyword,
       coalesce(source, 'text') AS source,
       left(if(keyword IS NULL, coalesce(text, ''), regexp_replace(
           coalesce([piece FOR piece IN string_split(text, '.') IF contains(lower(piece), keyword)][1], keyword),
           '{OUTER_SPACE}', '', 'g')), 200) AS summary,
       if(keyword IS NULL, 0.3, 0.65)::DOUBLE AS confidence
FROM work_texts LEFT JOIN signal_rules ON contains(lower(text), keyword)"""

KEYWORD_HITS_SQL = """
SELECT *, (SELECT count(*) FROM work_texts WHERE contains(lower(text), keyword)) AS text_count,
       (SELECT count(*) FROM crm_opportunities WHERE contains(lower(notes), keyword)) AS note_count
FROM signal_rules"""

ALL_SIGNALS_SQL = f"""
SELECT 'opportunity' AS origin, * FROM ({CLASSIFY_OPPORTUNITIES_SQL})
UNION ALL BY NAME SELECT 'text' AS origin, * FROM ({CLASSIFY_TEXTS_SQL})"""

SIGNAL_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY origin = 'text', seq, rule_ord) AS position, origin, seq, signal_type, source,
       summary, confidence
FROM ({ALL_SIGNALS_SQL})"""

TYPE_ORD = f"list_position({list(signals.SIGNAL_TYPES)}, signal_type)"

SIGNAL_COUNTS_SQL = f"""
SELECT signal_type, {TYPE_ORD} AS type_ord, count(*) AS signal_count, (sum(count(*)) OVER ())::BIGINT AS total_signals
FROM ({ALL_SIGNALS_SQL}) GROUP BY signal_type"""

SIGNALS_BY_TYPE_SQL = f"""
SELECT signal_type, row_number() OVER (PARTITION BY signal_type ORDER BY position) AS position_in_type,
       count(*) OVER (PARTITION BY signal_type) AS type_count, summary, source, confidence
FROM ({SIGNAL_REPORT_SQL})"""

COMPETITOR_MENTIONS_SQL = f"""
SELECT keyword, count(*) FILTER (origin = 'opportunity') AS opportunity_signals,
       count(*) FILTER (origin = 'text') AS text_signals, count(*) AS total_signals,
       count(*) FILTER (origin = 'opportunity' AND seq IN (SELECT seq FROM crm_opportunities WHERE statecode = 2))
           AS lost_count
FROM ({ALL_SIGNALS_SQL}) WHERE signal_type = 'compete' GROUP BY keyword"""

RISK_ITEMS_SQL = f"""
SELECT seq, o.id, name, account, estimated_value, close_date, r.keyword, c.signal_type
FROM ({OPPORTUNITIES_SQL}) o JOIN ({CLASSIFY_OPPORTUNITIES_SQL}) c USING (seq)
JOIN signal_rules r ON r.signal_type = 'escalations' AND contains(lower(notes), r.keyword)
WHERE status = 'open' QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_ord) = 1"""

ACTIONS_SQL = f"""
SELECT priority, prefix || summary AS action, source, seq, section, urgency
FROM ({CLASSIFY_OPPORTUNITIES_SQL})
JOIN (VALUES ('escalations', 1, 1, 'high', 'Address escalation: '),
             ('compete', 2, 2, 'medium', 'Review competitive signal: '),
             ('wins', 3, 3, 'low', 'Celebrate win: '),
             ('losses', 3, 2, 'medium', 'Post-mortem: ')) kinds(signal_type, section, urgency, priority, prefix)
USING (signal_type)"""

TOP_ACTIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY section, seq))::INTEGER AS position, priority, action, source, seq
FROM ({ACTIONS_SQL}) QUALIFY position <= 10"""

PRIORITY_ACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY urgency, seq) AS position, priority, action, source, seq, position <= 3 AS is_top3
FROM ({ACTIONS_SQL})"""

DAILY_DIGEST_SQL = f"""
SELECT DATE '2025-01-01' AS digest_date, count(*) AS total_opportunities, {OUTCOME_TOTALS}, count(*) AS total_signals,
       (SELECT coalesce(list(struct_pack(signal_type, signal_count) ORDER BY {TYPE_ORD}), [])
        FROM (SELECT signal_type, count(*) AS signal_count FROM ({CLASSIFY_OPPORTUNITIES_SQL}) GROUP BY 1)) AS by_type,
       (SELECT coalesce(list(struct_pack(priority, action, source) ORDER BY position), [])
        FROM ({TOP_ACTIONS_SQL})) AS top_actions
FROM ({OPPORTUNITIES_SQL})"""

ACCOUNT_BRIEFING_SQL = f"""
SELECT account, {OUTCOME_TOTALS},
       count(*) FILTER (seq IN (SELECT seq FROM ({CLOSING_SOON_SQL}))) AS closing_soon_count,
       count(*) FILTER (seq IN (SELECT seq FROM ({RISK_ITEMS_SQL}))) AS risk_count,
       count(*) FILTER (signal_type = 'compete') AS compete_count
FROM ({OPPORTUNITIES_SQL}) JOIN ({CLASSIFY_OPPORTUNITIES_SQL}) USING (seq) GROUP BY account"""
