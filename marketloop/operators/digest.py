"""Daily sales digest, action items and account briefings. Inputs are opportunities enriched with their signal."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, expr, lit

from marketloop.operators.opportunities import is_closing_soon, outcome_aggregates
from marketloop.operators.ordering import with_row_number, top_n
from marketloop.operators.signals import (
    aggregate_by_signal_type,
    signal_total_aggregates,
)


class ActionRule(NamedTuple):
    """The digest ``section``, priority and text prefix of the action for a signal type."""

    section: int
    priority: str
    prefix: str


# Signal types that require an action.
ACTION_RULES = {
    "escalations": ActionRule(1, "high", "Address escalation: "),
    "compete": ActionRule(2, "medium", "Review competitive signal: "),
    "wins": ActionRule(3, "low", "Celebrate win: "),
    "losses": ActionRule(3, "medium", "Post-mortem: "),
}
PRIORITIES = ("high", "medium", "low")
MAX_DIGEST_ACTIONS = 10
ACTION_COLUMNS = ("position", "priority", "action", "source", "seq")


def _build_actions(signals: DataFrame) -> DataFrame:
    def lookup_rule_field(field: str) -> Column:
        cases = " ".join(
            f"WHEN {signal_type!r} THEN {getattr(rule, field)!r}"
            for signal_type, rule in ACTION_RULES.items()
        )
        return expr(f"CASE signal_type {cases} END")

    return signals.filter(col("signal_type").isin(*ACTION_RULES)).select(
        lookup_rule_field("section").alias("section"),
        lookup_rule_field("priority").alias("priority"),
        concat(lookup_rule_field("prefix"), "summary").alias("action"),
        "source",
        "seq",
    )


def top_actions(signals: DataFrame, limit: int = MAX_DIGEST_ACTIONS) -> DataFrame:
    """Return the top digest actions: escalations, then competitive signals, then wins and losses in input order."""
    return top_n(_build_actions(signals), ["section", "seq"], limit).select(
        *ACTION_COLUMNS
    )


def rank_actions_by_priority(signals: DataFrame) -> DataFrame:
    """Rank all actions by priority, then input order, and flag the top three."""
    priority_rank = expr(f"array_position(array{PRIORITIES}, priority)")
    ranked = with_row_number(
        _build_actions(signals).drop("section"), [priority_rank, "seq"]
    )
    return ranked.selectExpr(*ACTION_COLUMNS, "position <= 3 AS is_top3")


def build_daily_digest(opportunity_signals: DataFrame, digest_date: date) -> DataFrame:
    """Build a single row of opportunity totals, signal counts and top actions. ``digest_date`` is only a label."""
    sorted_actions_expr = expr(
        "sort_array(collect_list(struct(position, struct(priority, action, source) AS entry))).entry"
    )
    by_type = aggregate_by_signal_type(opportunity_signals, *outcome_aggregates())
    outcome_columns = by_type.drop("signal_type", "type_ord", "signal_count").columns
    totals = by_type.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in outcome_columns),
        *signal_total_aggregates(),
    )
    return totals.select(
        lit(digest_date).alias("digest_date"),
        col("total_signals").alias("total_opportunities"),
        "*",
        top_actions(opportunity_signals)
        .agg(sorted_actions_expr)
        .scalar()
        .alias("top_actions"),
    )


def account_briefing(opportunity_signals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the digest metrics by account name, with counts of closing-soon, at-risk and competitive deals."""
    return opportunity_signals.groupBy("account").agg(
        *outcome_aggregates(),
        count_if(is_closing_soon(as_of)).alias("closing_soon_count"),
        expr("count(risk_keyword) AS risk_count"),
        expr("count_if(signal_type = 'compete') AS compete_count"),
    )
