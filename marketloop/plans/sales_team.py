"""Exports for the sales team: opportunity lists, the signal report and the daily digest.

Each run writes JSON to a new subfolder of the given folder, so earlier exports are never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from marketloop.functions.dates import utc_today
from marketloop.operators import digest, signals
from marketloop.operators.opportunities import DEFAULT_LIST_LIMIT, filter_opportunities
from marketloop.sources.files import unique_folder_path
from marketloop.sources.json_files import write_json
from marketloop.sources.scratch import materialize

SIGNAL_EXPORT_EXPRS = ("signal_type AS type", "source", "summary", "confidence")
SIGNAL_TOTALS_EXPRS = ("total_signals", "map_from_entries(by_type) AS by_type")


class Export(NamedTuple):
    """The output folder of an export and the DataFrame its JSON files were generated from."""

    folder: str
    rows: DataFrame


def export_opportunities(
    opportunities: DataFrame,
    base_folder: str,
    status: str = "open",
    accounts: Sequence[str] = (),
    limit: int = DEFAULT_LIST_LIMIT,
) -> Export:
    """Export the first ``limit`` opportunities, filtered by status and account."""
    filtered = filter_opportunities(opportunities, status, accounts, limit)
    folder = unique_folder_path(base_folder, "opportunities")
    write_json(filtered, folder)
    return Export(folder, filtered)


def export_signal_report(
    rules: DataFrame,
    base_folder: str,
    opportunities: DataFrame | None = None,
    texts: DataFrame | None = None,
) -> Export:
    """Classify opportunities, texts or both, and export the ordered ``signals`` and their ``totals``."""
    report = signals.build_signal_report(
        signals.extract_signals(rules, opportunities, texts)
    )
    folder = unique_folder_path(base_folder, "signal-report")
    write_json(report.selectExpr("position", *SIGNAL_EXPORT_EXPRS), f"{folder}/signals")
    write_json(
        signals.compute_signal_totals(report).selectExpr(*SIGNAL_TOTALS_EXPRS),
        f"{folder}/totals",
    )
    return Export(folder, report)


def export_daily_digest(
    opportunities: DataFrame,
    rules: DataFrame,
    base_folder: str,
    digest_date: date | None = None,
) -> Export:
    """Export the nested ``digest`` and the full list of ``signals`` for a date, which defaults to today in UTC."""
    signals_df = signals.with_signal(opportunities, rules)
    signals_df = materialize(
        signals_df.select("seq", "status", "estimated_value", *signals.SIGNAL_COLUMNS)
    )
    digest_df = materialize(
        digest.build_daily_digest(signals_df, digest_date or utc_today())
    )
    nested_df = digest_df.select(
        expr("digest_date AS date"),
        current_timestamp().alias("generated_at"),
        expr(
            """struct(total_opportunities, open_count AS open, won_count AS won, lost_count AS lost,
                         open_value AS total_pipeline_value) AS summary"""
        ),
        expr(f"struct({', '.join(SIGNAL_TOTALS_EXPRS)}) AS signal_report"),
        "top_actions",
    )
    folder = unique_folder_path(base_folder, "digest")
    write_json(signals_df.selectExpr("seq", *SIGNAL_EXPORT_EXPRS), f"{folder}/signals")
    write_json(nested_df, f"{folder}/digest")
    return Export(folder, digest_df)
