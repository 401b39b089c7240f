"""Ranking of search hits by relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloop.operators.ordering import top_n_per_group

# Relevance is rounded to this many decimals for comparison, so floating-point summation order cannot change a rank.
RANK_DECIMALS = 6

# A document scoring within this margin below a bound may still tie with it after rounding.
TIE_MARGIN = f"2E-{RANK_DECIMALS}"


def rank_hits(scored_documents: DataFrame, group_by: str, limit: int) -> DataFrame:
    """Return each group's most relevant documents, numbered by ``hit_rank``, with ties broken by ascending ``id``."""
    order_by = [F.round("relevance", RANK_DECIMALS).desc(), "id"]
    return top_n_per_group(
        scored_documents, group_by, order_by, limit, "hit_rank"
    ).select(group_by, "hit_rank", "id", "relevance")
