"""Date expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def strict_date(column: str) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for invalid dates and other formats."""
    return expr(
        rf"try_cast(if({column} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', {column}, NULL) AS date)"
    )
