"""Validation and casting rules for the cell types in the shop CSV files."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CellType:
    """SQL templates with a ``$cell`` placeholder for validating and casting a cell.

    Validation and casting are separate so that a valid cell is regex-matched only once.
    """

    check_sql: str
    reason_sql: str
    value_sql: str

    def accepts(self, column: str) -> str:
        """Return a SQL predicate that is true for a valid cell, and false or null otherwise."""
        return _render_cell_sql(self.check_sql, column)

    def fault(self, column: str) -> str:
        """Return SQL for the rejection reason (``missing``, ``malformed`` or ``overflow``), which is null if valid."""
        return _render_cell_sql(
            f"if({self.check_sql}, NULL, {self.reason_sql})", column
        )

    def value(self, column: str) -> str:
        """Return SQL that casts a valid cell to its target type."""
        return _render_cell_sql(self.value_sql, column)


def _render_cell_sql(template: str, column: str) -> str:
    return f"({template})".replace("$cell", f"`{column}`")


def _numeric_cell_type(pattern: str, sql_type: str) -> CellType:
    format_check_sql = rf"$cell RLIKE r'\A *{pattern} *\z'"
    value_sql = f"try_cast($cell AS {sql_type})"
    reason_sql = f"CASE WHEN nvl($cell, '') = '' THEN 'missing' WHEN {format_check_sql} THEN 'overflow' ELSE 'malformed' END"
    return CellType(
        f"{format_check_sql} AND {value_sql} IS NOT NULL", reason_sql, value_sql
    )


REQUIRED_TEXT = CellType("$cell <> ''", "'missing'", "$cell")

AMOUNT = _numeric_cell_type(r"-?\d+(?:\.\d+)?", "decimal(10,2)")

WHOLE_NUMBER = _numeric_cell_type(r"-?\d+", "int")

# Compute epoch seconds from a timestamp_ntz so the cell is parsed as UTC regardless of the session time zone.
OPTIONAL_TIME = CellType(
    r"""nvl($cell, '') = ''
        OR $cell RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'
           AND try_cast($cell AS timestamp_ntz) IS NOT NULL""",
    "'malformed'",
    "timestamp_seconds(bigint(try_cast($cell AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'))",
)
