"""Text expressions for trimming, templating, tokenization and deterministic ids."""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    substring,
    transform,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
STABLE_ID_DIGITS = 32


def or_default(value: Column | str, default: object = "") -> Column:
    """Replace null values with ``default``."""
    return coalesce(value, lit(default))


def is_blank(text: Column | str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not considered blank."""
    return or_default(text) == ""


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; SQL ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def tokenize_text(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def render_template(pattern: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    The result is null if any substituted value is null.
    """
    parts: list[Column | str] = []
    for literal, name, _, _ in Formatter().parse(pattern):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(values.get(name, name))
    return concat(*parts)


def stable_id(text: Column | str) -> Column:
    """Return a deterministic key made from the leading hex digits of the text's SHA-256 hash."""
    return substring(sha2(text, 256), 1, STABLE_ID_DIGITS)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array lambda for every element, which makes processing
    long texts quadratic. Binding the value to its own lambda variable avoids that.
    """
    return get(transform(array(value), func), 0)
