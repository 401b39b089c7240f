"""Strict validation of JSON stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_keys,
    md5,
    schema_of_variant,
    try_variant_get,
    when,
)

from marketloop.functions.text import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_keys(text: Column | str) -> Column:
    """Return the top-level keys if the entire text is a single valid JSON object, otherwise null.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the text
    is parsed as the first element of an array whose second element is a sentinel. The sentinel is the
    text's own MD5 hash, so the input cannot spoof it.
    """
    sentinel = md5(text)
    wrapped_json = concat(lit("["), text, lit(',{"end":"'), sentinel, lit('"}]'))
    return evaluate_once(
        from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS),
        lambda items: when(get(items, 1)["end"] == sentinel, map_keys(get(items, 0))),
    )


def variant_value_of_type(variant: Column | str, sql_type: str) -> Column:
    """Return a variant's value if its type is exactly ``sql_type``, otherwise null.

    No coercion is applied, so the string ``"true"`` is not read as a boolean.
    """
    return when(
        schema_of_variant(variant) == sql_type.upper(),
        try_variant_get(variant, "$", sql_type),
    )
