"""Test column expressions against plain Python reference results."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, length

from marketloop.functions import cells
from marketloop.functions.dates import month_label, strict_date, utc_date
from marketloop.functions.json_text import object_keys
from marketloop.functions.text import strip, render_template, tokenize_text
from marketloop.sources.datasets import create_local_df
from tests.support import column, utc

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, values, expression, sql_type="string"):
    df = create_local_df(spark, enumerate(values), f"place int, cell {sql_type}")
    return column(df.select("place", expression.alias("result")), "result", "place")


def collect_parse_results(spark, values, field_type):
    value_sql = f"if({field_type.accepts('cell')}, {field_type.value('cell')}, NULL)"
    results = evaluate_expression(
        spark,
        values,
        expr(f"struct({field_type.fault('cell')} AS fault, {value_sql} AS value)"),
    )
    return [error or value for error, value in results]


def reference_amount(raw_value):
    if not raw_value:
        return "missing"
    if not re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", raw_value):
        return "malformed"
    amount = Decimal(raw_value).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
    )
    return amount if abs(amount) < 10**8 else "overflow"


@hypothesis_settings
@given(st.lists(st.text("0159.- ", max_size=12), min_size=100, max_size=100))
@example(
    [
        None,
        "",
        " ",
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
        "12,50",
        "$1",
        "1e3",
        "+1",
        "1.",
        ".5",
    ]
)
@example(["1\n", "\t1", "١٢", "0" * 50 + "7", "9" * 50, "0.004" + "9" * 50, "NaN"])
def test_amount_parsing_rounds_half_away_from_zero_and_reports_errors(spark, values):
    assert collect_parse_results(spark, values, cells.AMOUNT) == [
        reference_amount(raw_value) for raw_value in values
    ]


def test_integer_parsing_accepts_only_32_bit_integers(spark):
    expected = {
        " 03 ": 3,
        "-2147483648": -(2**31),
        "2147483648": "overflow",
        "2.0": "malformed",
        "": "missing",
    }
    assert collect_parse_results(spark, expected, cells.WHOLE_NUMBER) == list(
        expected.values()
    )


def test_timestamp_parsing_is_strict_and_uses_utc(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2018-11-04 00:30:00",
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
    ]
    malformed = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    malformed += [
        "2024-1-01 10:00:00",
        "2024-01-01T10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
        " ",
    ]
    expected = [*map(utc, valid), *["malformed"] * len(malformed), None, None]
    assert (
        collect_parse_results(
            spark, [*valid, *malformed, "", None], cells.OPTIONAL_TIME
        )
        == expected
    )


def test_dates_and_months_are_utc(spark):
    timestamps = [utc("2024-03-01 00:00:00"), utc("1969-12-31 23:59:59.5"), None]
    assert evaluate_expression(spark, timestamps, utc_date("cell"), "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate_expression(
        spark, timestamps, month_label(utc_date("cell")), "timestamp"
    ) == ["2024-03", "1969-12", None]


def test_strict_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00:00",
        "2024",
        "",
        None,
    ]
    assert evaluate_expression(spark, texts, strict_date("cell")) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\u3000\xa0 a \t b\r\n\x85", "\u200ba\u200b", " \t", None]
    assert evaluate_expression(spark, texts, strip("cell")) == [
        "a \t b",
        "\u200ba\u200b",
        "",
        None,
    ]


def test_tokenize_text_extracts_lowercase_alphanumeric_tokens(spark):
    tokens = evaluate_expression(
        spark, ["AÇÃO_2x4 cafe\u0301s, 箱は📦Ёж", "?!"], tokenize_text("cell")
    )
    assert tokens == [["ação", "2x4", "cafe", "s", "箱は", "ёж"], []]


def test_render_template_accepts_columns_and_expressions(spark):
    assert evaluate_expression(
        spark,
        ["{a}%s"],
        render_template("{{{cell}: {n}}}", n=length("cell").cast("string")),
    ) == ["{{a}%s: 5}"]


def test_object_keys_accepts_only_valid_json_objects(spark):
    # Synthetic inputs that are deliberately malformed or are not JSON objects.
    invalid = [
        '{"a":1} x',
        '{"a":1},{"end":""}]',
        '{"a":1},{"b":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"x\ny"}',
    ]
    invalid += [
        '{"a":{"b":[1,}}',
        '{"a":1,}',
        '{"a"',
        "null",
        '[{"a":1}]',
        '"text"',
        "7",
        "",
        " ",
        None,
    ]
    valid = ["{}", ' {"\\u0065rror":null}\n', '{"a":{"error":1},"b":[1e999]}']
    expected = [*[None] * len(invalid), *(list(json.loads(text)) for text in valid)]
    assert (
        evaluate_expression(spark, [*invalid, *valid], object_keys("cell")) == expected
    )
