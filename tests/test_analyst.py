"""Tests for answering business questions, using synthetic questions and hand-calculated expected values."""

import json
from collections import defaultdict

import pytest

from marketloop.operators import loading
from marketloop.operators.analyst import answer_business_questions
from marketloop.queries import answers
from marketloop.sources.datasets import create_local_df
from tests import records
from tests.support import assert_matches_sql, rows

SMALL_SELLERS = {f"small{number:04d}": 0.01 for number in range(1100)}
ALL_MONTHS = {"2022-01": 11, "2024-01": 20, "2024-02": 10, "2024-04": 70}

EXPECTED_ANSWERS = {
    "What share of payments uses more than 2 instalments?": {"share": 50},
    "What share of payments uses more than 1500 instalments, in 2022 say?": {
        "share": 25
    },
    "How many pay in over 5000 installments?": {"share": 0},
    "Payments by instalments": {"0": 1, "2": 1, "3": 1, "2000": 1},
    "What is the payment mix?": {"voucher": 3, "card": 1},
    "How did on-time delivery change over the last 3 months?": {
        "2024-01": 100,
        "2024-02": 0,
        "2024-04": 100,
    },
    "On-time delivery trend in the last 3 months?": {"2024-02": 0, "2024-04": 100},
    "What are the delivery performance trends by month?": {
        "2024-01": 100,
        "2024-02": 0,
        "2024-04": 100,
    },
    "What is the average delivery time?": {"all": 60.5},
    "Which sellers deliver late most often?": {"s1": 1, "s2": 0},
    "Which 1 seller has the best delivery time?": {"s2": 30},
    "Is freight rising for Desk Lighting? Kindly elaborate for sellers in 2022.": {
        "2024-01": 2,
        "2024-02": 5,
    },
    "Is freight rising for desk, lighting aside?": {"2022-01": 1},
    "Show weekly revenue for desk lighting": {"2024-01-29": 20, "2024-02-05": 10},
    "Show weekly revenue over the last 3 months": {"2024-02-05": 10, "2024-04-01": 70},
    "Show revenue": ALL_MONTHS,
    "Show revenue over the last 99999999999999999999 weeks by month": ALL_MONTHS,
    "Show revenue over the last 2 years": {"2024-01": 20, "2024-02": 10, "2024-04": 70},
    "Show revenue over the last 57 days": {"2024-02-05": 10, "2024-04-01": 70},
    "Show revenue for the last 1 month": {"2024-04": 70},
    "What was revenue in 2024?": {"all": 100},
    "What was revenue for desk lighting in January 2024?": {"all": 20},
    "Yearly orders": {"2022": 1, "2024": 3},
    "How many orders were cancelled?": {"all": 2},
    "Orders by status": {"delivered": 3, "canceled": 2},
    "How many orders for desk lighting?": {"all": 2},
    "WHICH 1 SELLERS EARN MOST?": {"s2": 70},
    "Which 2 sellers earn least?": {"small0000": 0.01, "small0001": 0.01},
    "Which 99999999999 sellers earn most?": {"s2": 70, "s1": 30, **SMALL_SELLERS},
    "Best products for desk lighting": {"p1": 30},
    "Which categories sell best?": {"unknown": 70, "desk_lighting": 30, "Desk": 11},
    "Which agent is used most?": {"guide": 2},
    "Compare revenue in 2022 and 2024": {"2022": 11, "2024": 100, "change": 89},
    "Compare orders in 2024 with 2023": {"2023": 0, "2024": 3, "change": 3},
    "Revenue in January 2024 versus February 2024": {
        "2024-01": 20,
        "2024-02": 10,
        "change": -10,
    },
    "Compare the average order value in 2022 and 2023": {"2022": 11},
    "Compare the cancellation rate in 2022 and 2024": {
        "2022": 100,
        "2024": 0,
        "change": -100,
    },
    "Which month had the highest revenue?": {"2024-04": 70},
    "Which 2 months had the lowest revenue in 2024?": {"2024-02": 10, "2024-01": 20},
    "Which year had the fewest orders?": {"2022": 1},
    "How many orders were delivered late?": {"all": 1},
    "How many orders were delivered late in 2022?": {"all": 0},
    "What is the average order value?": {"all": 111 / 4},
    "Average order value by category": {"desk_lighting": 15, "Desk": 11, "unknown": 70},
    "What share of orders were canceled?": {"all": 40},
    "What is the share of canceled orders by year?": {"2022": 100, "2024": 0},
    "What is the share of canceled orders by category?": {
        "desk_lighting": 0,
        "Desk": 100,
        "unknown": 0,
    },
    "What is the share of late deliveries by payment type?": {"voucher": 0, "card": 0},
    "Which seller has the worst cancellation rate?": {"small0000": 100},
    "Which 3 sellers have the fewest canceled orders?": {
        "s1": 0,
        "s2": 0,
        "small0000": 1,
    },
    "Which 3 sellers have the highest share of late deliveries?": {"s1": 50, "s2": 0},
    "Which 1 sellers have the lowest share of late deliveries in 2024?": {"s2": 0},
    "Which 2 products sell most often?": {"p2": 1100, "p1": 3},
    "Which product sells least often?": {"unlisted": 1},
    "Top sellers 2024": {"s2": 70, "s1": 30},
    "Top 2024 sellers": {"s2": 70, "s1": 30, **SMALL_SELLERS},
    "Share of revenue by seller in 2024": {"s2": 70, "s1": 30},
    "Share of orders by status": {"delivered": 60, "canceled": 40},
    "How much freight did we have for desk lighting in 2024?": {"all": 9},
    "How much were the payments?": {"all": 44},
    "What is the revenue of the top 2 sellers?": {"s2": 70, "s1": 30},
    "How many orders were delivered on time?": {"all": 2},
    "Which 2 sellers have the most on-time deliveries?": {"s1": 1, "s2": 1},
    "Which seller sells the most units?": {"s1": 3},
    "Quarterly revenue": {"2022-Q1": 11, "2024-Q1": 30, "2024-Q2": 70},
    "Revenue in the last quarter": {"all": 70},
    "Show revenue over the last 2 quarters": {"2024-Q1": 30, "2024-Q2": 70},
    "What was revenue in Q1 2024?": {"all": 30},
    "Orders in the second quarter of 2024": {"all": 1},
    "Which quarter had the most orders?": {"2024-Q1": 2},
    "Compare revenue in 2024-Q1 and 2024-Q2": {
        "2024-Q1": 30,
        "2024-Q2": 70,
        "change": 40,
    },
    "What was revenue from February 2024 to April 2024?": {"all": 80},
    "Monthly revenue between 2022 and January 2024": {"2022-01": 11, "2024-01": 20},
    "How did revenue change from 2022 to 2024?": {
        "2022": 11,
        "2024": 100,
        "change": 89,
    },
    "Compare revenue between 2022 and 2024": {"2022": 11, "2024": 100, "change": 89},
    "How much did orders grow in 2024?": {"2023": 0, "2024": 3, "change": 3},
    "Compare revenue by seller in 2022 and 2024": {
        "s2": 70,
        "s1": 30,
        **dict.fromkeys(SMALL_SELLERS, -0.01),
    },
    "Compare orders by status in 2022 and 2024": {"delivered": 3, "canceled": -1},
    "Which 2 categories grew most from 2022 to 2024?": {
        "unknown": 70,
        "desk_lighting": 30,
    },
    "Which category fell most between 2022 and 2024?": {"Desk": -11},
    "Which seller had the largest drop in orders from Q1 2024 to Q2 2024?": {"s1": -2},
    "Which seller had the highest revenue growth in 2024?": {"s2": 70},
    "Compare the share of late deliveries by seller in January 2024 and February 2024": {
        "s1": 100
    },
    "Freight by product in January 2024 versus February 2024": {"p1": 3},
}
UNANSWERABLE_QUESTIONS = {
    "Is freight rising for kites?": "no_data",
    "Show weekly revenue for desks": "no_data",
    "Which 0 sellers earn most?": "no_data",
    "What was revenue in 2023?": "no_data",
    "Xyqqz?": "not_understood",
    "Which products have the worst reviews?": "not_understood",
    "What is the median delivery time?": "not_understood",
    "What is the average revenue?": "not_understood",
    "Revenue by region": "not_understood",
    "Revenue by agent": "not_understood",
    "Monthly revenue by seller": "not_understood",
    "Which sellers have rising revenue?": "not_understood",
    "Revenue in 2022 in 2024": "not_understood",
    "Revenue in the last decade": "not_understood",
    "How many orders were not delivered?": "not_understood",
    "Which month had the highest revenue in 2023?": "no_data",
    "What is the share of late deliveries in 2022?": "no_data",
    "Which month had the highest revenue change?": "not_understood",
    "Compare revenue": "not_understood",
    "Compare revenue in 2024 and 2024": "not_understood",
    "Compare revenue in 2022 and March 2024": "not_understood",
    "Compare revenue in Q1 2024 and March 2024": "not_understood",
    "Compare revenue by month in 2022 and 2024": "not_understood",
    "Compare the top 3 sellers in 2022 and 2024": "not_understood",
    "Compare the share of revenue by seller in 2022 and 2024": "not_understood",
    "Compare the average price by seller in 2022 and 2024": "no_data",
    "Revenue by seller in 2022 and 2024": "not_understood",
    "Which sellers changed most from 2022 to 2024?": "not_understood",
    "Which sellers grew most?": "not_understood",
    "Which sellers grew most in March 2024?": "not_understood",
    "Which sellers had the highest growth rate in 2024?": "not_understood",
    "Revenue from 2022 to 2024 in the last 3 months": "not_understood",
    "Which 3 sellers have the largest orders?": "not_understood",
    "Which payment method has the highest payments?": "not_understood",
    "What are the 3 smallest payments by month?": "not_understood",
    "Sellers with over 2000 orders": "not_understood",
    "Sellers with orders between 2000 and 2050": "not_understood",
    "Seller revenue from 1500 to 2500": "not_understood",
    "Which product has the best price?": "not_understood",
    "What is the delivery time of the top 3 sellers?": "not_understood",
    "How many orders did the top seller have?": "not_understood",
    "Share of revenue for desk lighting by year": "not_understood",
    "Which sellers have 2024 orders?": "not_understood",
    "Which products have a price of 2024?": "not_understood",
    "What is the revenue of product 2024?": "not_understood",
    "Share of canceled revenue by seller": "not_understood",
    "Orders for desk lighting by payment type": "not_understood",
    "Payments for desk lighting": "not_understood",
}


@pytest.fixture(scope="module")
def answered(spark):
    """Map each question to its text row and figure rows. Purchase dates span 2022-01-01 to Monday, 2024-04-01."""
    on_time_dates = dict.fromkeys(
        ["order_delivered_carrier_date", "order_estimated_delivery_date"],
        "2024-05-01 00:00:00",
    )
    orders_df = records.raw_orders(
        spark,
        {
            "order_id": "old",
            "order_purchase_timestamp": "2022-01-01 00:00:00",
            "order_status": "canceled",
        },
        {
            "order_id": "undated",
            "order_purchase_timestamp": None,
            "order_status": "canceled",
        },
        {
            "order_id": "jan",
            "order_purchase_timestamp": "2024-01-31 10:00:00",
            **on_time_dates,
        },
        {"order_id": "feb", "order_purchase_timestamp": "2024-02-05 00:00:00"},
        {
            "order_id": "apr",
            "order_purchase_timestamp": "2024-04-01 00:00:00",
            **on_time_dates,
        },
    )
    items_df = records.raw_items(
        spark,
        {"order_id": "jan", "freight_value": "1"},
        {"order_id": "jan", "freight_value": "3"},
        {"order_id": "feb", "freight_value": "5"},
        {"order_id": "apr", "product_id": "unlisted", "seller_id": "s2", "price": "70"},
        {"order_id": "orphan"},
        *(
            {
                "order_id": "old",
                "product_id": "p2",
                "seller_id": seller_id,
                "price": "0.01",
            }
            for seller_id in SMALL_SELLERS
        ),
    )
    payment_plans = [
        ("voucher", "0"),
        ("voucher", "2"),
        ("voucher", "3"),
        ("card", "2000"),
    ]
    payments = (
        {"order_id": "jan", "payment_type": method, "payment_installments": count}
        for method, count in payment_plans
    )
    result = answer_business_questions(
        records.questions(spark, *EXPECTED_ANSWERS, *UNANSWERABLE_QUESTIONS),
        loading.load_orders(orders_df),
        loading.parse_valid_records(items_df, loading.ITEMS_SPEC),
        loading.parse_valid_records(
            records.raw_payments(spark, *payments, {"order_id": "orphan"}),
            loading.PAYMENTS_SPEC,
        ),
        create_local_df(
            spark,
            [("p1", "desk_lighting"), ("p2", "Desk")],
            "product_id string, category string",
        ),
        records.insights(spark, {}, {}),
    )
    figures_by_call_id = defaultdict(list)
    for row in result.figures.collect():
        figures_by_call_id[row.call_id].append(row)
    return {
        text_row.question: (text_row, figures_by_call_id[text_row.call_id])
        for text_row in result.texts.collect()
    }


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_figures_match_expected_values(answered, question):
    text_row, figures = answered[question]
    assert (text_row.status, text_row.figure_count) == ("answered", len(figures))
    assert {row.label: row.figure for row in figures} == pytest.approx(
        EXPECTED_ANSWERS[question]
    )


@pytest.mark.parametrize("question", UNANSWERABLE_QUESTIONS)
def test_unanswerable_question_returns_status_without_figures(answered, question):
    _, figures = answered[question]
    assert [(row.status, row.label, row.figure) for row in figures] == [
        (UNANSWERABLE_QUESTIONS[question], None, None)
    ]


def test_trend_excludes_and_reports_partial_periods(answered):
    text_row, figures = answered["Show revenue over the last 2 years"]
    assert [row.label for row in figures if row.part_period] == ["2024-04"]
    assert text_row.trend == pytest.approx(-10)
    assert text_row.answer == (
        "The revenue from 2022-05-01 to 2024-04-01 by month has 3 figures, from 2024-01 to 2024-04. "
        "The highest is 70.00 (2024-04) and the lowest 10.00 (2024-02). "
        "The least-squares line through the 2 whole months is falling (-10.00 per month). "
        "Only partly covered, and left out of the trend: 2024-04."
    )
    assert (
        "too few whole weeks"
        in answered["Show weekly revenue over the last 3 months"][0].answer
    )


def test_answer_text_formatting(answered):
    expected_prefixes = {
        "What is the average delivery time?": "The mean of delivery days is 60.50.",
        "How many pay in over 5000 installments?": "Of the payments, 0.0% use more than 5000 instalments.",
        "WHICH 1 SELLERS EARN MOST?": "The revenue by seller: the 1 highest of 1,102, with 63.1% of the total.",
        "Compare revenue in 2022 and 2024": (
            "The revenue was 11.00 in 2022 and 100.00 in 2024, a change of +89.00 (+809.1%). Only partly covered: 2024."
        ),
        "Compare orders in 2024 with 2023": (
            "The number of orders was 0.00 in 2023 and 3.00 in 2024, a change of +3.00. "
        ),
        "Compare the average order value in 2022 and 2023": (
            "The mean order value was 11.00 in 2022 and not known in 2023."
        ),
    }
    for question, prefix in expected_prefixes.items():
        assert answered[question][0].answer.startswith(prefix)


def test_rate_includes_numerator_and_denominator(answered):
    text_row, figures = answered[
        "Which 3 sellers have the highest share of late deliveries?"
    ]
    assert sorted((row.label, row.counted, row.out_of) for row in figures) == [
        ("s1", 1, 2),
        ("s2", 0, 1),
    ]
    assert text_row.answer.endswith(
        "Counted: s1, 1 of 2 deliveries; s2, 0 of 1 deliveries."
    )
    assert answered["What share of orders were canceled?"][0].answer.endswith(
        "is 40.00. Counted: 2 of 5 orders."
    )


def test_period_comparison_includes_both_values_and_flags_partial_period(answered):
    text_row, figures = answered["Which category fell most between 2022 and 2024?"]
    assert [(row.label, row.earlier_figure, row.later_figure) for row in figures] == [
        ("Desk", 11, 0)
    ]
    assert text_row.answer.startswith(
        "The change in the revenue from 2022 to 2024 (only partly covered: 2024) by category: the 1 lowest of 3."
    )
    assert text_row.answer.endswith("In detail: Desk, from 11.00 to 0.00 (-100.0%).")


@pytest.mark.parametrize("dataset", ["given", "rough"])
def test_standard_question_figures_match_reference_sql(spark, datasets, dataset):
    figures_df = answers.answer_analytics_questions(spark, datasets[dataset])
    understood_df = figures_df.filter("status <> 'not_understood'")
    assert_matches_sql(
        understood_df, answers.STANDARD_QUESTION_FIGURES_SQL, datasets[dataset]
    )


def test_writes_back_exactly_the_answered_questions(spark, data_dir):
    dataset_dir = data_dir("sf0.01")
    logged_rows = rows(
        answers.write_back_answers(spark, dataset_dir).filter("NOT consumed"),
        "call_id",
        "result_data",
    )
    counts = [
        (call_id, json.loads(data)["response"]["figure_count"])
        for call_id, data in logged_rows
    ]
    expected_sql = f"SELECT call_id, count(label) AS figures FROM ({answers.STANDARD_QUESTION_FIGURES_SQL}) GROUP BY 1"
    assert_matches_sql(
        create_local_df(spark, counts, "call_id long, figures long"),
        f"{expected_sql} HAVING figures > 0",
        dataset_dir,
    )
