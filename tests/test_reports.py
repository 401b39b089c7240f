"""Run reports on a small synthetic dataset and compare them with hand-computed rows."""

import hashlib
import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloop.queries import registry
from tests import records
from tests.support import rows, table, utc

EARLY = utc("2024-01-01")
NOON = records.NOON
LATE = utc("2024-12-01")
LAMP, RUG = (
    hashlib.sha256(f"review|{review_id}|o1".encode()).hexdigest()[:32]
    for review_id in ("lamp", "rug")
)


def make_order(
    order_id, purchase_date, delivery_date=None, estimated_date=None, status="delivered"
):
    dates = {
        "order_purchase_timestamp": purchase_date,
        "order_delivered_carrier_date": delivery_date,
        "order_estimated_delivery_date": estimated_date,
    }
    return {"order_id": order_id, "order_status": status} | {
        name: day and f"{day} 00:00:00" for name, day in dates.items()
    }


def make_shop_tables(spark):
    """Build shop tables with no February purchases, revenue ties, and undated, itemless and invalid orders."""
    item_rows = [
        ("old", "p1", "s1", "5"),
        ("jan", "p1", "s1", "10"),
        ("jan", "p1", "s1", "10"),
        ("jan2", "p2", "s2", "20"),
    ]
    item_rows += [
        ("undated", "px", "s1", "-5"),
        ("bad", "p1", "s1", "1"),
        ("JAN", "p1", "s1", "1"),
        ("none", "p", "s", "x"),
    ]
    payment_rows = [
        ("jan", "card", "1", "10"),
        ("jan", "card", "1", "10"),
        ("jan2", "Card", "0", "-4"),
    ]
    payment_rows += [
        ("mar", "card", "4", "1"),
        ("undated", "card", "2", "3"),
        ("jan ", "card", "1", "1"),
    ]
    product_rows = [("p1", "old"), ("p1", "luz"), ("p2", None)]
    return {
        "raw_orders": records.raw_orders(
            spark,
            make_order("old", "2023-01-05", status="canceled"),
            make_order("jan", "2024-01-01", "2024-01-03", "2024-01-03"),
            make_order("jan2", "2024-01-01", "2024-01-11", "2024-01-05"),
            make_order("mar", "2024-03-01"),
            make_order("undated", None, "2024-01-01", "2024-01-02"),
            make_order("bad", "2024-13-01"),
        ),
        "raw_order_items": records.raw_items(
            spark,
            *(
                dict(zip(("order_id", "product_id", "seller_id", "price"), row))
                for row in item_rows
            ),
        ),
        "raw_payments": records.raw_payments(
            spark,
            *(
                dict(
                    zip(
                        (
                            "order_id",
                            "payment_type",
                            "payment_installments",
                            "payment_value",
                        ),
                        row,
                    )
                )
                for row in payment_rows
            ),
        ),
        "raw_products": table(
            spark,
            "raw_products",
            [
                {"product_id": product_id, "product_category_name": name}
                for product_id, name in product_rows
            ],
        ),
        "category_translations": table(
            spark,
            "category_translations",
            [{"product_category_name_english": name} for name in ("light", "lamps")],
            product_category_name="luz",
        ),
        "raw_reviews": records.raw_reviews(
            spark,
            {"review_id": "lamp", "review_comment_message": "Bright bulb"},
            {"review_id": "rug", "review_comment_message": "Bright and soft wool"},
        ),
    }


def make_agent_tables(spark):
    questions = ["Bright?", " bright? ", "Sofa?", "Wool?"]
    label_rows = [
        ("bright?", LAMP, 2),
        ("bright?", LAMP, 0),
        ("bright?", RUG, 1),
        ("bright?", RUG, None),
    ]
    label_rows += [
        ("bright?", "gone", 2),
        ("sofa?", LAMP, 1),
        ("wool?", RUG, 0),
        ("Wool?", RUG, 2),
    ]
    return {
        "agent_insights": records.insights(
            spark,
            {"created_at": LATE, "source_docs": [LAMP, LAMP, None, "gone"]},
            {"created_at": EARLY, "source_docs": [], "synced": None},
            {"agent_name": "Guide", "source_docs": [LAMP]},
            {},
        ),
        "agent_calls": records.calls(
            spark, *({"question": text} for text in questions)
        ),
        "relevance_labels": table(
            spark,
            "relevance_labels",
            [
                dict(zip(("question", "document_id", "grade"), row))
                for row in label_rows
            ],
        ),
    }


def make_sales_team_tables(spark):
    rules = [
        ("escalations", "urgent"),
        ("compete", "acme"),
        ("compete", "globex"),
        ("ip", "patent"),
    ]
    texts = ["Globex. ACME and acme", None]
    return {
        "signal_rules": table(
            spark,
            "signal_rules",
            [
                {"signal_type": signal_type, "keyword": keyword}
                for signal_type, keyword in rules
            ],
        ),
        "work_texts": table(
            spark, "work_texts", [{"text": text} for text in texts], source="chat"
        ),
        "crm_opportunities": records.crm_records(
            spark,
            {"statecode": 1, "estimatedvalue": 1500.0, "notes": "beat Acme"},
            {"statecode": 2, "notes": "Globex or Acmeco"},
            {"statecode": 7, "estimatedvalue": 2.5, "notes": "acme, urgently"},
            {"statecode": None, "notes": "globex"},
        ),
    }


# Order 2's customer has no matching nation, order 3 has no date, and two line items have dangling foreign keys.
STAR_SCHEMA = {
    "region": {"r_regionkey": [0], "r_name": ["ASIA"]},
    "nation": {"n_nationkey": [0], "n_regionkey": [0]},
    "customer": {"c_custkey": [1, 2], "c_nationkey": [0, 9]},
    "orders": {
        "o_orderkey": [1, 2, 3],
        "o_custkey": [1, 2, 1],
        "o_orderdate": [date(1995, 3, 1)] * 2 + [None],
    },
    "part": {"p_partkey": [1], "p_type": ["TIN"]},
    "lineitem": {
        "l_orderkey": [1, 1, 1, 1, 2, 3, 9],
        "l_partkey": [1, 1, 1, 9, 1, 1, 1],
        "l_extendedprice": [4.0, 4.0, None, None, 2.0, 1.0, 99.0],
    },
}

EXPECTED_ROWS = {
    "order_revenue": [
        (1, "old", "c1", "canceled", date(2023, 1, 5), "2023-01", "p1", "s1", 5, 1),
        (2, "jan", "c1", "delivered", date(2024, 1, 1), "2024-01", "p1", "s1", 10, 1),
        (3, "jan", "c1", "delivered", date(2024, 1, 1), "2024-01", "p1", "s1", 10, 1),
        (4, "jan2", "c1", "delivered", date(2024, 1, 1), "2024-01", "p2", "s2", 20, 1),
        (5, "undated", "c1", "delivered", None, None, "px", "s1", -5, 1),
    ],
    "orphan_rows": [
        ("order_items", 6, "bad", "order_invalid"),
        ("order_items", 7, "JAN", "order_unknown"),
        ("order_payments", 6, "jan ", "order_unknown"),
    ],
    "latest_sales": [
        (None, "delivered", 1, -5, 1, -5),
        (date(2023, 1, 5), "canceled", 1, 5, 1, 5),
        (date(2024, 1, 1), "delivered", 3, 40, 3, 40 / 3),
    ],
    "monthly_sales": [
        (None, "unknown", "delivered", 1, -5, 1, -5),
        ("2023-01", "lamps", "canceled", 1, 5, 1, 5),
        ("2024-01", "", "delivered", 1, 20, 1, 20),
        ("2024-01", "lamps", "delivered", 2, 20, 2, 10),
    ],
    "monthly_sales_by_region": [
        (None, "TIN", "ASIA", 1, 1, 1),
        ("1995-03", None, "ASIA", 1, None, None),
        ("1995-03", "TIN", None, 1, 2, 2),
        ("1995-03", "TIN", "ASIA", 3, 8, 4),
    ],
    "latest_delivery": [
        (None, 1, None, None, 1, 100),
        ("2024-01", 2, 6, 3, 1, 50),
        ("2024-03", 1, None, None, 0, 0),
    ],
    "delivery_trend": [
        ("2024-01", 2, 6, 50, None, None, None, None),
        ("2024-03", 1, None, 0, "2024-01", -1, None, -50),
    ],
    "delivery_percentiles": [("2024-01", 2, 2, 10, 10)],
    "payment_analysis": [("Card", 1, -4, -4, 0, 0), ("card", 4, 24, 6, 2, 4)],
    "payment_distribution": [
        ("Card", 0, 1, -4, 100, 20),
        ("card", 1, 2, 20, 50, 40),
        ("card", 2, 1, 3, 25, 20),
        ("card", 4, 1, 1, 25, 20),
    ],
    "payment_trend": [
        ("2024-01", "Card", 1, -4, 0, pytest.approx(100 / 3), None),
        ("2024-01", "card", 2, 20, 1, pytest.approx(200 / 3), None),
        ("2024-03", "card", 1, 1, 4, 100, -1),
    ],
    "category_facets": [("", 1, 2), ("lamps", 1, 3), ("review", 2, 1)],
    "agent_interaction_stats": [("Guide", 1, NOON, NOON), ("guide", 3, EARLY, LATE)],
    "unsynced_insights": [
        (1, 3, LATE, "guide", "Why?", "Because.", [LAMP, LAMP, None, "gone"], None),
        (3, 1, NOON, "Guide", "Why?", "Because.", [LAMP], None),
        (4, 2, NOON, "guide", "Why?", "Because.", None, None),
    ],
    "cited_documents": [
        (LAMP, 2, 2, LATE, "review", "No title"),
        ("gone", 1, 1, LATE, None, None),
    ],
    "search_quality": [
        ("bright?", 2, 1, 2, 1, 1, 0.5, pytest.approx(1 / math.log2(3))),
        ("sofa?", 1, 1, 0, 0, 0, 0, 0),
    ],
    "opportunity_health": [(4, 2, 1, 1, 2.5, 1)],
    "keyword_hits": [
        (1, "escalations", "urgent", 0, 1),
        (2, "compete", "acme", 1, 3),
        (3, "compete", "globex", 1, 2),
        (4, "ip", "patent", 0, 0),
    ],
    "signal_counts": [
        ("compete", 4, 4, 7),
        ("escalations", 3, 1, 7),
        ("others", 8, 1, 7),
        ("wins", 1, 1, 7),
    ],
    "competitor_mentions": [("acme", 1, 1, 2, 1), ("globex", 1, 1, 2, 0)],
    "signals_by_type": [
        ("compete", 1, 4, "Lost: X — competitive loss (acme)", "CRM:Unknown", 0.85),
        ("compete", 2, 4, "X: globex signal detected", "CRM:Unknown", 0.7),
        ("compete", 3, 4, "ACME and acme", "chat", 0.65),
        ("compete", 4, 4, "Globex", "chat", 0.65),
        ("escalations", 1, 1, "X: urgent signal detected", "CRM:Unknown", 0.7),
        ("others", 1, 1, "", "chat", 0.3),
        ("wins", 1, 1, "Won: X ($1,500)", "CRM:Unknown", 0.95),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("handful")
    for name, df in (
        make_shop_tables(spark)
        | make_agent_tables(spark)
        | make_sales_team_tables(spark)
    ).items():
        pq.write_table(df.toArrow(), dataset_dir / f"{name}.parquet")
    for name, columns in STAR_SCHEMA.items():
        pq.write_table(pa.table(columns), dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, folder, name):
    assert rows(registry.discover_queries()[name](spark, folder)) == EXPECTED_ROWS[name]


def test_business_metrics(spark, folder):
    metrics_df = registry.discover_queries()["business_metrics"](spark, folder)
    assert rows(
        metrics_df.filter(
            "dimension = 'all' OR dimension = 'seller_id' AND period IN ('all', '2024')"
        )
    ) == [
        ("all", "all", "2023", 5, 1, 0, None, None, 100, None, 1, 1),
        ("all", "all", "2023-01", 5, 1, 0, None, None, 100, None, 1, 1),
        ("all", "all", "2024", 40, 3, 3, 6, pytest.approx(100 / 3), 100, 5, 1, 1),
        ("all", "all", "2024-01", 40, 2, 2, 6, 50, 100, 5, 1, 1),
        ("all", "all", "2024-03", 0, 1, 1, None, 0, None, None, 1, 1),
        ("all", "all", "all", 40, 5, 4, 6, 50, 100, None, 1, 1),
        ("seller_id", "s1", "2024", 20, 1, 1, 2, 100, 50, 5, 1, 1),
        ("seller_id", "s1", "all", 20, 3, 2, 2, 100, 50, None, 1, 1),
        ("seller_id", "s2", "2024", 20, 1, 1, 10, 0, 50, None, 2, 2),
        ("seller_id", "s2", "all", 20, 1, 1, 10, 0, 50, None, 2, 2),
    ]
