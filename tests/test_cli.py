"""End-to-end CLI tests, from file ingestion to answers and digests. All test data is synthetic."""

import json

import pytest

from marketloop.cli import main
from tests import records


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_pipeline_runs_from_file_ingestion_to_marts_and_answers(spark, run, tmp_path):
    drop_dir, raw_dir, shop_dir, lake_dir, calls_dir = (
        tmp_path / name for name in ("drop", "raw", "shop", "lake", "calls")
    )
    drop_dir.mkdir()
    (drop_dir / "raw_orders.csv").write_text(
        "order_id,customer_id,order_status\na,c,delivered\n"
    )
    (drop_dir / "raw_order_items.csv").write_text(
        "order_id,product_id,seller_id,price\na,p,s,12.5\n"
    )
    (drop_dir / "receipts-2024.csv").write_text("order_id,payment_type\na,voucher\n")
    (drop_dir / "raw_products.csv").write_text("product_id\np\n")
    (drop_dir / "raw_reviews.csv").write_text(
        "review_id,order_id,review_comment_message\nr,a,Bright lamp\n"
    )
    records.calls(spark, {}).write.parquet(str(calls_dir))

    assert "raw_orders.csv" in run("land", drop_dir, raw_dir)
    run(
        "reload",
        raw_dir,
        shop_dir,
        "--strict",
        "--single-line",
        "--names",
        "payments=receipts",
    )
    run("index", raw_dir, shop_dir)
    assert run("answer", calls_dir, shop_dir, "--quote") == "1 insights logged\n"
    assert "error" not in run("sync", shop_dir, lake_dir)
    run("marts", lake_dir)
    assert "12.5" in run("sql", lake_dir, "SELECT total_revenue FROM top_sellers")
    assert '"Bright lamp"' in run("sql", lake_dir, "SELECT answer FROM agent_insights")
    assert "true" in run("recent-insights", shop_dir, "--limit", 1)

    assert "highest is 12.50 (s)" in run(
        "analyse",
        shop_dir,
        lake_dir,
        "Which sellers earn most?",
        "--data-folder",
        raw_dir,
    )
    enriched_answer = run("ask", shop_dir, "Is the lamp bright?")
    assert (
        '"Bright lamp"' in enriched_answer
        and "Q: Which sellers earn most?" in enriched_answer
    )
    assert "true" in run("recent-results", shop_dir)


def test_stream_ingests_available_files(spark, run, tmp_path):
    records.raw_reviews(spark, {}, {"review_comment_message": "Edited"}).write.parquet(
        str(tmp_path / "in")
    )
    run("stream", "raw_reviews", tmp_path / "in", tmp_path / "store")
    assert "Edited" in run(
        "sql", tmp_path / "store", "SELECT content FROM review_corpus"
    )
    assert "review_corpus" in run("tables", tmp_path / "store")


def test_indexed_markdown_files_are_searchable(run, tmp_path):
    (tmp_path / "returns.md").write_text("# Returns\nRefunds take a week.")
    run("index-markdown", tmp_path, tmp_path / "store", "--corpus", "notes")
    assert "Returns" in run(
        "search", tmp_path / "store", "refunds", "--corpus", "notes"
    )


def test_phrase_search_after_markdown_refresh(run, tmp_path):
    (tmp_path / "returns.md").write_text("# Returns\nRefunds take a week.")
    (tmp_path / "rota.md").write_text("# Rota\nEach week, take refunds in turn.")
    store_dir = tmp_path / "store"
    assert (
        run("refresh-markdown", tmp_path, store_dir)
        == "2 files read, 0 skipped, 0 documents removed\n"
    )
    output = run("search", store_dir, '"refunds take"', "--corpus", "file_documents")
    assert "Returns" in output and "Rota" not in output


def test_builds_digest_from_crm_pages(run, tmp_path):
    (tmp_path / "pages").mkdir()
    page = {
        "value": [
            {
                "opportunityid": "1",
                "name": "Depot",
                "statecode": 0,
                "notes": "Globex also bid.",
            }
        ]
    }
    (tmp_path / "pages" / "1.json").write_text(json.dumps(page))
    output = run(
        "digest",
        tmp_path / "pages",
        tmp_path / "out",
        "--day",
        "2025-03-04",
        "--rivals",
        "Globex",
    )
    assert "2025-03-04" in output and "Review competitive signal: Depot" in output


def test_runs_queries_by_name(run, data_dir):
    assert "win_loss_ratio" in run("query", "opportunity_health", data_dir("sf0.001"))
    with pytest.raises(SystemExit, match="sales_summary"):
        run("query", "nonsense", data_dir("sf0.001"))


def test_digest_reads_competitor_products_from_rule_table(run, tmp_path):
    (tmp_path / "pages").mkdir()
    page = {
        "value": [
            {
                "opportunityid": "1",
                "name": "Depot",
                "statecode": 0,
                "notes": "They run Globomart.",
            }
        ]
    }
    (tmp_path / "pages" / "1.json").write_text(json.dumps(page))
    run("rules", tmp_path / "rules", "--rival-products", "Globomart")
    output = run(
        "digest", tmp_path / "pages", tmp_path / "out", "--rules", tmp_path / "rules"
    )
    assert "Review competitive signal: Depot" in output


def test_query_output_uses_default_sort_order(run, data_dir):
    table_rows = [
        line.split("|")
        for line in run("query", "top_sellers", data_dir("sf0.01")).splitlines()
        if "|" in line
    ]
    revenues = [float(cells[3]) for cells in table_rows[1:]]
    assert len(revenues) > 10 and revenues == sorted(revenues, reverse=True)
