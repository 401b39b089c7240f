"""Queries for CRM opportunities and accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloop.operators import opportunities
from marketloop.plans.sales_team import export_opportunities
from marketloop.queries.inputs import QueryInputs
from marketloop.sources.scratch import scratch_folder

REPORT_DATE = date(2025, 1, 1)


def filter_opportunities(
    spark: SparkSession,
    data_dir: str,
    status: str = "Open",
    accounts: Sequence[str] = ("orvandel holdings", "UNKNOWN"),
    top: int = 50,
) -> DataFrame:
    """Return the first ``top`` opportunities matching the status and account names, and export them as JSON."""
    opportunities_df = QueryInputs(spark, data_dir).opportunities()
    return export_opportunities(
        opportunities_df, scratch_folder(spark, "exports"), status, accounts, top
    ).rows


def search_opportunities(
    spark: SparkSession,
    data_dir: str,
    state: str = "open",
    substrings: Sequence[str] = ("Orvandel", "Médica"),
    top: int = 50,
) -> DataFrame:
    """Return the earliest-closing opportunities in a CRM state whose account name contains any of the substrings."""
    return opportunities.search_opportunities(
        QueryInputs(spark, data_dir)["crm_opportunities"], state, substrings, top
    )


def closing_soon(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the open opportunities due to close within 30 days of ``as_of``."""
    return opportunities.filter_closing_soon(
        QueryInputs(spark, data_dir).opportunities(), as_of
    )


def opportunity_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opportunity counts by status, the total open value and the win/loss ratio."""
    return opportunities.opportunity_health(
        QueryInputs(spark, data_dir).opportunities()
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared contacts, and compute each group's open value."""
    return opportunities.group_connected_accounts(
        QueryInputs(spark, data_dir)["crm_opportunities"]
    )


OPPORTUNITIES_SQL = """
SELECT seq, opportunityid AS id, coalesce(name, '') AS name, coalesce(parentaccountid.name, 'Unknown') AS account,
       coalesce(stepname, 'Unknown') AS stage,
       CASE statecode WHEN 1 THEN 'won' WHEN 2 THEN 'lost' ELSE 'open' END AS status,
       coalesce(estimatedvalue, 0) AS estimated_value,
       if(length(estimatedclosedate) = 10 AND try_cast(estimatedclosedate AS DATE)::VARCHAR = estimatedclosedate,
          try_cast(estimatedclosedate AS DATE), NULL) AS close_date,
       coalesce([coalesce(c.fullname, '') FOR c IN opportunity_customer_contacts], []) AS contacts,
       coalesce(notes, '') AS notes
FROM crm_opportunities"""

FILTER_OPPORTUNITIES_SQL = f"""
FROM ({OPPORTUNITIES_SQL})
WHERE status = 'open' AND lower(account) IN ('orvandel holdings', 'unknown') ORDER BY seq LIMIT 50"""

SEARCH_OPPORTUNITIES_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY close_date NULLS LAST, seq))::INTEGER AS position FROM ({OPPORTUNITIES_SQL})
WHERE seq IN (SELECT seq FROM crm_opportunities
              WHERE statecode = 0 AND regexp_matches(parentaccountid.name, 'Orvandel|Médica'))
QUALIFY position <= 50"""

CLOSING_SOON_SQL = f"""
SELECT seq, id, name, account, stage, estimated_value, close_date,
       (close_date - DATE '2025-01-01')::INTEGER AS days_left
FROM ({OPPORTUNITIES_SQL}) WHERE status = 'open' AND close_date BETWEEN '2025-01-01' AND '2025-01-31'"""

OUTCOME_TOTALS = """count(*) FILTER (status = 'open') AS open_count, count(*) FILTER (status = 'won') AS won_count,
       count(*) FILTER (status = 'lost') AS lost_count,
       coalesce(sum(estimated_value) FILTER (status = 'open'), 0) AS open_value"""

OPPORTUNITY_HEALTH_SQL = f"""
SELECT count(*) AS total_opportunities, {OUTCOME_TOTALS}, won_count / nullif(lost_count, 0) AS win_loss_ratio
FROM ({OPPORTUNITIES_SQL})"""

ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE
    owned AS (SELECT parentaccountid.accountid AS account_id, * FROM crm_opportunities WHERE account_id IS NOT NULL),
    listed AS (SELECT DISTINCT account_id, unnest([c.contactid FOR c IN opportunity_customer_contacts]) AS contact
               FROM owned),
    links AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM listed a JOIN listed b USING (contact)),
    reach(account_id, other) AS (SELECT DISTINCT account_id, account_id FROM owned
                                 UNION SELECT account_id, b FROM reach JOIN links ON a = other)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(open_value) OVER (PARTITION BY group_id) AS group_open_value
FROM (SELECT account_id, min(other) AS group_id FROM reach GROUP BY 1)
JOIN (SELECT account_id, coalesce(sum(estimatedvalue) FILTER (coalesce(statecode, 0) NOT IN (1, 2)), 0) AS open_value
      FROM owned GROUP BY 1) USING (account_id)"""
