"""Sales opportunities from the CRM. Records with duplicate ids are not deduplicated unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    lower,
    sort_array,
    try_divide,
)

from marketloop.functions.dates import strict_date
from marketloop.functions.text import or_default
from marketloop.operators.components import find_component_roots
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import top_n
from marketloop.sources.scratch import materialize

# The CRM's state codes.
STATE_CODES = {"open": 0, "won": 1, "lost": 2}
ANY_STATUS = "all"
UNKNOWN = "Unknown"

DEFAULT_LIST_LIMIT = 50
MAX_LIST_LIMIT = 100
CLOSING_WINDOW_DAYS = 30


def status_from_state_code() -> Column:
    """Map ``statecode`` to a status name. Null and unknown codes default to open."""
    cases = " ".join(
        f"WHEN {code} THEN '{status}'" for status, code in STATE_CODES.items()
    )
    return expr(f"CASE statecode {cases} ELSE 'open' END")


def flatten(records: DataFrame) -> DataFrame:
    """Flatten nested CRM records into opportunities in which only ``close_date`` can be null."""
    return records.select(
        "seq",
        expr("opportunityid AS id"),
        expr("coalesce(name, '') AS name"),
        expr(f"coalesce(parentaccountid.name, '{UNKNOWN}') AS account"),
        expr(f"coalesce(stepname, '{UNKNOWN}') AS stage"),
        status_from_state_code().alias("status"),
        expr("coalesce(estimatedvalue, 0) AS estimated_value"),
        strict_date("estimatedclosedate").alias("close_date"),
        expr(
            "transform(nvl(opportunity_customer_contacts.fullname, array()), name -> nvl(name, '')) AS contacts"
        ),
        expr("coalesce(notes, '') AS notes"),
    )


def _validate_status(status: str) -> str:
    if status.lower() not in (*STATE_CODES, ANY_STATUS):
        raise ValueError(
            f"The status must be one of {[*STATE_CODES, ANY_STATUS]}, not {status!r}"
        )
    return status.lower()


def filter_opportunities(
    opportunities: DataFrame,
    status: str = "open",
    accounts: Sequence[str] = (),
    limit: int = DEFAULT_LIST_LIMIT,
) -> DataFrame:
    """Filter by status and full account name, ignoring case, and return the first ``limit`` rows (at most 100)."""
    if (status := _validate_status(status)) != ANY_STATUS:
        opportunities = opportunities.filter(col("status") == status)
    if accounts:
        opportunities = opportunities.filter(
            lower("account").isin([name.lower() for name in accounts])
        )
    return opportunities.orderBy("seq").limit(min(limit, MAX_LIST_LIMIT))


def search_opportunities(
    records: DataFrame,
    state: str = "open",
    substrings: Sequence[str] = (),
    limit: int = DEFAULT_LIST_LIMIT,
    account_field: str = "name",
) -> DataFrame:
    """Return the earliest-closing CRM records with the exact state code whose account contains any substring.

    Substrings are matched literally against ``account_field``, either the account's ``name`` or its ``accountid``.
    """
    if (state := _validate_status(state)) != ANY_STATUS:
        records = records.filter(col("statecode") == STATE_CODES[state])
    if substrings:
        records = records.filter(
            reduce(or_, map(col("parentaccountid")[account_field].contains, substrings))
        )
    return top_n(flatten(records), [asc_nulls_last("close_date"), "seq"], limit)


def days_until_close(as_of: date) -> Column:
    """Return the number of days from ``as_of`` to the close date, negative when overdue."""
    return datediff("close_date", lit(as_of))


def is_closing_soon(as_of: date, within_days: int = CLOSING_WINDOW_DAYS) -> Column:
    """Return true for open opportunities due between ``as_of`` and ``within_days`` later, inclusive."""
    return expr("status = 'open'") & days_until_close(as_of).between(0, within_days)


def filter_closing_soon(
    opportunities: DataFrame, as_of: date, within_days: int = CLOSING_WINDOW_DAYS
) -> DataFrame:
    """Return the open opportunities that are due soon, with the number of days until they close."""
    return opportunities.filter(is_closing_soon(as_of, within_days)).select(
        "seq",
        "id",
        "name",
        "account",
        "stage",
        "estimated_value",
        "close_date",
        days_until_close(as_of).alias("days_left"),
    )


def outcome_aggregates() -> list[Column]:
    """Return aggregate expressions for the count per status and the total open value, which defaults to 0."""
    counts = [
        expr(f"count_if(status = '{status}') AS {status}_count")
        for status in STATE_CODES
    ]
    return [
        *counts,
        expr(
            "coalesce(sum(estimated_value) FILTER (WHERE status = 'open'), 0) AS open_value"
        ),
    ]


def summarize_opportunities(opportunities: DataFrame) -> DataFrame:
    """Return a single row with the total count, the count per status and the total open value."""
    return opportunities.agg(
        count("*").alias("total_opportunities"), *outcome_aggregates()
    )


def opportunity_health(opportunities: DataFrame) -> DataFrame:
    """Extend :func:`summarize_opportunities` with the win/loss ratio, which is null when there are no losses."""
    return summarize_opportunities(opportunities).withColumn(
        "win_loss_ratio", try_divide("won_count", "lost_count")
    )


def denormalize_opportunities(
    deals: DataFrame, accounts: DataFrame, contacts: DataFrame, links: DataFrame
) -> DataFrame:
    """Join account names and sorted contact names to opportunities stored in normalised tables.

    The inputs are ``deals(id, name, accountid)``, ``accounts(accountid, name)``,
    ``contacts(contactid, fullname)`` and ``links(id, contactid)``.
    """
    contacts_by_deal = lookup_join(links, contacts, "contactid", "left").groupBy("id")
    contact_names = contacts_by_deal.agg(
        sort_array(collect_list(or_default("fullname"))).alias("contacts")
    )
    deals_with_account = lookup_join(
        deals, accounts.withColumnRenamed("name", "account"), "accountid", "left"
    )
    return deals_with_account.join(contact_names, "id", "left").select(
        "id",
        or_default("name").alias("name"),
        or_default("account", UNKNOWN).alias("account"),
        coalesce("contacts", array()).alias("contacts"),
    )


def group_connected_accounts(records: DataFrame) -> DataFrame:
    """Group CRM accounts into connected components by shared contacts, adding each group's size and open value.

    Each contact links its accounts to the one with the smallest id rather than pairwise, so the number of
    edges stays linear even for a contact shared by many accounts.
    """
    account_records = records.withColumn(
        "account_id", col("parentaccountid.accountid")
    ).filter("account_id IS NOT NULL")
    account_contacts = account_records.selectExpr(
        "account_id", "explode(opportunity_customer_contacts.contactid) AS contactid"
    )
    account_contacts = materialize(
        account_contacts.filter("contactid IS NOT NULL").distinct()
    )
    hubs = account_contacts.groupBy("contactid").agg(
        F.min("account_id").alias("hub"), count("*").alias("accounts")
    )
    edges = lookup_join(
        account_contacts, hubs.filter("accounts > 1"), "contactid"
    ).select("account_id", "hub")
    roots = find_component_roots(edges).withColumnRenamed("node", "account_id")

    by_account = account_records.withColumn("status", status_from_state_code()).groupBy(
        "account_id"
    )
    open_values = by_account.agg(
        expr("sum(if(status = 'open', nvl(estimatedvalue, 0), 0)) AS open_value")
    )
    with_roots = open_values.join(roots, "account_id", "left")
    members = materialize(
        with_roots.selectExpr(
            "account_id", "coalesce(root, account_id) AS group_id", "open_value"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("open_value").alias("group_open_value")
    )
    return lookup_join(members, groups, "group_id").select(
        "account_id", "group_id", "group_size", "group_open_value"
    )
