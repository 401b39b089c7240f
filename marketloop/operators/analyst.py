"""Answer natural-language business questions and return the supporting figures as rows.

The tables are aggregated once for all questions, and identical requests share their figures and answer, so
additional questions add no extra scans. Lists of figures are never truncated or collected into a single row.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    format_string,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from marketloop.functions.dates import utc_date
from marketloop.operators.delivery import days_after_purchase, is_delivered, is_on_time
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import with_group_row_number
from marketloop.operators.requests import (
    DIMENSIONS,
    MEASURES,
    REQUEST_COLUMNS,
    SCOPE_COLUMNS,
    TIME_UNITS,
    category_words_sql,
    measure_has_attribute,
    period_unit_sql,
    parse_requests,
)
from marketloop.operators.sales import UNKNOWN_CATEGORY, with_purchase_calendar
from marketloop.sources.scratch import materialize

AGGREGATION_KEYS = ["measure", "dimension", "subject", "by_status", "dated"]
ITEM_DIMENSIONS = ("category", "seller", "product")
SUPPORTING_COLUMNS = ["counted", "out_of", "earlier_figure", "later_figure"]
FIGURE_COLUMNS = [
    "period",
    "label",
    "figure",
    "amount",
    "step",
    "part_period",
    *SUPPORTING_COLUMNS,
]

# Maximum number of rates or changes itemized in an answer's text. Beyond this, the details are in the figure rows.
MAX_LISTED_RATES = 60

# Start date of a scope. A lookback with more steps than there are days of data covers the full date range.
SINCE_SQL = """greatest(first_day, CASE recent_unit
    WHEN 'day' THEN date_sub(last_day, steps - 1)
    WHEN 'week' THEN date_sub(trunc(last_day, 'week'), 7 * (steps - 1))
    WHEN 'month' THEN add_months(trunc(last_day, 'month'), 1 - steps)
    WHEN 'quarter' THEN add_months(trunc(last_day, 'quarter'), 3 * (1 - steps))
    WHEN 'year' THEN add_months(trunc(last_day, 'month'), 1 - 12 * steps)
    ELSE named_start END)"""

LABEL_SQL = """CASE dimension WHEN 'month' THEN left(label, 7) WHEN 'year' THEN left(label, 4)
    WHEN 'quarter' THEN left(label, 5) || 'Q' || quarter(start) ELSE label END"""
STEP_SQL = """CASE dimension WHEN 'day' THEN unix_date(start) WHEN 'week' THEN unix_date(start) / 7
    WHEN 'month' THEN 12 * year(start) + month(start) WHEN 'quarter' THEN 4 * year(start) + quarter(start)
    ELSE year(start) END"""

TREND_SQL = """if(whole < 2, format_string('There are too few whole %ss for a trend.', dimension), format_string(
    'The least-squares line through the %d whole %ss is %s (%+,.2f per %s).', whole, dimension,
    CASE sign(round(trend, 2)) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END, trend, dimension))
    || if(first_part IS NULL, '', format_string(' Only partly covered, and left out of the trend: %s.',
        concat_ws(' and ', first_part, nullif(last_part, first_part))))"""
EXTREMES_SQL = """format_string('The highest is %,.2f (%s) and the lowest %,.2f (%s).',
    -high.figure, high.label, low.figure, low.label)"""
COMPARISON_SQL = """format_string('The %s was %s in %s and %s in %s', matter,
        nvl(format_number(was, 2), 'not known'), earlier, nvl(format_number(became, 2), 'not known'), later)
    || nvl2(change, format_string(', a change of %+,.2f%s', change, nvl2(basis, ' points', '')), '')
    || if(change IS NULL OR was = 0, '.', format_string(' (%+,.1f%%).', try_divide(100 * change, abs(was))))
    || nvl(' Only partly covered: ' || first_part || nvl(' and ' || nullif(last_part, first_part), '') || '.', '')"""
ANSWER_SQL = f"""CASE
    WHEN shape = 'comparison' THEN {COMPARISON_SQL}
    WHEN shape = 'total' THEN format_string('The %s is %,.2f.', matter, low.figure)
    WHEN shape = 'share' THEN format_string('Of the %s, %.1f%% use more than %.0f instalments.',
        replace(matter, 'number of ', ''), low.figure, number)
    WHEN shape IN ('series', 'newest') THEN format_string('The %s by %s has %,d figure%s, from %s to %s. %s %s',
        matter, dimension, figures, plural, first_label, last_label, {EXTREMES_SQL}, {TREND_SQL})
    WHEN shape = 'breakdown' THEN format_string('The %s by %s has %,d figure%s. %s',
        matter, dimension, figures, plural, {EXTREMES_SQL})
    ELSE format_string('The %s by %s: the %,d %s of %,d%s. %s', matter, dimension, figures, shape, members,
        if(share IS NULL, '', format_string(', with %.1f%% of the total', share)), {EXTREMES_SQL}) END
    || nvl(if(base = '', ' Counted: ', ' In detail: ') || basis || '.', '')"""


class AnalystAnswers(NamedTuple):
    """Answer texts and their supporting figures.

    ``texts`` has one row per call: ``question``, ``status``, ``answer``, ``figure_count`` and ``trend``.

    ``figures`` has one row per call and ``label``, with ``status``, ``figure``, its ``share_pct`` of the total and
    a ``part_period`` flag for partial periods. Rates include their numerator (``counted``) and denominator
    (``out_of``), and per-member changes include ``earlier_figure`` and ``later_figure``. A call without figures has
    one row with a null label.
    ``status`` is ``answered``, ``no_data`` if the tables have no matching data, or ``not_understood``.
    """

    texts: DataFrame
    figures: DataFrame


def answer_business_questions(
    questions: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    categories: DataFrame,
    insights: DataFrame,
) -> AnalystAnswers:
    """Answer each ``call_id``'s ``question``; see :mod:`marketloop.operators.requests` for supported questions.

    Relative periods such as "the last 3 months" end on the latest date in the data. Rankings default to the top ten,
    or the top one if the question asks for a single member. A member or period that has orders, but none with the
    requested status, has a count of 0. ``trend`` is the least-squares slope per step of a series, excluding partial
    periods. "Grew most" ranks members by absolute change between two periods, not by percentage change.
    """
    parsed = parse_requests(questions, categories)
    requests = parsed.filter("understood").select(REQUEST_COLUMNS).distinct()
    sources = _build_measure_sources(orders, items, payments, categories, insights)
    figures = materialize(
        _select_requested_figures(
            requests,
            _compute_all_figures(requests.select(SCOPE_COLUMNS).distinct(), sources),
        )
    )
    status_sql = "CASE WHEN NOT understood THEN 'not_understood' WHEN answer IS NULL THEN 'no_data' ELSE 'answered' END"
    parsed = parsed.withColumn("shape", expr("if(understood, shape, '')"))
    calls = materialize(
        lookup_join(
            parsed, _render_answers(figures), REQUEST_COLUMNS, "left"
        ).withColumn("status", expr(status_sql))
    )
    return AnalystAnswers(
        calls.selectExpr(
            "call_id",
            "question",
            "status",
            "nvl(answer, 'The tables cannot answer this question.') AS answer",
            "nvl(figure_count, 0) AS figure_count",
            "trend",
        ),
        calls.join(figures, REQUEST_COLUMNS, "left").select(
            "call_id",
            "status",
            "label",
            "figure",
            "share_pct",
            "part_period",
            *SUPPORTING_COLUMNS,
        ),
    )


def to_json_replies(texts: DataFrame) -> DataFrame:
    """Serialize each answer as the JSON ``reply`` of an analyst call. Unanswered questions get an ``error`` field."""
    answer_json = to_json(struct("answer", "figure_count", "trend"))
    error_json = to_json(struct(col("status").alias("error")))
    return texts.select(
        "call_id",
        when(col("status") == "answered", answer_json)
        .otherwise(error_json)
        .alias("reply"),
    )


def _build_measure_sources(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    categories: DataFrame,
    insights: DataFrame,
) -> dict[str, DataFrame]:
    """Build the source DataFrames that measures are aggregated from.

    Each order is also added to ``sales`` as an empty sale, so its period has a figure even if no items were sold.
    """
    dated_orders = with_purchase_calendar(orders).select(
        "order_id",
        "order_status",
        col("purchase_date").alias("day"),
        is_delivered().alias("delivered"),
        is_on_time().alias("on_time"),
        days_after_purchase("order_delivered_timestamp").alias("delivery_days"),
    )
    category_lookup = categories.selectExpr(
        "product_id", "category", f"{category_words_sql('category')} AS subject"
    )
    sales = lookup_join(
        lookup_join(items, category_lookup, "product_id", "left"),
        dated_orders,
        "order_id",
    )
    return {
        "orders": dated_orders,
        "sales": sales.fillna(UNKNOWN_CATEGORY, ["category"]).unionByName(
            dated_orders, allowMissingColumns=True
        ),
        "payments": lookup_join(payments, dated_orders, "order_id"),
        "insights": insights.withColumn("day", utc_date("created_at")),
    }


def _aggregate_scopes(scopes: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Aggregate amounts and row counts for every scope by label, and also by day for date-dependent scopes.

    The distinct scope types are collected to the driver. Their number is bounded by the possible combinations of
    measures, dimensions and filters.
    """
    scope_types = (
        scopes.selectExpr("measure", "dimension", "subject <> ''", "by_status", "dated")
        .distinct()
        .collect()
    )
    structs_by_source = defaultdict(list)
    for name, dimension, by_subject, by_status, dated in scope_types or [
        ("orders", "", False, False, False)
    ]:
        measure = MEASURES[name]
        source = measure.source
        amount_sql = (
            measure.amount
            if dimension or measure.averaged
            else f"nvl({measure.amount}, 0)"
        )
        if source == "orders" and (
            by_subject or dimension in (*ITEM_DIMENSIONS, "payment method")
        ):
            source = "payments" if dimension == "payment method" else "sales"
        structs_by_source[
            source, source != measure.source or name == "order_value"
        ].append(
            f"""struct(
            '{name}' AS measure, '{dimension}' AS dimension, {"nullif(subject, '')" if by_subject else "''"} AS subject,
            {by_status} AS by_status, {"order_status" if by_status else "''"} AS status, {dated} AS dated,
            if({dated}, day, NULL) AS day, string({DIMENSIONS[dimension].label if dimension else "'all'"}) AS label,
            cast({amount_sql} AS decimal(12, 2)) AS amount)"""
        )
    group_keys = [*AGGREGATION_KEYS, "status", "label", "day"]

    def explode_amounts(source: str, per_order: bool) -> DataFrame:
        inline_sql = f"inline(array({', '.join(structs_by_source[source, per_order])}))"
        if not per_order:
            return sources[source].selectExpr(inline_sql)
        order_amount = expr(
            "if(measure = 'order_value', sum(amount), max(amount)) AS amount"
        )
        return (
            sources[source]
            .selectExpr("order_id", inline_sql)
            .groupBy("order_id", *group_keys)
            .agg(order_amount)
            .drop("order_id")
        )

    amounts = reduce(
        DataFrame.unionByName, (explode_amounts(*key) for key in structs_by_source)
    )
    valid_amounts = amounts.dropna(subset=["subject", "label", "amount"])
    return valid_amounts.groupBy(group_keys).agg(
        F.sum("amount").alias("amount"), count("*").alias("rows")
    )


def _compute_all_figures(scopes: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Compute the figures for all scopes. A scope with a ``base`` is derived from two single-period scopes."""
    exploded = scopes.filter("base <> ''").selectExpr(
        "*", "struct(*) AS scope", "explode(array(base, opening)) AS side"
    )
    period_scopes = exploded.withColumns(
        {"opening": col("side"), "closing": col("side"), "base": lit("")}
    )
    bounded_scopes = _resolve_date_bounds(
        scopes.filter("base = ''")
        .union(period_scopes.select(SCOPE_COLUMNS))
        .distinct(),
        sources,
    )
    figures = _compute_scope_figures(bounded_scopes, sources)
    return figures.unionByName(
        materialize(
            _compute_period_changes(
                period_scopes.join(bounded_scopes, SCOPE_COLUMNS), figures
            )
        ),
        allowMissingColumns=True,
    )


def _period_start_sql(label: str) -> str:
    """Return SQL for the start date of a labelled period, or null for an empty label."""
    quarter = f"try_cast(right({label}, 1) AS int)"
    month = f"try_cast(right({label}, 2) AS int)"
    first_month = f"CASE {period_unit_sql(label)} WHEN 'year' THEN 1 WHEN 'quarter' THEN 3 * {quarter} - 2 ELSE {month} END"
    return f"make_date(try_cast(left({label}, 4) AS int), {first_month}, 1)"


def _period_end_sql(start: str, unit: str) -> str:
    """Return SQL for the end date of a period, given its start date and time unit."""
    month_offset = f"CASE {unit} WHEN 'month' THEN 0 WHEN 'quarter' THEN 2 ELSE 11 END"
    month_end = f"last_day(add_months({start}, {month_offset}))"
    return f"CASE {unit} WHEN 'day' THEN {start} WHEN 'week' THEN date_add({start}, 6) ELSE {month_end} END"


def _resolve_date_bounds(scopes: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Add ``since`` and ``until`` dates to each scope, and flag it ``cut_short`` if it extends beyond the data."""
    date_ranges = [
        sources[name].selectExpr(
            f"{name == 'insights'} AS of_agents",
            "min(day) AS first_day",
            "max(day) AS last_day",
        )
        for name in ("orders", "insights")
    ]
    scopes_with_range = scopes.selectExpr(
        "*", "measure = 'questions' AS of_agents"
    ).join(date_ranges[0].union(date_ranges[1]), "of_agents")
    return materialize(
        scopes_with_range.selectExpr(
            "*",
            "int(least(recent, nvl(datediff(last_day, first_day), 0) + 1)) AS steps",
            f"{_period_start_sql('opening')} AS named_start",
            f"{_period_end_sql(_period_start_sql('closing'), period_unit_sql('closing'))} AS named_end",
        ).selectExpr(
            *SCOPE_COLUMNS,
            "of_status <> '' AS by_status",
            f"recent_unit <> '' OR opening <> '' OR dimension IN {TIME_UNITS} AS dated",
            f"{SINCE_SQL} AS since",
            "least(last_day, named_end) AS until",
            "named_start < first_day OR named_end > last_day AS cut_short",
        )
    )


def _compute_scope_figures(
    bounded_scopes: DataFrame, sources: dict[str, DataFrame]
) -> DataFrame:
    """Compute the figures for scopes without a ``base``."""
    in_range = (
        _aggregate_scopes(bounded_scopes, sources)
        .join(bounded_scopes, AGGREGATION_KEYS)
        .filter("NOT dated OR day BETWEEN since AND until")
    )
    sums = in_range.groupBy(*SCOPE_COLUMNS, "since", "until", "label").agg(
        expr("sum(if(status = of_status, amount, 0)) AS amount"),
        expr(
            "sum(if(status = of_status OR measure = 'status_rate', rows, NULL)) AS rows"
        ),
    )
    amount = col("amount").cast("double")
    row_count = col("rows")
    is_rate = measure_has_attribute("rate_of")
    rate = when(col("measure") == "on_time", F.round(amount / row_count * 100, 1)).when(
        is_rate, 100 * amount / row_count
    )
    figures = sums.withColumns(
        {
            "figure": rate.when(
                measure_has_attribute("averaged"), amount / row_count
            ).otherwise(amount),
            "amount": when(~measure_has_attribute("averaged"), col("amount")),
            "counted": when(is_rate, amount.cast("long")),
            "out_of": when(is_rate, row_count),
            "start": expr(f"date(if(dimension IN {TIME_UNITS}, label, NULL))"),
        }
    )
    return materialize(
        figures.filter("figure IS NOT NULL").selectExpr(
            *SCOPE_COLUMNS,
            "if(recent_unit <> '' OR opening <> '', ' from ' || since || ' to ' || until, '') AS period",
            f"{LABEL_SQL} AS label",
            "figure",
            "amount",
            f"{STEP_SQL} AS step",
            f"nvl(start < since OR {_period_end_sql('start', 'dimension')} > until, false) AS part_period",
            "counted",
            "out_of",
        )
    )


def _compute_period_changes(period_scopes: DataFrame, figures: DataFrame) -> DataFrame:
    """Compute each member's change between a ``scope``'s two periods. Missing sums are 0; missing means stay null."""
    partial_periods_sql = "nullif(array_join(sort_array(collect_list(side) FILTER (WHERE cut_short)), ' and '), '')"
    period_sql = f"' from ' || min(side) || ' to ' || max(side) || nvl(' (only partly covered: ' || {partial_periods_sql} || ')', '')"
    with_period_text = period_scopes.join(
        period_scopes.groupBy("scope").agg(expr(period_sql).alias("stretch")), "scope"
    )
    default_figure = F.max(when(~measure_has_attribute("averaged"), 0.0))
    member_figures = (
        with_period_text.join(figures, SCOPE_COLUMNS)
        .groupBy("scope", "stretch", "label")
        .agg(
            coalesce(
                expr("max(figure) FILTER (WHERE side = scope.base)"), default_figure
            ).alias("earlier_figure"),
            coalesce(
                expr("max(figure) FILTER (WHERE side <> scope.base)"), default_figure
            ).alias("later_figure"),
            expr("double(sum(if(side = scope.base, -amount, amount))) AS exact"),
        )
    )
    return member_figures.selectExpr(
        "scope.*",
        "stretch AS period",
        "label",
        "nvl(exact, later_figure - earlier_figure) AS figure",
        "earlier_figure",
        "later_figure",
    ).filter("figure IS NOT NULL")


def _select_requested_figures(requests: DataFrame, figures: DataFrame) -> DataFrame:
    """Select the figures for each request. Each scope is ranked once per sort direction, using a distributed sort."""
    totals = figures.groupBy(SCOPE_COLUMNS).agg(
        F.sum("amount").cast("double").alias("total"), count("*").alias("members")
    )
    is_ranking = col("shape").isin("highest", "lowest", "newest")
    rank_limits = (
        requests.filter(is_ranking)
        .groupBy(*SCOPE_COLUMNS, "shape")
        .agg(F.max("number").alias("places"))
    )
    candidates = lookup_join(figures, rank_limits, SCOPE_COLUMNS).withColumn(
        "ranking", xxhash64(*SCOPE_COLUMNS, "shape")
    )
    sort_key = expr(
        "CASE shape WHEN 'highest' THEN -figure WHEN 'lowest' THEN figure ELSE -step END"
    )
    ranked = with_group_row_number(
        candidates, "ranking", [sort_key, "label"], "place", "size"
    ).filter("place <= places")
    top_n = ranked.join(requests, [*SCOPE_COLUMNS, "shape"]).filter("place <= number")

    unranked = requests.filter(~is_ranking).join(figures, SCOPE_COLUMNS)
    share_counts = (
        unranked.filter("shape = 'share'")
        .groupBy(*REQUEST_COLUMNS, "period")
        .agg(
            expr(
                "bigint(sum(if(try_cast(label AS double) > number, amount, 0))) AS counted"
            ),
            expr("bigint(sum(amount)) AS out_of"),
        )
    )
    share_figures = share_counts.selectExpr(
        "*", "'share' AS label", "100 * counted / out_of AS figure"
    )
    plain_figures = unranked.filter("shape NOT IN ('share', 'comparison')")
    parts = [
        part.select(*REQUEST_COLUMNS, *FIGURE_COLUMNS)
        for part in (top_n, plain_figures)
    ] + [share_figures, _compared(requests, figures)]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    with_totals = lookup_join(
        combined.fillna({"period": "", "part_period": False}),
        totals,
        SCOPE_COLUMNS,
        "left",
    )
    share_pct = expr(
        "if(shape = 'comparison', NULL, try_divide(100 * double(amount), total))"
    )
    within_list_limit = (
        least(
            "members", when(is_ranking | (col("shape") == "comparison"), col("number"))
        )
        <= MAX_LISTED_RATES
    )
    return with_totals.withColumns(
        {
            "share_pct": share_pct,
            "figure": when(col("as_share"), share_pct).otherwise(col("figure")),
            "spelt_out": within_list_limit | (col("shape") == "share"),
        }
    ).filter("figure IS NOT NULL")


def _compared(requests: DataFrame, figures: DataFrame) -> DataFrame:
    """Return both periods of each comparison and their ``change``. Missing sums are 0; missing means are omitted."""
    periods = requests.filter("shape = 'comparison'").withColumn(
        "label", explode(array("earlier", "later"))
    )
    amount = when(~measure_has_attribute("averaged"), coalesce("amount", lit(0)))
    filled_columns = {"amount": amount, "figure": coalesce("figure", amount)}
    period_figures = (
        periods.join(figures, [*SCOPE_COLUMNS, "label"], "left")
        .withColumns(filled_columns)
        .filter("figure IS NOT NULL")
    )
    amount_delta, figure_delta = (
        expr(f"sum(if(label = later, {name}, -{name}))")
        for name in ("amount", "figure")
    )
    changes = period_figures.groupBy(REQUEST_COLUMNS).agg(
        when(count("*") == 2, coalesce(amount_delta, figure_delta)).alias("figure")
    )
    return period_figures.unionByName(
        changes.withColumn("label", lit("change")), allowMissingColumns=True
    )


def _render_answers(figures: DataFrame) -> DataFrame:
    """Render each request's ``answer`` text using only aggregates of its figures."""
    label_prefix = expr("if(shape IN ('total', 'share'), '', label || ', ')")
    unit = _get_measure_field("rate_of")
    rate_text = format_string(
        "%s%,d of %,d %s", label_prefix, "counted", "out_of", coalesce(unit, "measure")
    )
    change_text = expr(
        """format_string('%s, from %,.2f to %,.2f', label, earlier_figure, later_figure)
        || if(earlier_figure = 0, '', format_string(' (%+,.1f%%)', try_divide(100 * figure, abs(earlier_figure))))"""
    )
    with_details = figures.withColumn(
        "counts",
        when(col("out_of") > 0, rate_text).when(col("base") != "", change_text),
    )
    summaries = with_details.groupBy(*REQUEST_COLUMNS, "period", "members").agg(
        expr("count(*) AS figures"),
        expr("min(struct(-figure AS figure, label, counts)) AS high"),
        expr("min(struct(figure, label, counts)) AS low"),
        expr("sort_array(collect_list(counts) FILTER (WHERE spelt_out)) AS counts"),
        expr("sum(share_pct) AS share"),
        expr("min(label) AS first_label"),
        expr("max(label) AS last_label"),
        expr("min(label) FILTER (WHERE part_period) AS first_part"),
        expr("max(label) FILTER (WHERE part_period) AS last_part"),
        expr("count_if(NOT part_period) AS whole"),
        expr(
            "regr_slope(figure, step) FILTER (WHERE NOT part_period AND shape IN ('series', 'newest')) AS trend"
        ),
        expr("max(figure) FILTER (WHERE label = earlier) AS was"),
        expr("max(figure) FILTER (WHERE label = later) AS became"),
        expr("max(figure) FILTER (WHERE label = 'change') AS change"),
    )
    title_prefix = expr(
        "CASE WHEN as_share THEN 'percentage of the ' WHEN base <> '' THEN 'change in the ' ELSE '' END"
    )
    title = concat(title_prefix, _get_measure_field("title"))
    filter_text_sql = "if(of_status = '', '', ' (status ' || of_status || ')') || if(subject = '', '', ' for ' || subject)"
    answer_fields = summaries.withColumns(
        {
            "matter": concat(title, expr(filter_text_sql), "period"),
            "plural": expr("if(figures = 1, '', 's')"),
            "basis": expr(
                "nvl(nullif(array_join(counts, '; '), ''), high.counts || '; ' || low.counts)"
            ),
        }
    )
    return answer_fields.selectExpr(
        *REQUEST_COLUMNS, f"{ANSWER_SQL} AS answer", "figures AS figure_count", "trend"
    )


def _get_measure_field(field: str) -> Column:
    """Look up ``field`` in the definition of each row's ``measure``."""
    entries = (
        lit(part)
        for name, measure in MEASURES.items()
        for part in (name, getattr(measure, field))
    )
    return create_map(*entries)[col("measure")]
