"""Parse natural-language business questions into a measure, dimension, sort direction, period and filters.

Known phrases are extracted and removed from the question one type at a time. A question is marked as understood
only if nothing but stop words remains, so unsupported clauses are never silently ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    format_string,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    upper,
    when,
)

from marketloop.functions.text import or_default, strip, tokenize_text
from marketloop.operators.joins import lookup_join
from marketloop.sources.scratch import materialize, materialize_with_metrics


class Measure(NamedTuple):
    """A metric defined as the sum of ``amount`` over a source's rows, or the mean if ``averaged`` is set.

    A rate is a mean expressed as a percentage, and ``rate_of`` names the population it is computed over.
    """

    wording: str
    title: str
    source: str
    amount: str = "1"
    averaged: bool = False
    lower_is_better: bool = False
    rate_of: str | None = None


class Dimension(NamedTuple):
    """A grouping dimension, with the sources that support it and the default measure to use if none is named."""

    wording: str
    label: str
    sources: tuple[str, ...]
    usual_measure: str | None = None


MEAN_PREFIX_PATTERN = "((average|mean) )?"
IS_LATE_EXPR = "if(delivered, if(on_time, 0, 1), NULL)"

# Order matters: the first entry whose pattern matches the question is used.
MEASURES = {
    "on_time": Measure(
        r"(deliver\w* )?on time( deliver\w*)?( percentage| rate)?|delivery performance|punctuality",
        "on-time percentage",
        "orders",
        f"1 - {IS_LATE_EXPR}",
        averaged=True,
        rate_of="deliveries",
    ),
    "late_rate": Measure(
        "late rate",
        "percentage of late deliveries",
        "orders",
        IS_LATE_EXPR,
        averaged=True,
        lower_is_better=True,
        rate_of="deliveries",
    ),
    "status_rate": Measure(
        "order rate", "percentage of orders", "orders", averaged=True, rate_of="orders"
    ),
    "order_value": Measure(
        "(average|mean) (order|basket) value",
        "mean order value",
        "sales",
        "price",
        averaged=True,
    ),
    "late": Measure(
        r"deliver\w* late|(how many |number of )?late deliveries",
        "number of late deliveries",
        "orders",
        IS_LATE_EXPR,
        lower_is_better=True,
    ),
    "punctual": Measure(
        "punctual deliveries",
        "number of on-time deliveries",
        "orders",
        f"1 - {IS_LATE_EXPR}",
    ),
    "delivery_days": Measure(
        rf"{MEAN_PREFIX_PATTERN}delivery (times?|days)|how long (does|did) delivery take",
        "mean of delivery days",
        "orders",
        "if(delivered, delivery_days, NULL)",
        averaged=True,
        lower_is_better=True,
    ),
    "total_freight": Measure(
        "total freight",
        "total freight",
        "sales",
        "nvl(freight_value, 0)",
        lower_is_better=True,
    ),
    "freight": Measure(
        f"{MEAN_PREFIX_PATTERN}freight",
        "mean freight per unit",
        "sales",
        "freight_value",
        averaged=True,
        lower_is_better=True,
    ),
    "price": Measure(
        f"{MEAN_PREFIX_PATTERN}(item )?prices?",
        "mean price",
        "sales",
        "price",
        averaged=True,
    ),
    "units": Measure(
        "(how many |number of )?(units|items)( were)?( sold)?",
        "number of units sold",
        "sales",
        "nvl2(price, 1, 0)",
    ),
    "revenue": Measure(
        "(total )?(revenue|sales)|earn(s|ed)?|sells?",
        "revenue",
        "sales",
        "nvl(price, 0)",
    ),
    "orders": Measure(
        "(how many |number of )?orders|order counts?", "number of orders", "orders"
    ),
    "paid": Measure(
        "(total )?payment value", "payment value", "payments", "payment_value"
    ),
    "payments": Measure(
        "(how many |number of )?payments|how many pay", "number of payments", "payments"
    ),
    "questions": Measure(
        "(how many |number of )?questions( were)?( asked)?",
        "number of questions",
        "insights",
    ),
}

TIME_UNITS = ("day", "week", "month", "quarter", "year")
ORDER_SOURCES = ("sales", "orders", "payments")
DATED_SOURCES = (*ORDER_SOURCES, "insights")

DIMENSIONS = {
    "day": Dimension("daily|days?", "day", DATED_SOURCES),
    "week": Dimension("weekly|weeks?", "trunc(day, 'week')", DATED_SOURCES),
    "month": Dimension("monthly|months?", "trunc(day, 'month')", DATED_SOURCES),
    "quarter": Dimension("quarterly|quarters?", "trunc(day, 'quarter')", DATED_SOURCES),
    "year": Dimension("yearly|annual|years?", "trunc(day, 'year')", DATED_SOURCES),
    "category": Dimension(
        "(product )?categor(y|ies)", "category", ("sales", "orders"), "revenue"
    ),
    "seller": Dimension("sellers?", "seller_id", ("sales", "orders"), "revenue"),
    "product": Dimension("products?", "product_id", ("sales", "orders"), "revenue"),
    "status": Dimension(
        "(order )?status(es)?", "order_status", ORDER_SOURCES, "orders"
    ),
    "payment method": Dimension(
        "payment (methods?|types?|mix)( (is|are) used)?",
        "payment_type",
        ("payments", "orders"),
        "payments",
    ),
    "instalments": Dimension(
        "install?ments", "payment_installments", ("payments",), "payments"
    ),
    "agent": Dimension(
        "agents?( (is|are|was|were) (used|asked)| use)?",
        "agent_name",
        ("insights",),
        "questions",
    ),
}

DIRECTION_PATTERNS = {
    "highest": "most( often)?|highest|largest|top",
    "lowest": "least( often)?|lowest|smallest|fewest|bottom",
    "best": "best|leading",
    "worst": "worst",
}
STATUS_PATTERNS = {
    name: name
    for name in ("delivered", "shipped", "unavailable", "invoiced", "processing")
}
STATUS_PATTERNS["canceled"] = "cancell?ed"
NEGATIVE_STATUSES = ("canceled", "unavailable")

RATE_PATTERN = "(?:share|percentage|proportion|rate)"
OPTIONAL_COPULA_PATTERN = "(?: (?:is|are|was|were))?"
LATE_ORDERS_PATTERN = (
    f"(?:orders|deliveries){OPTIONAL_COPULA_PATTERN}(?: delivered)? late"
)
ON_TIME_ORDERS_PATTERN = f"(?:on time deliveries|(?:orders|deliveries){OPTIONAL_COPULA_PATTERN}(?: delivered)? on time)"
ANY_STATUS_PATTERN = "|".join(STATUS_PATTERNS.values())
INCREASE_PATTERN = "(?:growth|grow|grew|rise|rose|increased?)"
DECREASE_PATTERN = "(?:fall|fell|drop|dropped|declined?|decreased?)"
ORDINALS = ("first", "second", "third", "fourth")

# Normalize alternative phrasings to their canonical form. Rules are applied in this order.
REWRITE_RULES = {
    f"{RATE_PATTERN} of (?:late deliveries|{LATE_ORDERS_PATTERN})|late(?: delivery)? {RATE_PATTERN}": "late rate",
    f"{RATE_PATTERN} of {ON_TIME_ORDERS_PATTERN}": "punctuality",
    f"(?:how many|number of) {ON_TIME_ORDERS_PATTERN}": "punctual deliveries",
    f"(most|fewest) {ON_TIME_ORDERS_PATTERN}": "$1 punctual deliveries",
    f"{RATE_PATTERN} of (?:({ANY_STATUS_PATTERN}) orders|orders{OPTIONAL_COPULA_PATTERN} ({ANY_STATUS_PATTERN}))": "$1$2 order rate",
    f"cancell?ation {RATE_PATTERN}": "canceled order rate",
    LATE_ORDERS_PATTERN: "late deliveries",
    "(?:sells?|sold) (most|least) often": "units $1",
    "(?:sells?|sold) (?:the )?(most|least|fewest) (?:units|items)": "units $1",
    "how much freight": "total freight",
    f"how much{OPTIONAL_COPULA_PATTERN}(?: the| our)? payments": "payment value",
    **{
        f"(?:the )?{ordinal} quarter(?: of)?": f"q{number}"
        for number, ordinal in enumerate(ORDINALS, 1)
    },
    r"(\d{4}) (q[1-4])(?! \d{4})": "$2 $1",
    rf"(?:largest|highest)((?: \w+){{0,2}}) {DECREASE_PATTERN}|{DECREASE_PATTERN} (?:the )?most": "growth lowest$1",
    INCREASE_PATTERN: "growth",
}

MONTHS = "january february march april may june july august september october november december".split()
RECENT_PERIOD_PATTERN = rf"\b(?:last|past) (?:(\d+) )?({'|'.join(TIME_UNITS)})s?\b"
MONTH_OR_QUARTER_PATTERN = "|".join([*MONTHS, "q[1-4]"])
PERIOD_PATTERN = rf"(?:({MONTH_OR_QUARTER_PATTERN}) )?(?!0000)(\d{{4}})\b"
PERIOD_PAIR_PATTERN = rf"\b(?:(?:in|of|for) )?{PERIOD_PATTERN} (?:and|with|versus|vs) (?:in )?{PERIOD_PATTERN}"

# A range covers the full span between two periods, unless the question asks about the change between them.
LIKELY_PERIOD_PATTERN = rf"(?=(?:{MONTH_OR_QUARTER_PATTERN}) |19|20){PERIOD_PATTERN}"
PERIOD_RANGE_PATTERN = rf"\b(?:from(?= \S+(?: \S+)? to )|between) {LIKELY_PERIOD_PATTERN} (?:to|and) {LIKELY_PERIOD_PATTERN}"

# Without a preposition, a number is parsed as a year only if it looks like one and is not a count, threshold or ID.
NUMBER_PREFIX_PATTERN = (
    "which|top|bottom|the|over|with|have|has|had|(?:of|for) (?:product|seller)"
)
BARE_YEAR_PATTERN = rf"(?<!(?:{NUMBER_PREFIX_PATTERN}) )(?=(?:{MONTH_OR_QUARTER_PATTERN}) |(?:19|20)\d\d\b(?! sellers| products| days))"
NAMED_PERIOD_PATTERN = (
    rf"\b(?:(?:in|of|for|during) |{BARE_YEAR_PATTERN}){PERIOD_PATTERN}"
)

# Unsupported requests made of known words: ranking individual records, or filtering members by a measure's value.
SUPERLATIVE_PATTERN = "(?:largest|smallest|best|worst|top|bottom|leading)"
UNSUPPORTED_PATTERN = "|".join(
    [
        rf"\b{SUPERLATIVE_PATTERN}(?: \d+)?(?: (?:{ANY_STATUS_PATTERN}))? (?:orders|payments|items|units|questions)\b",
        r"\b(?:(?:highest|lowest) payments|(?:best|worst) prices?)\b",
        r"\ban? \w+(?: \w+)? of \d",
        r"\b(?:with|have|has|had) \w+(?: \w+)? (?:between|from) \d",
    ]
)

# These phrases imply ranking by the default measure. Ranking by one measure and reporting another is unsupported.
TOP_N_SCOPE_PATTERN = (
    rf"\b(?:of|for|do|does|did) (?:the |our )?(?:\d+ )?{SUPERLATIVE_PATTERN}\b"
)

# A singular dimension name limits the ranking to one result.
MEMBER_PATTERN = f"{'|'.join(TIME_UNITS)}|seller|product(?! categories)|category|payment (?:method|type)|agent"
SINGLE_MEMBER_PATTERN = rf"\b(?:which|what|best|worst|top) (?:{MEMBER_PATTERN})\b"
INSTALLMENT_THRESHOLD_PATTERN = (
    r"\b(?:uses? )?(?:more than|over|above) (\d+)(?= install?ments)"
)
TREND_PATTERN = r"\b(?:trends?|changed?|rising|falling|growing|over time)\b"
COMPARISON_PATTERN = r"\b(?:changed?|growth|versus|vs)\b"
STOP_WORDS = """
    a an are breakdown by did do does each for give had has have how in is list me much of our over per please s
    share shares show tell the there was we were what which with
""".split()

# A question that starts with one of these prefixes is replaced entirely, regardless of what follows.
PREFIX_REWRITE_RULES = {
    r"how did on-time delivery change over the last ([0-9]+) months": "monthly punctuality newest $1",
    r"which ([0-9]+) sellers earn most": "$1 sellers earn most",
    r"what share of payments uses more than ([0-9]+) instalments": "payments over $1 instalments",
    r"show weekly revenue for(?![\p{L}\p{N}])": "weekly revenue",
    r"is freight rising for(?![\p{L}\p{N}])": "monthly freight",
}
CATEGORY_PREFIX_PATTERN = (
    r"\A(show weekly revenue|is freight rising) for(?![\p{L}\p{N}])"
)

# Scope columns define the aggregation; the rest select from its results. All are non-null so they can be join keys.
SCOPE_COLUMNS = [
    "measure",
    "dimension",
    "subject",
    "of_status",
    "recent",
    "recent_unit",
    "opening",
    "closing",
    "base",
]
REQUEST_COLUMNS = [*SCOPE_COLUMNS, "shape", "number", "as_share", "earlier", "later"]


def measure_has_attribute(attribute: str) -> Column:
    """Return whether the given :class:`Measure` attribute is set for the row's ``measure``."""
    return col("measure").isin(
        [name for name, measure in MEASURES.items() if getattr(measure, attribute)]
    )


def category_words_sql(column: str) -> str:
    """Return SQL that normalizes a category to match question text: lowercase, with spaces for underscores."""
    return f"replace(lower({column}), '_', ' ')"


def period_unit_sql(label: str) -> str:
    """Return SQL for the granularity of a period label: year (2024), quarter (2024-Q3) or month (2024-07)."""
    return f"CASE WHEN length({label}) = 4 THEN 'year' WHEN {label} LIKE '%Q_' THEN 'quarter' ELSE 'month' END"


def parse_requests(questions: DataFrame, categories: DataFrame) -> DataFrame:
    """Parse each question into ``REQUEST_COLUMNS`` and an ``understood`` flag, keeping ``call_id`` and ``question``.

    ``shape`` is ``total``, ``breakdown``, ``series``, ``newest`` (the latest values of a series), ``highest``,
    ``lowest``, ``share`` (the proportion above ``number``) or ``comparison`` (of periods ``earlier`` and ``later``).
    ``as_share`` is set if the question asks for values as a share of their total. ``subject`` is the category filter,
    or empty for all categories. If a required category is missing, it is a single underscore, which matches none.

    ``opening`` and ``closing`` hold the labels of the start and end periods, if named. When a ``base`` period is set,
    each dimension member's value is its change since that period.
    """
    with_subject = _with_subject(
        questions.select("call_id", "question", lower(strip("question")).alias("text")),
        categories,
    )
    rewritten = expr("if(subject = '', text, replace(text, 'for ' || subject, ' '))")
    for prefix, replacement in PREFIX_REWRITE_RULES.items():
        full_pattern = rf"(?s)\A{prefix}.*"
        rewritten = when(
            col("text").rlike(full_pattern),
            regexp_replace("text", full_pattern, replacement),
        ).otherwise(rewritten)
    is_subject_missing = (col("subject") == "") & col("text").rlike(
        CATEGORY_PREFIX_PATTERN
    )
    subject = when(is_subject_missing, "_").otherwise(col("subject"))
    normalized = array_join(tokenize_text(rewritten), " ")
    for phrase, replacement in {
        **REWRITE_RULES,
        f"compare(?=.*{PERIOD_PAIR_PATTERN})": "change",
    }.items():
        normalized = regexp_replace(normalized, rf"\b(?:{phrase})\b", replacement)
    flag_patterns = {
        "single": SINGLE_MEMBER_PATTERN,
        "misleading": UNSUPPORTED_PATTERN,
        "of_leaders": TOP_N_SCOPE_PATTERN,
        "contrasts": COMPARISON_PATTERN,
    }
    parsed = with_subject.withColumns({"rest": normalized, "subject": subject})
    parsed = parsed.withColumns(
        {name: col("rest").rlike(pattern) for name, pattern in flag_patterns.items()}
    )

    parsed = _extract_groups(parsed, RECENT_PERIOD_PATTERN, "recent", "recent_unit")
    parsed = _extract_groups(parsed, INSTALLMENT_THRESHOLD_PATTERN, "above")
    parsed = _extract_groups(parsed, r"\bnewest (\d+)\b", "newest")
    parsed = _extract_periods(parsed, PERIOD_RANGE_PATTERN, "opening", "closing")
    parsed = _extract_periods(parsed, PERIOD_PAIR_PATTERN, "one", "other")
    parsed = _extract_periods(parsed, NAMED_PERIOD_PATTERN, "named")
    parsed = materialize(
        _resolve_periods(_extract_groups(parsed, r"\b(growth)\b", "growth"))
    )
    parsed = _extract_phrase(
        parsed, "measure", {name: measure.wording for name, measure in MEASURES.items()}
    )
    parsed = _extract_phrase(
        parsed,
        "dimension",
        {name: dimension.wording for name, dimension in DIMENSIONS.items()},
    )
    parsed = _extract_phrase(parsed, "direction", DIRECTION_PATTERNS)
    parsed = _extract_phrase(parsed, "of_status", STATUS_PATTERNS)
    return materialize(_resolve_request(_extract_groups(parsed, r"\b(\d+)\b", "count")))


def _with_subject(questions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``subject``, the longest category that matches on whole words after the question's first "for"."""
    category_names = (
        categories.selectExpr(f"{category_words_sql('category')} AS subject")
        .filter("subject <> ''")
        .distinct()
    )
    category_names, metrics = materialize_with_metrics(
        category_names, longest=F.max(length("subject"))
    )
    text_after_for = regexp_extract(
        "text", rf"(?s)\bfor (.{{0,{(metrics['longest'] or 0) + 1}}})", 1
    )
    tails = questions.select("call_id", text_after_for.alias("tail")).filter(
        "tail <> ''"
    )
    prefix_lengths = tails.selectExpr("*", "explode(sequence(1, length(tail))) AS size")
    word_boundaries = prefix_lengths.filter(
        r"substr(tail, size + 1, 1) NOT RLIKE r'[\p{L}\p{N}]'"
    )
    matches = word_boundaries.selectExpr(
        "call_id", "size", "left(tail, size) AS subject"
    ).join(category_names, "subject")
    longest_matches = matches.groupBy("call_id").agg(
        max_by("subject", "size").alias("subject")
    )
    return lookup_join(questions, longest_matches, "call_id", "left").fillna(
        "", ["subject"]
    )


def _remove_first_match(pattern: str) -> Column:
    return regexp_replace("rest", rf"\A(.*?)(?:{pattern})", "$1 ")


def _extract_groups(parsed: DataFrame, pattern: str, *columns: str) -> DataFrame:
    """Remove the first match from ``rest`` and store its capture groups in ``columns`` (empty if there is no match)."""
    groups = {
        name: regexp_extract("rest", pattern, group)
        for group, name in enumerate(columns, 1)
    }
    return parsed.withColumns({**groups, "rest": _remove_first_match(pattern)})


def _extract_periods(parsed: DataFrame, pattern: str, *columns: str) -> DataFrame:
    """Remove the first match from ``rest`` and store its period labels in ``columns``."""
    group_columns = [
        f"{name}_{suffix}" for name in columns for suffix in ("part", "year")
    ]
    labels = {name: _period_label(f"{name}_year", f"{name}_part") for name in columns}
    return (
        _extract_groups(parsed, pattern, *group_columns)
        .withColumns(labels)
        .drop(*group_columns)
    )


def _extract_phrase(
    parsed: DataFrame, column: str, phrases: Mapping[str, str]
) -> DataFrame:
    """Remove the first matching entry of ``phrases`` from ``rest`` and store its key in ``column`` (null if none)."""
    patterns = {name: rf"\b(?:{phrase})\b" for name, phrase in phrases.items()}
    matched_name = coalesce(
        *(when(col("rest").rlike(pattern), name) for name, pattern in patterns.items())
    )
    remainders = (
        when(col(column) == name, _remove_first_match(pattern))
        for name, pattern in patterns.items()
    )
    return parsed.withColumn(column, matched_name).withColumn(
        "rest", coalesce(*remainders, "rest")
    )


def _resolve_periods(parsed: DataFrame) -> DataFrame:
    """Resolve the period range and the comparison periods. Growth for a single year is year over year."""
    pair_sql = """CASE WHEN opening <> '' AND contrasts THEN array(opening, closing)
        WHEN growth <> '' AND length(named) = 4 THEN array(lpad(try_cast(named AS int) - 1, 4, '0'), named)
        ELSE array(one, other) END"""
    paired = parsed.withColumns(
        {"earlier": array_min(expr(pair_sql)), "later": array_max(expr(pair_sql))}
    )
    return paired.withColumns(
        {
            "periods": size(
                array_remove(array("recent_unit", "opening", "one", "named"), "")
            ),
            **{
                bound: expr(f"if(later = '', {bound} || named, '')")
                for bound in ("opening", "closing")
            },
        }
    )


def _resolve_request(parsed: DataFrame) -> DataFrame:
    """Apply defaults and check whether the parsed fields form a supported request."""
    default_measures = create_map(
        *(
            lit(item)
            for name, entry in DIMENSIONS.items()
            for item in (name, entry.usual_measure)
        )
    )
    is_time_series = (
        col("rest").rlike(rf"{TREND_PATTERN}|\bshow\b") & col("direction").isNull()
    )
    time_grain = when(col("later") != "", expr(period_unit_sql("later")))
    time_grain = time_grain.when(
        is_time_series,
        expr("if(recent_unit IN ('day', 'week', 'quarter'), recent_unit, 'month')"),
    )
    is_comparable = expr(
        f"earlier <> later AND {period_unit_sql('earlier')} = {period_unit_sql('later')}"
    )
    is_member_comparison = (
        is_comparable & col("contrasts") & ~col("dimension").isin(*TIME_UNITS)
    )
    with_defaults = parsed.withColumns(
        {
            "measure": coalesce("measure", default_measures[col("dimension")]),
            "dimension": coalesce("dimension", time_grain, lit("")),
            "comparable": is_comparable & col("dimension").isNull(),
            "base": when(is_member_comparison, col("earlier")).otherwise(""),
            **{
                bound: when(is_member_comparison, col("later")).otherwise(col(bound))
                for bound in ("opening", "closing")
            },
        }
    )
    shape_sql = f"""CASE
        WHEN if(later = '', growth, concat(above, newest)) <> '' THEN NULL
        WHEN later <> '' AND base = '' THEN if(comparable AND plain, 'comparison', NULL)
        WHEN base <> '' AND growth = '' AND NOT plain THEN NULL
        WHEN above <> '' THEN if(measure = 'payments' AND dimension = 'instalments' AND plain, 'share', NULL)
        WHEN dimension IN {TIME_UNITS} AND plain THEN if(newest = '', 'series', 'newest')
        WHEN newest <> '' THEN NULL
        WHEN plain THEN if(dimension = '', 'total', 'breakdown')
        WHEN dimension = '' THEN NULL
        WHEN direction IN ('best', 'worst') THEN if((direction = 'best') = lower_is_better, 'lowest', 'highest')
        ELSE direction END"""
    counts_negative_status = col("measure").isin("orders", "status_rate") & or_default(
        "of_status"
    ).isin(*NEGATIVE_STATUSES)
    flags = {
        "lower_is_better": measure_has_attribute("lower_is_better")
        | counts_negative_status,
        "plain": expr("direction IS NULL AND count = ''"),
        "as_share": col("rest").rlike(r"\bshares?\b") & (col("above") == ""),
    }
    with_shape = with_defaults.withColumns(flags).withColumn("shape", expr(shape_sql))
    supported_pairs = [f"{name}/" for name in MEASURES]
    for dimension_name, dimension in DIMENSIONS.items():
        supported_pairs += [
            f"{name}/{dimension_name}"
            for name, measure in MEASURES.items()
            if measure.source in dimension.sources
        ]
    supports_category_filter = concat("measure", lit("/category")).isin(
        supported_pairs
    ) & (col("dimension") != "payment method")
    supports_share = ~measure_has_attribute("averaged") & expr(
        "measure NOT IN ('late', 'punctual') AND of_status = '' AND later = ''"
    )
    is_understood = (
        concat_ws("/", "measure", "dimension").isin(supported_pairs)
        & (
            trim(
                regexp_replace(
                    "rest", rf"{TREND_PATTERN}|\b(?:{'|'.join(STOP_WORDS)})\b", ""
                )
            )
            == ""
        )
        & (
            col("shape").isin("series", "newest")
            | (col("later") != "")
            | ~col("rest").rlike(TREND_PATTERN)
        )
        & (
            (col("shape") != "total")
            | ~col("rest").rlike(r"\b(shares?|which|breakdown)\b")
        )
        & ((col("subject") == "") | supports_category_filter)
        & (
            ~col("as_share")
            | (supports_share & expr(f"subject = '' OR dimension NOT IN {TIME_UNITS}"))
        )
        & (
            ~col("of_leaders")
            | col("measure").eqNullSafe(default_measures[col("dimension")])
        )
        & expr("shape <> '' AND periods <= 1 AND NOT misleading")
        & expr("if(of_status = '', measure <> 'status_rate', measure <> 'questions')")
    )
    return with_shape.fillna("", ["measure", "of_status", "shape"]).select(
        "call_id",
        "question",
        is_understood.alias("understood"),
        "measure",
        "dimension",
        "subject",
        "of_status",
        "shape",
        expr("nvl(try_cast(recent AS double), 1) AS recent"),
        "recent_unit",
        "opening",
        "closing",
        "base",
        expr(
            "nvl(try_cast(concat(above, newest, count) AS double), if(single, 1, 10)) AS number"
        ),
        "as_share",
        "earlier",
        "later",
    )


def _period_label(year_column: str, subperiod_column: str) -> Column:
    """Format a period as ``yyyy``, ``yyyy-Qn`` or ``yyyy-MM``, or as an empty string if none was named."""
    month = array_position(lit(MONTHS), col(subperiod_column))
    suffix = when(month > 0, format_string("%02d", month)).when(
        col(subperiod_column) != "", upper(subperiod_column)
    )
    return concat_ws("-", year_column, suffix)
