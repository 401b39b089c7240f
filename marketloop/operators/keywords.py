"""Match text against keyword rules.

A rule table has ``rule_ord`` (lower takes precedence), ``signal_type`` and a lower-case ``keyword``. A keyword
matches any substring of the lower-cased text, even inside a word.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
)

from marketloop.functions.text import or_default
from marketloop.operators.spreading import repartition_small_input
from marketloop.schemas import SIGNAL_RULES_SCHEMA
from marketloop.sources.datasets import create_local_df

# General keywords for each signal type, in order of precedence.
GENERAL_KEYWORDS = {
    "wins": (
        "closed won",
        "deal signed",
        "contract executed",
        "deployment complete",
        "go-live",
        "successful",
        "approved",
        "accepted",
    ),
    "losses": (
        "closed lost",
        "lost to",
        "churned",
        "cancelled",
        "declined",
        "chose competitor",
        "went with",
    ),
    "escalations": (
        "escalat",
        "blocked",
        "urgent",
        "critical",
        "sev1",
        "sev2",
        "management attention",
        "at risk",
        "delayed",
    ),
    "compete": ("competitor", "competitive"),
    "products": (
        "feature request",
        "product feedback",
        "roadmap",
        "gap",
        "capability",
        "limitation",
        "improvement",
    ),
    "ip": (
        "open source",
        "patent",
        "reference architecture",
        "published",
        "blog post",
        "whitepaper",
        "presentation",
        "demo",
    ),
    "people": (
        "hired",
        "promoted",
        "onboarded",
        "left the team",
        "collaboration",
        "mentoring",
        "training",
    ),
}

RULE_COLUMNS = ("rule_ord", "signal_type", "keyword")

# Up to this many rules are inlined in the query plan as a literal; a larger table is joined instead.
MAX_INLINE_RULES = 500

# Length of the keyword prefix used as the join key.
ANCHOR_LENGTH = 6


def build_standard_rules(
    spark: SparkSession,
    competitors: Sequence[str] = (),
    competitor_products: Sequence[str] = (),
) -> DataFrame:
    """Build the general rules, adding competitor names before the ``compete`` keywords and their products after."""
    keywords_by_type = {
        **GENERAL_KEYWORDS,
        "compete": (*competitors, *GENERAL_KEYWORDS["compete"], *competitor_products),
    }
    pairs = [
        (signal_type, keyword.lower())
        for signal_type, keywords in keywords_by_type.items()
        for keyword in keywords
    ]
    return create_local_df(
        spark,
        [(rule_ord, *pair) for rule_ord, pair in enumerate(pairs, 1)],
        SIGNAL_RULES_SCHEMA,
    )


def with_keyword_matches(
    df: DataFrame, column: str, rules: DataFrame, key: str = "seq"
) -> DataFrame:
    """Add ``matches``: the rules whose keyword occurs in ``column``, in rule order. ``key`` uniquely identifies a row.

    Up to ``MAX_INLINE_RULES`` rules are inlined and evaluated on each row, so the matching needs no shuffle.
    """
    text = lower(or_default(column))
    df = repartition_small_input(df, key)
    rules = rules.select(*RULE_COLUMNS)
    rule_rows = rules.take(MAX_INLINE_RULES + 1)
    if len(rule_rows) <= MAX_INLINE_RULES:
        rules_json = json.dumps([rule.asDict() for rule in sorted(rule_rows)])
        candidate_rules = from_json(
            lit(rules_json), f"array<struct<{SIGNAL_RULES_SCHEMA}>>"
        )
    else:
        df = df.join(_find_candidate_rules(df, text, rules, key), key, "left")
        candidate_rules = coalesce("_anchored", array())
    # Emit the matches from a generator (explode) so they are computed once, however many downstream expressions use them.
    matches = transform(
        array(text),
        lambda lowered: F.filter(
            candidate_rules, lambda r: lowered.contains(r["keyword"])
        ),
    )
    return df.withColumn("matches", explode(matches)).drop("_anchored")


def _find_candidate_rules(
    df: DataFrame, text: Column, rules: DataFrame, key: str
) -> DataFrame:
    """Return, for each row, the rules whose keyword prefix occurs in the text."""
    rules_by_prefix = rules.select(
        substring("keyword", 1, ANCHOR_LENGTH).alias("anchor"),
        struct("*").alias("rule"),
    )
    prefix_lengths = [
        length
        for (length,) in rules_by_prefix.select(F.length("anchor")).distinct().collect()
    ]
    ngrams = concat(
        *(
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"))
            for length in prefix_lengths
        )
    )
    candidates = df.select(key, explode(array_distinct(ngrams)).alias("anchor")).join(
        rules_by_prefix, "anchor"
    )
    return candidates.groupBy(key).agg(
        sort_array(collect_list("rule")).alias("_anchored")
    )


def first_matched_keyword(signal_type: str) -> Column:
    """Return the keyword of the first rule in ``matches`` with the given signal type, or null if there is none."""
    return get(F.filter("matches", lambda rule: rule["signal_type"] == signal_type), 0)[
        "keyword"
    ]


def keyword_hits(
    opportunities: DataFrame, texts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count the texts and opportunity notes that each rule matches. Rules with no matches get counts of 0."""
    all_texts = texts.selectExpr(
        "struct(true AS is_text, seq) AS item", "text"
    ).unionByName(
        opportunities.selectExpr(
            "struct(false AS is_text, seq) AS item", "notes AS text"
        )
    )
    matched = with_keyword_matches(
        all_texts.filter("text IS NOT NULL"), "text", rules, "item"
    )
    rule_matches = matched.selectExpr(
        "item.is_text", "explode(matches.rule_ord) AS rule_ord"
    )
    counts = rule_matches.groupBy("rule_ord").agg(
        expr("count_if(is_text) AS text_count"),
        expr("count_if(NOT is_text) AS note_count"),
    )
    return (
        rules.select(*RULE_COLUMNS)
        .join(counts, "rule_ord", "left")
        .fillna(0, ["text_count", "note_count"])
    )
