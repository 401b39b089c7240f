"""Small test corpora and reference implementations. All texts are synthetic and include deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloop.sources.datasets import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two  words",
    "1234 ?! 5",
    "no\xa0break and\x1cother\x85spaces",
    "ÉCOLE école İstanbul STRASSE straße ΟΔΟΣ ǅ",
    "漢字かな한글 👩‍👩‍👧 \x00 � \U0010ffff",
    "it's I'LL '' 's'S",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 301 + " " + "ab" * 200 + " " + "!" * 77,
    "line\r\n\r\nWARC/1.1\r\n\r\n",
]

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = """
    a.b block bucket chars content count digest draw group ids item_id kept matches n_shingles n_tokens node offset
    other part payload place position rank root row rule score shard size slot start training verdict
    blob cluster col distance due findings holder key point pos salt whitened
""".split()


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``num_words`` random words of 2 to 8 characters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for every match of the three base rules that meets the rule's minimum length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with extra conflicting columns. IDs start at 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).coalesce(3)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
