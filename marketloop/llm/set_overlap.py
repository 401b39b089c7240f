"""Exact Jaccard similarity joins on sets, each represented as a ``node`` with an array of distinct ``items``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from marketloop.llm.contraction import find_connected_components
from marketloop.llm.steps import prepare_id_lookup, materialize_with_metrics, stored
from marketloop.operators.joins import lookup_join
from marketloop.operators.ordering import top_n_per_group

# Verifying up to this many candidate pairs is cheaper than running another pass to prune them.
FEW_PAIRS = 1_000_000

# The number of pivots per item grows by this factor with each pass.
PIVOT_GROWTH = 8

# A set that appears in more pairs than this is a skewed key and gets one salt per this many pairs.
PAIRS_PER_SALT = 5_000


def similar_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose sets have a Jaccard similarity of at least ``min_percent``."""
    pairs, metrics = materialize_with_metrics(pairs)
    salt_counts = (
        compute_salt_counts(pairs) if metrics["rows"] > PAIRS_PER_SALT else None
    )
    with_items = join_set_items(
        join_set_items(pairs, "other", sets.toDF("other", "other_items"), salt_counts),
        "node",
        sets,
        salt_counts,
    )
    intersection_size = size(array_intersect("items", "other_items")).cast("long")
    total_size = size("items").cast("long") + size("other_items")
    return with_items.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("node", "other")


def compute_salt_counts(pairs: DataFrame) -> DataFrame:
    """Return the ``id`` of each skewed set and the number of ``salts`` to distribute its pairs across."""
    endpoints = pairs.select(explode(array("node", "other")).alias("id"))
    return prepare_id_lookup(
        endpoints.groupBy("id")
        .agg(ceil(count("*") / PAIRS_PER_SALT).alias("salts"))
        .filter("salts > 1")
    )


def join_set_items(
    pairs: DataFrame, end: str, sets: DataFrame, salt_counts: DataFrame | None
) -> DataFrame:
    """Join each pair to its set on the ``end`` column, salting skewed keys according to ``salt_counts``.

    Adaptive query execution would not split these keys: the pair rows are small and only become large after this join.
    """
    if salt_counts is None:
        return pairs.join(sets, end)
    salts_by_key = salt_counts.toDF(end, "salts")
    num_salts = coalesce("salts", lit(1))
    salted_pairs = pairs.join(salts_by_key, end, "left").withColumn(
        "salt", pmod(xxhash64("node", "other"), num_salts)
    )
    replicated_sets = sets.join(salts_by_key, end, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_pairs.drop("salts")
        .join(replicated_sets.drop("salts"), [end, "salt"])
        .drop("salt")
    )


def merge_similar_components(
    roots: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``roots`` updated by linking every similar pair of ``sets``, each of which carries its current ``root``.

    A large, loosely connected group of near-duplicates would still produce too many candidates. In that case, its sets
    are first compared with a growing number of its most representative members (pivots). This merges most of the group,
    and merged sets produce no further candidates among themselves. The final pass compares all remaining candidates, so
    the earlier passes affect the cost but not the result.
    """
    prefix_items = get_prefix_items(sets, min_percent)
    previous_pivots = 0
    while True:
        index_items = prefix_items.filter("size <= reach")
        num_pivots = max(previous_pivots, 1) * PIVOT_GROWTH
        entry_count, estimated_pairs = _estimate_join_cost(prefix_items)
        if not (
            is_last_pass := estimated_pairs <= max(FEW_PAIRS, entry_count * num_pivots)
        ):
            pivots = top_n_per_group(
                index_items, "item", [expr("size - reach"), "node"], num_pivots
            )
            index_items = pivots.filter(col("position") > previous_pivots).drop(
                "position"
            )
        links, metrics = materialize_with_metrics(
            similar_pairs(
                find_cross_component_pairs(prefix_items, index_items),
                sets.drop("root"),
                min_percent,
            )
        )
        roots = (
            find_connected_components(roots.union(links)) if metrics["rows"] else roots
        )
        if is_last_pass:
            return roots
        with_new_roots = (
            prefix_items.drop("root")
            .join(roots, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        prefix_items = stored(with_new_roots.select(prefix_items.columns))
        previous_pivots = num_pivots


def get_prefix_items(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the items that could be a similar pair's rarest common item, with the max partner size (``reach``).

    This is prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With items ordered rarest first, the overlap of two sets is bounded by the items remaining from
    their first common item. Sets that share only a frequent passage therefore never become candidates.
    """
    entries = sets.select(
        "node",
        "root",
        size("items").cast("long").alias("size"),
        explode("items").alias("item"),
    )
    shared_items = (
        entries.groupBy("item").agg(count("*").alias("holders")).filter("holders > 1")
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "item"))
        .cast("long")
    )
    ranked = lookup_join(entries, shared_items, "item").withColumn(
        "remaining", remaining
    )
    prefix_items = ranked.filter(f"100 * remaining >= {min_percent} * size")
    reach_expr = f"{100 + min_percent} * remaining div {min_percent} - size AS reach"
    return stored(prefix_items.selectExpr("item", "node", "root", "size", reach_expr))


def find_cross_component_pairs(
    prefix_items: DataFrame, index_items: DataFrame
) -> DataFrame:
    """Return candidates covering every similar pair with different roots whose smaller set is in ``index_items``.

    Both inputs come from :func:`get_prefix_items`. Each set is first joined to the components that contain one of its
    items, so pairs within a component are never generated.
    """
    smaller_sets = index_items.toDF(
        "item", "other", "other_root", "other_size", "other_reach"
    )
    components = smaller_sets.groupBy("item", "other_root").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = expr("other_size <= least(size, reach) AND size <= other_reach")
    component_matches = lookup_join(prefix_items, components, "item").filter(
        size_filter & (col("root") != col("other_root"))
    )
    pairs = (
        component_matches.drop("other_size", "other_reach")
        .join(smaller_sets, ["item", "other_root"])
        .filter(size_filter)
    )
    return pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _estimate_join_cost(prefix_items: DataFrame) -> tuple[float, float]:
    """Return the number of prefix items and an upper bound on the candidate pairs they generate."""
    component_counts = prefix_items.groupBy("item", "root").agg(
        expr("double(count(*)) AS entries"), expr("count_if(size <= reach) AS hosts")
    )
    item_counts = component_counts.groupBy("item").agg(
        expr("sum(entries) AS entries"),
        expr("sum(entries) * sum(hosts) - sum(entries * hosts) AS pairs"),
    )
    return item_counts.selectExpr("nvl(sum(entries), 0)", "nvl(sum(pairs), 0)").first()
