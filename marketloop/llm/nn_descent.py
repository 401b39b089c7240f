"""Build a vector similarity graph with NN-descent (Dong, Charikar and Li, 2011).

Vectors are only compared within *comparison groups* (the ``meeting`` column): small sets shuffled to a single task.
The initial groups are the leaves of random hyperplane trees. After that, each node forms a group with its forward and
reverse neighbours, which compares neighbours of neighbours while shuffling a vector once per group rather than once
per pair. A group is recomputed only if it gains a member, so later passes shuffle vectors only where the graph changed.

An isolated pair can only be found by the trees. A hyperplane through the origin separates two vectors with probability
angle / pi (Charikar, 2002), so the number of trees in each block is derived from their depth.

A neighbour list is saturated once half of its entries reach the threshold, at which point its capacity doubles. This
ensures that no discovered link is dropped and leaves room for below-threshold candidates that lead to more links. Nodes
in a dense region have nearly identical long lists, so each pass selects a few of them to form groups from their full
lists; the others use only their nearest neighbours.

The *core* of a large cluster consists of the members within the threshold angle of its mean. They are known to be
connected, so the links among them are counted without being materialized. Members within half that angle are all linked
to each other and need no comparison; the rest are counted tile by tile. Each core forms one comparison group with all
nodes that have a core member as a neighbour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketloop.llm.contraction import find_connected_components
from marketloop.llm.recall_audit import RecallAudit
from marketloop.llm.steps import apply_arrow_udf, materialize_with_metrics, stored
from marketloop.llm.vector_tasks import (
    TREE_DEPTH,
    link_counts,
    paired_cosines,
    plane_sides,
    proposals,
)
from marketloop.operators.joins import lookup_join
from marketloop.sources.datasets import create_local_df

EDGES = "node long, other long, cosine double"
LINK_COUNTS = "node long, links long, linked_copies long"
CORES = f"{LINK_COUNTS}, core long"

# Prevents rounding errors from admitting a borderline vector to a core's fully connected (tight) region.
CORE_MARGIN = 1e-9

# Build at least this many trees, even if shallow, to seed the neighbour lists with below-threshold candidates.
MIN_TREES = 8

# The tree count only just meets the target recall, so allow for sampling error in the synthetic-pair estimate.
STANDARD_ERRORS = 3


class SimilarityLinks(NamedTuple):
    """Search result: ``pairs`` (``node``, ``other``, ``cosine``) in both directions, and the audited ``recall``.

    ``pairs`` excludes links within a ``core``. For each core ``node``, ``cores`` holds the number of those ``links``
    and the total ``linked_copies`` of the linked nodes. A core is identified by a node of its component.
    """

    pairs: DataFrame
    cores: DataFrame
    recall: float


@dataclass(frozen=True)
class NNDescent:
    """Configurable search for all pairs with a cosine similarity of at least ``threshold``.

    Each attempt builds new trees and refines the graph until a pass adds less than ``settled_share`` of the links.
    Unless ``trees`` sets the tree count, a pair at the threshold shares a leaf with probability ``min_recall``.
    ``audit_size`` nodes, plus as many non-core nodes, are compared with all others by brute force. If fewer than
    ``audit_linked`` of the latter have a link, synthetic pairs are also used; see :mod:`marketloop.llm.recall_audit`.
    While recall is below ``min_recall``, the search retries with twice as many trees. If the last attempt falls short
    and ``finish_exactly`` is set, every block with multiple leaves is compared exhaustively, tile by tile.
    The initial trees give a node up to ``cluster_size`` links each, and clusters larger than that get a core.
    """

    threshold: float
    neighbours: int = 8
    trees: int | None = None
    leaf_size: int = 128
    cluster_size: int = 64
    tile_size: int = 512
    settled_share: float = 0.001
    max_passes: int = 10
    audit_size: int = 2000
    audit_linked: int = 200
    min_recall: float = 0.98
    max_attempts: int = 5
    finish_exactly: bool = True

    def links(self, nodes: DataFrame) -> SimilarityLinks:
        """Find similar pairs in a materialized table of distinct ``node``, ``block``, ``vector`` and ``copies`` rows.

        Vectors must be finite and non-zero. They are compared only within a block, where they must share a dimension.
        """
        graph, cores = (
            create_local_df(nodes.sparkSession, [], schema)
            for schema in (f"{EDGES}, place int", CORES)
        )
        forests, metrics = materialize_with_metrics(
            self._forests(nodes), trees=F.max("trees")
        )
        if not metrics["rows"]:
            return SimilarityLinks(graph.drop("place"), cores, 1.0)

        # Compare oversized leaves only within parts until the cores are known, which skips most of a cluster's tiles.
        leaves = stored(_assign_tree_leaves(nodes, forests, metrics["trees"], 0))
        parts = self._in_parts(leaves.withColumn("at_home", lit(False)))
        groups = parts.select(
            xxhash64("meeting", "part").alias("meeting"), "node", "part"
        )
        graph, link_count = self._refined(
            graph, nodes, cores, groups, self.cluster_size
        )
        cores = self._cores(graph, nodes) if link_count else cores
        graph = _join_cores(graph, cores)
        oversized, oversized_metrics = materialize_with_metrics(
            leaves.groupBy("meeting").count().filter(col("count") > self.tile_size)
        )
        if oversized_metrics["rows"]:
            groups = self._whole_leaves(
                lookup_join(leaves, oversized.select("meeting"), "meeting"), cores
            )
            graph, link_count = self._refined(graph, nodes, cores, groups)

        audit = RecallAudit.draw(nodes, cores, forests, self.threshold, self.audit_size)
        previous_groups = None
        for attempt in range(self.max_attempts):
            if attempt:
                groups = self._whole_leaves(
                    _assign_tree_leaves(nodes, forests, metrics["trees"], attempt),
                    cores,
                )
                graph, link_count = self._refined(graph, nodes, cores, groups)
            for pass_index in range(
                attempt * self.max_passes, (attempt + 1) * self.max_passes
            ):
                current_groups = stored(self._neighbourhoods(graph, cores, pass_index))
                groups = with_newcomers(current_groups, previous_groups)
                previous_groups = current_groups
                previous_count = link_count
                graph, link_count = self._refined(graph, nodes, cores, groups)
                if link_count - previous_count <= self.settled_share * link_count:
                    break
            recall, meets_target = self._audited(audit, graph, cores, attempt + 1)
            if meets_target:
                break
        if not meets_target and self.finish_exactly:
            multi_leaf_blocks = lookup_join(
                nodes, forests.filter("depth > 0"), "block"
            ).selectExpr("block AS meeting", "node")
            graph, _ = self._refined(
                graph, nodes, cores, self._whole_leaves(multi_leaf_blocks, cores)
            )
            recall = audit.recall(self._pairs(graph), cores)
        return SimilarityLinks(self._pairs(graph), cores, recall)

    def _pairs(self, graph: DataFrame) -> DataFrame:
        links = graph.filter(col("cosine") >= self.threshold).filter(
            "nvl(core <> other_core, true)"
        )
        return links.select("node", "other", "cosine")

    def _audited(
        self, audit: RecallAudit, graph: DataFrame, cores: DataFrame, attempts: int
    ) -> tuple[float, bool]:
        """Return the current recall estimate and whether it meets ``min_recall``, allowing for sampling error."""
        recall = audit.recall(self._pairs(graph), cores)
        links_are_rare = len(audit.outside) < self.audit_linked
        synthetic_recall, std_error = (
            audit.planted_recall(self.threshold, attempts)
            if links_are_rare
            else (1.0, 0.0)
        )
        return (
            min(recall, synthetic_recall),
            min(recall, synthetic_recall + STANDARD_ERRORS * std_error)
            >= self.min_recall,
        )

    def _cores(self, graph: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the members of each large cluster within the threshold angle of its mean, with their link counts."""
        roots = find_connected_components(
            graph.filter(col("cosine") >= self.threshold).select("node", "other")
        )
        large_clusters, metrics = materialize_with_metrics(
            roots.groupBy("root")
            .count()
            .filter(col("count") >= self.cluster_size)
            .select("root")
        )
        if not metrics["rows"]:
            return create_local_df(nodes.sparkSession, [], CORES)
        members = stored(
            roots.join(large_clusters, "root")
            .union(large_clusters.select("root", "root"))
            .join(nodes, "node")
        )
        axis_means = (
            members.select("root", posexplode("vector"))
            .groupBy("root", "pos")
            .agg(avg("col").alias("col"))
        )
        means = axis_means.groupBy("root").agg(
            sort_array(collect_list(struct("pos", "col")))["col"].alias("mean")
        )
        cosine_to_mean = arrow_udf(paired_cosines, "double")("vector", "mean")
        scored = lookup_join(members, means, "root").withColumns(
            {"core": col("root"), "closeness": cosine_to_mean}
        )
        is_tight = (
            col("closeness") >= math.cos(math.acos(self.threshold) / 2) + CORE_MARGIN
        )
        core_members = scored.filter(col("closeness") >= self.threshold)
        return self._with_inner_links(
            stored(
                core_members.select(
                    "node", "core", is_tight.alias("tight"), "copies", "vector"
                )
            )
        )

    def _with_inner_links(self, members: DataFrame) -> DataFrame:
        """Count each member's links within its core. Each tile emits one row per member, regardless of link count."""
        tight_members = members.filter("tight").drop("vector")
        sizes = tight_members.groupBy("core").agg(
            count("*").alias("size"), F.sum("copies").alias("total")
        )
        implied_counts = lookup_join(tight_members, sizes, "core").selectExpr(
            "node", "size - 1", "total - copies"
        )
        tiles = self._in_tiles(
            members.selectExpr("core AS meeting", "node", "tight AS at_home")
        )
        partitioned = _partition_by_group(
            tiles.join(members.select("node", "copies", "vector"), "node")
        )
        partial_counts = partitioned.mapInArrow(
            partial(link_counts, self.threshold), LINK_COUNTS
        ).union(implied_counts)
        totals = (
            partial_counts.groupBy("node")
            .sum("links", "linked_copies")
            .toDF(*partial_counts.columns)
        )
        return stored(totals.join(members.select("node", "core"), "node"))

    def _forests(self, nodes: DataFrame) -> DataFrame:
        """Return each block's node ``count``, tree ``depth`` and number of ``trees``.

        A block becomes a single leaf if its trees would send a vector to more groups than all-pairs tiling would.
        """
        depth = greatest(ceil(log2(col("count") / self.leaf_size)), lit(0)).cast("int")
        num_trees = lit(self.trees)
        is_single_leaf = depth == 0
        if self.trees is None:
            num_trees = lit(
                [self._trees_needed(num_planes) for num_planes in range(TREE_DEPTH + 1)]
            )[depth]
            is_single_leaf |= num_trees > greatest(
                col("count") / self.tile_size, lit(MIN_TREES)
            )
        forest_columns = {
            "depth": when(is_single_leaf, 0).otherwise(depth),
            "trees": when(is_single_leaf, 1).otherwise(ceil(num_trees)),
        }
        return nodes.groupBy("block").count().withColumns(forest_columns)

    def _trees_needed(self, depth: int) -> float:
        """Return the tree count at which a pair at the threshold shares a leaf with probability >= ``min_recall``."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** depth
        if collision_prob >= self.min_recall:
            return float(MIN_TREES)
        if self.min_recall >= 1 or not collision_prob:
            return math.inf
        return max(
            math.log1p(-self.min_recall) / math.log1p(-collision_prob), float(MIN_TREES)
        )

    def _whole_leaves(self, leaves: DataFrame, cores: DataFrame) -> DataFrame:
        """Build tiles covering every pair of nodes in a leaf, except pairs within the leaf's largest core."""
        with_cores = stored(leaves.join(cores.select("node", "core"), "node", "left"))
        core_sizes = (
            with_cores.filter("core IS NOT NULL").groupBy("meeting", "core").count()
        )
        largest_cores = core_sizes.groupBy("meeting").agg(
            max_by("core", struct("count", "core")).alias("host")
        )
        with_largest_core = lookup_join(with_cores, largest_cores, "meeting", "left")
        groups = with_largest_core.selectExpr(
            "meeting", "node", "nvl(core = host, false) AS at_home"
        )
        return self._in_tiles(groups).drop("opposite")

    def _neighbourhoods(
        self, graph: DataFrame, cores: DataFrame, seed: int
    ) -> DataFrame:
        """Group each node or core with its neighbours. Large groups are split into one tile per pair of parts."""
        non_core_edges = graph.filter("core IS NULL AND other_core IS NULL")
        is_nearest = col("place") <= self.neighbours
        random_neighbour = min_by("other", xxhash64("other", lit(seed)))
        votes = (
            non_core_edges.filter(col("cosine") >= self.threshold)
            .groupBy("node")
            .agg(F.max("place"), random_neighbour)
        )
        saturated = votes.toDF("voter", "links", "node").filter(
            2 * col("links") >= self.neighbours
        )
        extended_groups = lookup_join(
            non_core_edges.filter(~is_nearest),
            saturated.select("node").distinct(),
            "node",
        ).select("node", "other")
        endpoints = explode(array("node", "other"))
        nearest_groups = (
            non_core_edges.filter(is_nearest)
            .withColumn("meeting", endpoints)
            .select("meeting", endpoints.alias("node"))
        )

        is_in_range = col("cosine") >= math.cos(
            min(3 * math.acos(self.threshold), math.pi)
        )
        edges_to_cores = graph.filter(is_in_range).filter(
            "other_core IS NOT NULL AND NOT core <=> other_core"
        )
        neighbour_rows = (
            nearest_groups.union(extended_groups)
            .union(edges_to_cores.select(xxhash64("other_core"), "node"))
            .distinct()
        )
        core_rows = cores.selectExpr("xxhash64(core)", "node", "true")
        return self._in_tiles(
            neighbour_rows.withColumn("at_home", lit(False)).union(core_rows)
        ).drop("opposite")

    def _in_tiles(self, groups: DataFrame) -> DataFrame:
        """Expand each group into tiles, each of which pairs a node's ``part`` with an ``opposite`` part."""
        tiled = (
            self._in_parts(groups)
            .filter("met > 0")
            .selectExpr("*", "explode(sequence(0, met - 1)) AS opposite")
        )
        tile_id = xxhash64(
            "meeting", least("part", "opposite"), greatest("part", "opposite")
        )
        return tiled.select(tile_id.alias("meeting"), "node", "part", "opposite")

    def _in_parts(self, groups: DataFrame) -> DataFrame:
        """Hash each group into parts of about ``tile_size``; ``met`` is the number of parts a node is compared with.

        Members of the group's own core (``at_home``) fill the last parts and are compared only with the other parts.
        """
        part_counts = groups.groupBy("meeting").agg(
            expr(f"int(ceil(count_if(NOT at_home) / {self.tile_size})) AS parts"),
            expr(f"int(ceil(count_if(at_home) / {self.tile_size})) AS home_parts"),
        )
        with_part_counts = lookup_join(
            groups, part_counts.filter("parts > 1 OR home_parts > 0"), "meeting", "left"
        )
        return with_part_counts.fillna({"parts": 1, "home_parts": 0}).selectExpr(
            "meeting",
            "node",
            "if(at_home, parts, 0) + pmod(hash(meeting, node), if(at_home, home_parts, parts)) AS part",
            "parts + if(at_home, 0, home_parts) AS met",
        )

    def _refined(
        self,
        graph: DataFrame,
        nodes: DataFrame,
        cores: DataFrame,
        groups: DataFrame,
        max_initial_links: int | None = None,
    ) -> tuple[DataFrame, int]:
        """Merge each group's candidate edges into the neighbour lists, and return the graph and its link count."""
        cutoffs = graph.filter(col("place") == self.neighbours).select(
            "node", col("cosine").alias("bar")
        )
        with_cutoffs = nodes.select("node", "vector").join(cutoffs, "node", "left")
        node_attributes = with_cutoffs.join(
            cores.select("node", "core"), "node", "left"
        )
        partitioned = _partition_by_group(
            groups.join(node_attributes, "node").withColumn(
                "core", coalesce("core", xxhash64("node"))
            )
        )
        candidates = partitioned.mapInArrow(
            partial(proposals, self.threshold, self.neighbours, max_initial_links),
            EDGES,
        )
        pairs = candidates.union(graph.select(candidates.columns)).groupBy(
            "node", "other"
        )
        edges = pairs.agg(F.max("cosine").alias("cosine"))
        is_link = col("cosine") >= self.threshold
        rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
        running_link_count = count_if(is_link).over(
            rank_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        doublings = greatest(
            ceil(log2((2 * running_link_count + 1) / self.neighbours)), lit(0)
        )
        ranked = edges.withColumns(
            {
                "place": row_number().over(rank_window),
                "room": self.neighbours * 2**doublings,
            }
        )
        graph, metrics = materialize_with_metrics(
            _join_cores(ranked.filter("place <= room"), cores), links=count_if(is_link)
        )
        return graph, metrics["links"]


def with_newcomers(groups: DataFrame, met: DataFrame | None) -> DataFrame:
    """Keep the groups that gained a member since the previous pass (``met``); the rest were already compared."""
    if met is None:
        return groups
    changed = (
        groups.join(met, ["meeting", "node", "part"], "left_anti")
        .select("meeting")
        .distinct()
    )
    return groups.join(changed, "meeting", "left_semi")


def _assign_tree_leaves(
    nodes: DataFrame, forests: DataFrame, max_trees: int, attempt: int
) -> DataFrame:
    """Group nodes that lie on the same sides of random hyperplanes. Each attempt doubles a block's tree count."""
    hyperplane_bits = apply_arrow_udf(
        partial(plane_sides, max_trees << attempt, attempt),
        "array<long>",
        col("vector"),
    )
    with_forests = lookup_join(nodes, forests, "block")
    paths = with_forests.select(
        "node",
        "block",
        "depth",
        "trees",
        posexplode(hyperplane_bits).alias("tree", "sides"),
    )
    leaf_expr = (
        f"xxhash64(block, tree, shiftright(sides, {TREE_DEPTH} - depth)) AS meeting"
    )
    return paths.filter(
        f"tree < if(depth > 0, shiftleft(trees, {attempt}), 1)"
    ).selectExpr(leaf_expr, "node")


def _partition_by_group(groups: DataFrame) -> DataFrame:
    return groups.repartition("meeting").sortWithinPartitions("meeting", "node")


def _join_cores(graph: DataFrame, cores: DataFrame) -> DataFrame:
    edges = graph.select("node", "other", "cosine", "place")
    cores = cores.select("node", "core")
    return edges.join(cores, "node", "left").join(
        cores.toDF("other", "other_core"), "other", "left"
    )
