"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node minimum
followed by a join, so adjacency lists are never collected, and a chain of n nodes converges in about
log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from marketloop.operators.joins import lookup_join
from marketloop.sources.scratch import materialize_with_metrics


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted from the result.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges, metrics = materialize_with_metrics(edges.distinct(), moved=count("*"))
    while metrics["moved"]:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and relink its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    relinked = joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
