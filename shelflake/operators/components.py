"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations. A node's neighbours are only
ever aggregated to their minimum, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.operators.joins import MOST_BROADCAST_ROWS, skew_join
from shelflake.session import materialize, materialize_and_measure


def connected_components(edges: DataFrame, *, stored: bool = False) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its component. Roots get no row of their own.

    Each edge connects a `high` id to a smaller `low` id. The edges are read several times, so they are
    materialized first, unless `stored` indicates that they already are.
    """
    edges = edges.select("high", "low")
    if not stored:
        edges = materialize(edges.distinct(), "links")
    # The initial edge count is an upper bound on the size of every minimum-neighbour lookup.
    use_broadcast = edges.count() <= MOST_BROADCAST_ROWS
    while True:
        updated_edges = _small_star(_large_star(edges, use_broadcast), use_broadcast)
        deduplicated = updated_edges.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_and_measure(
            deduplicated, "links", moved=F.max("moved")
        )
        if not metrics["moved"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str, use_broadcast: bool) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return F.broadcast(min_neighbours) if use_broadcast else min_neighbours


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    return skew_join(
        edges, _min_neighbours(edges, "low", use_broadcast), "low", "left"
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return skew_join(
        edges, _min_neighbours(edges, "high", use_broadcast), "high"
    ).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
