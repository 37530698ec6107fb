"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelfold.operators.joins import lookup_join
from reelfold.storage.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`high` > `low`) to one edge from each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths shrink geometrically and the edge count never grows.
    """
    with Workspace() as workspace:
        edges = workspace.store(edges.distinct())
        while not _is_star_forest(edges):
            edges = workspace.replace(edges, _small_star(_large_star(edges)))
        return workspace.keep(edges)


def _get_min_neighbors(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbor, if it is smaller."""
    joined = lookup_join(edges, _get_min_neighbors(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _get_min_neighbors(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1").alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()
