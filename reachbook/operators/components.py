"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps is logarithmic in the path length, and no step increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from reachbook.operators.skew import lookup_join
from reachbook.storage.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its component.

    ``input_edges`` must have two integer columns. Roots and isolated nodes are omitted.
    """
    edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != root").distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = lookup_join(edges, min_neighbours, ["root"], "node")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"], "root", "inner")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return degrees.filter("tangled").isEmpty()
