"""Graph algorithms as iterative joins. Each iteration is materialized; their count is logarithmic in graph size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, the smallest reachable node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Adjacency lists are never collected: each step joins a per-node minimum back to the edges.
    Nodes that have only self-loops are excluded.
    """
    links = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    leaves = links.selectExpr("high AS node", "low AS component")
    return leaves.unionByName(
        links.selectExpr("low AS node", "low AS component").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only larger neighbours or exactly one neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    The join is salted because the smallest node of a large component is a hot key.
    """
    min_neighbours = (
        edges.groupBy(col("high").alias("node"))
        .agg(expr("min(low) AS least"))
        .withColumnRenamed("node", "low")
    )
    return salted_join(edges, min_neighbours, "low", how="left").selectExpr(
        "high", "nvl(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS least"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable ``(source, target)`` pair in a directed graph, with the minimum number of ``hops``.

    Each iteration doubles the path length covered, by joining only the longest known paths to all known paths.
    """
    paths = materialize(edges.selectExpr("source", "target", "1 AS hops").distinct())
    max_hops = 1
    while not paths.filter(f"hops = {max_hops}").isEmpty():
        frontier = paths.filter(f"hops = {max_hops}").selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        candidates = paths.unionByName(frontier.join(suffixes, "via").drop("via"))
        paths = materialize(
            candidates.groupBy("source", "target").agg(expr("min(hops) AS hops"))
        )
        max_hops *= 2
    return paths
