"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.llm.skew import salted_join, aggregate_salted, with_salt
from fillscope.scratch import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration shortens paths by a constant factor and is
    materialized in the shared scratch directory.
    """
    edges = store(_canonicalize_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges), "edges")), "edges")
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``other``, dropping self-loops and duplicates."""
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    return edges.toDF("a", "b").filter("a != b").select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(F.count("*"), F.min("other"))
    return (
        degrees.toDF("node", "degree", "least")
        .filter("degree > 1 AND least < node")
        .count()
        == 0
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    edges = with_salt(edges, "other")
    return salted_join(
        edges, aggregate_salted(edges, ["node"], {"least": F.min("other")}), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return _canonicalize_edges(
        larger_neighbours.select("other", F.least("node", "least"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(_with_min_neighbour(edges).select(source, "least"))
