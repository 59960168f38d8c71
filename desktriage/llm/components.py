"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.scratch import join_aggregate, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the graph with edges ``(a, b)``, omitting each component's root.

    A component is identified by its root, the smallest node. The number of iterations is logarithmic in the component
    size. Each step is a partial aggregation and a join, which Spark can split to handle skew from high-degree nodes.
    """
    directed_edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    edges = store(directed_edges.where("node <> component").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges), "edges")), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("is_target", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_target")) + F.max("is_target")).alias("roles")
    )
    return not role_counts.where("roles > 1").count()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = join_aggregate(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "component"),
        "component",
        "left",
    )
    return joined.select(
        "node", F.coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    endpoints = F.explode(F.array("node", "component")).alias("node")
    new_edges = join_aggregate(edges, _find_min_neighbours(edges), "node").select(
        endpoints, F.col("smallest").alias("component")
    )
    return new_edges.where("node <> component").distinct()
