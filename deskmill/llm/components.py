"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node min
aggregation and a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import store
from deskmill.operators.joins import lookup


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest reachable node as its ``component``.

    ``links`` has ``left_id`` and ``right_id``. Self-loops, null endpoints, duplicates and edge direction are ignored.
    """
    endpoints = F.greatest("left_id", "right_id").alias("high"), F.least(
        "left_id", "right_id"
    ).alias("low")
    edges = store(
        links.where(F.col("left_id") != F.col("right_id")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return lookup(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least"),
        [join_key],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return _with_min_neighbour(edges, "high").select(
        high.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of exactly one centre."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("is_leaf") + F.max(1 - F.col("is_leaf"))).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).count() == 0
