"""Graph traversal to arbitrary depth, with an iteration count logarithmic in the depth.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.joins import flag_membership, lookup
from deskmill.tables.scratch import materialize


def find_roots(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``. Both are null for nodes in or descended from a cycle.

    A node is a root if its parent is null, itself or unknown. Each iteration uses pointer jumping
    to advance unresolved nodes to their ancestor's ancestor. Tree depths are contiguous, so if an
    iteration resolves no nodes, all remaining nodes must lead to a cycle.
    """
    edges = materialize(nodes.select(id_col, parent_col))
    flagged_edges = flag_membership(edges, edges, {id_col: parent_col}, "_known")
    is_root = ~F.col("_known") | (F.col(parent_col) == F.col(id_col))
    active_nodes = flagged_edges.select(
        id_col,
        F.when(is_root, F.col(id_col)).otherwise(F.col(parent_col)).alias("root"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("done"),
    )
    resolved_nodes = active_nodes.limit(0)
    while True:
        active_nodes = materialize(active_nodes)
        counts = count_by_condition(active_nodes, done="done")
        all_nodes = resolved_nodes.unionByName(active_nodes)
        if counts["done"] in (0, counts["rows"]):
            return all_nodes.select(
                id_col,
                *(
                    F.when(F.col("done"), F.col(name)).alias(name)
                    for name in ("root", "depth")
                )
            )
        resolved_nodes = resolved_nodes.unionByName(active_nodes.where("done"))
        ancestors = all_nodes.select(
            id_col, F.struct("root", "depth", "done").alias("above")
        )
        active_nodes = lookup(
            active_nodes.where(~F.col("done")), ancestors, {id_col: "root"}, how="inner"
        ).select(
            id_col,
            "above.root",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            "above.done",
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on ``high`` to ``low`` edges, flagging changes in ``moved``."""
    large_star_edges = lookup(edges, _min_neighbours(edges), {"high": "low"}).select(
        "high", F.coalesce("least", "low").alias("low"), filled("least").alias("moved")
    )
    is_min_neighbour = F.col("low") == F.col("least")
    small_star_edges = lookup(
        large_star_edges, _min_neighbours(large_star_edges), ["high"]
    ).select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return small_star_edges.groupBy("high", "low").agg(
        F.bool_or("moved").alias("moved")
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum connected node ID. The minimum nodes are omitted.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and adjacency lists are never collected.
    """
    edges = df.where(F.col(src_col) != F.col(dst_col))
    edges = materialize(
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while True:
        updated_edges = materialize(_run_star_iteration(edges))
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges.toDF("node", "component")
