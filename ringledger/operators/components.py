"""Connected components of ids that are transitively linked by shared attributes.

Each join has a unique key on one side, and skewed keys are salted on the other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.sorting import prepend_hash_key
from ringledger.operators.running import rows_per_slice
from ringledger.operators.skew import skew_join, skew_join_with_counts
from ringledger.scratch import Scratch

_HOPS_PER_PASS = 4


def build_edges(
    df: DataFrame, id_col: str, attributes: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Build edges (``low``, ``high``) between ids that match on all attributes. Nulls never match.

    Each id is linked only to the minimum id of its group, so the edge count never exceeds the row count.
    """
    groups_df = (
        df.groupBy(*prepend_hash_key(*attributes))
        .agg(
            F.min(id_col).alias("low"),
            F.max(id_col).alias("highest"),
            F.count("*").alias("_uses"),
        )
        .filter(F.col("low") < F.col("highest"))
        .select(*attributes, "low", "_uses")
    )
    joined_df = skew_join_with_counts(df, groups_df, attributes, "_uses", scratch)
    return joined_df.select("low", F.col(id_col).alias("high")).filter(
        F.col("low") < F.col("high")
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in the edges (``low`` < ``high``) to its ``root``, the minimum node in its component.

    Each iteration links nodes to their lowest neighbour and contracts the resulting trees to their roots.
    Every two iterations at least halve the number of nodes with an edge, regardless of path length.
    """
    forests = []
    edges, stats = scratch.save_and_measure(edges, edges=F.count("*"))
    while stats["edges"] or not forests:
        pointers = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        forests.append(_compress_paths(pointers, scratch))
        contracted_edges = edges
        for endpoint in ("low", "high"):
            contracted_edges = _follow_pointers(
                contracted_edges, stats["edges"], endpoint, forests[-1], scratch
            )
        cross_tree_edges = (
            contracted_edges.filter(F.col("low") != F.col("high"))
            .select(
                F.least("low", "high").alias("low"),
                F.greatest("low", "high").alias("high"),
            )
            .distinct()
        )
        edges, stats = scratch.save_and_measure(cross_tree_edges, edges=F.count("*"))

    components = forests[0]
    for forest in forests[1:]:
        components = components.unionByName(forest)
    if len(forests) > 1:
        components = _compress_paths(components, scratch)
    return components.unionByName(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def _follow_pointers(
    df: DataFrame, row_count: int, node_col: str, pointers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if any, and flag the updated rows in ``moved``."""
    parents_df = pointers.select(
        F.col("node").alias(node_col), F.col("root").alias("_next")
    )
    updates = {node_col: F.coalesce("_next", node_col), "moved": F.isnotnull("_next")}
    if row_count > rows_per_slice(df.sparkSession, row_count):
        joined_df = skew_join(scratch.save(df), parents_df, [node_col], scratch, "left")
    else:
        joined_df = df.join(parents_df, node_col, "left")
    return joined_df.withColumns(updates).drop("_next")


def _compress_paths(pointers: DataFrame, scratch: Scratch) -> DataFrame:
    """Link every node directly to its root by pointer jumping. Each pass divides tree depth by a constant factor."""
    pointers, initial_stats = scratch.save_and_measure(pointers, nodes=F.count("*"))
    while True:
        next_pointers = pointers
        for _ in range(_HOPS_PER_PASS):
            next_pointers = _follow_pointers(
                next_pointers, initial_stats["nodes"], "root", pointers, scratch
            )
        pointers, stats = scratch.save_and_measure(
            next_pointers, moving=F.count_if("moved")
        )
        if not stats["moving"]:
            return pointers.select("node", "root")
