"""Group near duplicates by computing connected components over edges between distinct contents."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.corpus import Workspace
from ringledger.llm.tasks import Columns, map_groups
from ringledger.operators.components import connected_components
from ringledger.operators.skew import skew_join_with_counts

_EDGES_PER_TASK = 500_000


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the component ``root`` of each ``node`` in the materialized edges (``low`` < ``high``).

    Each task first contracts its partition of the edges to star graphs, so the joins traverse fewer, shorter paths.
    """

    def contract_to_stars(batch: pa.RecordBatch, _: list[slice]) -> Columns:
        nodes, endpoints = np.unique(
            np.concatenate([batch["low"], batch["high"]]), return_inverse=True
        )
        roots = nodes[find_local_components(len(nodes), *endpoints.reshape(2, -1))]
        return roots[roots != nodes], nodes[roots != nodes]

    partition_id = F.pmod(
        F.xxhash64("high"), F.lit(max(1, ceil(edges.count() / _EDGES_PER_TASK)))
    )
    star_edges = map_groups(
        edges.select("low", "high", partition_id.alias("share")),
        ["share"],
        contract_to_stars,
        "low long, high long",
    )
    return connected_components(star_edges, workspace)


def assign_components(
    contents: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign each content row (``node``, ``first_id``) to its connected component.

    Adds the component's ``root``, its size as ``members`` and its smallest id as ``component_id``.
    """
    with_roots = contents.join(
        find_component_roots(edges, workspace), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    with_roots = workspace.save(with_roots)
    component_stats = with_roots.groupBy("root").agg(
        F.count("*").alias("members"), F.min("first_id").alias("lowest_id")
    )
    with_stats = skew_join_with_counts(
        with_roots,
        component_stats.filter(F.col("members") > 1),
        ["root"],
        "members",
        workspace,
        "left",
    )
    component_id = F.coalesce("lowest_id", "first_id")
    return (
        with_stats.withColumn("component_id", component_id)
        .fillna(1, "members")
        .drop("lowest_id")
    )
