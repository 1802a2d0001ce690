"""Group near-duplicate embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots in order, so similar vectors share most of their pivots.
Posting lists are keyed by pivot pair to keep them short; a list per pivot would grow with the corpus.
Vectors in the same list that share enough pivots become candidate pairs, which are verified by cosine
similarity. False negatives are possible but rare, and pairs below the threshold are never linked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.corpus import (
    Workspace,
    deduplicate_contents,
    nest_input_columns,
    unnest_input_columns,
)
from ringledger.llm.graph import find_local_components, assign_components
from ringledger.llm.tasks import Columns, map_batches, map_groups, concat_columns
from ringledger.operators.skew import skew_join_with_counts

_PIVOTS_PER_SQRT_VECTORS = 8
_PIVOT_ASSIGNMENT_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index parameters. Increasing ``posted`` or decreasing ``shared`` raises both recall and cost.

    Pivots are drawn from a sample that grows with the square root of the vector count, up to ``max_pivots``.
    A candidate is dropped if its cosine similarity to an earlier pivot is at least ``max_pivot_cosine``,
    because multiple pivots within a cluster would fragment it. Each vector stores its ``nearest`` pivots
    and is indexed under every pair of the first ``posted``. Posting lists longer than ``tile_vectors``
    are split into tiles, and every tile is compared.
    """

    nearest: int = 10
    posted: int = 6
    shared: int = 3
    max_pivots: int = 16_384
    max_pivot_cosine: float = 0.8
    tile_vectors: int = 512


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link rows with equal ``within`` columns and an ``embedding`` cosine similarity of at least ``threshold``.

    Adds ``n_links`` (number of directly linked rows), ``component_id`` (minimum ``vec_id`` in the connected
    component) and ``kept`` (whether the row has that id). A row is never linked if a ``within`` column is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite value. Vectors with
    different dimensions are never linked. Duplicate rows are linked to each other, and ``component_id``
    is null only if every id in the component is null.
    """
    vector = F.col("embedding").cast("array<double>")
    is_usable = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    for name in within:
        is_usable &= F.isnotnull(name)
    input_df = nest_input_columns(
        embeddings,
        vec_id=F.col("vec_id").cast("bigint"),
        content=F.when(is_usable, vector),
        space=F.xxhash64(F.array_size(vector), *within),
    ).withColumn(
        "digest",
        F.array(*[F.xxhash64(F.lit(seed), "space", "content") for seed in range(2)]),
    )

    with Workspace(embeddings.sparkSession) as workspace:
        vectors_df, metrics = workspace.save_and_measure(
            deduplicate_contents(
                input_df,
                F.min("vec_id").alias("first_id"),
                F.min("space").alias("space"),
            ),
            usable=F.count("content"),
        )
        usable_df = vectors_df.filter(F.isnotnull("content")).select(
            "node", "uses", "space", "content"
        )
        indexed_df = workspace.save(
            _assign_nearest_pivots(
                usable_df, _choose_pivots(usable_df, metrics["usable"], index), index
            )
        )
        linked_df = workspace.save(
            _link_similar_vectors(
                _build_tiles(indexed_df, index, workspace), threshold, index
            )
        )

        link_counts_df = linked_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        nodes_df = (
            vectors_df.drop("content", "space")
            .join(link_counts_df, "node", "left")
            .fillna(0, "partners")
        )
        edges_df = linked_df.select("low", F.col("node").alias("high")).filter(
            F.col("low") < F.col("high")
        )
        components_df = assign_components(nodes_df, edges_df, workspace)
        input_df = input_df.withColumn("is_usable", F.isnotnull("content")).drop(
            "content"
        )
        components_df = skew_join_with_counts(
            input_df,
            components_df,
            ["digest"],
            "uses",
            Workspace(embeddings.sparkSession),
        )

    component_id = F.when(F.col("is_usable"), F.col("component_id")).otherwise(
        F.col("vec_id")
    )
    n_links = F.when(
        F.col("is_usable"), F.col("partners") + F.col("uses") - 1
    ).otherwise(0)
    return unnest_input_columns(
        components_df,
        n_links=n_links,
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("vec_id")),
    )


def _choose_pivots(
    vectors_df: DataFrame, num_vectors: int, index: PivotIndex
) -> np.ndarray:
    sample_size = min(_PIVOTS_PER_SQRT_VECTORS * isqrt(num_vectors), index.max_pivots)
    # Pre-filter by hash so that each task does not send a full sample to the global limit.
    sampled_df = vectors_df.filter(
        F.pmod(F.xxhash64("content"), F.lit(max(num_vectors, 1))) < 2 * sample_size + 16
    )
    sample = (
        sampled_df.select("content")
        .orderBy(F.xxhash64("content"))
        .limit(sample_size)
        .toArrow()["content"]
    )
    candidates = _normalize_vectors(sample.combine_chunks()).astype(np.float32)
    num_pivots = 0
    for candidate in candidates:
        if (candidates[:num_pivots] @ candidate < index.max_pivot_cosine).all():
            candidates[num_pivots] = candidate
            num_pivots += 1
    return candidates[:num_pivots]


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one L2-normalized vector per row, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_nearest_pivots(
    vectors_df: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add ``pivots``, the nearest pivot indices in order. Zero vectors pad the pivot set in case it is too small."""
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(
        np.pad(pivots, [(0, index.nearest), (0, 0)])
    )

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        unit_vectors = _normalize_vectors(batch["content"]).astype(np.float32)
        num_dims = min(unit_vectors.shape[1], broadcast_pivots.value.shape[1])
        distances = -unit_vectors[:, :num_dims] @ broadcast_pivots.value[:, :num_dims].T
        nearest = np.empty((len(batch), index.nearest), np.int32)
        for rank in range(index.nearest):
            nearest[:, rank] = distances.argmin(axis=1)
            distances[np.arange(len(batch)), nearest[:, rank]] = np.inf
        return *batch.columns, list(nearest)

    schema = "node bigint, uses bigint, space bigint, content array<double>, pivots array<int>"
    return map_batches(vectors_df, assign_batch, schema, _PIVOT_ASSIGNMENT_BATCH_BYTES)


def _build_tiles(
    indexed_df: DataFrame, index: PivotIndex, workspace: Workspace
) -> DataFrame:
    """Split posting lists with more than one entry into slices, and build a tile for each pair of slices."""
    top_pivots = [F.col("pivots")[rank] for rank in range(index.posted)]
    pairs = [
        F.struct(F.least(*pair).alias("lower"), F.greatest(*pair).alias("upper"))
        for pair in combinations(top_pivots, 2)
    ]
    postings_df = indexed_df.select("node", "space", F.inline(F.array(*pairs)))
    postings_df = postings_df.select(
        "node", "upper", F.xxhash64("space", "lower", "upper").alias("list")
    )
    list_sizes_df = (
        postings_df.groupBy("list")
        .agg(F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    num_slices = F.ceil(F.col("entries") / index.tile_vectors)
    return (
        skew_join_with_counts(
            postings_df, list_sizes_df, ["list"], "entries", workspace
        )
        .join(indexed_df.drop("space"), "node")
        .withColumn("slice", F.pmod(F.xxhash64("node"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumns(
            {"row": F.least("slice", "other"), "column": F.greatest("slice", "other")}
        )
    )


def _link_similar_vectors(
    tiles_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Compare the vectors in each tile and return one row per tile and linked ``node``.

    ``partners`` is the number of input rows represented by the node's neighbours in the tile, and ``low``
    is the minimum node id in its local connected component.
    """

    def compare_tiles(batch: pa.RecordBatch, groups: list[slice]) -> Columns:
        unit_vectors = _normalize_vectors(batch["content"])
        pivots = batch["pivots"].flatten().to_numpy().reshape(len(batch), -1)
        nodes, row_counts, upper_pivots, slices, other_slices = map(
            np.asarray, batch.select(["node", "uses", "upper", "slice", "other"])
        )
        results = []
        for group in groups:
            indices = group.start + nodes[group].argsort()
            is_link = (
                slices[indices, None] == other_slices[indices]
            ) & _find_candidate_pairs(pivots[indices], upper_pivots[group.start], index)
            is_link = np.triu(
                is_link
                & (unit_vectors[indices] @ unit_vectors[indices].T >= threshold),
                1,
            )
            if is_link.any():
                link_counts = (is_link | is_link.T) @ row_counts[indices]
                roots = indices[find_local_components(len(indices), *is_link.nonzero())]
                results.append(
                    [
                        column[link_counts > 0]
                        for column in (nodes[indices], link_counts, nodes[roots])
                    ]
                )
        return concat_columns(results, 3)

    return map_groups(
        tiles_df,
        ["list", "row", "column"],
        compare_tiles,
        "node bigint, partners bigint, low bigint",
    )


def _find_candidate_pairs(
    pivots: np.ndarray, upper_pivot: int, index: PivotIndex
) -> np.ndarray:
    """Return a mask of the vector pairs in a posting list that share enough pivots.

    To avoid double counting, a pair is a candidate only in the list of its two lowest shared posted pivots.
    """
    unique_pivots, inverse = np.unique(pivots, return_inverse=True)
    ranks = np.full((len(pivots), len(unique_pivots)), index.nearest, np.int16)
    np.put_along_axis(
        ranks, inverse.reshape(pivots.shape), np.arange(index.nearest), axis=1
    )
    has_pivot = (ranks < index.nearest).astype(np.float32)
    has_posted_below = (ranks[:, unique_pivots < upper_pivot] < index.posted).astype(
        np.float32
    )
    return (has_pivot @ has_pivot.T >= index.shared) & (
        has_posted_below @ has_posted_below.T == 1
    )
