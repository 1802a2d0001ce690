"""Cluster near-duplicate documents with an exact Jaccard join over word shingles, using count-vector R-trees.

1. Deduplicate identical texts and represent each shingle set as a point (see ``count_tree``).
2. Partition the points into cells by prefix filtering, so similar points always share a cell: under a global
   shingle order with common shingles last, the prefixes of two similar sets must overlap.
3. Build an R-tree per cell and keep members whose overlap bound with another member meets the threshold.
4. Fetch texts for those members only, and verify the candidate pairs against the full shingle sets.

Tasks emit only enough edges to span their components, rather than every similar pair. A cell too large for
one task, such as a page with many near duplicates, is first joined in overlapping slices, which connects the
duplicates at linear cost. Only members still outside its largest component are compared with the whole cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ringledger.llm.corpus import (
    Workspace,
    digest,
    deduplicate_contents,
    nest_input_columns,
    unnest_input_columns,
    encode_utf8,
)
from ringledger.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from ringledger.llm.graph import find_component_roots, assign_components
from ringledger.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
    concat_columns,
)
from ringledger.operators.keys import bloom_filter_by_keys
from ringledger.operators.skew import skew_join_with_counts

# Maximum number of common shingles to sort last. The shingle order does not affect the result.
MAX_COMMON_SHINGLES = 200_000
_MIN_BATCH_DOC_FREQUENCY = 3
_COUNTING_BATCH_BYTES = 2**23

# Minimum weight of a set in a slice, which bounds the slice's member count as well as its shingle count.
_MIN_WEIGHT = 512
_SIZE_CLASSES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle length in ``words`` and the inclusive Jaccard ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )

    def shingles(self, content: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
        words = content.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = max(1, min(self.words, len(words)))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = 2**18,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length forms a
    single shingle. Null texts and texts without words match nothing. Duplicate rows are treated like any other
    duplicates, and a null id is used only if the component has no other id. ``slice_shingles`` affects
    performance only.
    """
    clustered = _cluster_documents(documents, similarity, slice_shingles)
    return unnest_input_columns(
        clustered, n_shingles="size", component_id="component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = 2**18,
) -> DataFrame:
    """Keep the row with the smallest id per ``group_near_duplicates`` component, breaking ties by smallest text."""
    min_id_rows = _cluster_documents(documents, similarity, slice_shingles).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    may_tie = (F.col("size") > 0) & ((F.col("uses") > 1) | (F.col("members") > 1))
    deduplicated = (
        min_id_rows.filter(may_tie)
        .groupBy("root")
        .agg(F.min_by("row", "row.text").alias("row"))
    )
    return unnest_input_columns(
        min_id_rows.filter(~may_tie)
        .select("row")
        .unionByName(deduplicated.select("row"))
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, slice_shingles: int
) -> DataFrame:
    rows = nest_input_columns(
        documents,
        doc_id=F.col("doc_id").cast("bigint"),
        content=encode_utf8(),
        digest=digest(encode_utf8()),
    )
    with Workspace(documents.sparkSession) as workspace:
        texts = workspace.save(
            deduplicate_contents(rows, F.min("doc_id").alias("first_id"))
        )
        points = workspace.save(_build_index_points(texts, similarity))
        members, metrics = workspace.save_and_measure(
            _assign_cells(points, slice_shingles, workspace), most=F.max("slices")
        )

        edges = _find_verified_edges(
            _build_overlapping_tiles(members), texts, similarity, workspace
        )
        if (metrics["most"] or 0) > 1:
            tiles = _build_cross_component_tiles(
                members,
                find_component_roots(edges, workspace),
                slice_shingles,
                workspace,
            )
            edges = edges.unionByName(
                _find_verified_edges(tiles, texts, similarity, workspace)
            )

        contents = points.filter("is_own").select(
            "node", "digest", "uses", "first_id", "size"
        )
        clustered = assign_components(contents, edges, workspace)
        clustered = skew_join_with_counts(
            rows.drop("content"),
            clustered,
            ["digest"],
            "uses",
            Workspace(documents.sparkSession),
        )
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return clustered.withColumn("component_id", component_id)


def _find_common_shingles(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Return the sorted hashes and counts of the most common shingles, estimated from per-batch document frequency."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            similarity.shingles(content) for content in batch["content"].to_pylist()
        ]
        hashes, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        return (
            hashes[counts >= _MIN_BATCH_DOC_FREQUENCY],
            counts[counts >= _MIN_BATCH_DOC_FREQUENCY],
        )

    batch_counts = map_batches(
        texts.select("content"),
        count_batch,
        "hash bigint, count bigint",
        _COUNTING_BATCH_BYTES,
    )
    totals = batch_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    common = (
        totals.orderBy(F.desc("count"), "hash")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("hash")
    )
    return np.array(
        [
            np.append(common["hash"], np.iinfo(np.int64).max),
            np.append(common["count"], 0),
        ]
    )


def _build_index_points(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one point per text for each size class that could contain a similar set of equal or smaller size.

    Class c starts at size 4**c, and its count vectors grow in proportion, so the bound is equally tight across classes.
    Two similar sets share at least ``1 + extra_tokens`` prefix tokens in the size class of the smaller set.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, similarity)
    )

    def build_points(content: bytes) -> Iterator[tuple]:
        shingles = similarity.shingles(content)
        size, (hashes, counts) = len(shingles), common_broadcast.value
        positions = hashes.searchsorted(shingles)
        ordered = shingles[
            (counts[positions] * (hashes[positions] == shingles)).argsort(kind="stable")
        ]
        min_overlap = ceil(size * similarity.threshold)
        for size_class in range(_size_class(min_overlap), _size_class(size) + 1):
            extra_tokens = 4**size_class * similarity.threshold // 24
            prefix = ordered[: size - min_overlap + 1 + extra_tokens] ^ size_class
            vector = count_vector(shingles, max(32, 4**size_class // 2))
            yield size, size_class, size_class == _size_class(
                size
            ), extra_tokens, vector.tobytes(), prefix

    def build_batch_points(batch: pa.RecordBatch) -> Columns:
        records = [
            (row_index, *point)
            for row_index, text in enumerate(batch["content"].to_pylist())
            for point in build_points(text)
        ]
        row_indices, *columns = map(list, zip(*records))
        return (
            *batch.select(["node", "digest", "uses", "first_id"])
            .take(row_indices)
            .columns,
            *columns,
        )

    schema = """node bigint, digest binary, uses bigint, first_id bigint, size bigint, size_class int, is_own boolean,
        spare int, vector binary, prefix array<bigint>"""
    points = map_batches(texts, build_batch_points, schema)
    return points.withColumn(
        "point", F.col("node") * _SIZE_CLASSES + F.col("size_class")
    )


def _size_class(size: int) -> int:
    return max(size.bit_length() - 1, 0) // 2


def _assign_cells(
    points: DataFrame, slice_shingles: int, workspace: Workspace
) -> DataFrame:
    """Return the members of each ``cell``, with the number of ``slices`` the cell needs.

    A token's cell is the smallest point id containing it, so the many tokens of near duplicates map to few cells.
    Each point skips its ``spare`` most frequent tokens, which still leaves the rarest token it shares with
    any similar point.
    """
    postings = points.select("point", F.explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("uses"), F.min("point").alias("cell")
    )
    cells_by_point = (
        skew_join_with_counts(
            postings,
            token_stats.filter(F.col("uses") > 1),
            ["token"],
            "uses",
            workspace,
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "token", "cell")))[
                "cell"
            ].alias("cells")
        )
    )
    required_cells = F.slice(
        "cells", 1, F.greatest(F.size("cells") - F.col("spare"), F.lit(0))
    )
    members = workspace.save(
        points.join(cells_by_point, "point").select(
            F.explode(F.array_distinct(required_cells)).alias("cell"),
            *["node", "size", "vector"],
            F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight"),
        )
    )
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("members"), _slice_count(F.sum("weight"), slice_shingles)
    )
    return skew_join_with_counts(
        members, cell_stats.filter(F.col("members") > 1), ["cell"], "members", workspace
    ).drop("members")


def _slice_count(
    weight: Column, slice_shingles: int, output_col: str = "slices"
) -> Column:
    return F.ceil(weight / slice_shingles).alias(output_col)


def _assign_slice(slice_count_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("cell", "node", F.lit(salt)), F.col(slice_count_col))


def _assign_tiles(
    members: DataFrame, row: Column, column: Column, is_query: bool, is_indexed: bool
) -> DataFrame:
    role_flags = [
        F.lit(is_query).alias("is_query"),
        F.lit(is_indexed).alias("is_indexed"),
    ]
    return members.select(
        "cell",
        row.alias("row"),
        column.alias("column"),
        "node",
        "root",
        "size",
        "vector",
        *role_flags,
    )


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice. Members of a large cell are hashed to up to two slices, so they can connect them."""
    slice_id = F.explode(
        F.array_distinct(
            F.array(_assign_slice("slices", 1), _assign_slice("slices", 2))
        )
    )
    return _assign_tiles(
        members.withColumn("root", F.col("node")),
        slice_id,
        F.lit(0),
        is_query=True,
        is_indexed=True,
    )


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, slice_shingles: int, workspace: Workspace
) -> DataFrame:
    """Build tiles that compare members outside a large cell's largest component with all members of that cell."""
    large_cell_members = members.filter(F.col("slices") > 1).join(roots, "node", "left")
    large_cell_members = workspace.save(
        large_cell_members.withColumn("root", F.coalesce("root", "node"))
    )
    cell_stats = (
        large_cell_members.groupBy("cell", "root")
        .agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.sum("members").alias("members"),
            F.max_by("root", "weight").alias("largest"),
            _slice_count(
                F.sum("weight") - F.max("weight"), slice_shingles, "outsider_slices"
            ),
        )
    )
    large_cell_members = skew_join_with_counts(
        large_cell_members, cell_stats, ["cell"], "members", workspace
    ).filter(F.col("outsider_slices") > 0)
    rows, columns = (
        F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        for name in ("outsider_slices", "slices")
    )
    query_members = large_cell_members.filter(F.col("root") != F.col("largest"))
    queries = _assign_tiles(
        query_members,
        _assign_slice("outsider_slices"),
        columns,
        is_query=True,
        is_indexed=False,
    )
    return queries.unionByName(
        _assign_tiles(
            large_cell_members,
            rows,
            _assign_slice("slices"),
            is_query=False,
            is_indexed=True,
        )
    )


def _find_verified_edges(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return materialized edges (``low``, ``high``) connecting every similar (query, indexed) pair in each tile."""
    tile_keys = ["cell", "row", "column"]

    def filter_candidates(batch: pa.RecordBatch, groups: list[slice]) -> Columns:
        is_candidate = np.zeros(len(batch), bool)
        for group in groups:
            for query, candidates in _find_candidates(
                batch[group], similarity.threshold
            ):
                is_candidate[group][query] = is_candidate[group][candidates] = True
        return batch.filter(is_candidate).columns

    def verify_candidates(batch: pa.RecordBatch, groups: list[slice]) -> Columns:
        return concat_columns(
            [_find_spanning_edges(batch[group], similarity) for group in groups], 2
        )

    candidate_rows, metrics = workspace.save_and_measure(
        map_groups(tiles, tile_keys, filter_candidates, tiles.schema.simpleString()),
        rows=F.count("*"),
    )
    candidate_texts = bloom_filter_by_keys(
        texts.select("node", "content"), candidate_rows, "node", metrics["rows"]
    )
    return workspace.save(
        map_groups(
            candidate_rows.join(candidate_texts, "node"),
            tile_keys,
            verify_candidates,
            "low long, high long",
        )
    )


def _find_candidates(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query in a tile with its R-tree candidates from other components, skipping queries with none."""
    points = np.frombuffer(b"".join(tile["vector"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    sizes = tile["size"].to_numpy()
    roots = tile["root"].to_numpy()
    queries = np.flatnonzero(tile["is_query"])
    indexed = np.flatnonzero(tile["is_indexed"])
    tree = CountTree(points[indexed], sizes[indexed])
    for query, hits in zip(
        queries, tree.search(points[queries], sizes[queries], threshold)
    ):
        candidates = indexed[hits]
        if len(candidates := candidates[roots[candidates] != roots[query]]):
            yield query, candidates


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Verify a tile's candidate pairs and return spanning edges, skipping pairs that are already connected."""
    shingle_sets = [
        similarity.shingles(content) for content in tile["content"].to_pylist()
    ]
    sizes = tile["size"].to_numpy()
    initial_roots = tile["root"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    roots = initial_roots.copy()
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_query_by_shingle = np.full(len(unique_shingles), -1)
    for query, candidates in _find_candidates(tile, similarity.threshold):
        if len(candidates := candidates[roots[candidates] != roots[query]]):
            last_query_by_shingle[shingle_ids[offsets[query] : offsets[query + 1]]] = (
                query
            )
            is_shared = (
                last_query_by_shingle[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == query
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                meets_jaccard_threshold(
                    overlap, sizes[query], sizes[candidates], similarity.threshold
                )
            ]
            roots_to_merge = np.append(roots[matches], roots[query])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots[roots != initial_roots], initial_roots[roots != initial_roots]
