import numpy as np

from ringledger.llm import queries
from ringledger.llm.embeddings import PivotIndex, group_similar_vectors
from ringledger.llm.graph import find_local_components
from tests.llm.texts import collect_sorted_by_id, find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_local_components_match_reference_implementation():
    edges = np.random.default_rng(1).integers(300, size=(200, 2))
    assert find_local_components(300, *edges.T).tolist() == find_connected_components(
        300, edges
    )


def test_recall_against_brute_force_near_threshold_and_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    bases = normalize_vectors(rng.normal(size=(900, 64)))
    dense_cluster = rotate_to_cosine(bases[-1:].repeat(900, axis=0), 0.99, rng)
    vectors = np.vstack(
        [
            bases,
            rotate_to_cosine(bases[:600], 0.9801, rng),
            rotate_to_cosine(bases[600:], 0.9799, rng),
            dense_cluster,
        ]
    )
    vectors = (vectors * rng.uniform(0.1, 9, (len(vectors), 1))).astype(np.float32)
    labels = rng.random(len(vectors)) < 0.05
    df = spark.createDataFrame(
        [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)],
        SCHEMA,
    )

    actual = collect_sorted_by_id(
        group_similar_vectors(df, 0.98, ["label"], PivotIndex(tile_vectors=200)),
        "vec_id",
    )

    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    degrees = np.array([row.n_links for row in actual])
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all()
    for subset in (slice(600), slice(-900, None)):
        assert degrees[subset].sum() >= 0.99 * expected_degrees[subset].sum() > 0
    expected_components = find_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in actual
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in actual])
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_handles_invalid_vectors_duplicates_null_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 2.0],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (None, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1.0, 2.0], 2),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [1.0, 2.0, 0.0], 1)]
    rows += [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 7)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'own' AS uses", "'x' AS kept"
    )
    actual = collect_sorted_by_id(group_similar_vectors(df, within=["label"]), "vec_id")
    assert [row[3:] for row in actual] == [
        *[("own", 3, 1, is_kept) for is_kept in (False, True, True, False)],
        *[("own", 0, vec_id, True) for vec_id in range(3, 19)],
    ]


def test_query_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.similar_vector_groups(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        [],
    )
