import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from ringledger.llm import queries, queries_sql
from ringledger.llm.count_tree import CountTree, count_vector
from ringledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ringledger.operators.running import SLICE_ROWS_SETTING
from ringledger.session import default_settings
from tests.comparison import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    build_keyed_documents_df,
    find_connected_components,
    generate_text,
)


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    return list(
        zip(map(len, shingle_sets), find_connected_components(len(shingle_sets), edges))
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_count_tree_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(1)
    points = (
        rng.poisson(2, (30, 32))[rng.integers(30, size=700)]
        + rng.poisson(0.2, (700, 32))
    ).astype("u1")
    sizes = points.sum(axis=1, dtype=np.int64)
    for point, size, matches in zip(
        points, sizes, CountTree(points, sizes).search(points, sizes, Fraction(17, 20))
    ):
        max_overlap = np.minimum(points, point).sum(axis=1, dtype=np.int64)
        assert (
            sorted(matches)
            == np.flatnonzero(
                20 * max_overlap >= 17 * (sizes + size - max_overlap)
            ).tolist()
        )


def test_bound_holds_when_counts_exceed_uint8_range():
    points = count_vector(np.arange(1000) * 32, 32)[None]
    sizes = np.array([1000])
    assert [
        matches.tolist()
        for matches in CountTree(points, sizes).search(points, sizes, Fraction(1))
    ] == [[0]]


def test_near_duplicate_groups_match_brute_force_on_skewed_data(spark):
    rng = random.Random(1)
    page = generate_text(150, "page")
    passage = generate_text(60, "passage")
    texts = [*EDGE_CASE_TEXTS, None, "A", "É", "é", "a b", "b a", "A\tB"]
    texts += [
        generate_text(30_000, 0),
        apply_random_edits(generate_text(30_000, 0), 300, 0),
    ]
    texts += [
        apply_random_edits(page, rng.randint(0, 5), seed) for seed in range(200)
    ] + [page] * 100
    texts += [
        f"{passage} {generate_text(rng.randint(1, 30), seed)}" for seed in range(60)
    ]
    texts += [
        make_numbered_words("chain", 5 * step, 5 * step + 100) for step in range(40)
    ]
    for size in (5, 20, 65, 80, 300):
        overlap = 4 * size // 5
        texts += [
            make_numbered_words(f"at{size}-", 0, count + 4) for count in (size, overlap)
        ]
        texts += [
            make_numbered_words(f"below{size}-", 0, count + 4)
            for count in (size, overlap - 1)
        ]
    rng.shuffle(texts)
    with default_settings(spark, {SLICE_ROWS_SETTING: 50}):
        actual = collect_sorted_by_id(
            group_near_duplicates(documents(spark, texts), slice_shingles=4000)
        )
    assert [row[2:] for row in actual] == brute_force_clusters(texts, 5, Fraction(4, 5))


def test_keeps_one_row_per_group_with_duplicates_null_ids_and_column_collisions(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, None),
        (1, "c"),
    ]
    df = build_keyed_documents_df(spark, rows).selectExpr(
        "*", "'own' AS root", "'own' AS component_id"
    )
    expected = [(1, "A"), (None, "b"), (2, None), (3, None), (1, "c")]
    actual = drop_near_duplicates(df, SimilarityConfig(2, 0.5)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, "own", "own") for row in expected], key=str
    )


def test_query_matches_reference_sql_on_sample_corpus(spark, sample_tables):
    groups_df = queries.near_duplicate_groups(spark, sample_tables)
    assert_matches_sql(groups_df, sample_tables, queries_sql.NEAR_DUPLICATE_GROUPS)
