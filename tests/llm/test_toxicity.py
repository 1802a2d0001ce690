import random
import zlib

import numpy as np
import pytest

from ringledger.llm import queries, toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    build_keyed_documents_df,
    generate_text,
    words,
)

# Synthetic stand-ins for toxic words.
INSULTS = ["grumwix", "snarfle", "blighty"]


def make_toxic_text(word_count, seed):
    rng = random.Random(seed)
    tokens = words(word_count, seed)
    for _ in range(4):
        tokens.insert(rng.randrange(word_count), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model():
    texts = [
        make_toxic_text(100, seed) if seed % 4 == 0 else generate_text(100, seed)
        for seed in range(200)
    ]
    return toxicity.fit(
        [text.encode() for text in texts],
        [seed % 4 == 0 for seed in range(200)],
        0.25,
        1000,
    )


def test_only_insults_are_unique_to_toxic_dictionary(model):
    toxic_words = set(model.toxic_dictionary.split())
    ordinary_words = set(model.ordinary_dictionary.split())
    assert (
        toxic_words - ordinary_words == set(map(str.encode, INSULTS))
        and len(ordinary_words) > 100
    )


def test_detects_toxic_passage_at_start_or_end_of_long_text(model):
    clean_text = generate_text(50_000, "long")
    toxic_passage = make_toxic_text(100, 1000).upper()
    texts = [
        clean_text,
        f"{toxic_passage} {clean_text}",
        f"{clean_text} {toxic_passage}",
    ]
    assert (model.score([text.encode() for text in texts]) >= 0.7).tolist() == [
        False,
        True,
        True,
    ]


def test_handles_edge_case_texts_duplicates_null_ids_column_collisions_and_empty_input(
    spark, model
):
    documents_df = build_keyed_documents_df(
        spark, [*[(None, make_toxic_text(50, 1000))] * 2, *enumerate(EDGE_CASE_TEXTS)]
    )
    scored_rows = collect_sorted_by_id(
        toxicity.score_toxicity(
            documents_df.selectExpr("*", "'x' AS score", "'own' AS row"), model
        )
    )
    assert [row.predicted for row in scored_rows] == [1, 1, *[0] * len(EDGE_CASE_TEXTS)]
    assert all(0 <= row.score <= 1 and row.row == "own" for row in scored_rows)
    assert toxicity.score_toxicity(documents_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, None), (None, 0), (99, 0)], [(0, 0), (1, 1), (1, 0), (4, 1)]],
)
def test_model_with_insufficient_labels_scores_below_threshold(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    assert (
        toxicity.train_toxicity(documents(spark, EDGE_CASE_TEXTS), labels_df)
        .score([b"", b"a"])
        .max()
        < 0.7
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_tables):
    scored_rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    labels = dict(
        spark.read.parquet(f"{large_tables}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in scored_rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    # About 7% of the documents labelled toxic in this corpus contain no toxic word, which caps both AUC and recall.
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 >= 0.95
    assert (toxic_scores >= 0.7).mean() >= 0.85 and (clean_scores >= 0.7).mean() <= 0.01
