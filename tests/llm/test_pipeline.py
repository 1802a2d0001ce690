import pytest

import corpus_pipeline
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import collect_sorted_by_id, apply_random_edits, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def build_documents_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    df = build_documents_df(
        spark,
        [
            (
                seed,
                (
                    make_toxic_text(100, seed)
                    if seed % 4 == 0
                    else generate_text(100, seed)
                ),
            )
            for seed in range(200)
        ],
    )
    df.write.parquet(str(data_dir / "documents.parquet"))
    df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, labelled):
    page = generate_text(300, "page")
    passage = generate_text(60, "passage")
    other = generate_text(100, "other")
    texts = {
        None: generate_text(20_000, "long"),
        1: make_toxic_text(100, "toxic"),
        2: page,
        3: apply_random_edits(page, 4, 1),
        4: f"{other}<{passage}>",
        5: passage,
        6: None,
        7: "",
    }
    colliding_cols = [
        f"'own' AS {name}"
        for name in (
            "row",
            "score",
            "predicted",
            "component_id",
            "kept",
            "removed",
            "ids",
        )
    ]
    df = build_documents_df(spark, [*texts.items(), (2, page)]).selectExpr(
        "*", *colliding_cols
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, df, labelled)
        outputs[name] = collect_sorted_by_id(result_df)
        assert result_df.dtypes == df.dtypes and {row[5:] for row in outputs[name]} == {
            ("own",) * len(colliding_cols)
        }
        df = spark.createDataFrame(outputs[name], df.schema)

    assert [row.doc_id for row in outputs["toxicity"]] == [None, 2, 2, 3, 4, 5, 6, 7]
    assert [row.doc_id for row in outputs["ngram_jaccard_join"]] == [
        None,
        2,
        4,
        5,
        6,
        7,
    ]
    expected = [(None, texts[None]), (2, page), (4, f"{other}<>"), (6, None), (7, "")]
    assert [row[:5] for row in outputs["suffix_array_dedup"]] == collect_sorted_by_id(
        build_documents_df(spark, expected)
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, df, labelled).collect()
    } == set(dict(expected))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    build_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
