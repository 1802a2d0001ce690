from ringledger.llm.fingerprints import (
    build_merkle_tree,
    compare_versions,
    diff_leaves,
    fingerprint,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    build_keyed_documents_df,
    generate_text,
)

PARAGRAPHS = [
    f"{generate_text(8, seed)}. {generate_text(8, -seed - 1)}.\n"
    for seed in range(3000)
]


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a. b",
        "a.  b",
        "".join(PARAGRAPHS),
    ]
    rows = collect_sorted_by_id(fingerprint(documents(spark, texts * 2)))
    pairs = {
        (text or "", row.fingerprint) for text, row in zip(texts * 2, rows, strict=True)
    }
    assert len(pairs) == len({root_hash for _, root_hash in pairs}) == len(texts) - 1
    for text, row in zip(texts, rows):
        paragraphs = [
            paragraph for section in row.sections for paragraph in section.paragraphs
        ]
        assert "".join(
            text[paragraph.start : paragraph.end] for paragraph in paragraphs
        ) == (text or "")


def test_insertion_changes_only_its_own_subtree():
    edited_text = "".join([*PARAGRAPHS[:5], "New words.\n", *PARAGRAPHS[5:]])
    before = build_merkle_tree("".join(PARAGRAPHS))
    after = build_merkle_tree(edited_text)
    assert len(before.children) > 200
    assert (
        len(
            {node.digest for node in before.children}
            - {node.digest for node in after.children}
        )
        <= 1
    )
    removed, added = diff_leaves(before, after)
    assert removed == [] and [edited_text[leaf.start : leaf.end] for leaf in added] == [
        "New words.\n"
    ]


def test_compare_versions_returns_similarity_and_changed_spans(spark):
    cases = [
        ("Oné. Two. Six.", "Oné. Ten. Six.", 1 - 10 / 28, [(5, 10)], [(5, 10)]),
        ("a\na\na\n", "a\n", 0.5, [(2, 6)], []),
        ("a\nb\n", "b\na\n", 1.0, [], []),
        ("w " * 40, "w " * 39 + "x ", 0.5, [(40, 80)], [(40, 80)]),
        (None, "", 1.0, [], []),
        (None, "new", 0.0, [], [(0, 3)]),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    df = spark.createDataFrame(rows, "doc_id int, text string, b string")
    assert [row.b[1:] for row in collect_sorted_by_id(compare_versions(df, ["b"]))] == [
        case[2:] for case in cases
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    df = build_keyed_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")]).selectExpr(
        "*", "0 AS fingerprint", "text AS b"
    )
    root_hash = build_merkle_tree("a").digest.hex()
    for result_df in (fingerprint(df), compare_versions(df, ["b"])):
        assert [row[:2] for row in collect_sorted_by_id(result_df)] == [
            (None, root_hash),
            (1, root_hash),
            (1, root_hash),
        ]
    assert (
        fingerprint(df.limit(0)).collect()
        == compare_versions(df.limit(0), ["b"]).collect()
        == []
    )
