import random
import re

import pytest

from ringledger.llm import licenses, queries
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    build_keyed_documents_df,
    generate_text,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_matches(text):
    words = dict(enumerate(tokenize(text)))
    matches = []
    for template in (*licenses.BASE_PHRASES, *licenses.NOTICES):
        keywords = [
            (offset - template.key_offsets[0], template.words[offset])
            for offset in template.key_offsets
        ]
        starts = [
            start
            for start in words
            if all(words.get(start + offset) == word for offset, word in keywords)
        ]
        matches += [
            (start, template.label, template in licenses.BASE_PHRASES)
            for start in starts
        ]
    return sorted(matches)


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "cc",
        "CC-BY",
        "by",
        "nc",
        "all",
        "rights",
        "ALL\nRIGHTS",
        "reserved",
        "reservedé",
        "general_public",
    ]
    parts += [
        "license",
        "LİCENSE",
        "version 3",
        "mit",
        "lesser",
        "apache license version 2.0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(template.text for template in licenses.NOTICES),
        generate_text(30_000, 1) + " cc by" * 2000,
    ]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]

    actual = collect_sorted_by_id(licenses.scan_licenses(documents(spark, texts)))

    assert [row.n_words for row in actual] == [len(tokenize(text)) for text in texts]
    assert [[match[:3] for match in row.matches] for row in actual] == [
        brute_force_license_matches(text) for text in texts
    ]


def test_score_increases_with_notice_coverage(spark):
    texts = [
        "Released under the MIT License.",
        "See the MIT license",
        "MIT license",
        "Released under the MIT name",
    ]
    full, partial, minimal, unmatched = (
        row.matches
        for row in collect_sorted_by_id(licenses.scan_licenses(documents(spark, texts)))
    )
    assert (
        1.0 == full[0].score > partial[0].score > minimal[0].score > 0
        and unmatched == []
    )


def test_rare_words_have_higher_idf(spark):
    idf = licenses.inverse_document_frequencies(
        documents(spark, ["by by cc", "by", None]), ["by", "cc", "gnu"]
    )
    assert idf == pytest.approx(
        {"by": 1.28768, "cc": 1.69315, "gnu": 2.38629}, abs=1e-5
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    df = build_keyed_documents_df(spark, [(None, None), (1, "cc by"), (1, "cc by")])
    actual = collect_sorted_by_id(
        licenses.scan_licenses(df.selectExpr("*", "'kept' AS words", "'x' AS n_words"))
    )
    assert [(row.words, row.n_words, len(row.matches)) for row in actual] == [
        ("kept", 0, 0),
        *[("kept", 2, 1)] * 2,
    ]
    assert licenses.scan_licenses(df.limit(0)).collect() == []


def test_query_labels_sample_corpus_without_python_udfs(spark, sample_tables):
    expected = []
    for row in collect_sorted_by_id(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ):
        words = tokenize(row.text)
        label_by_pos = {
            pos: label
            for phrase, label in LICENSE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        expected.append(
            (
                row.doc_id,
                len(words),
                len(label_by_pos),
                *bounds,
                ",".join(sorted(set(label_by_pos.values()))),
            )
        )
    labels_df = queries.license_labels(spark, sample_tables)
    assert (
        "Python" not in get_physical_plan(labels_df)
        and get_physical_plan(labels_df).count("regexp_extract_all") == 1
    )
    actual = collect_sorted_by_id(labels_df)
    assert [row[:6] for row in actual] == expected
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "reserved", ""} <= {
        row.labels for row in actual
    }
