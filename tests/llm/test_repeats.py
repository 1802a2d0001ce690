import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, compress
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import queries
from ringledger.llm.anchors import group_windows_by_anchor
from ringledger.llm.repeats import remove_repeats
from ringledger.llm.run_length_index import RunLengthIndex
from ringledger.operators.running import SLICE_ROWS_SETTING
from ringledger.session import default_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    build_keyed_documents_df,
    generate_text,
)

STRINGS = st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4)


def brute_force_repeats(texts, window_size):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in encoded_texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded_texts:
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        results.append(
            (
                [run.span() for run in re.finditer(b"\0+", keep_mask)],
                bytes(compress(text, keep_mask)),
            )
        )
    return results


@given(STRINGS)
@settings(deadline=None, database=None, derandomize=True)
def test_run_length_index_matches_naive_suffix_array(strings):
    index = RunLengthIndex(strings * 2 if len(strings) == 2 else strings)
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        text[i - 1] for i in suffix_array
    ]
    assert index.last_samples.tolist() == [
        suffix_array[end - 1] for end in accumulate(index.run_lengths)
    ]
    assert index.matching_statistics().tolist() == [
        max(
            (len(commonprefix([text[i:], text[j:]])) for j in suffix_array if j != i),
            default=0,
        )
        for i in range(len(text))
    ]


def test_duplicate_texts_add_few_bwt_runs():
    text = generate_text(500, 1).encode()
    assert (
        len(RunLengthIndex([text] * 50).run_lengths)
        < len(RunLengthIndex([text]).run_lengths) + 50
    )


def test_each_window_has_exactly_one_content_defined_anchor():
    texts = [b"", b"a" * 500, b"short", *[generate_text(6000, 1).encode()] * 2, b""]
    anchors, covered = {}, []
    for text_idx, start, n_windows, anchor, _ in zip(
        *group_windows_by_anchor(texts, 20, 10)
    ):
        for offset in range(start, start + n_windows):
            assert (
                anchors.setdefault(texts[text_idx][offset : offset + 20], anchor)
                == anchor
            )
            covered.append((text_idx, offset))
    assert covered == [
        (text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]


def test_remove_repeats_matches_brute_force_with_skewed_anchors(spark):
    rng = random.Random(1)
    line = generate_text(5, "line")[:26]
    page = generate_text(80, "page")
    exact = "0123456789" * 3 + "xy"
    texts = [
        *EDGE_CASE_TEXTS,
        *[""] * 100,
        "a" * 33,
        "b" * 32,
        "cd" * 5000,
        generate_text(40_000, "long") + page[:40],
    ]
    texts += [
        f"<{exact}>",
        f"[{exact}]",
        f"({exact[::-1][:31]})",
        exact[::-1][:31],
        exact[::-1][:16],
        exact[::-1][16:],
    ]
    texts += [
        f"{generate_text(3, n)} {line} {generate_text(3, -n)}" for n in range(300)
    ] + [apply_random_edits(page, 3, n) for n in range(100)]
    texts += [generate_text(30, "copy")] * 200 + [
        "".join(rng.choices("ab", [1, 9], k=80)) for _ in range(100)
    ]
    with default_settings(spark, {SLICE_ROWS_SETTING: 50}):
        actual = collect_sorted_by_id(
            remove_repeats(documents(spark, texts), 32, crowded=8)
        )
    assert [(row.removed, row.kept) for row in actual] == brute_force_repeats(texts, 32)


def test_handles_multibyte_characters_duplicates_null_ids_and_column_collisions(spark):
    df = build_keyed_documents_df(
        spark,
        [(None, "xé same éx"), (1, "yĩ same èy"), (2, "twice over"), (2, "twice over")],
    )
    cleaned_df = remove_repeats(
        df.selectExpr("*", "'own' AS spans", "0 AS kept"), 6, whole_characters=True
    )
    assert [row[2:] for row in collect_sorted_by_id(cleaned_df)] == [
        ("own", [(1, 11)], b"xx"),
        ("own", [(1, 11)], b"yy"),
        *[("own", [(0, 10)], b"")] * 2,
    ]
    assert remove_repeats(df.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables):
    rows = collect_sorted_by_id(spark.read.parquet(f"{small_tables}/documents.parquet"))
    expected = [
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for row, (spans, cleaned) in zip(
            rows, brute_force_repeats([row.text for row in rows], 200)
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_passages(spark, small_tables)) == expected
    )
