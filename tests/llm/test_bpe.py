import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ringledger.llm import bpe, queries
from ringledger.llm.vocabulary import WordCache, read_tokenizer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    build_keyed_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def test_encode_matches_tokenizers_library_and_round_trips(spark, tokenizer):
    rng = random.Random(1)
    alphabet = [*"ab st'\n\t.1é漢🙂 ", "  ", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        "ab" * 3000,
        " " * 999,
        generate_text(200_000, 1),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        "".join(chr(rng.randrange(0xE000, 0x33500)) + "a1 "[i % 3] for i in range(3000))
    ]
    reference = Tokenizer.from_str(tokenizer)

    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), tokenizer), tokenizer)
    )

    assert [row.ids for row in rows] == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


def test_merge_breaks_ties_by_leftmost_pair():
    merges = bpe.MergeTable({"a": 0, "aa": 1}, [["a", "a"]])
    symbols = np.array([[0, 0, 0, merges.padding]])
    merges.apply(symbols)
    assert symbols[symbols != merges.padding].tolist() == [1, 0]


def test_decode_handles_truncated_unknown_and_null_ids(spark, tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    truncated = reference.encode("🙂 漢").ids[1:-1]
    df = spark.createDataFrame(
        [(0, truncated), (1, None), (2, [None, -1, 10**6, 64])],
        "doc_id bigint, ids array<int>",
    )
    assert [row.text for row in collect_sorted_by_id(bpe.decode(df, tokenizer))] == [
        reference.decode(truncated),
        "",
        "a",
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, tokenizer
):
    df = build_keyed_documents_df(spark, [(None, "a"), (1, "b"), (1, "b")]).selectExpr(
        "*", "1 AS ids", "2 AS content"
    )
    assert collect_sorted_by_id(bpe.encode(df, tokenizer)) == [
        (None, [64]),
        (1, [65]),
        (1, [65]),
    ]
    assert bpe.decode(bpe.encode(df.limit(0), tokenizer), tokenizer).collect() == []


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, ["a"]), read_tokenizer(queries.WORD_TOKENIZER))


def test_full_cache_retains_earliest_entries_and_encodes_correctly():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        max_bytes=45,
    )
    for word in (b"b", b"c", b"d", b"e", b"f", b"e"):
        assert cache.encode(pa.array([b"a", word])).to_pylist() == [b"A", word.upper()]
    assert (cache_misses.count(b"a"), cache_misses.count(b"e")) == (1, 2)


def test_round_trip_query_matches_reference_hashes_on_sample_corpus(
    spark, small_tables, tokenizer
):
    reference = Tokenizer.from_str(tokenizer)
    expected = []
    for row in collect_sorted_by_id(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    ):
        ids = reference.encode(row.text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert collect_sorted_by_id(queries.bpe_round_trip(spark, small_tables)) == expected
