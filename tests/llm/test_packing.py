import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringledger.llm import packing, queries
from ringledger.llm.vocabulary import ID_TYPE, read_tokenizer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    build_keyed_documents_df,
    generate_text,
)


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_sequences_for_pairs(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    subproblems = [
        rest,
        *(
            rest[:i] + rest[i + 1 :]
            for i, other in enumerate(rest)
            if first + other <= capacity
        ),
    ]
    return 1 + min(
        min_sequences_for_pairs(remaining, capacity) for remaining in subproblems
    )


def test_place_pairs_large_pieces_then_uses_best_fit_for_small_pieces():
    sequence_ids, offsets = packing.place([90, 60, 40, 35, 50, 15, 10, 20], 100)
    assert sequence_ids.tolist() == [0, 1, 1, 2, 2, 2, 0, 3]
    assert offsets.tolist() == [0, 0, 60, 50, 0, 85, 90, 0]


def test_large_piece_matching_is_optimal():
    rng = random.Random(1)
    for _ in range(100):
        lengths = [rng.randint(34, 75) for _ in range(8)]
        assert packing.place(lengths, 100)[0].max() + 1 == min_sequences_for_pairs(
            lengths, 100
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packed_sequences_preserve_all_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(seed % 40, seed) for seed in range(600)),
    ]
    tokenizer = read_tokenizer(name)
    packed_df = packing.pack(
        packing.tokenize_and_split(documents(spark, texts), tokenizer, 128, 1),
        128,
        pool_pieces=300,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in packing.assemble_sequences(packed_df).collect()
    }

    token_ids_by_doc = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == 128 * piece.piece == len(token_ids_by_doc[piece.doc_id])
        token_ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    reference = Tokenizer.from_str(tokenizer)
    assert token_ids_by_doc == [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert (
        count_gapless_sequences(pieces, 128)
        <= 1.03 * sum(map(len, token_ids_by_doc)) / 128
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    df = build_keyed_documents_df(
        spark, [(None, "a"), (1, None), (1, None)]
    ).selectExpr("*", "'x' AS length")
    pieces_df = packing.tokenize_and_split(
        df, read_tokenizer(queries.WORD_TOKENIZER), 4, 1
    )
    packed_rows = packing.pack(
        pieces_df.selectExpr("*", "'kept' AS pool", "'x' AS `offset`"), 4
    ).collect()
    assert sorted((row.length, row.pool) for row in packed_rows) == [
        (1, "kept"),
        (1, "kept"),
        (2, "kept"),
    ]
    assert count_gapless_sequences(packed_rows, 4) == 1
    assert packing.pack(pieces_df.limit(0), 4).collect() == []
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack(pieces_df, 1)


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_tables):
    reference = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = []
    for row in spark.read.parquet(f"{sample_tables}/documents.parquet").collect():
        ids = np.array(
            [*reference.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (row.doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            )
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        count_gapless_sequences(pieces, 4096)
        <= ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )
