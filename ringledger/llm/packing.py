"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Pieces longer than a third of the capacity are considered large, since at most two fit in a sequence. They
are paired first, by a greedy matching that minimizes the number left unpaired. The smaller pieces are then
packed with best-fit decreasing.
"""

import json
import re
import struct
from bisect import bisect_left, bisect_right, insort
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringledger.llm.corpus import (
    Workspace,
    select_id_and_content,
    nest_input_columns,
    unnest_input_columns,
)
from ringledger.llm.tasks import Columns, map_batches, map_groups, concat_columns
from ringledger.llm.vocabulary import ID_TYPE, WordCache, byte_to_unicode

# Each pool wastes about half of its last sequence, which is negligible at this pool size.
POOL_PIECES = 32_768

_ENCODING_BATCH_BYTES = 2**22
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON content of a tokenizer file. Return ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids``, packed as little-endian unsigned 32-bit integers. Null or empty text produces one
    piece containing only ``eos_id``. Duplicate rows produce duplicate pieces.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer)
    id_size = ID_TYPE.itemsize
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _load_encoder(tokenizer_broadcast.value).encode(batch["content"])
        pieces = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids += eos_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // id_size, capacity)
            ):
                piece = ids[start * id_size : (start + capacity) * id_size]
                pieces.append(
                    (doc_id, piece_index, start, len(piece) // id_size, piece)
                )
        return [list(column) for column in zip(*pieces)]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_id_and_content(documents), tokenize_batch, schema, _ENCODING_BATCH_BYTES
    )


def pack(pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, so each pool reflects the corpus's length
    distribution, and pools are packed independently. Only lengths and keys are sent to the packing tasks. Length
    ties are broken by ``doc_id`` and ``piece``. A null length counts as 0; one above ``capacity`` raises ValueError.
    """
    with_row_ids = nest_input_columns(
        pieces,
        number=F.monotonically_increasing_id(),
        **{
            name: F.coalesce(F.col(name).cast("bigint"), F.lit(0))
            for name in ("doc_id", "piece", "length")
        },
    )
    with_row_ids, metrics = Workspace(pieces.sparkSession).save_and_measure(
        with_row_ids, count=F.count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens fits no sequence of {capacity}."
        )
    num_pools = max(1, ceil(metrics["count"] / pool_pieces))

    def pack_pools(batch: pa.RecordBatch, groups: list[slice]) -> Columns:
        pool_assignments = []
        for group in groups:
            pool = batch[group].sort_by(
                [("doc_id", "ascending"), ("piece", "ascending")]
            )
            sequence_ids, offsets = place(pool["length"].to_pylist(), capacity)
            pool_assignments.append(
                (
                    pool["number"].to_numpy(),
                    sequence_ids * num_pools + pool["pool"].to_numpy(),
                    offsets,
                )
            )
        return concat_columns(pool_assignments, 3)

    lengths = with_row_ids.drop("row").withColumn(
        "pool", F.pmod(F.xxhash64("number"), F.lit(num_pools))
    )
    assignments = map_groups(
        lengths,
        ["pool"],
        pack_pools,
        "number bigint, sequence_id bigint, offset bigint",
    )
    return unnest_input_columns(
        with_row_ids.join(assignments, "number"),
        sequence_id="sequence_id",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``length``, ``doc_ids`` and all ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        parts["doc_id"].alias("doc_ids"),
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return the zero-based sequence id and offset of each piece."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_lengths: list[int] = []

    def assign_piece(piece: int, sequence_id: int) -> None:
        if sequence_id == len(sequence_lengths):
            sequence_lengths.append(0)
        sequence_ids[piece], offsets[piece] = sequence_id, sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += lengths[piece]

    sorted_pieces = sorted(reversed(range(len(lengths))), key=lengths.__getitem__)
    small_count = bisect_right(sorted_pieces, capacity // 3, key=lengths.__getitem__)
    small = sorted_pieces[:small_count]
    large = sorted_pieces[small_count:]

    # Pair the longest remaining piece with the longest one that fits, which would also fit with any shorter piece.
    while large:
        sequence_id = len(sequence_lengths)
        assign_piece(large.pop(), sequence_id)
        if fit_count := bisect_right(
            large, capacity - sequence_lengths[sequence_id], key=lengths.__getitem__
        ):
            assign_piece(large.pop(fit_count - 1), sequence_id)

    free_space = sorted(
        (capacity - used, sequence_id)
        for sequence_id, used in enumerate(sequence_lengths)
    )
    for piece in reversed(small):
        best_fit = bisect_left(free_space, (lengths[piece], 0))
        sequence_id = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(sequence_lengths)
        )
        assign_piece(piece, sequence_id)
        insort(free_space, (capacity - sequence_lengths[sequence_id], sequence_id))
    return sequence_ids, offsets


class _Encoder:
    """A tokenizer wrapper with two fast paths, each enabled only if it matches the tokenizer on sample inputs.

    If the tokenizer uses an end-of-word suffix and drops whitespace, encodings are cached per word. If its
    normalizer and pre-tokenizer only lowercase plain words and split off trailing punctuation, those words
    are passed directly to its model.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenize = self._tokenizer.model.tokenize
        self._letters = byte_to_unicode()
        self._marks = {
            punctuation: self._encode_text(punctuation)
            for punctuation in ("", ".", ",")
        }

        spec = json.loads(tokenizer)
        drops_whitespace = (
            self._encode_text("a \t\n\v\f\r.")
            == self._encode_text("a") + self._marks["."]
        )
        self._cache = (
            WordCache(self._encode_words)
            if drops_whitespace and spec["model"].get("end_of_word_suffix")
            else None
        )
        fast_path_matches = all(
            self._encode_plain(word) == self._encode_text(word)
            for word in ("Élan.", "STRAßE,", "señorío")
        )
        has_plain_added_tokens = any(
            _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in spec["added_tokens"]
        )
        self._is_plain_direct = fast_path_matches and not has_plain_added_tokens

    def encode(self, contents: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self._cache is None:
            return [
                self._encode_text(content.decode(errors="replace"))
                for content in contents.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(contents.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._cache.encode(words.dictionary)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_plain(self, word: str) -> bytes | None:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return None
        tokens = self._tokenize(
            match[1].lower().encode().decode("latin-1").translate(self._letters)
        )
        return (
            struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            + self._marks[match[2]]
        )

    def _encode_words(self, contents: list[bytes]) -> list[bytes]:
        words = (content.decode(errors="replace") for content in contents)
        return [
            (self._is_plain_direct and self._encode_plain(word))
            or self._encode_text(word)
            for word in words
        ]


@lru_cache(maxsize=1)
def _load_encoder(tokenizer: str) -> _Encoder:
    return _Encoder(tokenizer)
