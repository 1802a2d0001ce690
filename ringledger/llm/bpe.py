"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each word has a min segment tree whose leaves store the merge ranks of adjacent symbol pairs, so the
root identifies the leftmost pair with the lowest rank. A merge updates three leaves in O(log n) time
each, which avoids quadratic running time even for million-byte words.
"""

import json
import re
import sys
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from ringledger.llm.corpus import select_id_and_content
from ringledger.llm.tasks import Columns, map_batches, lengths_to_offsets, concat_ranges
from ringledger.llm.vocabulary import ID_TYPE, WordCache, as_list, byte_to_unicode

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

_BATCH_BYTES = 2**21
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize ``text`` using the given tokenizer JSON string. Return ``doc_id`` and an array of token ``ids``.

    Special tokens in the text are mapped to their ids, but none are inserted. Null or empty text produces
    an empty array. Returns one row per input row, regardless of ``doc_id``.
    """
    BpeEncoder.check(json.loads(tokenizer))
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            content.decode(errors="replace") for content in batch["content"].to_pylist()
        ]
        return batch["doc_id"], _load_encoder(broadcast_tokenizer.value).encode(texts)

    return map_batches(
        select_id_and_content(documents),
        encode_batch,
        "doc_id bigint, ids array<int>",
        _BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null and unknown ids are skipped. Invalid UTF-8 is decoded as the Unicode replacement character.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["ids"],
            _load_decoder(broadcast_tokenizer.value).decode(batch["ids"]),
        )

    input_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        input_df, decode_batch, "doc_id bigint, ids array<int>, text string"
    )


class MergeTable:
    """BPE merge rules for a vocabulary, vectorized over batches of words."""

    def __init__(self, vocabulary: dict[str, int], rules: list[list[str]]):
        self.padding = max(vocabulary.values()) + 1
        self._no_rank = len(rules)
        self._results = np.array(
            [vocabulary[left + right] for left, right in rules], np.int64
        )
        ranks = {
            self._pair(vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(rules)
        }
        ranks[self._pair(self.padding, self.padding)] = self._no_rank
        self._pairs, self._ranks = np.array(sorted(ranks.items())).T.copy()

    def apply(self, symbols: np.ndarray) -> None:
        """Apply merges in place to ``symbols`` (one word per row), replacing each merged right symbol with padding.

        The width must be a power of two, and the last column must be padding, which is the sentinel for both
        ends of a word. Each word has its own segment tree, and each iteration applies one merge per active word.
        """
        num_words, width = symbols.shape
        positions = np.arange(width)
        next_pos = np.tile(np.roll(positions, -1), (num_words, 1))
        prev_pos = np.tile(np.roll(positions, 1), (num_words, 1))

        # Each node stores rank * width + position. Node 1 is the root, and node n has children 2n and 2n + 1.
        tree = np.empty((num_words, 2 * width), np.int64)
        tree[:, width:] = (
            self._rank(symbols, np.roll(symbols, -1, axis=1)) * width + positions
        )
        level_starts = [width >> shift for shift in range(1, width.bit_length())]
        for start in level_starts:
            children = tree[:, 2 * start : 4 * start]
            tree[:, start : 2 * start] = np.minimum(children[:, ::2], children[:, 1::2])

        flat_tree = tree.reshape(-1)
        words = np.arange(num_words)
        while len(words := words[tree[words, 1] < self._no_rank * width]):
            rank, left_pos = np.divmod(tree[words, 1], width)
            right_pos = next_pos[words, left_pos]
            symbols[words, left_pos] = self._results[rank]
            symbols[words, right_pos] = self.padding
            next_pos[words, left_pos] = next_pos[words, right_pos]
            prev_pos[words, next_pos[words, left_pos]] = left_pos

            leaves = np.stack([prev_pos[words, left_pos], left_pos, right_pos])
            min_keys = (
                self._rank(
                    symbols[words, leaves], symbols[words, next_pos[words, leaves]]
                )
                * width
                + leaves
            )
            tree_offsets = 2 * width * words
            node = width + leaves
            for _ in level_starts:
                flat_idx = tree_offsets + node
                flat_tree[flat_idx] = min_keys
                min_keys = np.minimum(min_keys, flat_tree[flat_idx ^ 1])
                node >>= 1
            flat_tree[tree_offsets + node] = min_keys

    def _pair(self, left, right):
        return left * (self.padding + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rank
        )


class BpeEncoder:
    """Byte-level BPE encoder built from a parsed tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], rules)
        self._byte_ids = np.array([model["vocab"][char] for char in byte_to_unicode()])
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic_word = _compile_word_pattern(0xFFFF)
        self._any_word = _compile_word_pattern(sys.maxunicode)
        self._cache = WordCache(self._encode_words)

    @staticmethod
    def check(spec: dict) -> None:
        """Raise ``ValueError`` if the tokenizer requires features beyond plain byte-level BPE."""
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_settings = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *(model.get(option) for option in options),
            *(
                token[flag]
                for token in spec["added_tokens"]
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_settings)
        ):
            raise ValueError(
                "Only byte-level BPE without normalisation, prefixes or word ends is supported."
            )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        words_per_text = [self._words(text) for text in texts]
        unique_words = list(set().union(*words_per_text))
        get_ids = dict(
            zip(
                unique_words,
                as_list(self._cache.encode(pa.array(unique_words, pa.binary()))),
            )
        ).__getitem__
        packed_ids = [b"".join(map(get_ids, words)) for words in words_per_text]
        offsets = lengths_to_offsets(
            [len(ids) // ID_TYPE.itemsize for ids in packed_ids]
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), ID_TYPE).astype(np.int32)
        )

    def _words(self, text: str) -> list[str]:
        # Character classes with non-BMP code points are much slower to match, and few texts need them.
        word_pattern = (
            self._any_word if _NON_BMP_PATTERN.search(text) else self._basic_word
        )
        words = []
        for part in self._special.split(text):
            words += [part] if part in self._special_ids else word_pattern.findall(part)
        return words

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed_ids = {
            word.encode(): np.array(id_, ID_TYPE).tobytes()
            for word, id_ in self._special_ids.items()
        }
        words_by_width = defaultdict(list)
        for word in words:
            if word not in packed_ids:
                words_by_width[1 << len(word).bit_length()].append(word)
        for width, bucket in words_by_width.items():
            lengths = np.fromiter(map(len, bucket), np.int64)
            symbols = np.full((len(bucket), width), self._merges.padding)
            symbols[np.arange(width) < lengths[:, None]] = self._byte_ids[
                np.frombuffer(b"".join(bucket), np.uint8)
            ]
            self._merges.apply(symbols)
            is_token = symbols != self._merges.padding
            ids = symbols[is_token].astype(ID_TYPE).tobytes()
            offsets = lengths_to_offsets(
                is_token.sum(axis=1) * ID_TYPE.itemsize
            ).tolist()
            packed_ids.update(
                zip(bucket, [ids[start:end] for start, end in pairwise(offsets)])
            )
        return [packed_ids[word] for word in words]


class BpeDecoder:
    """Byte-level BPE decoder that maps a tokenizer's ids back to bytes."""

    def __init__(self, spec: dict):
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_unicode())}
        bytes_by_id = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        tokens = [bytes_by_id.get(id_, b"") for id_ in range(self._unknown + 1)]
        self._lengths = np.array([len(token) for token in tokens])
        self._starts = lengths_to_offsets(self._lengths)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each sequence of token ids to text."""
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        lengths = self._lengths[ids]
        content = self._bytes[concat_ranges(self._starts[ids], lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return [
            content[start:end].decode(errors="replace")
            for start, end in pairwise(offsets)
        ]


@lru_cache(maxsize=1)
def _load_encoder(tokenizer: str) -> BpeEncoder:
    return BpeEncoder(json.loads(tokenizer))


@lru_cache(maxsize=1)
def _load_decoder(tokenizer: str) -> BpeDecoder:
    return BpeDecoder(json.loads(tokenizer))


def _compile_word_pattern(max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for code points up to ``max_code_point``.

    Character categories vary between Unicode versions, so the classes are derived from the Unicode tables
    used by the ``tokenizers`` library.
    """
    chars = (
        np.arange(max_code_point + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    char_classes = {}
    for name, pattern in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items():
        char_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        matched_chars = "".join(
            char_filter.normalize_str(chars[i : i + 2**14])
            for i in range(0, len(chars), 2**14)
        )
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        char_classes[name] = "".join(
            f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs
        )
    return re.compile(_WORD_PATTERN_TEMPLATE.format(**char_classes))
