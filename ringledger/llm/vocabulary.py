"""Tokenizer file helpers and a cache that avoids re-encoding words within a task."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token IDs are packed into binary values, with one little-endian unsigned 32-bit integer per ID.
ID_TYPE = np.dtype("<u4")

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CACHE_BYTES = 32 * 2**20


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not need a copy of the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def byte_to_unicode() -> list[str]:
    """Return the Unicode character that represents each byte in a byte-level vocabulary."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


class WordCache:
    """A size-bounded Arrow cache of packed token IDs per word. Cache misses are passed to ``encode`` in one batch."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known = _build_cache_batch([], [])

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token IDs for each word. The words must be distinct."""
        word_indices = pc.index_in(self._known["word"], value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        self._known = pa.concat_batches(
            [self._known, _build_cache_batch(misses, self._encode(as_list(misses)))]
        )
        encoded = self._known["ids"].take(cache_indices)
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._known.nbytes > self._max_bytes:
            self._known = self._known[: 3 * len(self._known) // 4]
        return encoded


def as_list(values: pa.BinaryArray) -> list[bytes]:
    """Like ``to_pylist``, but many times faster on short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _build_cache_batch(words: Sequence[bytes], ids: Sequence[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        [words, ids], schema=pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )
