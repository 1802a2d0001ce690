"""Anchors (minimizers): keys that identical text windows always share and adjacent windows usually share.

A window's anchor is the minimum rolling hash over its substrings of a shorter, fixed length.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from ringledger.llm.tasks import lengths_to_offsets, concat_ranges, concat_columns

# The base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_WINDOWS = 2**15


def group_windows_by_anchor(
    texts: Sequence[bytes], window_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Group all windows of ``window_length`` bytes into runs of at most that many windows sharing an anchor.

    Returns each run's text index, start offset, window count, anchor, and a flag for whether the anchor
    moves from one substring to an identical one, which must happen if the run contains duplicate windows.
    """
    offsets = lengths_to_offsets([len(text) for text in texts])
    buffer = np.frombuffer(b"".join([*texts, bytes(window_length)]), np.uint8)
    change_points, anchors, repeats = _find_anchor_changes(
        buffer, window_length, anchor_length
    )

    starts = np.union1d(change_points[change_points < offsets[-1]], offsets)
    starts, stops = starts[:-1], starts[1:]
    text_indices = offsets.searchsorted(starts, side="right") - 1
    stops = np.minimum(stops, offsets[text_indices + 1] - (window_length - 1))

    # Split long runs, since periodic text can keep the same anchor for arbitrarily many windows.
    chunk_counts = np.maximum(stops - starts + window_length - 1, 0) // window_length
    starts = np.repeat(starts, chunk_counts) + window_length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    text_indices = np.repeat(text_indices, chunk_counts)
    stops = np.minimum(np.repeat(stops, chunk_counts), starts + window_length)
    anchors = anchors[change_points.searchsorted(starts, side="right") - 1]
    has_repeat = repeats.searchsorted(starts) < repeats.searchsorted(stops - 1)
    return (
        text_indices,
        starts - offsets[text_indices],
        stops - starts,
        anchors,
        has_repeat,
    )


def _find_anchor_changes(
    buffer: np.ndarray, window_length: int, anchor_length: int
) -> list[np.ndarray]:
    """Return anchor change positions, the new anchors, and positions where an anchor persists as its substring exits."""
    powers, inverses = _rolling_hash_powers(_BLOCK_WINDOWS + window_length)
    hashes_per_window = window_length - anchor_length + 1
    block_results = []
    for start in range(0, len(buffer) - window_length + 1, _BLOCK_WINDOWS):
        block = buffer[start : start + _BLOCK_WINDOWS + window_length]
        prefix_sums = np.zeros(len(block) + 1, np.int64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverses[: len(hashes)]
        min_hashes, span = hashes, 1
        while step := min(span, hashes_per_window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        change_points = np.flatnonzero(np.concatenate([[start == 0], ~is_unchanged]))
        repeats = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[1:])
        )
        block_results.append(
            (start + change_points, min_hashes[change_points], start + repeats)
        )
    return concat_columns(block_results, 3)


@lru_cache(maxsize=1)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash weight of each block position, and the modular inverses that shift a sum to position 0."""
    powers, inverses = (
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    return (powers * np.uint64(_HASH_BASE)).view(np.int64), inverses.view(np.int64)
