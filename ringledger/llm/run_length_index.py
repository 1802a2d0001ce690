"""A run-length index: the run-length encoded Burrows-Wheeler transform (BWT) of a collection of strings.

The BWT lists the symbol preceding each suffix, in sorted suffix order. Repeated text places equal symbols
next to each other, so a repetitive collection has few runs. The suffix array is sampled only at the first
and last position of each run, which is enough to find every suffix's longest match elsewhere in the text.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ringledger.llm.tasks import lengths_to_offsets


class RunLengthIndex:
    """An index over one or more concatenated byte strings, whose offsets are stored in ``starts``.

    In ``text``, string i is followed by terminator i, and all bytes sort after all terminators. Each
    terminator is unique, so matches never cross string boundaries.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.starts = lengths_to_offsets([len(string) + 1 for string in strings])
        self.text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.int32
        ) + len(strings)
        self.text[self.starts[1:] - 1] = np.arange(len(strings))

        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self.run_symbols = bwt[run_starts]
        self.run_lengths = np.diff(run_starts, append=len(bwt))
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[run_starts + self.run_lengths - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A suffix's longest match is with one of its two neighbours in sorted order. Neighbours within a run
        are preceded by the same symbol, so their match continues one that began a position earlier. New
        matches can therefore start only at run boundaries, where both suffixes are sampled. Those match
        lengths are computed directly, and a running maximum propagates the furthest match end across the text.
        """
        prev_suffixes = self.last_samples[:-1]
        next_suffixes = self.first_samples[1:]
        lcp_lengths = _common_prefix_lengths(self.text, prev_suffixes, next_suffixes)
        positions = np.arange(len(self.text))
        ends = positions.copy()
        ends[prev_suffixes] += lcp_lengths
        ends[next_suffixes] = np.maximum(
            ends[next_suffixes], next_suffixes + lcp_lengths
        )
        return np.maximum.accumulate(ends) - positions

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of spans covered by matches of at least ``min_length``, in text order."""
        is_long = self.matching_statistics() >= min_length
        span_starts, span_stops = (
            np.flatnonzero(np.diff(is_long, prepend=False)).reshape(-1, 2).T
        )
        string_ids = self.starts.searchsorted(span_starts, side="right") - 1
        return (
            string_ids,
            span_starts - self.starts[string_ids],
            span_stops + (min_length - 1) - self.starts[string_ids],
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text whose last symbol is unique.

    Uses generalized prefix doubling: each round sorts the remaining tied suffixes by as many consecutive
    ranks as can be packed into one integer, multiplying the prefix length that the ranks represent.
    """
    ranks, prefix_length = text.astype(np.int64), 1
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    while len(tied):
        rank_bits = int(ranks.max() + 1).bit_length()
        suffixes = suffix_array[tied]
        keys = ranks[suffixes]
        for step in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys |= ranks.take(suffixes + step * prefix_length, mode="clip")
        prefix_length *= 63 // rank_bits

        sort_order = keys.argsort()
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of distinct suffixes, using windows of doubling width."""
    padded = np.pad(text, (0, len(text) + 8))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    matched_length = 0
    width = 8
    while len(active_pairs):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[active_pairs] + matched_length]
            != windows[right[active_pairs] + matched_length]
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active_pairs] = matched_length + first_mismatch
        active_pairs = active_pairs[(first_mismatch == 0) & ~mismatches[:, 0]]
        matched_length = matched_length + width
        width = 2 * width
    return lengths
