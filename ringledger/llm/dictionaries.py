"""Train a pair of zstandard dictionaries for binary text classification.

The built-in zstandard trainer selects the most frequent segments in its samples. Toxic and non-toxic
texts share nearly all of these, so the resulting dictionaries differ mostly by noise. Here, both start
with the same frequent segments, and each adds segments that cover its own class and are rare in the other.
"""

from collections.abc import Sequence
from itertools import compress, islice

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Encoding a match costs about four bytes, so matches shorter than this give negligible savings.
MIN_MATCH_LENGTH = 6
_MAX_SEGMENT_LENGTH = 14
_FREQUENT_SEGMENTS = 400

# Minimum target-to-background frequency ratio and minimum evidence (in nats) to select a segment.
_MIN_LIFT = 15
_MIN_EVIDENCE = 7
_COVER_DISCOUNT = 0.25
_MAX_TERM_FREQUENCY = 4
# Break near-ties in favour of longer segments, which save more bytes.
_BONUS_PER_BYTE = 1.03

_SEPARATORS = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def normalized(content: bytes) -> bytes:
    """Lowercase the text, replace non-alphanumeric ASCII characters with spaces, and pad both ends with a space."""
    return b" %b " % content.decode(errors="replace").lower().encode().translate(
        _SEPARATORS
    )


class SegmentCounts:
    """Per-document counts of segments (words or word prefixes) in a collection of normalized texts."""

    def __init__(self, texts: Sequence[bytes]):
        self._texts = texts
        self._sizes = np.array([len(text) for text in texts])
        content = np.frombuffer(b"".join(texts) + b" " * _MAX_SEGMENT_LENGTH, np.uint8)
        space_offsets = np.flatnonzero(content == ord(" ")).astype(np.int32)
        starts = space_offsets[:-1]
        lengths = np.diff(space_offsets) + 1

        self._segments: list[bytes] = []
        postings = []
        for length in range(MIN_MATCH_LENGTH, _MAX_SEGMENT_LENGTH + 1):
            offsets = starts[lengths >= length]
            occurrences = (
                sliding_window_view(content, length)[offsets].view(f"S{length}").ravel()
            )
            segments, segment_ids, totals = np.unique(
                occurrences, return_inverse=True, return_counts=True
            )
            is_repeated = totals > 1
            offsets = offsets[is_repeated[segment_ids]]
            segment_ids = (is_repeated.cumsum() - 1)[
                segment_ids[is_repeated[segment_ids]]
            ]
            text_ids = self._sizes.cumsum().searchsorted(offsets, side="right")
            pairs, counts = np.unique(
                (len(self._segments) + segment_ids) * len(texts) + text_ids,
                return_counts=True,
            )
            postings.append(
                np.array(
                    [
                        *np.divmod(pairs, len(texts)),
                        counts.clip(max=_MAX_TERM_FREQUENCY),
                    ],
                    np.int32,
                )
            )
            self._segments += segments[is_repeated].tolist()
        self._used, self._users, self._counts = np.hstack(postings)

    def frequent(self, text_mask: np.ndarray) -> bytes:
        """Return the most frequent word prefixes in the texts selected by ``text_mask``.

        Prefixes have exactly the minimum match length, so they cannot match mid-word and mask a
        discriminative segment.
        """
        frequencies = np.bincount(self._used, self._counts * text_mask[self._users])
        segments = (
            self._segments[i]
            for i in (-frequencies).argsort(kind="stable")
            if frequencies[i]
        )
        prefixes = (
            segment
            for segment in segments
            if len(segment) == len(segment.rstrip()) == MIN_MATCH_LENGTH
        )
        return b"\n".join(islice(prefixes, _FREQUENT_SEGMENTS))

    def train(
        self, target_mask: np.ndarray, background_mask: np.ndarray, max_bytes: int
    ) -> bytes:
        """Build dictionary content that distinguishes the target texts from the background texts.

        The compressor also matches substrings of an entry, so each entry is truncated to exclude any substring
        that is more frequent in the background texts than the entry's prefix.
        """
        if not target_mask.any() or not background_mask.any():
            return b""
        target, background = (
            b"".join(compress(self._texts, mask))
            for mask in (target_mask, background_mask)
        )

        entries = []
        for segment in self._cover(target_mask, background_mask, max_bytes):
            end = MIN_MATCH_LENGTH
            prefix_count = background.count(segment[:MIN_MATCH_LENGTH])
            if target.count(segment[:end]) / len(
                target
            ) >= _MIN_LIFT * prefix_count / len(background):
                while (
                    end < len(segment)
                    and background.count(segment[end + 1 - MIN_MATCH_LENGTH : end + 1])
                    <= prefix_count
                ):
                    end += 1
                entries.append(segment[:end])
        return b"\n".join(dict.fromkeys(entries))

    def _cover(
        self, target_mask: np.ndarray, background_mask: np.ndarray, max_bytes: int
    ) -> list[bytes]:
        """Greedily select the most discriminative segments, down-weighting a text each time it is covered."""
        prior = (
            self._sizes[target_mask].sum()
            / self._sizes[target_mask | background_mask].sum()
        )
        target_freq, background_freq = (
            np.bincount(self._used, self._counts * mask[self._users])
            for mask in (target_mask, background_mask)
        )
        weight = np.log(
            np.maximum(
                target_freq / np.maximum(target_freq + background_freq, 1) / prior, 1
            )
        )
        meets_min_lift = (
            target_freq * (1 - prior) >= _MIN_LIFT * background_freq * prior
        )
        candidates = np.flatnonzero(
            meets_min_lift & (target_freq * weight >= _MIN_EVIDENCE)
        )
        segments = [self._segments[i] for i in candidates]
        weight = weight[candidates] * _BONUS_PER_BYTE ** np.array(
            [len(seg) - MIN_MATCH_LENGTH for seg in segments]
        )

        postings = np.flatnonzero(
            np.isin(self._used, candidates) & target_mask[self._users]
        )
        # Repeats within one text are weaker evidence than occurrences across different texts.
        candidate_idx = candidates.searchsorted(self._used[postings])
        text_ids = self._users[postings]
        counts = 2 - 1 / self._counts[postings]
        selected, penalties, uncovered_freq = (
            [],
            np.ones(len(self._texts)),
            target_freq[candidates],
        )
        while len(candidates) and max_bytes > _MAX_SEGMENT_LENGTH:
            evidence = (
                np.bincount(candidate_idx, counts / penalties[text_ids])
                * weight
                * uncovered_freq
                / target_freq[candidates]
            )
            best = evidence.argmax()
            if evidence[best] < max(_MIN_EVIDENCE, np.log(len(self._segments)) - 3):
                break
            segment = segments[best]
            uncovered_freq[
                [segment.startswith(other) for other in segments]
            ] -= uncovered_freq[best]
            uncovered_freq[[other.startswith(segment) for other in segments]] = 0
            selected = [
                other for other in selected if not other.startswith(segment)
            ] + [segment]
            penalties[text_ids[candidate_idx == best]] += _COVER_DISCOUNT
            max_bytes -= len(segment) + 1
        return selected
