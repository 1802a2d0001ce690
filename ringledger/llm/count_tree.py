"""An R-tree over count vectors that generates candidates for set similarity search.

Each set is represented as a point by hashing its elements into buckets and counting them. Within a
bucket, the intersection of two sets cannot exceed the smaller count, so the sum of the element-wise
minima is an upper bound on their overlap. Using the upper corner of a bounding box gives an upper
bound for every point in that box.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

FANOUT = 8
_MAX_COUNT = 255
_COORDINATES_PER_BATCH = 2**24


def count_vector(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count the hashes in each bucket, clipping the counts to fit in uint8."""
    return (
        np.bincount(hashes % num_buckets, minlength=num_buckets)
        .clip(max=_MAX_COUNT)
        .astype(np.uint8)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A packed R-tree in which the children of box i start at index ``FANOUT * i`` in the level below.

    Each box stores only what the bound requires: the maximum count per bucket and the minimum set size.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        max_counts = points[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(max_counts, min_sizes)]
        while len(max_counts) > 1:
            offsets = np.arange(0, len(max_counts), FANOUT)
            max_counts = np.maximum.reduceat(max_counts, offsets)
            min_sizes = np.minimum.reduceat(min_sizes, offsets)
            self._levels.append((max_counts, min_sizes))

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[np.ndarray]:
        """For each query point, yield the indices of the candidates not pruned by the overlap bound."""
        batch_size = max(1, _COORDINATES_PER_BATCH // max(1, self._levels[0][0].size))
        for start in range(0, len(points), batch_size):
            yield from self._descend(
                points[start : start + batch_size],
                sizes[start : start + batch_size],
                threshold,
            )

    def _descend(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> list[np.ndarray]:
        # Elements lost to uint8 clipping could all be in the intersection, so add them to the bound.
        overflow = sizes - points.sum(axis=1, dtype=np.int64)
        queries = np.arange(len(points))
        boxes = np.zeros(len(points), np.int64)
        for max_counts, min_sizes in reversed(self._levels):
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_bounds = boxes < len(max_counts)
            queries = queries.repeat(FANOUT)[in_bounds]
            boxes = boxes[in_bounds]
            max_overlap = (
                np.minimum(points[queries], max_counts[boxes]).sum(
                    axis=1, dtype=np.int64
                )
                + overflow[queries]
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[queries], min_sizes[boxes], threshold
            )
            queries = queries[is_candidate]
            boxes = boxes[is_candidate]
        return np.split(
            self._order[boxes], queries.searchsorted(np.arange(1, len(points)))
        )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices by recursively splitting on the widest dimension, to keep bounding boxes small."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        points[indices, np.ptp(points[indices], axis=0).argmax()].argsort(kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
