"""Generate pigeonhole signatures such that any two similar sets share at least one.

Two sets with a Jaccard similarity of `threshold` differ in at most H tokens, where H is derived
from their sizes. Tokens are hash-partitioned into segments. Each segment gets a budget of 0, 1 or 2
so that the budgets sum to H + 1: some segment must then differ by less than its budget. A budget of
1 is checked by looking up the segment, and a budget of 2 by also looking up its one-deletion
neighbourhood. (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins",
2015.)

Tokens unique to one set are guaranteed differences, so they are excluded and subtracted from H.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallystar.llm.arrays import mix64

# Added to a signature to distinguish a segment with one token deleted from a complete segment.
_DELETION_SALT = np.uint64(0xA0761D6478BD642F)

# Assumed posting list length for an empty segment, which any set may share.
_MAX_FREQUENCY = 2.0**40


@dataclass(frozen=True)
class SignatureScheme:
    """Size bands, segmentation and budget allocation for a Jaccard threshold.

    Each set is indexed in its own size band and probes for sets of equal or smaller size.
    """

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def similar(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether sets sharing `overlap` tokens meet the threshold. Also accepts arrays."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def postings(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """Return the signatures to index for a set: each segment and its one-deletion variants."""
        (band_max,) = self._band_tops(size, size)
        segment_ids, signatures = self._segments(band_max, tokens)
        return np.concatenate(
            (signatures, signatures[segment_ids] - tokens + _DELETION_SALT)
        ).view(np.int64)

    def probes(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return a set's lookup signatures from its shared `tokens` and their set frequencies."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_size = min(
            size, len(tokens) * (numerator + denominator) // numerator - size
        )
        probe_arrays = [np.zeros(0, np.uint64)]
        for band_max in self._band_tops(-(-size * numerator // denominator), max_size):
            max_distance = (
                (size + min(band_max, max_size))
                * (denominator - numerator)
                // (denominator + numerator)
            )
            segment_ids, signatures = self._segments(band_max, tokens)
            budget = max_distance - (size - len(tokens)) + 1
            allocation = allocate_segment_budget(
                segment_ids, frequencies, len(signatures), budget
            )
            deletion_mask = allocation[segment_ids] == 2
            probe_arrays += [
                signatures[allocation > 0],
                signatures[allocation == 2] + _DELETION_SALT,
            ]
            probe_arrays.append(
                signatures[segment_ids[deletion_mask]] - tokens[deletion_mask]
            )
        return np.concatenate(probe_arrays).view(np.int64)

    def _band_tops(self, min_size: int, max_size: int) -> Iterator[int]:
        """Yield the upper bound of each size band that overlaps [`min_size`, `max_size`]."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max = 0
        while band_max < max_size and min_size <= max_size:
            band_max = (band_max + 1) * denominator // numerator
            if band_max >= min_size:
                yield band_max

    def _segments(
        self, band_max: int, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's segment in a band and each segment's signature (salted token sum)."""
        numerator, denominator = self.threshold.as_integer_ratio()
        num_segments = band_max * (denominator - numerator) // numerator + 1
        segment_ids = (tokens % np.uint64(num_segments)).astype(np.int64)
        signatures = mix64((band_max << 32) + np.arange(num_segments))
        np.add.at(signatures, segment_ids, tokens)
        return segment_ids, signatures


def allocate_segment_budget(
    segment_ids: np.ndarray, frequencies: np.ndarray, num_segments: int, budget: int
) -> np.ndarray:
    """Allocate `budget` across segments so that probes scan the shortest posting lists.

    A posting list's length is bounded by the frequency of its rarest token. A segment's second
    budget unit never costs less than its first, so greedily taking the cheapest units is optimal.
    """
    sorted_frequencies = np.append(
        frequencies[np.lexsort((frequencies, segment_ids))], [0, 0]
    )
    sizes = np.bincount(segment_ids, minlength=num_segments)
    offsets = np.cumsum(sizes) - sizes
    min_frequency = np.where(sizes > 0, sorted_frequencies[offsets], _MAX_FREQUENCY)
    second_min_frequency = np.where(
        sizes > 1, sorted_frequencies[offsets + 1], _MAX_FREQUENCY
    )
    costs = np.concatenate(
        (min_frequency, sizes * min_frequency + second_min_frequency)
    )
    return np.bincount(
        np.argsort(costs, kind="stable")[: max(budget, 0)] % num_segments,
        minlength=num_segments,
    )
