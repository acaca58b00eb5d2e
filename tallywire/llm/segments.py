"""Pigeonhole signatures for sets of word shingles.

Two sets that meet a Jaccard threshold differ in at most ``d`` shingles, where ``d`` depends on
their sizes. Shingles are hash-partitioned into segments, and each segment is allocated 0, 1 or 2
*units*. If the units sum to ``d + 1``, some segment has fewer differences than units. In that
segment the two subsets are equal or differ by a single deletion (Deng, Li, Wen and Feng, "An
efficient partition based method for exact set similarity joins", 2015).

Both sets must be partitioned identically, so set sizes are bucketed into bands, each with a fixed
number of segments. A pair is compared in the band of its smaller set.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywire.llm.batches import (
    RaggedArray,
    to_sorted_sets,
    exact_shingles,
    hash_shingles,
    hash_words,
    concat_ranges,
    mix64,
    split_words,
    start_offsets,
)

PARITY_WORDS = 8

# Maximum set size of each band, growing geometrically by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique([math.ceil(1.5**band) for band in range(55)])
# Extra segments beyond the required units, so lookups can skip a few high-frequency subsets.
_EXTRA_SEGMENT_RATIO = 0.15


class Placements(NamedTuple):
    """Assignments of sets to size bands, with one entry per (set, band) pair."""

    row: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    units: np.ndarray


class Signatures(NamedTuple):
    """Subset hashes with their placement and segment indices."""

    values: np.ndarray
    placement: np.ndarray
    segment: np.ndarray


class SegmentScheme:
    """Shingling and partitioning scheme for a given shingle width and Jaccard threshold."""

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )
        self.width = width
        # Store the threshold as an integer ratio so that pairs exactly at the threshold match.
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        return to_sorted_sets(
            hash_shingles(hash_words(split_words(pc.ascii_lower(texts))), self.width)
        )

    def exact_set(self, text: bytes) -> set[tuple]:
        """Return the unhashed shingles of a text."""
        return set(exact_shingles(text.lower().split(), self.width))

    def links(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return self.of * overlap >= self.shared * (len(left) + len(right) - overlap)

    def place(self, sizes: np.ndarray) -> Placements:
        """Assign each set to its own size band and the bands of smaller sets it could match.

        Sets so small that they can only match exact duplicates are not assigned a band.
        """
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * self.shared // self.of)
        )
        band_counts = np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1
        band_counts[self._largest_partner(sizes) == sizes] = 0
        row = np.repeat(np.arange(len(sizes)), band_counts)
        band = concat_ranges(min_band, band_counts)
        size = sizes[row]
        upper_bound = _BAND_UPPER_BOUNDS[band]
        units = self._units(
            size, np.where(size > upper_bound, upper_bound, self._largest_partner(size))
        )
        max_units = self._units(upper_bound, self._largest_partner(upper_bound))
        segments = np.ceil(max_units * (1 + _EXTRA_SEGMENT_RATIO)).astype(np.int64)
        return Placements(row, band, segments, units)

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.of // self.shared

    def _units(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (self.of - self.shared) // (
            self.of + self.shared
        ) + 1


class SegmentedSets:
    """A batch of sets, partitioned into segments once per placement."""

    def __init__(self, sets: RaggedArray, placements: Placements):
        sizes = sets.sizes[placements.row]
        self._shingles = sets.values[
            concat_ranges(start_offsets(sets.sizes)[placements.row], sizes)
        ]
        shingle_segments = (self._shingles >> 32).astype(np.int64) * np.repeat(
            placements.segments, sizes
        ) >> 32
        self._slots = (
            np.repeat(start_offsets(placements.segments), sizes) + shingle_segments
        )

        # A subset's signature is the sum of its shingle hashes plus a hash of its band and segment.
        placement = np.repeat(np.arange(len(placements.row)), placements.segments)
        segment = concat_ranges(0, placements.segments)
        sums = mix64(
            ((placements.band[placement] + 1 << 40) + segment).astype(np.uint64)
        )
        np.add.at(sums, self._slots, self._shingles)
        self.subsets = Signatures(sums.view(np.int64), placement, segment)

    def deletions(self) -> Signatures:
        """Return the signatures of every subset with each of its shingles removed in turn."""
        subset_hashes, placement, segment = (
            column[self._slots] for column in self.subsets
        )
        return Signatures(
            subset_hashes - self._shingles.view(np.int64), placement, segment
        )


def parity_bits(sets: RaggedArray) -> np.ndarray:
    """Return a bitmap of ``PARITY_WORDS`` integers per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    width = 64 * PARITY_WORDS
    positions = sets.owners() * width + (sets.values % width).astype(np.int64)
    flip_counts = np.bincount(positions, minlength=len(sets.sizes) * width)
    return np.packbits(flip_counts % 2 == 1).view(np.int64).reshape(-1, PARITY_WORDS)
