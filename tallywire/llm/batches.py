"""Vectorised tokenisation and shingling of Arrow batches, using flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length rows concatenated in ``values``, with their lengths in ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views into ``values``."""
        return (
            self.values[start:end]
            for start, end in pairwise([0, *np.cumsum(self.sizes).tolist()])
        )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flattened array."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices totalling about ``target_size``, exceeding it by at most one item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of text to bound memory usage."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. A text with no words yields null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_words(words: pa.ListArray) -> RaggedArray:
    """Return a 64-bit hash for each word. Each distinct word in the batch is hashed once."""
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    sizes = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return RaggedArray(hashes[encoded.indices.to_numpy()], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that decorrelates similar 64-bit inputs."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words, in order. A shorter, non-empty row is one shingle."""
    padded_starts = start_offsets(words.sizes + width - 1)
    length = len(words.values) + len(words.sizes) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(padded_starts, words.sizes)] = words.values
    rolling_hashes = np.zeros(length, np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + length]
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(padded_starts, sizes)]), sizes
    )


def to_sorted_sets(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.sizes)
    for row in sorted_rows.rows():
        row.sort()
    keep_mask = np.ones(len(sorted_rows.values), bool)
    keep_mask[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    keep_mask[start_offsets(rows.sizes)[rows.sizes > 0]] = True
    duplicate_row_ids = np.searchsorted(
        np.cumsum(rows.sizes), np.flatnonzero(~keep_mask), "right"
    )
    return RaggedArray(
        sorted_rows.values[keep_mask],
        rows.sizes - np.bincount(duplicate_row_ids, None, len(rows.sizes)),
    )


def exact_shingles(words: list, width: int) -> list[tuple]:
    """Return the same shingles as :func:`hash_shingles`, as word tuples instead of hashes."""
    if len(words) < width:
        return [tuple(words)] if words else []
    return list(zip(*(words[shift:] for shift in range(width))))
