"""License detection using MinHash LSH over sliding text windows, verified by exact containment.

Each template is indexed at a window size based on its length. Windows overlap by half, so every
occurrence is fully contained in one. This gives a lower bound on the Jaccard similarity between the
template and that window, which determines the number of bands. MinHash needs hundreds of hashes per
shingle, so it is skipped for texts in which no window has enough template shingles to match.
The index is small and is serialised with each task, so a scan is a single pass with no shuffle.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.llm.batches import (
    RaggedArray,
    exact_shingles,
    hash_shingles,
    hash_words,
    concat_ranges,
    split_batches,
    split_words,
    start_offsets,
)
from tallywire.llm.frames import text_or_empty, column_type_ddl
from tallywire.llm.license_templates import LicenseTemplate, standard_templates

SHINGLE_WORDS = 2
# Maximum length of an occurrence relative to its template, allowing for insertions such as names.
MAX_SPAN_RATIO = 1.25
# Templates with fewer shingles must match in full, since a single word identifies the license.
MIN_FUZZY_MATCH_LENGTH = 12

_MIN_STRIDE = 4
_BANDS_PER_BATCH = 16
_FILTER_BITS = 20
_ARROW_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "containment": pa.float64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)


class _CompiledTemplate(NamedTuple):
    """A template that matches if ``needed`` of its ``shingles`` occur within ``span`` positions."""

    template: LicenseTemplate
    shingles: frozenset
    span: int
    needed: int

    @property
    def level(self) -> int:
        """The number of times the minimum stride must double to cover the span."""
        return max(0, math.ceil(math.log2(self.span / _MIN_STRIDE)))

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity with a window that contains an occurrence."""
        window_size = 2 * _MIN_STRIDE << self.level
        return self.needed / (window_size + len(self.shingles) - self.needed)


def bands_needed(similarity: float, rows_per_band: int, miss_probability: float) -> int:
    """Return the LSH band count that limits false negatives to ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log(1 - similarity**rows_per_band)
    )


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pN\s]+", " "))
    )


def _shingle_hashes(words: pa.ListArray) -> RaggedArray:
    values, sizes = hash_shingles(hash_words(words), SHINGLE_WORDS)
    return RaggedArray(values.astype(np.uint32) | 1, sizes)


class LicenseIndex:
    """A MinHash LSH index of license templates, grouped by window size."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        threshold: float,
        rows_per_band: int,
        miss_probability: float,
    ):
        words = _tokenize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.patterns = []
        for template, tokens in zip(templates, words.to_pylist()):
            if len(tokens or ()) < SHINGLE_WORDS:
                raise ValueError(
                    f"A template of {template.license} is shorter than a shingle."
                )
            shingles = exact_shingles(tokens, SHINGLE_WORDS)
            size = len(set(shingles))
            min_overlap = (
                size
                if size < MIN_FUZZY_MATCH_LENGTH
                else math.ceil(round(threshold * size, 9))
            )
            span = int(MAX_SPAN_RATIO * len(shingles))
            self.patterns.append(
                _CompiledTemplate(template, frozenset(shingles), span, min_overlap)
            )

        self.bands = Counter()
        for pattern in self.patterns:
            n_bands = bands_needed(
                pattern.least_similarity, rows_per_band, miss_probability
            )
            self.bands[pattern.level] = max(self.bands[pattern.level], n_bands)
        n_batches = math.ceil(max(self.bands.values(), default=0) / _BANDS_PER_BATCH)
        shape = (n_batches, rows_per_band, _BANDS_PER_BATCH, 1)
        self._multipliers = (
            np.random.default_rng(0).integers(0, 2**32, shape, np.uint32) | 1
        )

        self._buckets = defaultdict(list)
        self._hashes = list(_shingle_hashes(words).rows())
        for pattern_id, hashes in enumerate(self._hashes):
            for multipliers in self._multipliers:
                for key in _band_keys((multipliers * hashes).min(axis=-1)).tolist():
                    self._buckets[self.patterns[pattern_id].level << 32 | key].append(
                        pattern_id
                    )
        self._keys = np.array(sorted(self._buckets), np.int64)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of ``id`` and ``text``, yielding batches of ``id`` and ``match``."""
        # A bitmap of key prefixes per level, which rejects nearly all keys that are not indexed.
        filters = np.zeros((max(self.bands, default=0) + 1, 1 << _FILTER_BITS), bool)
        filters.ravel()[self._keys >> 32 - _FILTER_BITS] = True
        vocabulary = np.zeros(1 << _FILTER_BITS, bool)
        for shingles in self._hashes:
            vocabulary[shingles >> 32 - _FILTER_BITS] = True
        for batch in split_batches(batches):
            words = _tokenize_words(batch["text"])
            eligible = self._eligible(_shingle_hashes(words), vocabulary)
            rows, matches = [], []
            for row, pattern_ids in sorted(self._candidates(eligible, filters).items()):
                shingles = exact_shingles(words[row].as_py(), SHINGLE_WORDS)
                row_matches = _best_matches(
                    shingles, [self.patterns[i] for i in sorted(pattern_ids)]
                )
                rows += [row] * len(row_matches)
                matches += row_matches
            ids = batch["id"].take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                {"id": ids, "match": pa.array(matches, _ARROW_MATCH_TYPE)}
            )

    def _eligible(self, shingles: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
        """Prefilter texts, emptying those in which no span has enough known shingles to match."""
        positions = np.flatnonzero(
            vocabulary.take(shingles.values >> 32 - _FILTER_BITS)
        )
        row_indices = np.searchsorted(np.cumsum(shingles.sizes), positions, "right")
        eligible = np.zeros(len(shingles.sizes), bool)
        for min_overlap, span in {
            (pattern.needed, pattern.span) for pattern in self.patterns
        }:
            ends = positions[min_overlap - 1 :]
            eligible[row_indices[: len(ends)][ends - positions[: len(ends)] < span]] = (
                True
            )
        return RaggedArray(
            shingles.values[eligible.repeat(shingles.sizes)], shingles.sizes * eligible
        )

    def _candidates(
        self, shingles: RaggedArray, filters: np.ndarray
    ) -> dict[int, set[int]]:
        """Map each text to the templates that share an LSH bucket with one of its windows."""
        blocks, levels = _plan_windows(shingles, len(filters))
        candidates = defaultdict(set)
        for batch_idx, multipliers in enumerate(self._multipliers):
            minhashes = multipliers * blocks[0]
            for block in blocks[1:]:
                np.minimum(minhashes, multipliers * block, out=minhashes)
            for level, (row_indices, last_block_mask, next_level_indices) in enumerate(
                levels
            ):
                # A window spans two consecutive blocks of the same text. Every second window
                # becomes a block at the next level.
                np.minimum(
                    minhashes[..., :-1],
                    minhashes[..., 1:] | last_block_mask[:-1],
                    out=minhashes[..., :-1],
                )
                if batch_idx * _BANDS_PER_BATCH < self.bands[level]:
                    keys = _band_keys(minhashes).ravel()
                    passed = np.flatnonzero(
                        filters[level].take(keys >> 32 - _FILTER_BITS)
                    )
                    keys = level << 32 | keys[passed].astype(np.int64)
                    hit = (
                        self._keys.take(np.searchsorted(self._keys, keys), mode="clip")
                        == keys
                    )
                    for row, key in zip(
                        row_indices[passed[hit] % len(row_indices)], keys[hit].tolist()
                    ):
                        candidates[int(row)].update(self._buckets[key])
                minhashes = minhashes.take(next_level_indices, axis=-1)
        return candidates


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Hash the rows of each band (axis 0) into a single bucket key."""
    keys = minhashes[0] * np.uint32(0x9E3779B1)
    for row in minhashes[1:]:
        keys += row
        keys *= np.uint32(0x9E3779B1)
    return keys


def _plan_windows(
    shingles: RaggedArray, n_levels: int
) -> tuple[np.ndarray, list[tuple]]:
    """Split texts into minimum-size blocks and plan their pairwise merges at each level.

    Each level contains the row index of each block, a mask with all bits set for each text's last
    block, and the indices of the windows that become the next level's blocks.
    """
    counts = -(-shingles.sizes // _MIN_STRIDE)
    starts = (
        np.repeat(start_offsets(shingles.sizes), counts)
        + concat_ranges(0, counts) * _MIN_STRIDE
    )
    ends = np.repeat(np.cumsum(shingles.sizes), counts)
    blocks = shingles.values[
        np.minimum(starts + np.arange(_MIN_STRIDE)[:, None], ends - 1)
    ]
    levels = []
    for _ in range(n_levels):
        row_indices = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(0, counts)
        last_block_mask = np.where(
            positions == counts[row_indices] - 1, 0xFFFFFFFF, 0
        ).astype(np.uint32)
        levels.append(
            (row_indices, last_block_mask, np.flatnonzero(positions % 2 == 0))
        )
        counts = -(-counts // 2)
    return blocks, levels


def _find_occurrences(
    shingles: list[tuple], pattern: _CompiledTemplate
) -> Iterator[tuple[int, int, int]]:
    """Yield the distinct shared shingle count and first and last position of each matching span."""
    window, counts = deque(), Counter()
    for pos in (
        pos for pos, shingle in enumerate(shingles) if shingle in pattern.shingles
    ):
        window.append(pos)
        counts[shingles[pos]] += 1
        while window[0] <= pos - pattern.span or counts[shingles[window[0]]] > 1:
            evicted = shingles[window.popleft()]
            counts[evicted] -= 1
            if not counts[evicted]:
                del counts[evicted]
        if len(counts) >= pattern.needed:
            yield len(counts), window[0], pos


def _best_matches(
    shingles: list[tuple], patterns: list[_CompiledTemplate]
) -> list[tuple]:
    """Return at most one match per license, keeping the best-scoring one where matches overlap."""
    candidates = [
        (len(pattern.shingles) - 2 * n_shared, first, last, n_shared, pattern_id)
        for pattern_id, pattern in enumerate(patterns)
        for n_shared, first, last in _find_occurrences(shingles, pattern)
    ]
    covered = np.zeros(len(shingles), bool)
    matches = {}
    for _, first, last, n_shared, pattern_id in sorted(candidates):
        if not covered[first : last + 1].any():
            covered[first : last + 1] = True
            (name, form, _), size = patterns[pattern_id].template, len(
                patterns[pattern_id].shingles
            )
            matches.setdefault(
                name, (name, form, n_shared / size, first + 1, last + SHINGLE_WORDS)
            )
    return list(matches.values())


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    rows_per_band: int = 2,
    miss_probability: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each document and return one row per detected license.

    A passage matches a template if it contains at least ``threshold`` of its word bigrams, ignoring
    case, punctuation and line breaks; one-line templates must match in full. The LSH false negative
    rate is at most ``miss_probability``. The result has the document's id, ``license``, ``form``,
    ``containment``, and the passage's 1-based ``first_word`` and ``last_word``.

    Null and empty texts produce no rows. Duplicate rows are reported separately, ids are passed
    through unchanged, and other columns are ignored.
    """
    templates = standard_templates() if templates is None else templates
    index = LicenseIndex(templates, threshold, rows_per_band, miss_probability)
    match_schema = "license: string, form: string, containment: double, first_word: long, last_word: long"
    return (
        documents.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        .mapInArrow(
            index.scan,
            f"id {column_type_ddl(documents, id_col)}, match struct<{match_schema}>",
        )
        .select(F.col("id").alias(id_col), "match.*")
    )
