"""Language-neutral features of every non-blank line in a batch of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywire.llm.batches import (
    RaggedArray,
    hash_shingles,
    hash_words,
    split_words,
    start_offsets,
    utf8_bytes,
)

# ASCII character classes. Unlisted ASCII counts as "symbol", and non-ASCII bytes as "lower".
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".?",
    "pause": ",;:'\"()-",
    "shout": "!",
    "symbol": "",
}
_CHAR_CLASS_INDEX = {name: idx for idx, name in enumerate(_CHAR_CLASSES)}
_CHAR_CLASS_BY_BYTE = np.repeat(
    [_CHAR_CLASS_INDEX["symbol"], _CHAR_CLASS_INDEX["lower"]], 128
).astype(np.uint8)
for _name, _characters in _CHAR_CLASSES.items():
    _CHAR_CLASS_BY_BYTE[list(_characters.encode())] = _CHAR_CLASS_INDEX[_name]

_N_WORD_RATIOS = 6
N_FEATURES = 2 * (len(_CHAR_CLASSES) + _N_WORD_RATIOS) + 6


class LineFeatures(NamedTuple):
    """Each line's source row, 1-based line number, text, first-line flag and features, in order."""

    row: np.ndarray
    number: np.ndarray
    text: pa.Array
    opens: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and extract features for each non-blank line."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    row_indices = pc.list_parent_indices(raw_lines).to_numpy()[non_blank_indices]
    line_numbers = non_blank_indices - raw_lines.offsets.to_numpy()[row_indices] + 1
    lines = trimmed.take(non_blank_indices)
    is_first_line = np.diff(row_indices, prepend=-1) != 0
    features = (
        _build_feature_matrix(lines, is_first_line)
        if len(lines)
        else np.empty((0, N_FEATURES), np.float32)
    )
    return LineFeatures(row_indices, line_numbers, lines, is_first_line, features)


def _build_feature_matrix(lines: pa.Array, is_first_line: np.ndarray) -> np.ndarray:
    line_bytes = utf8_bytes(lines)
    char_classes = _CHAR_CLASS_BY_BYTE[line_bytes.values]
    class_counts = np.bincount(
        line_bytes.owners() * len(_CHAR_CLASSES) + char_classes,
        None,
        len(lines) * len(_CHAR_CLASSES),
    )
    line_offsets = start_offsets(line_bytes.sizes)

    words = split_words(lines)
    hashes = hash_words(words)
    line_indices = hashes.owners()
    word_lengths = pc.binary_length(words.flatten()).to_numpy()
    is_consecutive_repeat = (np.diff(hashes.values) == 0) & (np.diff(line_indices) == 0)
    repeated_words, _ = _count_repeats(hashes)
    repeated_bigrams, prev_line_overlap = _count_repeats(hash_shingles(hashes, 2))
    word_counts = [
        np.bincount(line_indices, word_lengths <= 3),
        np.bincount(line_indices, word_lengths >= 15),
        np.bincount(line_indices[1:], is_consecutive_repeat, len(lines)),
        repeated_words,
        repeated_bigrams,
        prev_line_overlap * ~is_first_line,
    ]

    class_ratios = class_counts.reshape(len(lines), -1) / line_bytes.sizes[:, None]
    ratio_features = np.sqrt(
        np.column_stack(
            [class_ratios, *(count / hashes.sizes for count in word_counts)]
        )
    )
    # Ratios are more reliable on long lines than on short ones.
    length_weight = hashes.sizes / (hashes.sizes + 20)
    structural_features = [
        length_weight,
        np.log(np.minimum(line_bytes.sizes / hashes.sizes, 30)),
        char_classes[line_offsets] == _CHAR_CLASS_INDEX["upper"],
        char_classes[line_offsets + line_bytes.sizes - 1] == _CHAR_CLASS_INDEX["stop"],
        is_first_line,
        np.roll(is_first_line, -1),
    ]
    return np.column_stack(
        [ratio_features, ratio_features * length_weight[:, None], *structural_features]
    ).astype(np.float32)


def _count_repeats(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count each line's duplicate hashes and the distinct ones it shares with the previous line."""
    keys = np.sort(hashes.values << 32 | hashes.owners().astype(np.uint64))
    line_indices = (keys[1:] & 0xFFFFFFFF).astype(np.int64)
    key_diffs = np.diff(keys)
    return tuple(
        np.bincount(line_indices[key_diffs == lag], None, len(hashes.sizes))
        for lag in (0, 1)
    )
