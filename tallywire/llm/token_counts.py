"""Exact token counts from batch encoding in an Arrow UDF that returns only lengths.

Texts are split at boundaries that no token can span, and the pieces are encoded in batches of equal
byte size. A very long text is thus spread over many batches, memory use does not depend on text
length, and repeated pieces are encoded only once.
"""

import os
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.llm.batches import balanced_slices, utf8_bytes
from tallywire.llm.frames import text_or_empty

_SPACE_BYTE = ord(" ")
# Bytes that cannot end a control character, whitespace, or SentencePiece's space marker.
_IS_WORD_END_BYTE = np.arange(256) > _SPACE_BYTE
_IS_WORD_END_BYTE[
    [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace() or c == "▁"]
] = False

# Tokenizer encodings use a lot of memory, so limit the input bytes encoded per call.
_ENCODE_CHUNK_BYTES = 1 << 16
# Per-task token count cache limits: approximate entry count and piece length (exclusive).
_REMEMBERED_PIECES = 500_000
_REMEMBERED_CHARS = 32
_PROBE_TEXT = (
    ' It\'s one of the 1 2 3 naïve, "odd" ones - in a  list .\n\n And so on\t, 中 文 ! '
)


class TokenCounter:
    """Token counter for a ``tokenizers`` file (``.json``) or SentencePiece model (``.model``)."""

    def __init__(self, suffix: str, model_bytes: bytes):
        self._is_json = suffix == ".json"
        self._remembered: dict[str, int] = {}
        if self._is_json:
            self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        elif suffix == ".model":
            self._tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=model_bytes
            )
        else:
            raise ValueError(f"A tokenizer is a .json or .model file, not {suffix!r}.")

    def splits_at_spaces(self) -> bool:
        """Return whether no token spans words and splitting preserves a probe text's count."""
        if self._is_json:
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            if any(token.lstrip or token.rstrip for token in added_tokens):
                return False
            tokens = self._tokenizer.get_vocab()
        else:
            tokens = self._tokenizer.id_to_piece(list(range(len(self._tokenizer))))
        # Normalise the byte-level and SentencePiece space markers to plain spaces.
        normalised = (token.replace("Ġ", " ").replace("▁", " ") for token in tokens)
        token_parts = (token.strip().partition(" ") for token in normalised)
        if any(rest and word[-1].isascii() for word, _, rest in token_parts):
            return False
        probe = pa.array([_PROBE_TEXT, _PROBE_TEXT.strip()])
        return np.array_equal(self.count(probe, True, 1), self.count(probe, False, 1))

    def count(
        self, texts: pa.Array, split_on_spaces: bool, batch_bytes: int
    ) -> np.ndarray:
        """Count the tokens in each text, optionally splitting before each space between words."""
        data, sizes = utf8_bytes(texts)
        text_offsets = np.append(0, np.cumsum(sizes))
        is_boundary = np.zeros(len(data) + 1, bool)
        if split_on_spaces:
            is_boundary[1:-2] = (
                _IS_WORD_END_BYTE[data[:-2]]
                & (data[1:-1] == _SPACE_BYTE)
                & (data[2:] > _SPACE_BYTE)
            )
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)

        first_piece = np.searchsorted(offsets, text_offsets)
        is_text_start = np.zeros(len(pieces), bool)
        is_text_start[first_piece[:-1][sizes > 0]] = True
        lengths = np.zeros(len(pieces), np.int64)
        for batch_slice in balanced_slices(np.diff(offsets), batch_bytes):
            for is_continuation, mask in (
                (False, is_text_start[batch_slice]),
                (True, ~is_text_start[batch_slice]),
            ):
                lengths[batch_slice][mask] = self._lengths(
                    pieces[batch_slice].filter(mask), is_continuation
                )
        return np.diff(np.append(0, np.cumsum(lengths))[first_piece])

    def _lengths(self, pieces: pa.Array, is_continuation: bool) -> np.ndarray:
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        if is_continuation and not self._is_json:
            # SentencePiece prepends a space to its input, so drop the one at the split point.
            distinct = pc.utf8_slice_codeunits(distinct, 1)
        texts = distinct.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            map(self._remembered.get, texts, repeat(-1)), np.int64, len(texts)
        )
        cache_misses = np.flatnonzero(lengths < 0)
        for batch_slice in balanced_slices(
            utf8_bytes(distinct).sizes[cache_misses], _ENCODE_CHUNK_BYTES
        ):
            lengths[cache_misses[batch_slice]] = self._encode(
                texts[cache_misses[batch_slice]].tolist()
            )
        return lengths[dict_encoded.indices.to_numpy()]

    def _encode(self, pieces: list[str]) -> list[int]:
        if self._is_json:
            encodings = self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        else:
            encodings = self._tokenizer.encode(pieces, num_threads=1)
        lengths = list(map(len, encodings))
        if len(self._remembered) < _REMEMBERED_PIECES:
            entries = zip(pieces, lengths)
            self._remembered.update(
                entry for entry in entries if len(entry[0]) < _REMEMBERED_CHARS
            )
        return lengths


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names.

    The count matches tokenizing the whole text without truncation, padding or BOS/EOS tokens. Null
    is treated as empty. A span with no safe split point is encoded in one piece, as is every text
    if the tokenizer's tokens can span words. ``tokenizer_file`` only needs to exist on the driver.
    """
    path = Path(tokenizer_file)
    suffix = path.suffix
    model_bytes = path.read_bytes()
    split_on_spaces = TokenCounter(suffix, model_bytes).splits_at_spaces()

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(suffix, model_bytes)
        for texts in batches:
            for batch_slice in balanced_slices(utf8_bytes(texts).sizes, batch_bytes):
                yield pa.array(
                    counter.count(texts[batch_slice], split_on_spaces, batch_bytes)
                )

    text = text_or_empty(text_col)
    return documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text)}
    )
