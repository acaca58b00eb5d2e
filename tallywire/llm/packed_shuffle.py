"""Shuffle entries by 64-bit signature as packed arrays instead of one Spark row per entry.

A corpus has about as many signatures as words, and nearly all are unique, so a row-wise
aggregation spends its time building hash tables without reducing the data. Instead, each task sorts
a chunk of entries and emits one binary block per signature range. The number of ranges is chosen so
that each holds at most about one chunk of entries.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywire.session import shuffle_partitions

_CHUNK_ENTRIES = 1 << 20


def reduce_by_signature(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    combine_fn: Callable[[np.ndarray], np.ndarray],
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
    n_entries: int,
) -> DataFrame:
    """Range-partition the entries from ``map_fn`` and apply ``reduce_fn`` to each range.

    Entries are rows of ``int64`` matrices with the signature in the first column, and
    ``n_entries`` is their estimated count. ``combine_fn`` and ``reduce_fn`` receive them sorted by
    signature. ``combine_fn`` is a map-side combiner and must leave only a few entries per
    signature, so that a hot key cannot skew its range.
    """
    n_ranges = max(
        shuffle_partitions(df.sparkSession), math.ceil(n_entries / _CHUNK_ENTRIES)
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(map_fn(batches)):
            entries = _sort_by_signature(
                combine_fn(_sort_by_signature(chunk)), kind="stable"
            )
            range_ids, starts = np.unique(
                (entries[:, 0] >> 32) * n_ranges >> 32, return_index=True
            )
            blocks = [block.tobytes() for block in np.split(entries, starts[1:])]
            widths = np.full(len(blocks), entries.shape[1])
            yield pa.record_batch(
                {"range": range_ids, "width": widths, "block": blocks}
            )

    def reduce_range(blocks: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(blocks["block"].to_pylist()), np.int64)
        return reduce_fn(
            _sort_by_signature(entries.reshape(-1, blocks["width"][0].as_py()))
        )

    packed_df = df.mapInArrow(pack_blocks, "range long, width long, block binary")
    return packed_df.groupBy("range").applyInArrow(reduce_range, schema)


def _sort_by_signature(entries: np.ndarray, kind: str | None = None) -> np.ndarray:
    return entries.take(np.argsort(entries[:, 0], kind=kind), axis=0)


def _iter_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _CHUNK_ENTRIES:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
