"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting each row in the first batch that contains it.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state keeps every key.
    Streaming ``dropDuplicates`` has no map-side aggregation and would shuffle all duplicates of a
    row to one task, so each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
