"""Base class for streaming jobs, managing checkpoints, output tables and the query lifecycle."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywire.session import shuffle_partitions
from tallywire.storage.filesystem import join_path
from tallywire.storage.scratch import scratch_scope
from tallywire.storage.tables import MergeOnReadTable, StoredTable

# Keep unbounded state on disk in RocksDB and checkpoint only the changelog for each batch.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Estimated cost of opening a file, used when packing files into partitions. Spark's 4 MB default
# limits a task to 32 files regardless of their size.
_SMALL_FILE_OPEN_COST = "128k"

_POLL_SECONDS = 0.05

Writers = dict[str, DataStreamWriter]


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoints and tables in one directory."""

    has_large_state = False
    reads_small_files = False

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.folder = state_dir

    @abstractmethod
    def writers(self, *streams: DataFrame) -> Writers:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process available data and stop, or keep running on trigger ``every``, e.g. "1 minute".

        If any query fails, the others are stopped and the exception is raised.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        defaults = {"spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark))}
        if self.has_large_state:
            defaults |= _LARGE_STATE_SETTINGS
        queries: list[StreamingQuery] = []
        try:
            # File sources read the session config on every batch, not just at startup.
            with _with_default_settings(self.spark, self._file_settings()):
                with _with_default_settings(self.spark, defaults):
                    for name, writer in self.writers(*streams).items():
                        path = join_path(self.folder, "checkpoints", name)
                        queries.append(
                            writer.trigger(**trigger).start(checkpointLocation=path)
                        )
                _await_all(queries)
        finally:
            for query in queries:
                query.stop()

    def _file_settings(self) -> dict[str, str]:
        """Return settings that scale the task count with input size rather than file count."""
        if not self.reads_small_files:
            return {}
        listing_parallelism = str(shuffle_partitions(self.spark))
        return {
            "spark.sql.files.openCostInBytes": _SMALL_FILE_OPEN_COST,
            # Spark would otherwise launch one listing task per file in the batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        }

    def finish(self) -> None:
        """Flush any pending output once the input has ended. No-op by default."""

    def table(self, name: str, schema: str) -> StoredTable:
        """Open a table in the job's state directory."""
        return StoredTable(self.spark, join_path(self.folder, name), schema)

    def merging_table(
        self, name: str, schema: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Open a merge-on-read table in the job's state directory."""
        return MergeOnReadTable(
            self.spark, join_path(self.folder, name), schema, combine
        )

    def each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> DataStreamWriter:
        """Build a writer that calls ``batch_fn`` with each micro-batch and its commit tag.

        The tag is stable across replays and unique across queries. Spark cannot prune columns or
        push down filters through ``foreachBatch``, so select and filter the stream beforehand.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                batch_fn(batch_df, f"batch-{batch_id}-of-{query_id}")

        return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    # Polling instead of blocking in the JVM also lets Ctrl-C interrupt cleanly.
    running = list(queries)
    while running:
        time.sleep(_POLL_SECONDS)
        for query in [query for query in running if not query.isActive]:
            query.awaitTermination()
            running.remove(query)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply config defaults for queries started in the block, without overriding user settings."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
