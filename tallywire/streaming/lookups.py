"""Streaming lookup service that resolves requests, logs them and publishes telemetry."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import to_utc_ntz
from tallywire.plans.directory.table import read_cities
from tallywire.plans.lookups.resolving import answer_requests
from tallywire.plans.telemetry.access import is_found, is_hit, latency_micros
from tallywire.plans.telemetry.messages import (
    HitCounters,
    as_messages,
    with_hit_percentage,
)
from tallywire.sinks.files import write_parquet
from tallywire.sinks.topics import is_reachable, publish
from tallywire.sources.tables import SCHEMAS, read_parquet, stream_parquet
from tallywire.storage import filesystem
from tallywire.storage.scratch import materialize
from tallywire.streaming.job import StreamJob, Writers

logger = logging.getLogger(__name__)

_LOG_SCHEMA = f"{SCHEMAS['access_log']}, cache_hit_percentage double"


class LookupService(StreamJob):
    """Resolves each micro-batch against the current cache snapshot and city table.

    The log is a plain Parquet directory that any job can read or stream as ``access_log``. Each
    batch is written to a hidden staging directory and moved into the log only after its counters
    are committed. A replay therefore either reprocesses the batch or just completes the move.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        cache: str,
        table: str,
        log: str,
        destination: str | None,
    ):
        super().__init__(spark, state_dir)
        self.cache = cache
        self.cities = table
        self.log = log
        self.destination = destination
        self.counters = self.table(
            "counters", "lookups bigint, hits bigint, last_batch string"
        )
        self._publishing = False

    def writers(self, requests: DataFrame) -> Writers:
        self._publishing = bool(self.destination) and is_reachable(
            self.spark, self.destination
        )
        if self.destination and not self._publishing:
            logger.warning(
                "%s is unreachable; this run publishes no telemetry.", self.destination
            )
        filesystem.make_folder(self.spark, self.log)
        return {"log": self.each_batch(requests, self.apply)}

    def apply(self, requests: DataFrame, tag: str) -> None:
        """Process the batch unless already committed, then move its staged files into the log."""
        if not self.counters.has(tag):
            self._serve(requests, tag)
        staging_dir = filesystem.join_path(
            self.log, self.counters.read().first().last_batch
        )
        filesystem.move_data_files(self.spark, staging_dir, self.log)

    def _serve(self, requests: DataFrame, tag: str) -> None:
        prev_totals = HitCounters(
            *(self.counters.read().select(*HitCounters._fields).first() or ())
        )
        cache = read_parquet(self.spark, self.cache, "cache_entries")
        cities = read_cities(self.spark, self.cities)
        responses = materialize(answer_requests(requests, cache, cities, keep=["ts"]))

        log_entries = responses.withColumnRenamed("city", "city_name").withColumn(
            "finished_at", F.greatest("ts", to_utc_ntz(F.current_timestamp()))
        )
        staging_dir = f"_pending/{uuid.uuid4().hex}"
        staged_entries = write_parquet(
            with_hit_percentage(
                log_entries, ["seq"], is_hit(), prev_totals, counted=is_found()
            ),
            filesystem.join_path(self.log, staging_dir),
        )
        found = staged_entries.filter(is_found())
        if self._publishing:
            publish(
                as_messages(found, is_hit(), latency_micros()),
                self.destination,
                part=tag,
            )
        totals = found.agg(
            *prev_totals.advanced(is_hit()), F.lit(staging_dir).alias("last_batch")
        )
        self.counters.replace(totals, tag)

    def read(self) -> DataFrame:
        """Read the access log, with the hit percentage published for each successful lookup."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log)


def run_lookup_service(
    spark: SparkSession,
    requests: str,
    cache: str,
    table: str,
    log: str,
    state: str,
    destination: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Resolve incoming requests, write the access log, and publish telemetry.

    If the destination is unreachable when the run starts, requests are still resolved, logged
    and counted.
    """
    job = LookupService(spark, state, cache, table, log, destination)
    job.run(
        stream_parquet(spark, requests, "lookup_requests", files_per_batch), every=every
    )
    return job.read()
