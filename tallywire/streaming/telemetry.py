"""Streaming jobs that publish, aggregate and monitor lookup telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    HOUR,
    floor_time,
    timestamp_ntz_literal,
    seconds_interval,
)
from tallywire.functions.rounding import percentage
from tallywire.plans.telemetry.access import filter_found_lookups, is_hit
from tallywire.plans.telemetry.cache import (
    CAPACITY,
    TTL,
    access_struct,
    keep_most_recent,
)
from tallywire.plans.telemetry.messages import (
    MESSAGE_FIELDS,
    HitCounters,
    compose_messages,
    decode_messages,
)
from tallywire.sinks.topics import publish
from tallywire.sources.tables import SCHEMAS, stream_parquet
from tallywire.sources.topics import stream_topic
from tallywire.storage.scratch import materialize
from tallywire.streaming.copies import deduplicate_stream
from tallywire.streaming.job import StreamJob, Writers


class TelemetryPublisher(StreamJob):
    """Publishes a message for each successful lookup, with hit counters persisted across restarts.

    Lookups are deduplicated by ``seq`` with no time limit. An out-of-order lookup is published and
    counted in the micro-batch in which it arrives.
    """

    has_large_state = True

    def __init__(self, spark: SparkSession, state_dir: str, destination: str | None):
        super().__init__(spark, state_dir)
        self.destination = destination
        self.counters = self.table("counters", "lookups bigint, hits bigint")

    def writers(self, log: DataFrame) -> Writers:
        lookups = filter_found_lookups(log).select("seq", "is_hit", "micros")
        return {
            "messages": self.each_batch(deduplicate_stream(lookups, "seq"), self.apply)
        }

    def apply(self, new_lookups: DataFrame, batch_tag: str) -> None:
        """Publish the micro-batch before updating the counters, so that no message is lost."""
        # Materialize even on a replay that writes nothing: Spark only commits its state store
        # when the batch is evaluated.
        lookups = materialize(new_lookups)
        if self.counters.has(batch_tag):
            return
        prev_counters = HitCounters(*(self.counters.read().first() or ()))
        publish(
            compose_messages(lookups, ["seq"], prev_counters),
            self.destination,
            part=batch_tag,
        )
        self.counters.replace(
            lookups.agg(*prev_counters.advanced(F.col("is_hit"))), batch_tag
        )


def run_telemetry_publisher(
    spark: SparkSession,
    log: str,
    state: str,
    destination: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream access log Parquet files from a directory and publish their telemetry."""
    job = TelemetryPublisher(spark, state, destination)
    job.run(stream_parquet(spark, log, "access_log", files_per_batch), every=every)


class AccessStats(StreamJob):
    """Tracks hit counters and the most recently used unexpired keys from an unordered log.

    An evicted key can return only through a newer lookup, so each snapshot can be computed from
    just the previous snapshot and the current micro-batch.
    """

    has_large_state = True

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        capacity: int = CAPACITY,
        ttl: int = TTL,
    ):
        super().__init__(spark, state_dir)
        self.capacity = capacity
        self.ttl = ttl
        self._stats = self.table(
            "stats",
            "recency_rank int, cache_key string, country_code string, last_access timestamp_ntz, "
            "total_requests bigint, total_hits bigint, seq bigint",
        )

    def writers(self, log: DataFrame) -> Writers:
        lookups = filter_found_lookups(log).select(
            "seq", "ts", "cache_key", "country_code", "is_hit"
        )
        return {
            "stats": self.each_batch(deduplicate_stream(lookups, "seq"), self.apply)
        }

    def apply(self, new_lookups: DataFrame, batch_tag: str) -> None:
        """Update the totals and the recent keys in a single commit."""
        # The totals are repeated on every row; read only the first to avoid double counting.
        is_first = F.col("recency_rank") == 1
        previous_stats = self._stats.read().select(
            "cache_key",
            F.struct("last_access", "seq", "country_code").alias("latest"),
            F.when(is_first, F.col("total_requests")).alias("lookups"),
            F.when(is_first, F.col("total_hits")).alias("hits"),
        )
        updates = new_lookups.select(
            "cache_key", access_struct(), F.lit(1), F.col("is_hit").cast("int")
        )
        key_stats = materialize(
            previous_stats.union(updates)
            .groupBy("cache_key")
            .agg(
                F.max("latest").alias("latest"),
                F.sum("lookups").alias("lookups"),
                F.sum("hits").alias("hits"),
            )
            .select("cache_key", "latest.*", "lookups", "hits")
        )
        lookups, hits, now = key_stats.agg(
            F.sum("lookups"), F.sum("hits"), F.max("last_access")
        ).first()
        if now is None:
            return
        unexpired_keys = key_stats.filter(
            F.col("last_access")
            > timestamp_ntz_literal(now) - seconds_interval(self.ttl)
        )
        recent_keys = keep_most_recent(unexpired_keys, self.capacity)
        totals = {"total_requests": F.lit(lookups), "total_hits": F.lit(hits)}
        self._stats.replace(recent_keys.withColumns(totals), batch_tag)

    def read(self) -> DataFrame:
        """Return the most recently used keys, each with the overall totals and hit percentage."""
        hit_percentage = percentage(F.col("total_hits"), F.col("total_requests"))
        return (
            self._stats.read()
            .drop("seq")
            .withColumn("cache_hit_percentage", hit_percentage)
        )


def run_access_stats(
    spark: SparkSession,
    log: str,
    state: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the access log from a directory and update the hit counters and recent keys."""
    job = AccessStats(spark, state)
    job.run(stream_parquet(spark, log, "access_log", files_per_batch), every=every)
    return job.read()


class TelemetryMonitor(StreamJob):
    """Aggregates hourly hit rates and response times from the topic, with one state row per hour.

    Invalid messages are counted and written to ``invalid_messages`` with partition and offset.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.invalid_messages = self.table(
            "invalid_messages", SCHEMAS["telemetry_messages"]
        )
        self._hours = self.merging_table(
            "hours",
            "hour_start timestamp_ntz, valid_count bigint, invalid_count bigint, hits bigint, "
            "total_ms double, max_ms double, latest struct<ts: timestamp_ntz, "
            "partition_no: bigint, msg_offset: bigint, cache_hit_percentage: double>",
            self._add_up,
        )

    @staticmethod
    def _add_up(df: DataFrame, *extra_keys: str) -> DataFrame:
        sum_columns = ("valid_count", "invalid_count", "hits", "total_ms")
        return df.groupBy("hour_start", *extra_keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(F.max(name).alias(name) for name in ("max_ms", "latest")),
        )

    def writers(self, topic: DataFrame) -> Writers:
        return {"hours": self.each_batch(topic, self.apply)}

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Aggregate a batch by hour, retaining ``invalid`` messages to avoid decoding it twice."""
        is_valid = F.col("is_valid")
        has_all_fields = F.array_min(F.array(*map(F.isnotnull, MESSAGE_FIELDS)))
        response_time = F.when(is_valid, F.col("response_time_ms"))
        latest = F.struct("ts", "partition_no", "msg_offset", "cache_hit_percentage")
        decoded = decode_messages(messages).withColumn("is_valid", has_all_fields)
        message_metrics = decoded.select(
            floor_time(F.col("ts"), HOUR).alias("hour_start"),
            F.when(~is_valid, F.struct(*messages.columns)).alias("invalid"),
            is_valid.cast("int").alias("valid_count"),
            (~is_valid).cast("int").alias("invalid_count"),
            (is_valid & is_hit()).cast("int").alias("hits"),
            response_time.alias("total_ms"),
            response_time.alias("max_ms"),
            F.when(is_valid, latest).alias("latest"),
        )
        return self._add_up(message_metrics, "invalid")

    def apply(self, messages: DataFrame, batch_tag: str) -> None:
        """Quarantine the micro-batch's invalid messages and upsert its hourly aggregates."""
        summary = materialize(self.summarise(messages))
        self.invalid_messages.append(
            summary.filter(F.isnotnull("invalid")).select("invalid.*"), batch_tag
        )
        self._hours.upsert(self._add_up(summary), batch_tag)

    def read(self) -> DataFrame:
        """Return the metrics for each hour that has messages."""
        return self._hours.read().select(
            "hour_start",
            "valid_count",
            "invalid_count",
            F.try_divide("hits", "valid_count").alias("hit_share"),
            F.try_divide("total_ms", "valid_count").alias("mean_ms"),
            "max_ms",
            F.col("latest.cache_hit_percentage").alias("last_reported"),
        )


def run_telemetry_monitor(
    spark: SparkSession, topic: str, state: str, every: str | None = None
) -> DataFrame:
    """Consume the telemetry topic and update the hourly hit rates and response times."""
    job = TelemetryMonitor(spark, state)
    job.run(stream_topic(spark, topic), every=every)
    return job.read()
