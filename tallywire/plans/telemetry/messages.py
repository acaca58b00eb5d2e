"""Build and publish telemetry messages from the access log, and decode them from the topic."""

import hashlib
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.rounding import percentage, round_binary
from tallywire.functions.strict_json import json_number, json_string, with_json_object
from tallywire.operators.ordered import RunningSum, with_window_measures
from tallywire.plans.telemetry.access import HIT, MISS, deduplicate_found_lookups
from tallywire.sinks.topics import publish
from tallywire.sources.tables import read_parquet
from tallywire.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Message fields, in serialization order.
MESSAGE_FIELDS = {
    "response_time_ms": "double",
    "cache_status": "string",
    "cache_hit_percentage": "double",
}
MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
)


class HitCounters(NamedTuple):
    """Cumulative counts of found lookups and cache hits."""

    lookups: int = 0
    hits: int = 0

    def advanced(self, is_hit: Column) -> list[Column]:
        """Return aggregate expressions that add a batch of found lookups to these counters."""
        return [
            (F.count("*") + self.lookups).alias("lookups"),
            (F.count_if(is_hit) + self.hits).alias("hits"),
        ]


def with_hit_percentage(
    lookups: DataFrame,
    order_cols: Sequence[str],
    is_hit: Column,
    initial_counts: HitCounters = HitCounters(),
    counted: Column | None = None,
) -> DataFrame:
    """Add a running ``cache_hit_percentage``, inclusive of the current row.

    Rows that do not match ``counted`` are excluded from the totals and get null.
    """
    counted = F.lit(True) if counted is None else counted
    running_totals = with_window_measures(
        lookups,
        [],
        order_cols,
        lookups_so_far=RunningSum(counted.cast("int")),
        hits_so_far=RunningSum((counted & is_hit).cast("int")),
    )
    hit_pct = percentage(
        F.col("hits_so_far") + initial_counts.hits,
        F.col("lookups_so_far") + initial_counts.lookups,
    )
    return running_totals.select(
        *lookups.columns, F.when(counted, hit_pct).alias("cache_hit_percentage")
    )


def as_messages(
    lookups: DataFrame, is_hit: Column, latency_micros: Column
) -> DataFrame:
    """Return ``seq``, the message fields and the JSON ``message`` for each found lookup.

    ``lookups`` must already have a ``cache_hit_percentage`` column.
    """
    return lookups.select(
        "seq",
        round_binary(latency_micros / 1000).alias("response_time_ms"),
        F.when(is_hit, HIT).otherwise(MISS).alias("cache_status"),
        "cache_hit_percentage",
    ).withColumn("message", F.to_json(F.struct(*MESSAGE_FIELDS)))


def compose_messages(
    lookups: DataFrame,
    order_cols: Sequence[str],
    initial_counts: HitCounters = HitCounters(),
) -> DataFrame:
    """Build a ``message`` for each lookup, with the hit percentage up to and including it.

    ``lookups`` must be unique on ``seq`` and contain ``is_hit``, ``micros`` and all ``order_cols``.
    """
    is_hit = F.col("is_hit")
    return as_messages(
        with_hit_percentage(lookups, order_cols, is_hit, initial_counts),
        is_hit,
        F.col("micros"),
    )


def publish_log(
    spark: SparkSession, log: str, destination: str | None = None
) -> DataFrame:
    """Publish a message for each found lookup in a stored log, and return the messages.

    For a directory sink, the subdirectory name is a hash of the log's path and first lookup.
    Republishing an appended log therefore overwrites its own messages, while a rotated log
    preserves earlier output. Without a destination, messages are computed but not sent.
    """
    log_df = read_parquet(spark, log, "access_log")
    lookups = deduplicate_found_lookups(log_df, "ts", "is_hit", "micros")
    messages = materialize(compose_messages(lookups, ["ts", "seq"]))
    if destination is None:
        logger.warning(
            "No destination is set, so the telemetry of %s is not published.", log
        )
        return messages
    first_row_hash = log_df.orderBy("seq").select(
        F.xxhash64(*log_df.columns)
    ).first() or [None]
    log_id = hashlib.sha256(f"{log} {first_row_hash[0]}".encode()).hexdigest()[:16]
    publish(messages, destination, part=f"log-{log_id}")
    return messages


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into columns. Missing or malformed fields become null."""
    parsed = with_json_object(
        messages, "message", F.col("payload"), list(MESSAGE_FIELDS)
    )
    status = json_string(F.col("message.cache_status"))
    return parsed.select(
        *messages.columns,
        json_number(F.col("message.response_time_ms")).alias("response_time_ms"),
        F.when(status.isin(HIT, MISS), status).alias("cache_status"),
        json_number(F.col("message.cache_hit_percentage")).alias(
            "cache_hit_percentage"
        ),
    )
