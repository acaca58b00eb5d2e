"""Subscriber behaviour over time.

Event times have one-second resolution. Each job first aggregates to one row per key and second,
then partitions its windows by day. This limits a window partition to about 86,400 rows, even for
a bulk sender.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    HOUR,
    MINUTE,
    from_seconds,
    seconds_interval,
    to_seconds,
)
from tallywire.operators.intervals import split_by_day
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.charges import parse_sender_charges


def _filter_pay_type_changes(codes: DataFrame, *partition_keys: str) -> DataFrame:
    previous_code = F.lag("paytype").over(
        Window.partitionBy(*partition_keys).orderBy("event_time")
    )
    return codes.withColumn(
        "is_new", ~previous_code.eqNullSafe(F.col("paytype"))
    ).filter("is_new")


def build_pay_type_history(records: DataFrame) -> DataFrame:
    """Build each sender's pay type history as contiguous, non-overlapping periods (SCD Type 2)."""
    codes = (
        parse_sender_charges(records)
        .filter(F.col("paytype_515").isNotNull())
        .groupBy("sender", "event_day", "event_time")
        .agg(F.max("paytype_515").alias("paytype"))
    )
    # Filter within each day first, so the per-sender window sees only one row per day plus changes.
    changes = _filter_pay_type_changes(
        _filter_pay_type_changes(codes, "sender", "event_day"), "sender"
    )
    sender_window = Window.partitionBy("sender").orderBy("event_time")
    return changes.select(
        "sender",
        F.row_number().over(sender_window).alias("period_no"),
        "paytype",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(sender_window).alias("valid_to"),
    )


def find_largest_bursts(
    records: DataFrame, min_records: int = 30, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find each sender's largest burst of at least ``min_records`` within ``window_seconds``."""
    messages = parse_sender_charges(records).select("sender", "recipient", "event_time")
    counts_per_second = messages.groupBy(
        "sender", to_seconds(F.col("event_time")).alias("second")
    ).count()

    # Subtract two running sums, because Spark would recompute a sliding frame for every row.
    day_window = Window.partitionBy("sender", "day_no").orderBy("second")
    running_count = F.sum("count").over(day_window)
    preceding_count = F.sum("count").over(
        day_window.rangeBetween(Window.unboundedPreceding, -window_seconds)
    )
    burst_size = F.col("burst")
    peaks = (
        split_by_day(counts_per_second, "second", look_back=window_seconds)
        .withColumn("burst", running_count - F.coalesce(preceding_count, F.lit(0)))
        .filter(F.col("is_own_day") & (burst_size >= min_records))
        .groupBy("sender")
        .agg(
            F.max(burst_size).alias("peak_count"),
            from_seconds(F.min_by("second", F.struct(-burst_size, "second"))).alias(
                "peak_end"
            ),
        )
    )
    event_time = F.col("event_time")
    peak_end = F.col("peak_end")
    return (
        lookup_join(messages, materialise_if_large(peaks), ["sender"], "inner")
        .filter(
            (event_time > peak_end - seconds_interval(window_seconds))
            & (event_time <= peak_end)
        )
        .groupBy("sender", "peak_count", "peak_end")
        .agg(F.count_distinct("recipient").alias("peak_recipients"))
    )


def compute_daily_reply_stats(
    records: DataFrame, max_reply_seconds: int = HOUR
) -> DataFrame:
    """Compute the daily message count, answered count and median reply time.

    A message counts as answered only if a reply follows within ``max_reply_seconds``.
    """
    sender = F.col("sender")
    recipient = F.col("recipient")
    second = F.col("second")
    pair_activity = (
        parse_sender_charges(records)
        .filter(sender != recipient)
        .groupBy(
            F.least(sender, recipient).alias("low"),
            F.greatest(sender, recipient).alias("high"),
            to_seconds(F.col("event_time")).alias("second"),
        )
        .agg(
            F.bool_or(sender < recipient).alias("up"),
            F.bool_or(sender > recipient).alias("down"),
        )
    )

    # In descending time order, a running minimum gives the next message in each direction.
    reply_window = (
        Window.partitionBy("low", "high", "day_no")
        .orderBy(second.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    direction_structs = [
        F.struct(
            F.col(direction).alias("was_sent"),
            (
                F.min(F.when(F.col(reply_direction), second)).over(reply_window)
                - second
            ).alias("wait"),
        )
        for direction, reply_direction in (("up", "down"), ("down", "up"))
    ]
    messages = (
        split_by_day(pair_activity, "second", look_ahead=max_reply_seconds)
        .withColumn("each_way", F.array(*direction_structs))
        .filter("is_own_day")
        .select(
            from_seconds(second).cast("date").alias("event_day"), F.inline("each_way")
        )
        .filter("was_sent")
    )

    # Reply times are bounded integers, so the median's aggregation buffer stays small.
    reply_seconds = F.when(F.col("wait") <= max_reply_seconds, F.col("wait"))
    return messages.groupBy("event_day").agg(
        F.count("*").alias("messages"),
        F.count(reply_seconds).alias("answered"),
        F.median(reply_seconds).alias("median_reply_seconds"),
    )
