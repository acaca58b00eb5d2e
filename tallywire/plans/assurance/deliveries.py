"""Delivery checks: control totals, duplicates, missing segments and sequence gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_time,
    seconds_interval,
    seconds_between,
)
from tallywire.functions.money import revenue, revenue_or_zero
from tallywire.operators.sequences import find_sequence_gaps
from tallywire.plans.charges import (
    parse_charges,
    parse_timed_charges,
    aggregate_charges,
)
from tallywire.sources.tables import CHARGING_FIELDS

CANDIDATE_WAITS = (QUARTER_HOUR, HOUR, 2 * HOUR, 6 * HOUR, DAY, 3 * DAY, 7 * DAY)


def audit_files(records: DataFrame, late_after_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute control totals per source file: record counts, time range, lateness and revenue."""
    event_time = F.col("event_time")
    file_time = F.col("file_time")
    return (
        parse_charges(records)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(event_time.isNull()).alias("untimed_count"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.count_if(
                file_time - event_time > seconds_interval(late_after_seconds)
            ).alias("late_count"),
            F.floor(F.max(seconds_between(event_time, file_time)))
            .cast("bigint")
            .alias("max_delay_seconds"),
            revenue(F.sum("debit")).alias("revenue"),
        )
    )


def completeness_curve(
    records: DataFrame, wait_times: Sequence[int] = CANDIDATE_WAITS
) -> DataFrame:
    """Compute the late-arriving records and revenue that a report would miss at each wait time.

    Wait times are measured in seconds from the end of the report's 15-minute window.
    """
    window_end = floor_time(F.col("event_time"), QUARTER_HOUR) + seconds_interval(
        QUARTER_HOUR
    )
    delay = F.col("delay")
    max_wait_exceeded = F.greatest(
        F.lit(None),
        *(F.when(delay > seconds_interval(wait), wait) for wait in wait_times)
    )
    totals = aggregate_charges(
        parse_timed_charges(records).withColumn(
            "delay", F.col("file_time") - window_end
        ),
        max_wait_exceeded.alias("outlasted"),
    )

    def build_curve_point(wait: int) -> Column:
        is_missing = F.col("outlasted") >= wait
        missing_count = F.coalesce(
            F.sum(F.when(is_missing, F.col("record_count"))), F.lit(0)
        )
        return F.struct(
            F.lit(wait).alias("wait_seconds"),
            missing_count.alias("missing_count"),
            (missing_count / F.sum("record_count")).alias("missing_share"),
            revenue_or_zero(F.sum(F.when(is_missing, F.col("debit")))).alias(
                "missing_revenue"
            ),
        )

    return totals.agg(
        F.array(*map(build_curve_point, wait_times)).alias("curve")
    ).select(F.inline("curve"))


def summarise_duplicates_by_day(records: DataFrame) -> DataFrame:
    """Measure how much exact duplicates inflate the daily record count and revenue."""
    occurrences = F.col("count")
    return (
        parse_timed_charges(records.groupBy(*CHARGING_FIELDS).count())
        .groupBy("event_day", occurrences)
        .agg(F.count("*").alias("records"), F.sum("debit").alias("debit"))
        .groupBy("event_day")
        .agg(
            F.sum(F.col("records") * occurrences).alias("delivered_count"),
            revenue_or_zero(F.sum(F.col("debit") * occurrences)).alias(
                "delivered_revenue"
            ),
            F.sum(F.col("records") * (occurrences - 1)).alias("surplus_count"),
            revenue_or_zero(F.sum(F.col("debit") * (occurrences - 1))).alias(
                "surplus_revenue"
            ),
        )
    )


def reassemble_messages(records: DataFrame) -> DataFrame:
    """Return one row per multipart message, using the latest delivery of each segment."""
    sub_id = F.col("cdr_sub_id_2")
    segment_no = F.when(sub_id.rlike(r"^\d{1,9}\z"), sub_id.try_cast("bigint"))
    # Check the common value "0" first to short-circuit the regex for most records.
    segments = (
        parse_charges(
            records.filter(
                F.col("cdr_id_1").isNotNull() & (sub_id != "0") & (segment_no > 0)
            )
        )
        .groupBy("cdr_id_1", segment_no.alias("piece"))
        .agg(F.max(F.struct("file_time", "debit"))["debit"].alias("debit"))
    )
    return segments.groupBy("cdr_id_1").agg(
        F.count("*").alias("pieces"),
        F.max("piece").alias("highest_piece"),
        (F.max("piece") - F.count("*")).alias("missing_pieces"),
        revenue(F.sum("debit")).alias("revenue"),
    )


def find_message_number_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of message numbers missing from all deliveries."""
    numeric_id_records = records.filter(F.col("cdr_id_1").rlike(r"^\d{1,18}\z"))
    return find_sequence_gaps(
        numeric_id_records, F.col("cdr_id_1").try_cast("bigint")
    ).withColumn("missing_count", F.col("gap_end") - F.col("gap_start") + 1)
