"""Revenue statements for finance and settlement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.money import revenue, revenue_or_zero
from tallywire.plans.charges import (
    parse_charges,
    parse_timed_charges,
    aggregate_by_pay_type,
    aggregate_charges,
)

SEGMENT_COLUMNS = ("be_id_30", "roamstate_519", "usage_service_type_19")


def build_revenue_rollup(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Roll up counts and revenue by month, day and pay type; ``grain`` is the aggregation level."""
    grain = (
        F.when(F.grouping("pay_type") == 0, "pay_type")
        .when(F.grouping("event_day") == 0, "day")
        .when(F.grouping("event_month") == 0, "month")
        .otherwise("total")
    )
    return (
        aggregate_by_pay_type(records, pay_types, F.col("event_day"), "event_day")
        .withColumn("event_month", F.trunc("event_day", "month"))
        .rollup("event_month", "event_day", "pay_type")
        .agg(
            grain.alias("grain"),
            F.sum("record_count").alias("record_count"),
            revenue(F.sum("debit")).alias("revenue"),
        )
        .select(
            "grain", "event_month", "event_day", "pay_type", "record_count", "revenue"
        )
    )


def build_segment_cube(records: DataFrame) -> DataFrame:
    """Build a cube of record count, senders and revenue by entity, roaming state and service.

    ``summed_over`` is the grouping ID, with a bit set for each rolled-up column. The cube expands
    its input eightfold, so records are pre-aggregated to one row per sender and segment.
    """
    return (
        aggregate_charges(parse_charges(records), *SEGMENT_COLUMNS, "sender")
        .cube(*SEGMENT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            F.sum("record_count").alias("record_count"),
            F.count_distinct("sender").alias("senders"),
            revenue(F.sum("debit")).alias("revenue"),
        )
        .select("summed_over", *SEGMENT_COLUMNS, "record_count", "senders", "revenue")
    )


def compute_restatements(records: DataFrame) -> DataFrame:
    """Compute incremental and cumulative totals for each event day by delivery day."""
    delivery_day = F.col("file_time").cast("date").alias("delivery_day")
    delivery_window = Window.partitionBy("event_day").orderBy("delivery_day")
    return aggregate_charges(
        parse_timed_charges(records), "event_day", delivery_day
    ).select(
        "event_day",
        "delivery_day",
        F.col("record_count").alias("added_count"),
        revenue_or_zero(F.col("debit")).alias("added_revenue"),
        F.sum("record_count").over(delivery_window).alias("known_count"),
        revenue_or_zero(F.sum("debit").over(delivery_window)).alias("known_revenue"),
        F.lead("delivery_day").over(delivery_window).isNull().alias("is_final"),
    )


def _network_prefix(subscriber_id: Column) -> Column:
    """Return the first five digits of a valid subscriber ID, or ``unknown`` otherwise."""
    return F.when(
        subscriber_id.rlike(r"^\d{15}\z"), subscriber_id.substr(1, 5)
    ).otherwise("unknown")


def build_traffic_matrix(records: DataFrame) -> DataFrame:
    """Aggregate monthly traffic by network pair; ``net_count`` subtracts the reverse traffic."""
    network_columns = ("from_network", "to_network")
    flows = aggregate_charges(
        parse_timed_charges(records),
        F.trunc("event_day", "month").alias("event_month"),
        _network_prefix(F.col("sender")).alias("from_network"),
        _network_prefix(F.col("recipient")).alias("to_network"),
    )
    bidirectional_count = F.sum("record_count").over(
        Window.partitionBy(
            "event_month", F.least(*network_columns), F.greatest(*network_columns)
        )
    )
    reverse_count = F.when(
        F.col("from_network") == F.col("to_network"), bidirectional_count
    ).otherwise(bidirectional_count - F.col("record_count"))
    return flows.select(
        "event_month",
        *network_columns,
        "record_count",
        revenue(F.col("debit")).alias("revenue"),
        (F.col("record_count") - reverse_count).alias("net_count"),
    )
