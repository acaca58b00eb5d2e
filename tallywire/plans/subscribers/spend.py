"""Subscriber spend analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.money import revenue, revenue_or_zero
from tallywire.operators.ordered import RunningSum, GroupSum, with_window_measures
from tallywire.operators.ranking import approximate_percentiles, top_k
from tallywire.operators.skew import HotKeySalter
from tallywire.plans.charges import (
    parse_charges,
    is_roaming,
    positive_debit,
    parse_sender_charges,
    aggregate_charges,
)
from tallywire.sources.tables import CHARGING_FIELDS

_SENDER = "callingpartyimsi_494"
_RECIPIENT = "calledpartyimsi_495"


def build_monthly_statements(records: DataFrame) -> DataFrame:
    """Compute monthly usage, charges and refunds per sender, deduplicating redelivered records.

    Regular senders need only a single shuffle by sender. Hot keys (bulk senders) would overload
    one task, so their records stay distributed and are aggregated in stages.
    """
    records = records.select(*CHARGING_FIELDS)
    hot_records, regular_records = HotKeySalter(records, [_SENDER]).split(records)
    totals = _aggregate_by_sorting(regular_records).unionByName(
        _aggregate_in_stages(hot_records)
    )
    return totals.select(
        "sender",
        "event_month",
        "record_count",
        "recipients",
        F.bit_count("day_bits").cast("bigint").alias("active_days"),
        "roaming_count",
        revenue_or_zero(F.col("debited")).alias("charged"),
        revenue_or_zero(F.col("credited")).alias("refunded"),
    )


def _charges_with_month(records: DataFrame) -> DataFrame:
    return parse_sender_charges(records).withColumn(
        "event_month", F.trunc("event_day", "month")
    )


def _monthly_agg_exprs(recipient_count: Column) -> dict[str, Column]:
    # A day-of-month bitmask counts active days without a second distinct aggregation.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("event_day")
    )
    refund = F.when(F.col("debit") < 0, -F.col("debit"))
    return {
        "record_count": F.count("*"),
        "recipients": recipient_count,
        "day_bits": F.bit_or(day_bit),
        "roaming_count": F.count_if(is_roaming()),
        "debited": F.sum(positive_debit()),
        "credited": F.sum(refund),
    }


def _aggregate_in_stages(records: DataFrame) -> DataFrame:
    """Deduplicate and compute monthly sender totals using multi-stage distinct aggregation."""
    agg_exprs = _monthly_agg_exprs(F.count_distinct("recipient"))
    return (
        _charges_with_month(records.distinct())
        .groupBy("sender", "event_month")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )


def _aggregate_by_sorting(records: DataFrame) -> DataFrame:
    """Compute the same totals as ``_aggregate_in_stages`` with one shuffle and one sort.

    Sorting makes duplicates and rows with the same recipient adjacent. Hash aggregation after the
    shuffle would make a task hold its rows in several hash tables at once.
    """
    details = F.struct(
        *(name for name in CHARGING_FIELDS if name not in (_SENDER, _RECIPIENT))
    )
    # Sender IDs in a network share a prefix, so sorting by hash first speeds up comparisons.
    month_window = Window.partitionBy("sender_hash", "sender", "event_month")
    # This ordering is a prefix of the one below, so the totals need no second sort.
    recipient_window = month_window.orderBy("recipient")
    full_month_window = recipient_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = _monthly_agg_exprs(F.count_if("is_new_recipient"))

    def has_changed(name: str) -> Column:
        return (
            ~F.lag(name)
            .over(month_window.orderBy("recipient", "details"))
            .eqNullSafe(F.col(name))
        )

    return (
        _charges_with_month(records.repartition(_SENDER))
        .withColumns({"sender_hash": F.hash("sender"), "details": details})
        # Null recipients sort first, where lag() is also null, so they never count as new.
        .withColumns(
            {
                "is_new_recipient": has_changed("recipient"),
                "differs": has_changed("details"),
            }
        )
        .filter(F.col("is_new_recipient") | F.col("differs"))
        .select(
            "sender",
            "event_month",
            *(
                expr.over(full_month_window).alias(name)
                for name, expr in agg_exprs.items()
            ),
            F.row_number().over(recipient_window).alias("place"),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def find_top_senders(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` senders by revenue for each day."""
    totals = aggregate_charges(parse_sender_charges(records), "event_day", "sender")
    order_by = [F.coalesce("debit", F.lit(0)).desc(), F.col("sender")]
    return top_k(totals, ["event_day"], order_by, k, "revenue_rank").select(
        "event_day",
        "revenue_rank",
        "sender",
        "record_count",
        revenue_or_zero(F.col("debit")).alias("revenue"),
    )


def compute_spend_concentration(records: DataFrame) -> DataFrame:
    """Rank senders by descending spend and compute their cumulative share of the total."""
    debit = F.col("debit")
    sender_totals = (
        parse_charges(records)
        .filter(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(F.sum(positive_debit()).alias("debit"))
        .filter(debit.isNotNull())
    )
    ranked = with_window_measures(
        sender_totals.withColumn("most_first", -debit),
        [],
        ["most_first", "sender"],
        spend_rank=RunningSum(F.lit(1)),
        so_far=RunningSum(debit),
        overall=GroupSum(debit),
    )
    return ranked.select(
        "sender",
        revenue(debit).alias("spend"),
        "spend_rank",
        (revenue(F.col("so_far")) / revenue(F.col("overall"))).alias(
            "cumulative_share"
        ),
    )


def build_retention_cohorts(records: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for sender cohorts defined by first active week."""
    weekly_totals = aggregate_charges(
        parse_sender_charges(records),
        "sender",
        F.trunc("event_day", "week").alias("week"),
    ).withColumn("cohort_week", F.min("week").over(Window.partitionBy("sender")))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_size = F.first("active_senders").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        weekly_totals.groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("active_senders"), F.sum("debit").alias("debit"))
        .select(
            "cohort_week",
            "week_no",
            "active_senders",
            (F.col("active_senders") / cohort_size).alias("retention"),
            revenue_or_zero(F.col("debit")).alias("revenue"),
        )
    )


def estimate_daily_spend_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of daily sender spend for each pay type code."""
    daily_totals = aggregate_charges(
        parse_sender_charges(records), "paytype_515", "sender", "event_day"
    )
    estimates = approximate_percentiles(
        daily_totals.withColumn("spend", revenue_or_zero(F.col("debit"))),
        ["paytype_515"],
        "spend",
        percentiles,
        rank_error=0.001,
    )
    return estimates.select(
        "paytype_515", "pct", F.col("size").alias("sender_days"), "spend"
    )
