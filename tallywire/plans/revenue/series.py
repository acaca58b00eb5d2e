"""Revenue and traffic time series.

Each job first aggregates the records to one row per period and group. Window functions run over
these aggregates, so their input size scales with the date range rather than the traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    periods_of_day,
    seconds_interval,
)
from tallywire.functions.money import DEBIT_TOTAL_TYPE, revenue, revenue_or_zero
from tallywire.plans.charges import (
    roll_up_totals,
    parse_timed_charges,
    aggregate_by_pay_type,
)
from tallywire.storage.scratch import materialize


def densify_quarter_hours(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Return zero-filled 15-minute totals and day-to-date revenue per active day and pay type."""
    quarter_hour = floor_time(F.col("event_time"), QUARTER_HOUR)
    totals = materialize(
        aggregate_by_pay_type(records, pay_types, quarter_hour, "window_start")
    )
    day = F.col("window_start").cast("date")

    # The set is bounded by the pay type table. The struct stops collect_set from dropping null.
    labels = totals.agg(F.collect_set(F.struct("pay_type"))).scalar()
    zero_rows = (
        totals.select(day.alias("day"))
        .distinct()
        .select(
            F.explode(periods_of_day(F.col("day"), QUARTER_HOUR)).alias("window_start")
        )
        .withColumn("labels", labels)
        .select("window_start", F.inline("labels"), F.lit(0).alias("record_count"))
    )
    padded_totals = totals.unionByName(zero_rows, allowMissingColumns=True)
    day_to_date_window = Window.partitionBy(day, "pay_type").orderBy("window_start")
    return roll_up_totals(padded_totals, "window_start", "pay_type").select(
        "window_start",
        "pay_type",
        "record_count",
        revenue_or_zero(F.col("debit")).alias("revenue"),
        revenue_or_zero(F.sum("debit").over(day_to_date_window)).alias(
            "day_to_date_revenue"
        ),
    )


def compute_daily_trend(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Compute daily revenue, its 7-day moving average and week-over-week ratio per pay type."""
    pay_type_window = Window.partitionBy("pay_type").orderBy(F.unix_date("event_day"))
    daily_totals = aggregate_by_pay_type(
        records, pay_types, F.col("event_day"), "event_day"
    )
    trend = daily_totals.select(
        "event_day",
        "pay_type",
        revenue_or_zero(F.col("debit")).alias("revenue"),
        (
            revenue_or_zero(F.sum("debit").over(pay_type_window.rangeBetween(-6, 0)))
            / 7
        ).alias("average_7_days"),
        F.max(revenue_or_zero(F.col("debit")))
        .over(pay_type_window.rangeBetween(-7, -7))
        .alias("week_earlier"),
    )
    return trend.withColumn("week_ratio", F.try_divide("revenue", "week_earlier"))


def explode_hour_windows(quarter_hour: Column) -> Column:
    """Explode a quarter hour into the start times of the four 60-minute windows containing it."""
    return F.explode(
        F.array(
            *(
                quarter_hour - seconds_interval(offset)
                for offset in range(0, HOUR, QUARTER_HOUR)
            )
        )
    )


def find_busy_hours(records: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most records within each day, per business entity."""
    group_keys = ["event_day", "be_id_30"]
    quarter_hour = floor_time(F.col("event_time"), QUARTER_HOUR).alias("quarter_hour")
    start = F.col("start")
    window_counts = (
        parse_timed_charges(records)
        .groupBy(*group_keys, quarter_hour)
        .count()
        .withColumn("start", explode_hour_windows(F.col("quarter_hour")))
        .groupBy(*group_keys, "start")
        .agg(
            F.sum("count").alias("in_span"),
            F.sum(F.when(start == F.col("quarter_hour"), F.col("count"))).alias(
                "at_start"
            ),
        )
    )
    midnight = F.col("event_day").cast("timestamp_ntz")
    is_within_day = start.between(midnight, midnight + seconds_interval(23 * HOUR))
    busy_hours = window_counts.groupBy(*group_keys).agg(
        F.min_by(
            "start", F.when(is_within_day, F.struct(-F.col("in_span"), start))
        ).alias("busy_start"),
        F.max(F.when(is_within_day, F.col("in_span"))).alias("busy_count"),
        F.sum("at_start").alias("day_count"),
    )
    return busy_hours.withColumn("busy_share", F.col("busy_count") / F.col("day_count"))


def aggregate_hourly_debits(records: DataFrame) -> DataFrame:
    """Sum ``debit`` by ``hour_start`` for each day with records, zero-filling missing hours."""
    hour = floor_time(F.col("event_time"), HOUR).alias("hour_start")
    debits_by_day = (
        parse_timed_charges(records)
        .groupBy(hour)
        .agg(F.sum("debit").alias("debit"))
        .groupBy(F.col("hour_start").cast("date").alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_start", "debit"))).alias(
                "hours"
            )
        )
    )
    debit = F.coalesce(F.try_element_at("hours", "hour_start"), F.lit(0)).cast(
        DEBIT_TOTAL_TYPE
    )
    return debits_by_day.withColumn(
        "hour_start", F.explode(periods_of_day(F.col("day"), HOUR))
    ).select("hour_start", debit.alias("debit"))


def _twice_median(column: str, window: WindowSpec) -> Column:
    """Sum the two middle values. Division by two is deferred to keep comparisons exact."""
    values = F.sort_array(F.collect_list(column).over(window))
    lower_index = F.shiftright(F.size(values) - 1, 1)
    upper_index = F.shiftright(F.size(values), 1)
    return (F.get(values, lower_index) + F.get(values, upper_index)).cast(
        DEBIT_TOTAL_TYPE
    )


def find_anomalous_hours(records: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find revenue outliers for each hour of day using the median absolute deviation (MAD)."""
    hour_of_day_window = Window.partitionBy(F.hour("hour_start"))
    residual_x2 = F.col("debit") * 2 - F.col("usual_x2")
    hourly_stats = (
        aggregate_hourly_debits(records)
        .withColumn("usual_x2", _twice_median("debit", hour_of_day_window))
        .withColumn("distance_x2", F.abs(residual_x2))
        .withColumn("deviation_x4", _twice_median("distance_x2", hour_of_day_window))
    )
    is_outlier = F.col("distance_x2") * 2 > F.col("deviation_x4") * mad_threshold
    return hourly_stats.filter((F.col("deviation_x4") > 0) & is_outlier).select(
        "hour_start",
        revenue(F.col("debit")).alias("revenue"),
        (revenue(F.col("usual_x2")) / 2).alias("usual_revenue"),
        (revenue(F.col("deviation_x4")) / 4).alias("usual_deviation"),
        F.when(residual_x2 > 0, "surge").otherwise("drop").alias("direction"),
    )
