"""Hourly revenue forecasting based on weekly and daily seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.clock import HOUR, timestamp_ntz_literal, seconds_interval
from tallywire.functions.money import revenue, revenue_or_zero
from tallywire.plans.revenue.series import aggregate_hourly_debits
from tallywire.storage.scratch import materialize


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    day = F.col("hour_start").cast("date")
    return df.withColumns(
        {
            "day": day,
            "weekday": F.weekday(day),
            "is_weekend": F.weekday(day) >= 5,
            "hour": F.hour("hour_start"),
        }
    )


def forecast_revenue(
    records: DataFrame, start: datetime, horizon_hours: int = 7 * 24
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` revenue from ``start``, a midnight timestamp.

    The forecast is the typical total for the day of the week times the hour's typical share of a
    working day or weekend day. Both are medians over all days before ``start``, making them robust
    to a single outage or holiday. Pooling shares across days keeps them stable at low volumes.
    """
    hourly_debits = materialize(aggregate_hourly_debits(records))
    history = _with_calendar_columns(
        hourly_debits.filter(F.col("hour_start") < timestamp_ntz_literal(start))
    ).withColumn("day_total", revenue(F.sum("debit").over(Window.partitionBy("day"))))
    weekday_levels = history.groupBy("weekday").agg(
        F.median("day_total").alias("level")
    )
    hourly_shares = history.groupBy("is_weekend", "hour").agg(
        F.median(F.try_divide(revenue(F.col("debit")), "day_total")).alias("share"),
        F.median("day_total").alias("similar_level"),
    )

    horizon = records.sparkSession.range(horizon_hours, numPartitions=1).select(
        (timestamp_ntz_literal(start) + seconds_interval(F.col("id") * HOUR)).alias(
            "hour_start"
        )
    )
    forecast = F.coalesce(
        F.coalesce("level", "similar_level") * F.col("share"), F.lit(0.0)
    )
    return (
        _with_calendar_columns(horizon)
        .join(weekday_levels, "weekday", "left")
        .join(hourly_shares, ["is_weekend", "hour"], "left")
        .join(hourly_debits, "hour_start", "left")
        .select(
            "hour_start",
            forecast.alias("forecast"),
            revenue_or_zero(F.col("debit")).alias("actual"),
        )
    )
