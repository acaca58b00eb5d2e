"""Approximate active sender counts over any date range, using compact daily sketches.

Theta sketches retain the smallest hashes seen, so they are unaffected by row order and duplicates.
Counts below the sketch capacity are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.plans.charges import parse_sender_charges
from tallywire.sinks.files import write_parquet

# 2**14 hashes: 128 KB per day, with a standard error of 0.8%.
_SKETCH_LG_K = 14

WINDOW_DAYS = {"senders_1_day": 1, "senders_7_days": 7, "senders_28_days": 28}


def write_daily_sketches(records: DataFrame, path: str) -> DataFrame:
    """Write a new table with one ``sketch`` per ``event_day`` and return the stored table."""
    sketches = (
        parse_sender_charges(records).groupBy("event_day")
        # Hash the sender first because the sketch ignores empty strings.
        .agg(F.theta_sketch_agg(F.xxhash64("sender"), _SKETCH_LG_K).alias("sketch"))
    )
    return write_parquet(sketches, path)


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders over the trailing ``WINDOW_DAYS`` for each day with a sketch."""
    age = F.col("age")
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(F.when(age < days, F.col("sketch")), _SKETCH_LG_K)
        ).alias(name)
        for name, days in WINDOW_DAYS.items()
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(WINDOW_DAYS.values()) - 1)))
        )
        .groupBy(F.date_add("event_day", age).alias("event_day"))
        .agg(F.bool_or(age == 0).alias("is_sketched"), *estimates)
        .filter("is_sketched")
        .drop("is_sketched")
    )
