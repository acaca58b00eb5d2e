"""Service-level metrics for the lookup service: hit rates, request volume and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.rounding import percentage
from tallywire.operators.ranking import (
    approximate_percentiles,
    exact_percentiles,
    top_k,
)
from tallywire.plans.telemetry.access import (
    HIT,
    MISS,
    deduplicate_found_lookups,
    is_found,
    is_hit,
    latency_micros,
)
from tallywire.plans.telemetry.messages import decode_messages
from tallywire.storage.scratch import materialize

LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}


def compute_hit_rates(log: DataFrame) -> DataFrame:
    """Compute daily hit rates for found lookups, plus a grand total with a null ``log_day``."""
    daily_counts = (
        deduplicate_found_lookups(log, F.col("ts").cast("date").alias("day"), "is_hit")
        .groupBy("day")
        .agg(F.count("*").alias("lookups"), F.count_if("is_hit").alias("hits"))
        .withColumn("log_day", F.explode(F.array("day", F.lit(None))))
    )
    # A rollup would omit the grand total row when there are no lookups.
    zero_totals = log.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("lookups"), F.lit(0).alias("hits")
    )
    return (
        daily_counts.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("log_day")
        .agg(
            F.sum("lookups").alias("total_requests"),
            F.sum("hits").alias("total_hits"),
            percentage(F.sum("hits"), F.sum("lookups")).alias("cache_hit_percentage"),
        )
    )


def find_top_cities(log: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most requested cities per country code, with their share of its lookups."""
    city_counts = materialize(
        deduplicate_found_lookups(
            log, "country_code", F.lower("city_name").alias("city"), "is_hit"
        )
        .groupBy("country_code", "city")
        .agg(F.count("*").alias("requests"), F.count_if("is_hit").alias("hits"))
    )
    country_totals = city_counts.groupBy("country_code").agg(
        F.sum("requests").alias("of_country")
    )
    order_cols = [F.col("requests").desc(), F.col("city")]
    return (
        top_k(city_counts, ["country_code"], order_cols, k, "demand_rank")
        .join(country_totals, "country_code")
        .select(
            "country_code",
            "demand_rank",
            "city",
            "requests",
            "hits",
            (F.col("requests") / F.col("of_country")).alias("country_share"),
        )
    )


def compute_daily_latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles by outcome: hit, miss or not found."""
    outcome = F.when(~is_found(), "NotFound").when(is_hit(), HIT).otherwise(MISS)
    lookups = log.select(
        "seq",
        F.col("ts").cast("date").alias("log_day"),
        outcome.alias("outcome"),
        latency_micros().alias("micros"),
    ).distinct()
    return exact_percentiles(
        lookups, ["log_day", "outcome"], "micros", LATENCY_PERCENTILES
    ).select(
        "log_day",
        "outcome",
        F.col("size").alias("lookups"),
        (F.col("mean") / 1000).alias("mean_ms"),
        *((F.col(name) / 1000).alias(name) for name in LATENCY_PERCENTILES),
    )


def estimate_reported_latency_percentiles(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate latency percentiles per cache status from telemetry messages."""
    valid_messages = decode_messages(messages).dropna(
        subset=["response_time_ms", "cache_status"]
    )
    estimates = approximate_percentiles(
        valid_messages,
        ["cache_status"],
        "response_time_ms",
        percentiles,
        rank_error=0.0005,
    )
    return estimates.select(
        "cache_status", "pct", F.col("size").alias("messages"), "response_time_ms"
    )
