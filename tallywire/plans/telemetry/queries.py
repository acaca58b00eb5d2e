"""Telemetry jobs that read a directory of input tables and write only to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.plans.telemetry import cache, service_levels
from tallywire.plans.telemetry.messages import publish_log
from tallywire.sources.tables import read_table, read_tables, table_location
from tallywire.storage.scratch import scratch_folder


def telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for every found lookup, and return the messages."""
    return publish_log(
        spark, table_location(data_dir, "access_log"), scratch_folder(spark)
    )


def hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lookup counts, cache hits and the hit percentage, per day and overall."""
    return service_levels.compute_hit_rates(read_table(spark, data_dir, "access_log"))


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested cities in each country."""
    return service_levels.find_top_cities(read_table(spark, data_dir, "access_log"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles from the access log."""
    return service_levels.compute_daily_latency_percentiles(
        read_table(spark, data_dir, "access_log")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles over the whole telemetry topic."""
    return service_levels.estimate_reported_latency_percentiles(
        read_table(spark, data_dir, "telemetry_messages")
    )


def last_access_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cache key's latest access time and the country code it served."""
    return cache.update_entries(
        *read_tables(spark, data_dir, "access_log", "cache_entries")
    )


def live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache keys that have not expired by the end of the log."""
    return cache.get_unexpired_keys(read_table(spark, data_dir, "access_log"))


def cache_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten keys cached at the end of the log, for cache warming after a restart."""
    return cache.keep_most_recent(live_keys(spark, data_dir))


def recent_keys_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently used unexpired keys at each hour boundary."""
    return cache.build_hourly_snapshots(read_table(spark, data_dir, "access_log"))


def repeat_within_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lookups that repeat a key within the cache's sliding TTL."""
    return cache.flag_repeats(read_table(spark, data_dir, "access_log"))


def ttl_repeat_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat rate under each candidate TTL, for tuning the cache."""
    return cache.compute_repeat_curve(read_table(spark, data_dir, "access_log"))


def cache_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak number of unexpired keys, for sizing the cache."""
    return cache.compute_working_set(read_table(spark, data_dir, "access_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with at least one percent of all requests, as candidates for cache pinning."""
    return cache.find_hot_keys(read_table(spark, data_dir, "lookup_requests"))
