"""Access log preprocessing shared by all telemetry jobs.

The log has at-least-once delivery, so rows with the same ``seq`` are duplicates. Lookups that
return no result never affect the cache or the counters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import micros_between
from tallywire.functions.text import cache_key

HIT = "Hit"
MISS = "Miss"


def is_hit() -> Column:
    """Return whether the lookup was a cache hit. Any other status, including null, is a miss."""
    return F.col("cache_status").eqNullSafe(HIT)


def is_found() -> Column:
    """Return whether the lookup resolved to a country code."""
    return F.col("country_code").isNotNull()


def latency_micros() -> Column:
    """Return the lookup latency in microseconds."""
    return micros_between(F.col("ts"), F.col("finished_at"))


def filter_found_lookups(access_log: DataFrame) -> DataFrame:
    """Keep successful lookups, including duplicates; add ``cache_key``, ``is_hit`` and ``micros``."""
    return access_log.filter(is_found()).withColumns(
        {
            "cache_key": cache_key(F.col("city_name")),
            "is_hit": is_hit(),
            "micros": latency_micros(),
        }
    )


def deduplicate_found_lookups(
    access_log: DataFrame, *columns: str | Column
) -> DataFrame:
    """Deduplicate successful lookups, shuffling only ``seq`` and ``columns``."""
    return filter_found_lookups(access_log).select("seq", *columns).distinct()
