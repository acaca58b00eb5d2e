"""Resolve requested names against the city table.

Requests are heavily skewed toward a few names, so each distinct name is resolved once and the
result is joined back to its requests.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.text import cache_key, is_non_empty
from tallywire.operators.patterns import first_matches, match_patterns
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.directory.table import index_by_lowercase_name, read_cities
from tallywire.sinks.files import write_parquet
from tallywire.sources.tables import read_parquet
from tallywire.storage.scratch import materialize_all


def demand(requests: DataFrame) -> DataFrame:
    """Return the request count and first and last timestamps per lowercase ``request_text``."""
    return requests.groupBy(F.lower("city_name").alias("request_text")).agg(
        F.count("*").alias("requests"),
        F.min("ts").alias("first_asked"),
        F.max("ts").alias("last_asked"),
    )


def match_exact_names(cities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the cities that were requested by their exact name."""
    requested_names = requests.select(F.col("city_name").alias("name")).distinct()
    return cities.join(requested_names, "name", "left_semi").select(*cities.columns)


def resolve_names(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Resolve requests that match a city name, ignoring case and treating wildcards as literals."""
    keyed_requests = requests.select(
        "seq", "city_name", F.lower("city_name").alias("text")
    )
    name_index = index_by_lowercase_name(cities).select("text", "id", "country_code")
    return lookup_join(keyed_requests, name_index, ["text"], "inner").select(
        "seq",
        F.col("city_name").alias("city"),
        F.col("id").alias("city_id"),
        "country_code",
    )


def _match_as_patterns(
    request_texts: DataFrame, name_index: DataFrame, match_fn: Callable = first_matches
) -> DataFrame:
    """Resolve each distinct ``request_text`` to a city as a pattern, dropping unmatched ones."""
    matched = match_fn(
        request_texts.select(F.col("request_text").alias("pattern")), name_index
    )
    return matched.withColumnRenamed("pattern", "request_text")


def resolve_patterns(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each wildcard pattern as entered, with its match count and resolved city."""
    pattern_counts, name_index = materialize_all(
        requests.filter(F.col("city_name").rlike(r"[%_\\]"))
        .groupBy(F.col("city_name").alias("pattern"))
        .agg(F.count("*").alias("requests"))
        .withColumn("request_text", F.lower("pattern")),
        index_by_lowercase_name(cities),
    )
    matched = _match_as_patterns(
        pattern_counts.select("request_text").distinct(), name_index, match_patterns
    )
    return pattern_counts.join(matched, "request_text", "left").select(
        "pattern",
        "requests",
        F.coalesce("matches", F.lit(0)).alias("match_count"),
        F.col("id").alias("city_id"),
        "name",
        "country_code",
    )


def find_unmatched_demand(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the :func:`demand` rows that match no city, even as a pattern."""
    request_stats, name_index = materialize_all(
        demand(requests), index_by_lowercase_name(cities)
    )
    return request_stats.join(
        _match_as_patterns(request_stats, name_index), "request_text", "left_anti"
    )


def answer_requests(
    requests: DataFrame, cache: DataFrame, cities: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Resolve each request from the cache (Hit), falling back to the city table (Miss).

    Unresolved requests get a null code and status. The cache is a static snapshot. A cached code
    takes precedence even if it is stale, but an empty code is treated as missing. Request columns
    listed in ``keep`` are passed through.
    """
    keyed_requests = requests.select(
        "seq", *keep, "city_name", F.lower("city_name").alias("request_text")
    )
    cached_codes = cache.filter(is_non_empty(F.col("country_code"))).select(
        "cache_key", F.col("country_code").alias("cached_code")
    )
    request_texts, name_index = materialize_all(
        keyed_requests.select("request_text")
        .distinct()
        .join(
            cached_codes, cache_key(F.col("request_text")) == F.col("cache_key"), "left"
        )
        .drop("cache_key"),
        index_by_lowercase_name(cities),
    )
    is_cached = F.col("cached_code").isNotNull()
    hits = request_texts.filter(is_cached).withColumn("cache_status", F.lit("Hit"))
    misses = _match_as_patterns(request_texts.filter(~is_cached), name_index).select(
        "request_text", "country_code", F.lit("Miss").alias("cache_status")
    )
    results = misses.unionByName(hits.withColumnRenamed("cached_code", "country_code"))
    return lookup_join(
        keyed_requests, materialise_if_large(results), ["request_text"]
    ).select(
        "seq", *keep, F.col("city_name").alias("city"), "country_code", "cache_status"
    )


def serve_lookups(
    spark: SparkSession, requests: str, cache: str, table: str, output: str
) -> DataFrame:
    """Resolve stored requests against a cache snapshot and the city table.

    Results are written to the new directory ``output``, partitioned into ``outcome=answered`` and
    ``outcome=not_found``.
    """
    results = answer_requests(
        read_parquet(spark, requests, "lookup_requests"),
        read_parquet(spark, cache, "cache_entries"),
        read_cities(spark, table),
    )
    outcome = F.when(F.col("cache_status").isNull(), "not_found").otherwise("answered")
    return write_parquet(
        results.withColumn("outcome", outcome), output, "outcome"
    ).drop("outcome")
