"""Lookup jobs that read from a directory of input tables and write to temporary storage."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.plans.lookups import advice, hindsight, resolving
from tallywire.sources.tables import read_tables, table_location
from tallywire.storage.scratch import scratch_folder


def lookup_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request from the cache, then the city table, or else mark it as not found."""
    table_names = ("lookup_requests", "cache_entries", "cities")
    requests_path, cache_path, cities_path = (
        table_location(data_dir, name) for name in table_names
    )
    return resolving.serve_lookups(
        spark, requests_path, cache_path, cities_path, scratch_folder(spark)
    )


def city_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that were requested by their exact, case-sensitive name."""
    return resolving.match_exact_names(
        *read_tables(spark, data_dir, "cities", "lookup_requests")
    )


def lookup_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code for each request that matches a city name, ignoring case."""
    return resolving.resolve_names(
        *read_tables(spark, data_dir, "lookup_requests", "cities")
    )


def lookup_city_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve wildcard requests and count the cities that match each pattern."""
    return resolving.resolve_patterns(
        *read_tables(spark, data_dir, "lookup_requests", "cities")
    )


def lookup_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested names that have no match in the city table."""
    return resolving.find_unmatched_demand(
        *read_tables(spark, data_dir, "lookup_requests", "cities")
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request against the city table as of the request timestamp."""
    tables = read_tables(spark, data_dir, "lookup_requests", "cities", "city_posts")
    return hindsight.resolve_as_of(*tables)


def stale_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache hits that served a stale code because updates never invalidate the cache."""
    return hindsight.find_stale_hits(
        *read_tables(spark, data_dir, "access_log", "city_posts")
    )


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely city for each misspelled request."""
    return advice.suggest_cities(
        *read_tables(spark, data_dir, "lookup_requests", "cities")
    )


def feed_lookup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested names whose lookup result would change after loading the feed."""
    tables = read_tables(spark, data_dir, "city_feed", "cities", "lookup_requests")
    return advice.preview_feed_impact(*tables)
