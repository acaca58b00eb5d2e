"""Directory jobs that read from a directory of input tables and write to temporary storage."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.plans.directory import changes, hygiene, loading
from tallywire.plans.directory.history import build_code_history
from tallywire.plans.directory.table import CityTable, read_cities
from tallywire.sinks.files import write_parquet
from tallywire.sources.city_csv import unpack_feeds
from tallywire.sources.tables import read_table, read_tables, table_location
from tallywire.storage.scratch import scratch_folder


def city_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived feeds by header name and number the rows within each file."""
    return unpack_feeds(read_table(spark, data_dir, "city_feed_files"))


def city_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the feed and drop incomplete rows."""
    return changes.clean_feed(read_table(spark, data_dir, "city_feed"))


def city_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with conflicting country codes in the feed, for review before loading."""
    return changes.find_conflicting_codes(city_feed_clean(spark, data_dir))


def city_posts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected posts separately and return each post's validation result."""
    validated = changes.write_posts_by_verdict(
        read_table(spark, data_dir, "city_posts"), scratch_folder(spark)
    )
    return validated.select("seq", "reason", "name", "country_code")


def city_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and posts by outcome: loaded, failed or skipped."""
    feed, posts = read_tables(spark, data_dir, "city_feed", "city_posts")
    return changes.count_feed_outcomes(feed).unionByName(
        changes.count_post_outcomes(posts)
    )


def city_table_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty city table and return the stored rows."""
    table = CityTable(spark, scratch_folder(spark))
    table.upsert(city_feed_clean(spark, data_dir))
    return table.read()


def city_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the city table and return the merge outcome for each city."""
    table = CityTable(
        spark, scratch_folder(spark), read_table(spark, data_dir, "cities")
    )
    merged = table.upsert_with_outcomes(city_feed_clean(spark, data_dir))
    return merged.select("id", "name", "country_code", "previous_code", "outcome")


def city_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived feeds into the city table and return the updated table."""
    feeds_path, initial_path = (
        table_location(data_dir, name) for name in ("city_feed_files", "cities")
    )
    table_path = scratch_folder(spark)
    loading.load_feeds(spark, feeds_path, table_path, initial_path)
    return read_cities(spark, table_path)


def city_posts_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the posts to the city table and return the response for each post."""
    posts_path, initial_path = (
        table_location(data_dir, name) for name in ("city_posts", "cities")
    )
    return loading.apply_posts(
        spark, posts_path, scratch_folder(spark), scratch_folder(spark), initial_path
    )


def city_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's country code history to a table and return it."""
    history = build_code_history(*read_tables(spark, data_dir, "cities", "city_posts"))
    return write_parquet(history, scratch_folder(spark))


def city_shadowed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities shadowed in lookups by an earlier city whose name differs only in case."""
    return hygiene.find_shadowed_cities(read_table(spark, data_dir, "cities"))


def city_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate cities whose names differ in case, whitespace or spelling."""
    return hygiene.find_duplicate_clusters(read_table(spark, data_dir, "cities"))
