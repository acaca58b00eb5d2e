"""Point-in-time lookups against the city directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.ordered import as_of_join
from tallywire.operators.skew import lookup_join
from tallywire.plans.directory.changes import accepted_posts
from tallywire.plans.directory.table import index_by_lowercase_name
from tallywire.plans.telemetry.access import deduplicate_found_lookups, is_hit
from tallywire.storage.scratch import materialize


def _posted_versions(posts: DataFrame) -> DataFrame:
    return accepted_posts(posts).withColumn("text", F.lower("name"))


def resolve_as_of(
    requests: DataFrame, cities: DataFrame, posts: DataFrame
) -> DataFrame:
    """Resolve each request against the stored cities and the posts received as of its timestamp.

    Names that differ only in case always resolve to the earliest variant. Only posts for that
    variant can change the result, which reduces the job to a single as-of join.
    """
    initial_versions = index_by_lowercase_name(cities).select(
        "text", "name", "country_code"
    )
    # Stored rows have a null timestamp, so they sort before every post.
    versions = materialize(
        _posted_versions(posts).unionByName(initial_versions, allowMissingColumns=True)
    )
    canonical_names = versions.groupBy("text").agg(
        F.min_by("name", F.struct("ts", "seq")).alias("name")
    )
    effective_versions = lookup_join(
        versions, canonical_names.select("name"), ["name"], "left_semi"
    )

    keyed_requests = requests.select(
        "seq", "ts", "city_name", F.lower("city_name").alias("text")
    )
    return as_of_join(
        keyed_requests, effective_versions, "text", "ts", "seq", "city"
    ).select(
        "seq",
        F.col("city_name").alias("city"),
        F.col("city.name").alias("matched_name"),
        "city.country_code",
    )


def find_stale_hits(access_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Find cache hits whose code differed from the latest one posted for that name at the time."""
    hits = deduplicate_found_lookups(
        access_log.filter(is_hit()), "ts", "city_name", "country_code"
    ).withColumn("text", F.lower("city_name"))
    versions = materialize(_posted_versions(posts).drop("name"))
    return (
        as_of_join(hits, versions, "text", "ts", "seq", "post")
        .filter(F.col("country_code") != F.col("post.country_code"))
        .select(
            "seq",
            "city_name",
            F.col("country_code").alias("served_code"),
            F.col("post.country_code").alias("posted_code"),
            F.col("post.ts").alias("posted_at"),
        )
    )
