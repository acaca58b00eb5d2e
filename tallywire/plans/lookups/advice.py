"""Spelling suggestions and feed impact analysis for directory maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.edit_distance import match_by_edit_distance
from tallywire.plans.directory.changes import clean_feed
from tallywire.plans.directory.table import index_by_lowercase_name, compact_changes
from tallywire.plans.lookups.resolving import demand
from tallywire.storage.scratch import materialize


def suggest_cities(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """For each unmatched name, count the cities at edit distance 1 and suggest the first."""
    name_index = materialize(
        index_by_lowercase_name(cities).select("text", "matches", "id")
    )
    request_counts = demand(requests).select(
        F.col("request_text").alias("text"), "requests"
    )
    unmatched = materialize(
        request_counts.join(name_index, "text", "left_anti").withColumn(
            "probe", F.monotonically_increasing_id()
        )
    )
    suggestions = match_by_edit_distance(
        unmatched.select("probe", "text"), name_index
    ).join(cities, "id")
    return unmatched.join(suggestions, "probe", "left").select(
        F.col("text").alias("request_text"),
        "requests",
        F.coalesce("matches", F.lit(0)).alias("candidates"),
        F.col("id").alias("city_id"),
        "name",
        "country_code",
    )


def preview_feed_impact(
    feed: DataFrame, cities: DataFrame, requests: DataFrame
) -> DataFrame:
    """Dry-run the feed load and return the requested names whose lookup result would change."""
    # Only the relative order of new cities matters here, so there is no need to assign ids.
    insertion_order = F.struct(F.col("id").isNull(), "id", "first_seq")
    codes = F.struct(
        F.col("country_code").alias("code_before"),
        F.coalesce("new_code", "country_code").alias("code_after"),
    )
    code_changes = (
        cities.join(compact_changes(clean_feed(feed)), "name", "full")
        .groupBy(F.lower("name").alias("request_text"))
        .agg(F.min_by(codes, insertion_order).alias("codes"))
        .select("request_text", "codes.*")
        .filter(~F.col("code_before").eqNullSafe(F.col("code_after")))
    )
    return (
        demand(requests)
        .select("request_text", "requests")
        .join(code_changes, "request_text")
    )
