"""Jobs that load feeds and posts into the city table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.directory.changes import (
    clean_feed,
    write_posts_by_verdict,
    count_feed_outcomes,
)
from tallywire.plans.directory.table import CityTable, open_city_table
from tallywire.sources.city_csv import read_feed_in_order
from tallywire.sources.posts import read_posts
from tallywire.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts by outcome for a feed load."""

    rows_read: int
    skipped: int
    success: int
    errors: int


def load_feeds(
    spark: SparkSession, feeds: str, table: str, initial: str | None = None
) -> LoadCounts:
    """Load raw CSV feeds into the city table, ordered by file name and then row position.

    Creates the table if it does not exist, seeding it from ``initial`` if provided. Raises
    ``FileNotFoundError`` before modifying the table if the feeds are missing.
    """
    with scratch_scope(spark):
        feed_df = materialize(read_feed_in_order(spark, feeds))
        open_city_table(spark, table, initial).upsert(clean_feed(feed_df))
        counts = LoadCounts(
            *count_feed_outcomes(feed_df).select(*LoadCounts._fields).first()
        )
    logger.info("Loaded %s into %s: %s", feeds, table, counts)
    return counts


def load_feed_once(spark: SparkSession, feeds: str, city_table: CityTable) -> None:
    """Load a feed idempotently, so that replaying the same rows cannot overwrite later posts."""
    with scratch_scope(spark):
        changes = materialize(clean_feed(read_feed_in_order(spark, feeds)))
        row_count, checksum = changes.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*changes.columns))
        ).first()
        city_table.upsert(
            changes, "feed", tag=f"feed-{row_count}-{checksum}", confirm=True
        )


def apply_posts(
    spark: SparkSession,
    posts: str,
    table: str,
    sorted_posts: str,
    initial: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Validate posts, upsert accepted ones into the city table, and return one response per post.

    The response's ``outcome`` is inserted, updated or rejected. Rejected posts are written with
    their body and reason to the ``verdict=rejected`` partition of the new ``sorted_posts`` folder.
    """
    validated_df = write_posts_by_verdict(
        read_posts(spark, posts, json_lines), sorted_posts
    )
    accepted_df = validated_df.filter(F.col("verdict") == "accepted").select(
        "seq", "name", "country_code"
    )
    merged_df = open_city_table(spark, table, initial).upsert_with_outcomes(
        accepted_df, "post"
    )

    insert_seq = F.when(F.col("outcome") == "inserted", F.col("first_seq"))
    upserted_cities = (
        merged_df.filter(F.col("first_seq").isNotNull())
        .groupBy("name")
        .agg(F.min("id").alias("id"), F.min(insert_seq).alias("inserted_by"))
    )
    outcome = F.when(F.col("seq") == F.col("inserted_by"), "inserted").otherwise(
        "updated"
    )
    responses = lookup_join(
        accepted_df, materialise_if_large(upserted_cities), ["name"], "inner"
    ).select("seq", outcome.alias("outcome"), "id", "name", "country_code")
    rejections = validated_df.filter(F.col("verdict") == "rejected").select(
        "seq", F.col("verdict").alias("outcome")
    )
    return responses.unionByName(rejections, allowMissingColumns=True)
