"""Streaming jobs for city directory updates and lookup analytics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    period_number,
    seconds_between,
    to_seconds,
)
from tallywire.operators.skew import tiled_join
from tallywire.plans.directory.changes import accepted_posts, validate_posts
from tallywire.plans.directory.loading import load_feed_once
from tallywire.plans.directory.table import (
    CityTable,
    index_by_lowercase_name,
    open_city_table,
)
from tallywire.plans.telemetry.access import is_found
from tallywire.sources.posts import stream_posts
from tallywire.sources.tables import SCHEMAS
from tallywire.storage.scratch import materialize
from tallywire.streaming.job import StreamJob, Writers


class CityUpdates(StreamJob):
    """Upserts each micro-batch of posts into the city table.

    The post with the highest ``seq`` sets a city's country code, even with late or duplicate
    posts. Invalid posts are deduplicated and stored in ``rejected`` with the rejection reason.
    """

    def __init__(self, spark: SparkSession, state_dir: str, cities: CityTable):
        super().__init__(spark, state_dir)
        self.cities = cities
        self.rejected = self.merging_table(
            "rejected",
            f"{SCHEMAS['city_posts']}, reason string",
            lambda posts: posts.distinct(),
        )

    def writers(self, posts: DataFrame) -> Writers:
        return {"cities": self.each_batch(posts, self.apply)}

    def apply(self, posts: DataFrame, tag: str) -> None:
        """Quarantine invalid posts and upsert the valid ones."""
        validated = materialize(validate_posts(posts))
        is_valid = F.col("reason").isNull()
        self.rejected.upsert(validated.filter(~is_valid).distinct(), tag)
        self.cities.upsert(validated.filter(is_valid), "post", tag)


def run_city_updates(
    spark: SparkSession,
    posts: str,
    table: str,
    state: str,
    initial: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    json_lines: bool = False,
) -> None:
    """Stream posts from a landing directory into the city table."""
    job = CityUpdates(spark, state, open_city_table(spark, table, initial))
    job.run(stream_posts(spark, posts, json_lines, files_per_batch), every=every)


def sync_directory(
    spark: SparkSession,
    feeds: str,
    posts: str,
    table: str,
    state: str,
    initial: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the feed if it is new, then stream posts from JSON files into the city table.

    Returns the cities with their ``last_writer``: post, feed, or stored if neither updated them.
    When cities share a name, only the one with the lowest ID is updated, as lookups resolve to it.
    """
    cities = open_city_table(spark, table, initial, lowest_id_only=True)
    load_feed_once(spark, feeds, cities)
    post_stream = stream_posts(
        spark, posts, json_lines=True, files_per_batch=files_per_batch
    )
    CityUpdates(spark, state, cities).run(post_stream, every=every)
    return cities.read("last_writer")


class LookupDemand(StreamJob):
    """Counts hourly requests per country by joining against a static city table.

    Batches are pre-aggregated by name and hour, so a hot key enters the join as one row per hour.
    """

    def __init__(self, spark: SparkSession, state_dir: str, cities: DataFrame):
        super().__init__(spark, state_dir)
        self.cities = cities
        self._demand = self.merging_table(
            "demand",
            "hour_start timestamp_ntz, country_code string, requests bigint",
            self._add_up,
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "country_code").agg(
            F.sum("requests").alias("requests")
        )

    def writers(self, requests: DataFrame) -> Writers:
        city_index = materialize(
            index_by_lowercase_name(self.cities).select("text", "country_code")
        )
        return {
            "demand": self.each_batch(
                requests.drop("seq"), partial(self.apply, city_index)
            )
        }

    def apply(self, city_index: DataFrame, requests: DataFrame, tag: str) -> None:
        """Add the batch's request counts. Unmatched requests count under a null country code."""
        hourly_counts = requests.groupBy(
            floor_time(F.col("ts"), HOUR).alias("hour_start"),
            F.lower("city_name").alias("text"),
        ).agg(F.count("*").alias("requests"))
        self._demand.upsert(
            self._add_up(hourly_counts.join(city_index, "text", "left")), tag
        )

    def read(self) -> DataFrame:
        """Return the current request counts by hour and country."""
        return self._demand.read()


class FailedLookupPostJoin(StreamJob):
    """Interval-joins failed lookups to posts for the same city up to ``within`` seconds later.

    The streams may interleave arbitrarily, so all failed lookups and posts are deduplicated and
    kept as state. Each batch reads only the state for its own and adjacent periods. The join key is
    name and period, and keys that are skewed on either side are split into tiles of ``tile_rows``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        within: int = DAY,
        tile_rows: int = 2000,
    ):
        super().__init__(spark, state_dir)
        self.within = within
        self.tile_rows = tile_rows
        self._seen = self.merging_table(
            "seen",
            "is_post boolean, seq bigint, ts timestamp_ntz, name string, country_code string, "
            "period bigint",
            lambda df: df.sortWithinPartitions("period"),
        )
        self._pairs = self.table(
            "pairs",
            "lookup_seq bigint, post_seq bigint, city_name string, country_code string, "
            "wait_seconds double",
        )

    def writers(self, access_log: DataFrame, posts: DataFrame) -> Writers:
        failed_lookups = access_log.filter(~is_found()).select(
            "seq", "ts", "city_name", "country_code"
        )
        events = (
            accepted_posts(posts)
            .withColumn("is_post", F.lit(True))
            .union(failed_lookups.withColumn("is_post", F.lit(False)))
            .withColumn("period", period_number(to_seconds(F.col("ts")), self.within))
        )
        return {"pairs": self.each_batch(events, self.apply)}

    def apply(self, events: DataFrame, tag: str) -> None:
        """Append the batch's new matches, and only then commit its events to the join state."""
        if self._seen.has(tag):
            return
        events = materialize(events.distinct())
        min_period, max_period = events.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        if min_period is None:
            return
        seen_events = self._seen.read_parts().filter(
            F.col("period").between(min_period, max_period)
        )
        if self._seen.exists():
            events = materialize(
                events.join(seen_events, ["is_post", "seq"], "left_anti")
            )
        self._pairs.append(self._new_pairs(events, seen_events), tag)
        self._seen.upsert(events, tag)

    def _new_pairs(self, new_events: DataFrame, seen_events: DataFrame) -> DataFrame:
        """Join new lookups to all posts, and previously seen lookups to new posts only."""
        events = (
            new_events.withColumn("is_new", F.lit(True))
            .unionByName(seen_events.withColumn("is_new", F.lit(False)))
            .withColumn("text", F.lower("name"))
        )
        failed_lookups = events.filter(~F.col("is_post")).select(
            "text",
            "period",
            F.col("is_new").alias("lookup_is_new"),
            F.col("seq").alias("lookup_seq"),
            F.col("ts").alias("asked_at"),
            F.col("name").alias("city_name"),
        )
        lookup_is_new_values = F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))
        posts = events.filter("is_post").select(
            "text",
            F.explode(F.array(F.col("period") - 1, "period")).alias("period"),
            F.explode(lookup_is_new_values).alias("lookup_is_new"),
            F.col("seq").alias("post_seq"),
            F.col("ts").alias("posted_at"),
            "country_code",
        )
        wait_seconds = seconds_between(F.col("asked_at"), F.col("posted_at"))
        return (
            tiled_join(
                failed_lookups,
                posts,
                ["text", "period", "lookup_is_new"],
                self.tile_rows,
            )
            .filter(wait_seconds.between(0, self.within))
            .withColumn("wait_seconds", wait_seconds)
        )

    def read(self) -> DataFrame:
        """Return all lookup-post pairs matched so far."""
        return self._pairs.read()
