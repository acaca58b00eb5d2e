"""Extract directory change records (``seq``, ``name``, ``country_code``) from feeds and posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.strict_json import json_string, with_json_object
from tallywire.functions.text import is_non_empty, strip_space
from tallywire.sinks.files import write_parquet


def _is_complete() -> Column:
    return is_non_empty(F.col("city")) & is_non_empty(F.col("countycode"))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Drop incomplete rows, then trim values. A whitespace-only city is kept as an empty name."""
    return feed.filter(_is_complete()).select(
        "seq",
        strip_space(F.col("city")).alias("name"),
        strip_space(F.col("countycode")).alias("country_code"),
    )


def find_conflicting_codes(changes: DataFrame) -> DataFrame:
    """Return names whose change records have conflicting country codes.

    Upserts are last-write-wins, so one bad final row can override many earlier ones. ``last_code``
    is the value the table will store; ``usual_code`` is the most frequent, with ties broken by
    recency.
    """
    code_counts = changes.groupBy("name", "country_code").agg(
        F.count("*").alias("rows"), F.max("seq").alias("last_seq")
    )
    return (
        code_counts.groupBy("name")
        .agg(
            F.count("*").alias("codes"),
            F.max_by("country_code", "last_seq").alias("last_code"),
            F.max_by("rows", "last_seq").alias("last_code_rows"),
            F.max_by("country_code", F.struct("rows", "last_seq")).alias("usual_code"),
            F.max("rows").alias("usual_code_rows"),
        )
        .filter(F.col("codes") > 1)
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add ``reason`` to rejected posts, and ``name`` and ``country_code`` to accepted posts.

    The body must be a JSON object in which both fields are strings. Values may be empty and are
    neither trimmed nor checked against known codes. Posts without a ``seq`` are rejected because
    they cannot be ordered.
    """
    parsed_df = with_json_object(posts, "post", F.col("body"), ["name", "country_code"])
    fields = {
        name: json_string(F.col("post")[name]) for name in ("name", "country_code")
    }
    reason = (
        F.when(F.col("post").isNull(), "not_an_object")
        .when(F.col("name").isNull(), "bad_name")
        .when(F.col("country_code").isNull(), "bad_country_code")
        .when(F.col("seq").isNull(), "no_seq")
    )
    accepted_cols = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in fields
    ]
    return (
        parsed_df.withColumns(fields)
        .withColumn("reason", reason)
        .select(*posts.columns, "reason", *accepted_cols)
    )


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Return valid posts as change records, including the received timestamp ``ts``."""
    valid_df = validate_posts(posts).filter(F.col("reason").isNull())
    return valid_df.select("seq", "ts", "name", "country_code")


def write_posts_by_verdict(posts: DataFrame, location: str) -> DataFrame:
    """Store the posts in a new folder, under ``verdict=accepted`` and ``verdict=rejected``."""
    is_rejected = F.col("reason").isNotNull()
    validated_df = validate_posts(posts).withColumns(
        {
            "body": F.when(is_rejected, F.col("body")),
            "verdict": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    return write_parquet(validated_df, location, divided_by="verdict")


def _count_outcomes(
    df: DataFrame, source: str, skipped: Column, failed: Column
) -> DataFrame:
    return df.agg(
        F.lit(source).alias("source"),
        F.count("*").alias("rows_read"),
        F.count_if(skipped).alias("skipped"),
        F.count_if(~skipped & ~failed).alias("success"),
        F.count_if(failed).alias("errors"),
    )


def count_feed_outcomes(feed: DataFrame) -> DataFrame:
    """Return a single row of feed outcome counts.

    The error count is always zero, since any pair of strings passes validation.
    """
    return _count_outcomes(feed, "feed", skipped=~_is_complete(), failed=F.lit(False))


def count_post_outcomes(posts: DataFrame) -> DataFrame:
    """Return a single row with the accepted and rejected post counts."""
    failed = F.col("reason").isNotNull()
    return _count_outcomes(
        validate_posts(posts), "posts", skipped=F.lit(False), failed=failed
    )
