"""Reconstruct the SCD Type 2 history of each city's country code, which upserts overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.ordered import (
    Lead,
    PreviousNonNull,
    RunningSum,
    with_window_measures,
)
from tallywire.plans.directory.changes import accepted_posts
from tallywire.storage.scratch import materialize


def build_code_history(cities: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per name and version, ignoring posts that leave the code unchanged.

    ``valid_from`` is null for the initial stored code; ``valid_to`` is null for the current one.
    """
    code = F.col("country_code")
    initial_codes = cities.groupBy("name").agg(
        F.min_by(code, "id").alias("country_code")
    )
    # Stored rows have a null seq, so they sort before any posts for the same name.
    events = materialize(
        accepted_posts(posts).unionByName(initial_codes, allowMissingColumns=True)
    )
    changes = (
        with_window_measures(
            events, ["name"], ["seq"], code_before=PreviousNonNull(code)
        )
        .filter(~code.eqNullSafe(F.col("code_before")))
        .drop("code_before")
    )
    versions = with_window_measures(
        changes,
        ["name"],
        ["seq"],
        version_no=RunningSum(F.lit(1)),
        valid_to=Lead(F.col("ts")),
    )
    return versions.select(
        "name",
        F.col("version_no").cast("int"),
        code,
        F.col("ts").alias("valid_from"),
        "valid_to",
    )
