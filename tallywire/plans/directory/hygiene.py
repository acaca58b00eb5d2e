"""Detect shadowed and near-duplicate records in the city table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.components import connected_components
from tallywire.operators.edit_distance import build_fuzzy_edges
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.directory.table import index_by_lowercase_name


def find_shadowed_cities(cities: DataFrame) -> DataFrame:
    """Find cities unreachable by case-insensitive lookup, along with the city returned instead."""
    name_collisions = (
        index_by_lowercase_name(cities)
        .filter(F.col("matches") > 1)
        .select("text", "id", "country_code")
        .toDF("text", "answering_id", "answering_code")
    )
    return (
        lookup_join(
            cities.withColumn("text", F.lower("name")),
            materialise_if_large(name_collisions),
            ["text"],
            "inner",
        )
        .filter(F.col("id") != F.col("answering_id"))
        .withColumn("code_differs", F.col("country_code") != F.col("answering_code"))
        .drop("text")
    )


def find_duplicate_clusters(cities: DataFrame) -> DataFrame:
    """Cluster near-duplicate cities using connected components.

    Cities are linked if they share a country and their lowercase names are within edit distance 1.
    """
    entries = cities.select(
        "id", F.lower("name").alias("text"), F.col("country_code").alias("block")
    )
    clusters = connected_components(build_fuzzy_edges(entries)).toDF(
        "id", "cluster_id", "cluster_size"
    )
    return cities.select("id", "name").join(clusters, "id")
