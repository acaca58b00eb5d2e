"""Graph analytics over messages between subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.communities import detect_communities
from tallywire.operators.components import connected_components
from tallywire.operators.pagerank import pagerank
from tallywire.plans.charges import parse_charges


def _charges_excluding_self_loops(records: DataFrame) -> DataFrame:
    return parse_charges(records).filter(F.col("sender") != F.col("recipient"))


def build_contact_edges(records: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` between mutual contacts; ``weight`` counts both directions."""
    sender = F.col("sender")
    recipient = F.col("recipient")
    return (
        _charges_excluding_self_loops(records)
        .groupBy(
            F.least(sender, recipient).alias("a"),
            F.greatest(sender, recipient).alias("b"),
        )
        .agg(
            F.count("*").alias("weight"), F.count_if(sender < recipient).alias("from_a")
        )
        .filter((F.col("from_a") > 0) & (F.col("from_a") < F.col("weight")))
        .drop("from_a")
    )


def find_contact_components(records: DataFrame) -> DataFrame:
    """Assign each subscriber in the mutual contact graph to a connected component."""
    components = connected_components(build_contact_edges(records).drop("weight"))
    return components.toDF("subscriber", "component", "component_size")


def close_circles(records: DataFrame) -> DataFrame:
    """Assign each subscriber in the mutual contact graph to a community."""
    return detect_communities(build_contact_edges(records)).toDF(
        "subscriber", "community"
    )


def compute_influence(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each subscriber's PageRank, with directed edges weighted by record count."""
    edges = (
        _charges_excluding_self_loops(records).groupBy("sender", "recipient").count()
    )
    return pagerank(edges.toDF("a", "b", "weight"), iterations).toDF(
        "subscriber", "score"
    )
