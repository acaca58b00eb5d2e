"""Weighted PageRank.

A virtual teleport vertex holds the score that is distributed uniformly across all vertices. Each
iteration is then a single join and aggregation, with no global total to collect in between.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.operators.components import relabel_edges
from tallywire.operators.skew import (
    SALT_COL,
    HotKeySalter,
    lookup_join,
    materialise_if_large,
)
from tallywire.session import shuffle_partitions
from tallywire.storage.scratch import materialize

_TELEPORT_VERTEX = -1
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``vertex``.

    ``edges`` holds distinct directed edges from ``a`` to ``b``, each with a ``weight``.

    Scores start uniform and always sum to 1. In each iteration, a vertex distributes a ``damping``
    fraction of its score over its outgoing edges in proportion to their weights. The remainder,
    including the entire score of dangling vertices, is distributed uniformly across all vertices.
    """
    edges = materialize(edges)
    # Iterate on numeric ids rather than names to reduce shuffle size.
    vertex_ids = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("vertex"))
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    vertex_count = vertex_ids.count()
    scores = _run_power_iteration(
        _build_transitions(edges, vertex_ids, vertex_count, damping), iterations
    )

    teleport_score = (
        scores.filter(F.col("a") == _TELEPORT_VERTEX).select("held").scalar()
    )
    score = F.coalesce("held", F.lit(0.0)) + teleport_score / vertex_count
    return vertex_ids.join(scores, F.col("group") == F.col("a"), "left").select(
        "vertex", score.alias("score")
    )


def _build_transitions(
    edges: DataFrame, vertex_ids: DataFrame, vertex_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of score that ``a`` sends ``b`` per iteration."""
    out_weights = materialise_if_large(
        edges.groupBy("a").agg(F.sum("weight").alias("sent"))
    )
    share = (F.col("weight") / F.col("sent") * damping).alias("share")
    indexed_edges = relabel_edges(
        lookup_join(edges, out_weights, ["a"], "inner"), vertex_ids, keys_from=edges
    )
    to_teleport = vertex_ids.join(
        out_weights, F.col("vertex") == F.col("a"), "left"
    ).select(
        "group",
        F.lit(_TELEPORT_VERTEX),
        F.when(F.col("sent").isNull(), 1.0).otherwise(1 - damping),
    )
    direct = materialize(indexed_edges.select("a", "b", share).union(to_teleport))
    # Each vertex gets an equal share of the teleport score and distributes it like its own.
    from_teleport = direct.groupBy("b").agg(
        (F.sum("share") / vertex_count).alias("share")
    )
    # Materialize, since floating-point sums can differ on a retry, which would change their salt.
    return direct.unionByName(
        materialize(from_teleport).withColumn("a", F.lit(_TELEPORT_VERTEX))
    )


def _run_power_iteration(transitions: DataFrame, iterations: int) -> DataFrame:
    """Return the final score ``held`` by each vertex ``a``, starting from the teleport vertex."""
    # Salt hot keys, then shuffle and sort the transitions once; iterations shuffle only the scores.
    spark = transitions.sparkSession
    salter = HotKeySalter(transitions, ["a"])
    salted = salter.spread(transitions).repartition(
        shuffle_partitions(spark), "a", SALT_COL
    )
    salted = salted.sortWithinPartitions("a", SALT_COL).persist()
    try:
        scores = spark.range(
            _TELEPORT_VERTEX, _TELEPORT_VERTEX + 1, numPartitions=1
        ).select(F.col("id").alias("a"), F.lit(1.0).alias("held"))
        for iteration in range(1, iterations + 1):
            scores = (
                salted.join(salter.replicate(scores).hint("merge"), ["a", SALT_COL])
                .groupBy(F.col("b").alias("a"))
                .agg(F.sum(F.col("held") * F.col("share")).alias("held"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
        return scores
    finally:
        salted.unpersist()
