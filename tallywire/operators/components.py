"""Connected components by iterative graph contraction.

Each step ranks the vertices by a freshly seeded hash. Every vertex picks the lowest-ranked vertex
it is known to reach as its representative, and vertices that share one are contracted. The graph
shrinks by a constant factor regardless of topology, so even a long chain takes a logarithmic
number of steps
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.storage.scratch import materialize

# Arrow batches a task processes at a time: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` and that component's ``size``.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. Each component is labelled with its
    minimum vertex.
    """
    return label_components(assign_component_groups(edges))


def assign_component_groups(edges: DataFrame) -> DataFrame:
    """Assign each ``vertex`` an arbitrary ``group`` that uniquely identifies its component."""
    edges = materialize(edges)
    steps = []
    while True:
        steps.append(materialize(_choose_representatives(edges, seed=len(steps))))
        edges = materialize(_contract_edges(edges, steps[-1]))
        if edges.isEmpty():
            return resolve_final_groups(steps)


def resolve_final_groups(steps: Sequence[DataFrame]) -> DataFrame:
    """Compose the steps' mappings to give each original ``vertex`` its final ``group``.

    Composing in reverse joins each step once, so the largest mapping is rewritten only once.
    """
    *earlier_steps, groups = steps
    for mapping in reversed(earlier_steps):
        later_groups = groups.toDF("group", "later_group")
        groups = materialize(
            lookup_join(mapping, later_groups, ["group"]).select(
                "vertex", F.coalesce("later_group", "group").alias("group")
            )
        )
    return groups


def label_components(groups: DataFrame) -> DataFrame:
    """Replace ``group`` with its minimum vertex (``component``) and vertex count (``size``)."""
    labels = groups.groupBy("group").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(groups, materialise_if_large(labels), ["group"], "inner").drop(
        "group"
    )


def relabel_edges(
    edges: DataFrame, groups: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace both endpoints of each edge with their ``group``. See :func:`lookup_join`."""
    keys_from = edges if keys_from is None else keys_from
    relabelled = edges
    for side in ("a", "b"):
        endpoint_groups = groups.select(F.col("vertex").alias(side), "group")
        joined = lookup_join(relabelled, endpoint_groups, [side], "inner", keys_from)
        relabelled = joined.withColumn(side, F.col("group")).drop("group")
    return relabelled


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    cross_edges = relabel_edges(edges, representatives).filter(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to the lowest-ranked vertex reachable within any chunk, as ``group``.

    Resolving chains within a chunk before the shuffle acts as a map-side combine: a high-degree
    vertex emits one row per chunk, and a nearly contracted graph needs far fewer steps.
    """

    def rank(vertex_col: str) -> Column:
        return F.xxhash64(vertex_col, F.lit(seed))

    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[col] for col in ("a", "b") for batch in chunk]
            )
            ranks = np.concatenate(
                [batch[col] for col in ("a_rank", "b_rank") for batch in chunk]
            )
            vertices = endpoints.take(np.argsort(ranks)).unique()
            pairs = pc.index_in(endpoints, vertices).to_numpy().reshape(2, -1)
            # Union-find over vertices indexed by rank: attach each edge's higher root to its lower
            # root, then compress paths by pointer jumping, until no edge connects two roots.
            parent = np.arange(len(vertices))
            while pairs.size:
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
                pairs = parent[pairs]
                pairs = pairs[:, pairs[0] != pairs[1]]
            yield pa.record_batch({"vertex": vertices, "group": vertices.take(parent)})

    ranked = edges.select(
        "a", "b", rank("a").alias("a_rank"), rank("b").alias("b_rank")
    )
    roots = ranked.mapInArrow(
        find_chunk_roots, edges.select("a", "b").toDF("vertex", "group").schema
    )
    return roots.groupBy("vertex").agg(F.min_by("group", rank("group")).alias("group"))
