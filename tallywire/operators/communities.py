"""Community detection on a weighted graph by greedy modularity optimisation.

Each level proposes merges of the current communities and accepts those that increase modularity.
Modularity is a sum over communities, so all proposals in a level can be evaluated at once, and
the result is never worse than rejecting or accepting all of them.

The first levels shrink the graph severalfold. Later levels may merge only one pair each, and
larger graphs need more of them. These run on NumPy arrays in a single task once the remaining
active subgraph is small enough.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.operators.components import (
    resolve_final_groups,
    assign_component_groups,
    label_components,
    relabel_edges,
)
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.storage.scratch import materialize

# Compare products of weights exactly so that merge decisions are deterministic.
_WEIGHT_TYPE = "decimal(18,0)"


def detect_communities(links: DataFrame, links_per_task: int = 2_000_000) -> DataFrame:
    """Return the ``community`` of each ``vertex``, given edges ``a``, ``b``, ``weight``.

    The first level proposes merging each vertex along its heaviest edge. Later levels propose
    merging each community with the neighbour of highest modularity gain, until no pair has a
    positive gain. At that point no larger merge has one either. Each community is labelled with
    its minimum vertex.

    A community is active while it has a merge with positive gain. Once a level fails to halve the
    active communities, and at most ``links_per_task`` integer-weighted edges remain among them,
    the remaining levels run in a single task. This threshold does not affect the result.
    """
    weight = F.col("weight")
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    arcs = materialize(links.select(F.inline(both_directions), weight))
    total = arcs.agg(F.sum(weight)).first()[0] or 0

    levels = [_merge(arcs, _best_neighbours(arcs, weight), total)]
    active_count = math.inf
    while True:
        arcs = materialize(
            relabel_edges(arcs, levels[-1])
            .groupBy("a", "b")
            .agg(F.sum(weight).alias("weight"))
        )
        volumes = materialise_if_large(
            arcs.groupBy("a").agg(F.sum(weight).cast(_WEIGHT_TYPE).alias("volume"))
        )
        proposal = materialize(
            _best_neighbours_by_gain(_with_volumes(arcs, volumes), total)
        )
        active = proposal.filter(F.col("a") != F.col("b"))
        previous_count = active_count
        active_count = active.count()
        if active_count == 0:
            break
        if 2 * active_count > previous_count and isinstance(total, int):
            # Gains are additive, so a community with no positive gain now will never have one.
            volumes = materialise_if_large(volumes.join(active, "a", "left_semi"))
            active_edges = materialize(
                _with_volumes(arcs.filter(F.col("a") < F.col("b")), volumes)
            )
            if active_edges.count() <= links_per_task:
                levels.append(materialize(_last_levels(active_edges, total)))
                break
        levels.append(_merge(arcs, proposal, total, _find_mutual_pairs(proposal)))
    return label_components(resolve_final_groups(levels)).select(
        "vertex", F.col("component").alias("community")
    )


def _find_mutual_pairs(proposal: DataFrame) -> DataFrame:
    """Return mutual best neighbours as ``vertex`` and the smaller ``partner``.

    Every proposed merge contains such a pair.
    """
    return (
        proposal.groupBy(
            F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("partner")
        )
        .count()
        .filter(F.col("count") == 2)
    )


def _best_neighbours(arcs: DataFrame, score: Column) -> DataFrame:
    """Link each vertex to its highest-scoring neighbour, or to itself if no score is positive."""
    eligible = (F.col("a") != F.col("b")) & (score > 0)
    best = F.min_by("b", F.when(eligible, F.struct((-score).alias("merit"), "b")))
    return arcs.groupBy("a").agg(F.coalesce(best, "a").alias("b"))


def _with_volumes(arcs: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add ``a_volume`` and ``b_volume``, keeping only edges with both endpoints in ``volumes``."""
    joined = arcs
    for side in ("a", "b"):
        joined = lookup_join(
            joined, volumes.toDF(side, f"{side}_volume"), [side], "inner", arcs
        )
    return joined


def _best_neighbours_by_gain(edges_with_volumes: DataFrame, total: int) -> DataFrame:
    gain = F.col("weight").cast(_WEIGHT_TYPE) * total - F.col("a_volume") * F.col(
        "b_volume"
    )
    return _best_neighbours(edges_with_volumes, gain)


def _merge(
    arcs: DataFrame,
    proposal: DataFrame,
    total: int,
    sure_pairs: DataFrame | None = None,
) -> DataFrame:
    """Merge each connected component of ``proposal`` if doing so increases modularity.

    Returns each ``vertex`` with its ``group``. Within a rejected merge, ``sure_pairs`` (pairs known
    to have a positive gain) are still merged, so that every level makes progress.
    """
    components = assign_component_groups(proposal)
    tagged = arcs.withColumns(
        {"part": F.col("a"), "leaves_part": F.col("a") != F.col("b")}
    )
    connects_parts = F.col("leaves_part") & (F.col("a") == F.col("b"))
    part_stats = (
        relabel_edges(tagged, components)
        .groupBy(F.col("a").alias("group"), "part")
        .agg(
            F.sum("weight").cast(_WEIGHT_TYPE).alias("volume"),
            F.sum(F.when(connects_parts, F.col("weight"))).alias("joining"),
        )
    )
    volume = F.sum("volume").cast(_WEIGHT_TYPE)
    null_model_term = volume * volume - F.sum(F.col("volume") * F.col("volume"))
    decisions = part_stats.groupBy("group").agg(
        (F.sum("joining").cast(_WEIGHT_TYPE) * total > null_model_term).alias("gains"),
        # Labels break ties at the next level, so must not depend on how the component was found.
        F.min("part").alias("name"),
    )
    joined = lookup_join(
        components, materialise_if_large(decisions), ["group"], "inner"
    )
    fallback = F.col("vertex")
    if sure_pairs is not None:
        joined = joined.join(sure_pairs, "vertex", "left")
        fallback = F.least("partner", "vertex")
    group = F.when(F.col("gains"), F.col("name")).otherwise(fallback)
    return materialize(joined.select("vertex", group.alias("group")))


def _last_levels(links: DataFrame, total: int) -> DataFrame:
    """Run the remaining levels in one task and return each ``vertex`` with its final ``group``.

    ``links`` must fit in a single task. Each level applies the same rules as
    :func:`_best_neighbours_by_gain` and :func:`_merge`, until no merge increases modularity.
    """
    # Products can reach total squared, so use Python integers where int64 could overflow.
    dtype = np.int64 if total < 2**31 else object

    def sum_by_key(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        sums = np.zeros(size, dtype)
        np.add.at(sums, keys, values)
        return sums

    def choose_neighbours(
        edges: np.ndarray, weight: np.ndarray, volume: np.ndarray
    ) -> np.ndarray:
        gain = weight * total - volume[edges[0]] * volume[edges[1]]
        edges = edges.compress(gain > 0, axis=1)
        gain = np.tile(gain[gain > 0], 2)
        a = edges.ravel()
        b = edges[::-1].ravel()
        max_gain = np.zeros_like(volume)
        np.maximum.at(max_gain, a, gain)
        neighbour = np.where(max_gain > 0, len(max_gain), np.arange(len(max_gain)))
        is_best = gain == max_gain[a]
        np.minimum.at(neighbour, a[is_best], b[is_best])
        return neighbour

    def merge_communities(
        edges: np.ndarray, weight: np.ndarray, volume: np.ndarray, neighbour: np.ndarray
    ) -> np.ndarray:
        size = len(volume)
        vertex_ids = np.arange(len(volume))
        is_mutual = neighbour[neighbour] == vertex_ids
        pair_label = np.where(is_mutual, np.minimum(vertex_ids, neighbour), vertex_ids)
        root = np.where(is_mutual, pair_label, neighbour)
        while not np.array_equal(root, root[root]):
            root = root[root]
        a, b = root[edges]
        cross_weight = 2 * sum_by_key(a, np.where(a == b, weight, 0), size)
        null_model_term = sum_by_key(root, volume, size) ** 2 - sum_by_key(
            root, volume**2, size
        )
        label = vertex_ids.copy()
        np.minimum.at(label, root, vertex_ids)
        return np.where(
            (cross_weight * total > null_model_term)[root], label[root], pair_label
        )

    def merge_until_converged(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(table["a"].chunks + table["b"].chunks)
        # Index vertices in label order, because labels break ties.
        vertices = endpoints.unique().sort()
        size = len(vertices)
        weight = table["weight"].to_numpy().astype(dtype)
        edges = (
            pc.index_in(endpoints, vertices).to_numpy().astype(np.int64).reshape(2, -1)
        )
        group = np.arange(size)
        volume = np.zeros(size, dtype)
        volume[edges] = np.stack([table["a_volume"], table["b_volume"]]).astype(dtype)
        while weight.size:
            neighbour = choose_neighbours(edges, weight, volume)
            merged = merge_communities(edges, weight, volume, neighbour)
            group = merged[group]
            volume = sum_by_key(merged, volume, size)
            a, b = merged[edges]
            is_active = (a != b) & (neighbour != np.arange(size))[edges].all(axis=0)
            edge_keys = (np.minimum(a, b) * size + np.maximum(a, b))[is_active]
            # Few edges change per level, and a stable sort is fast on nearly sorted input.
            order = np.argsort(edge_keys, kind="stable")
            run_starts = np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
            weight = np.add.reduceat(weight[is_active][order], run_starts)
            edges = np.stack(np.divmod(edge_keys[order[run_starts]], size))
        yield pa.record_batch({"vertex": vertices, "group": vertices.take(group)})

    numeric_cols = [
        F.col(name).cast("bigint") for name in ("weight", "a_volume", "b_volume")
    ]
    schema = links.select("a", "b").toDF("vertex", "group").schema
    return (
        links.select("a", "b", *numeric_cols)
        .repartition(1)
        .mapInArrow(merge_until_converged, schema)
    )
