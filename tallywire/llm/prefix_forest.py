"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree is a sorted array of hashes with one bit per random hyperplane, so rows that share a
prefix form a contiguous slice. A query descends each tree to its longest matching prefix, then
ascends all trees in step until they yield enough candidates, which are ranked exactly (Bawa, Condie
and Ganesan, "LSH forest", 2005). Prefix length thus adapts to the density around each query.

Rows are hash-partitioned into shards of bounded size, each with its own forest. The hash includes
the id, so duplicate vectors spread evenly. Queries run against every shard in blocks of bounded
size, and the per-shard top results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.batches import concat_ranges
from tallywire.llm.frames import column_type_ddl

_HASH_BITS = 32
_VECTORS_PER_BATCH = 256


@dataclass(frozen=True)
class ForestSettings:
    """Tuning parameters for the LSH forest.

    Increasing ``trees`` or ``rows_per_tree`` improves recall. Larger shards reduce both recall and
    cost. The defaults reach a recall of 0.95 on unstructured 64-dimensional vectors, which is the
    worst case. Clustered embeddings need far fewer trees.
    """

    trees: int = 256
    rows_per_tree: int = 20
    shard_rows: int = 16_000
    block_queries: int = 50_000
    seed: int = 0


class PrefixForest:
    """LSH forest index for one shard, stored as a sorted array of (tree index, hash) keys."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self._size = len(vectors)
        self._trees = settings.trees
        shape = (vectors.shape[1], settings.trees * _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        keys = np.empty((settings.trees, len(vectors)), np.int64)
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            batch_slice = slice(start, start + _VECTORS_PER_BATCH)
            keys[:, batch_slice] = self._hash(vectors[batch_slice])
        self._rows = np.concatenate([tree.argsort().astype(np.int32) for tree in keys])
        keys.sort()
        self._keys = keys.ravel()

    def candidates(
        self, queries: np.ndarray, rows_per_tree: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate rows per query, once half the trees match ``rows_per_tree`` or more."""
        for start in range(0, len(queries), _VECTORS_PER_BATCH):
            keys = self._hash(queries[start : start + _VECTORS_PER_BATCH])
            for starts, sizes in zip(
                *self._ascend(keys, self._descend(keys), rows_per_tree)
            ):
                is_candidate = np.zeros(self._size, bool)
                is_candidate[self._rows[concat_ranges(starts, sizes)]] = True
                yield np.flatnonzero(is_candidate)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash vectors into one row of keys per tree, for memory locality during lookups."""
        hashes = np.packbits(
            vectors.astype(np.float32) @ self._planes > 0, axis=1
        ).view(">u4")
        return (np.arange(self._trees) << _HASH_BITS | hashes).T.copy()

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's longest prefix match length, found from its sort-order neighbours."""
        positions = np.searchsorted(self._keys, keys)
        prev_xor, next_xor = (
            keys ^ self._keys.take(idx, mode="clip")
            for idx in (positions - 1, positions)
        )
        return _HASH_BITS - np.frexp(np.minimum(prev_xor, next_xor))[1]

    def _ascend(self, keys: np.ndarray, depths: np.ndarray, min_rows: int):
        """Return the start and size of the candidate slice for each query and tree.

        Prefixes are shortened until half the trees match at least ``min_rows`` rows. Counting
        trees instead of rows prevents many duplicates in a few trees from ending the search early.
        """
        starts = np.zeros_like(keys)
        sizes = np.zeros_like(keys)
        is_searching = np.ones(keys.shape[1], bool)
        for depth in range(depths.max(), -1, -1):
            active = is_searching & (depths >= depth)
            suffix_bits = _HASH_BITS - depth
            prefix = keys[active] >> suffix_bits
            starts[active] = np.searchsorted(self._keys, prefix << suffix_bits)
            sizes[active] = (
                np.searchsorted(self._keys, prefix + 1 << suffix_bits) - starts[active]
            )
            is_searching &= (
                2 * np.count_nonzero(sizes >= min_rows, axis=0) < self._trees
            )
        return starts.T, sizes.T


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, the neighbour's id and ``score``. The score is
    the exact cosine similarity in double precision, with ties broken by the smaller id. A query
    never matches its own id, and matches all other rows if there are fewer than ``k``.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a
    null or non-finite value. Only vectors of equal length are compared. Results are deduplicated
    by id, keeping the highest score. Other columns are ignored.
    """
    index_df, query_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod("digest", F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("id"), block, k, settings)

    group_keys = ["shard", "block", "length"]
    index_df = index_df.withColumn("shard", assign_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    query_df = query_df.withColumn("block", assign_bucket(n_blocks)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    schema = f"query_id {column_type_ddl(query_df, 'id')}, id {column_type_ddl(index_df, 'id')}, score double"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        index_df.groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
        .applyInArrow(search, schema)
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    # The NaN check evaluates to null if the vector contains a null, so those rows are dropped too.
    is_valid = (
        ~F.array_contains("vector", math.nan) & (max_abs > 0) & (max_abs < math.inf)
    )
    return (
        df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .filter(F.isnotnull("id") & is_valid)
        .withColumn("digest", F.xxhash64("id", "vector"))
        .dropDuplicates(["id", "digest"])
        .withColumn("length", F.size("vector"))
    )


def _to_matrix_with_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    values = table["vector"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(table), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _select_candidates(
    candidates: np.ndarray, unit_vectors: np.ndarray, query: np.ndarray, limit: int
) -> np.ndarray:
    """Keep the candidates that could rank in the top ``limit``, given worst-case float32 error."""
    if len(candidates) <= limit:
        return candidates
    cosines = unit_vectors.take(candidates, axis=0) @ query.astype(np.float32)
    tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
    return candidates[cosines >= np.partition(cosines, -limit)[-limit] - tolerance]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    query_indices = []
    neighbour_indices = []
    scores = []
    if len(shard) and len(block):
        ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        (vectors, norms), (queries, query_norms) = _to_matrix_with_norms(
            shard
        ), _to_matrix_with_norms(block)
        # Duplicate ids are merged later, so they must not count towards the top k.
        limit = k + np.count_nonzero(ids[1:] == ids[:-1])
        unit_vectors = (vectors / norms[:, None]).astype(np.float32)
        forest = PrefixForest(unit_vectors, settings)
        min_rows = max(settings.rows_per_tree, limit + 1)
        for query_idx, candidates in enumerate(forest.candidates(queries, min_rows)):
            candidates = candidates[ids[candidates] != query_ids[query_idx]]
            candidates = _select_candidates(
                candidates,
                unit_vectors,
                queries[query_idx] / query_norms[query_idx],
                limit,
            )
            # Unlike a matrix product, einsum gives identical vectors bit-identical scores.
            dot_products = np.einsum("ij,j->i", vectors[candidates], queries[query_idx])
            cosines = dot_products / (norms[candidates] * query_norms[query_idx])
            top_indices = np.argsort(-cosines, kind="stable")[:limit]
            query_indices += [query_idx] * len(top_indices)
            neighbour_indices += candidates[top_indices].tolist()
            scores += cosines[top_indices].tolist()
    return pa.table(
        {
            "query_id": block["id"].take(pa.array(query_indices, pa.int64())),
            "id": shard["id"].take(pa.array(neighbour_indices, pa.int64())),
            "score": pa.array(scores, pa.float64()),
        }
    )
