"""Tests for prefix forest approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tallywire.llm.prefix_forest import ForestSettings, PrefixForest, nearest_neighbours
from tallywire.llm.queries import embedding_neighbours, read_corpus_table
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_recall(results, vectors):
    """Assert that ranks and cosine scores are correct and recall@5 is at least 0.9.

    IDs are indices into ``vectors``, and every 50th vector is a query.
    """
    similarities = l2_normalize(vectors)[::50] @ l2_normalize(vectors).T
    results = sorted(results.collect())
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    expected_scores = [similarities[row.query_id // 50, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-14)
    true_neighbours = np.argsort(-similarities)[:, 1:6]
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id // 50] for row in results])
        >= 0.9
    )


def test_full_shard_meets_recall_target_without_full_scan():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(16_000, 64)))
    settings = ForestSettings()
    candidates = list(
        PrefixForest(vectors, settings).candidates(
            vectors[:200], settings.rows_per_tree
        )
    )
    true_neighbours = np.argsort(-vectors[:200] @ vectors.T)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(top_k, indices)
                for top_k, indices in zip(true_neighbours, candidates)
            ]
        )
        >= 0.95
    )
    assert np.mean([len(indices) for indices in candidates]) < 0.45 * len(vectors)


def test_embedding_neighbours_meets_recall_target(spark, medium_tables):
    rows = (
        read_corpus_table(spark, medium_tables, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert_recall(embedding_neighbours(spark, medium_tables), vectors)


def test_merges_results_across_shards_and_query_blocks(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(4000, 24)) * np.arange(1, 4001)[:, None]
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    settings = ForestSettings(trees=32, shard_rows=1500, block_queries=30)
    assert_recall(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), 5, settings
        ),
        vectors,
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, [3.0, 4.0]) for vec_id in (0, 1, 1, None, *range(100, 400))]
    rows += [
        (1, [6.0, 8.0]),
        (2, [3 * 2.0**1000, 2.0**1002]),
        *enumerate(invalid_vectors, start=10),
    ]
    rows += [(20, [1.0]), (21, [-2.0])]
    embeddings_df = with_conflicting_columns(make_embeddings(spark, rows))
    queries_df = embeddings_df.filter("vec_id = 0 OR vec_id BETWEEN 10 AND 20")
    assert_rows(
        nearest_neighbours(
            embeddings_df, queries_df, 3, ForestSettings(trees=8, shard_rows=100)
        ),
        [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 100, 1.0), (20, 1, 21, -1.0)],
    )
    assert_rows(nearest_neighbours(embeddings_df.limit(0), queries_df), [])
