"""Tests for the linear-chain CRF and the document quality scores derived from it."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywire.llm.chain_crf import ChainCrf, negative_log_likelihood
from tallywire.llm.quality import label_lines, quality_score, train_quality_model
from tallywire.llm.queries import (
    document_quality,
    is_held_out,
    quality_model,
    read_corpus_table,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, with_conflicting_columns

START_MASK = np.array([True, False, False, False, True, True, False])


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 2))
    weights = rng.normal(size=(2, 3))
    model = ChainCrf(np.zeros(2), np.ones(2), weights, bias=0.3, cohesion=1.2)

    def score_sequence(labels):
        total = 0
        for i, label in enumerate(labels):
            total += label * (0.3 + features[i] @ weights[:, 0])
            if not START_MASK[i]:
                total += label * features[i - 1] @ weights[:, 1]
                total += labels[i - 1] * features[i] @ weights[:, 2]
                total += 1.2 * (label == labels[i - 1])
        return total

    label_sequences = np.array(list(itertools.product([0, 1], repeat=7)))
    probabilities = np.exp([score_sequence(labels) for labels in label_sequences])
    probabilities /= probabilities.sum()
    assert model.marginals(features, START_MASK) == pytest.approx(
        probabilities @ label_sequences
    )

    def loss(params):
        return negative_log_likelihood(
            params, features, START_MASK, label_sequences[77]
        )

    params = np.append(weights, [0.3, 1.2])
    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    assert loss(params)[0] == pytest.approx(-np.log(probabilities[77]))
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-6)


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    return quality_model(spark, medium_tables)


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    scored_rows = document_quality(spark, medium_tables).collect()
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus_table(spark, medium_tables, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(document_quality(spark, str(tmp_path)), scored_rows)


def test_labels_each_line_and_weights_score_by_line_length(spark, medium_tables, model):
    labelled_df = read_corpus_table(spark, medium_tables, "documents").join(
        read_corpus_table(spark, medium_tables, "labels"), "doc_id"
    )
    good_text, bad_text = (
        labelled_df.filter(f"quality = {label} AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
        for label in (1, 0)
    )
    mixed_df = make_documents(spark, [(1, f"{good_text}\n\n{bad_text}")])
    lines = label_lines(with_conflicting_columns(mixed_df), model).collect()
    correct_chars = sum(
        len(row.line) for row in lines if row.good == (row.line in good_text)
    )
    total_chars = sum(len(row.line) for row in lines)
    assert correct_chars > 0.85 * total_chars
    weighted_score = sum(len(row.line) * row.p_good for row in lines) / total_chars
    assert mixed_df.select(quality_score(model)).first()[0] == pytest.approx(
        weighted_score
    )


def test_scores_edge_case_texts(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (1, " \n\u2003\n"),
        (2, "x" * 3_000_000),
        (3, "a\n" * 30_000),
    ]
    scored_rows = (
        make_documents(spark, rows).select("doc_id", quality_score(model)).collect()
    )
    assert all(
        0 <= score <= 1 if doc_id in (2, 3) else score == 0
        for doc_id, score in scored_rows
    )
    assert_rows(make_documents(spark, []).select(quality_score(model)), [])


def test_ignores_invalid_labels(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (2, "b"), (None, "c"), (4, None)])
    )
    label_rows = [(1, 1), (1, 0), (2, None), (2, 7), (None, 1), (3, 1), (4, 1)]
    model = train_quality_model(
        docs_df, make_df(spark, "doc_id bigint, quality int", label_rows)
    )
    assert_rows(docs_df.select(quality_score(model)), [(0.5,)] * 3 + [(0.0,)])
