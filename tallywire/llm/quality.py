"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad based on the line and its neighbours. A document's score is the
length-weighted mean probability of "good" over its lines. Scoring reads only the text and needs no
shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.batches import balanced_slices, concat_ranges, split_batches
from tallywire.llm.chain_crf import ChainCrf, fit_chain_crf
from tallywire.llm.frames import text_or_empty, column_type_ddl
from tallywire.llm.line_features import N_FEATURES, extract_line_features

# Every Nth training document is appended to the previous document's sequence.
_SPLICE_INTERVAL = 8


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_lines_per_doc: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ChainCrf:
    """Fit the CRF on a deterministic sample of the documents labelled 0 or 1 in ``labels``.

    The sample has at most ``max_documents`` documents, with at most ``max_lines_per_doc`` evenly
    spaced lines each. Lines inherit their document's label, so some documents are concatenated
    into one sequence to provide examples of label transitions.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. If an id has
    several texts, only one is used. With no valid labels, the model scores every line 0.5.
    """
    texts_df = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sample_df = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = extract_line_features(batch["text"])
            line_counts = np.bincount(lines.row, minlength=len(batch))
            is_sampled = (
                concat_ranges(0, line_counts)
                % -(-line_counts[lines.row] // max_lines_per_doc)
                == 0
            )
            offsets = (
                np.searchsorted(lines.row[is_sampled], np.arange(len(batch) + 1))
                * N_FEATURES
            )
            features = pa.ListArray.from_arrays(
                offsets, lines.features[is_sampled].ravel()
            )
            yield batch.select(["place", "label"]).append_column("features", features)

    training_table = (
        texts_df.join(F.broadcast(sample_df), "id")
        .groupBy(F.xxhash64("id").alias("place"), "label")
        .agg(F.max("text").alias("text"))
        .mapInArrow(extract_features, "place long, label double, features array<float>")
        .toArrow()
        .sort_by("place")
    )
    features = training_table["features"].combine_chunks()
    line_counts = features.value_lengths().to_numpy() // N_FEATURES
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    is_sequence_start = (
        np.diff(doc_indices - doc_indices // _SPLICE_INTERVAL, prepend=-1) != 0
    )
    feature_matrix = features.flatten().to_numpy().reshape(-1, N_FEATURES)
    return fit_chain_crf(
        feature_matrix,
        is_sequence_start,
        training_table["label"].to_numpy()[doc_indices],
    )


def quality_score(model: ChainCrf, text_col: str = "text") -> Column:
    """Return a score from 0 to 1 for the full, untruncated text. Null or blank text scores 0."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        lengths = pc.utf8_length(lines.text).to_numpy()
        p_good = model.marginals(lines.features, lines.opens)
        doc_lengths = np.bincount(lines.row, lengths, len(texts))
        return np.bincount(lines.row, lengths * p_good, len(texts)) / np.maximum(
            doc_lengths, 1
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for batch_slice in balanced_slices(pc.binary_length(texts).to_numpy(), 1 << 20):
            scores[batch_slice] = score_batch(texts[batch_slice])
        return pa.array(scores)

    return score(text_or_empty(text_col))


def label_lines(
    documents: DataFrame,
    model: ChainCrf,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document id, ``line_no``, ``line``, ``p_good`` and ``good`` per non-blank line."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = extract_line_features(batch["text"])
            p_good = model.marginals(lines.features, lines.opens)
            columns = [
                batch["id"].take(lines.row),
                lines.number,
                lines.text,
                p_good,
                p_good >= 0.5,
            ]
            yield pa.record_batch(columns, ["id", "line_no", "line", "p_good", "good"])

    line_schema = "line_no long, line string, p_good double, good boolean"
    return (
        documents.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        .mapInArrow(
            label_batches, f"id {column_type_ddl(documents, id_col)}, {line_schema}"
        )
        .withColumnRenamed("id", id_col)
    )
