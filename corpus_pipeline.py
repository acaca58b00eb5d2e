"""Build a training mixture from raw documents in five stages.

Each stage takes a session, the previous stage's output, and the data directory containing the
labelled documents and the benchmark. All stages but the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.llm.boilerplate import strip_boilerplate
from tallywire.llm.decontamination import drop_contaminated
from tallywire.llm.frames import unpack_row, pack_row
from tallywire.llm.jaccard import drop_near_duplicates
from tallywire.llm.quality import quality_score
from tallywire.llm.queries import (
    QUALITY_CUTOFF,
    quality_model,
    read_corpus_table,
    training_mixture,
)
from tallywire.session import build_session
from tallywire.storage.scratch import scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return docs.filter(quality_score(quality_model(spark, sf_dir)) >= QUALITY_CUTOFF)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a source and recompute ``n_chars``. No rows are dropped."""
    stripped_df = strip_boilerplate(docs.select(pack_row(), "source", "text"))
    return unpack_row(
        stripped_df, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sampled documents with their ``topic``, ``n_tokens`` and ``probability``."""
    return training_mixture(docs).filter("selected").drop("selected")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_near_duplicates", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to shared storage.

    A stage's intermediate tables can be larger than the corpus, so they are cleaned up as soon as
    its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_path = scratch_folder(spark)
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_path, compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
