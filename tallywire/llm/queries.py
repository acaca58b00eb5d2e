"""Queries that run the corpus operators with production settings on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.llm.boilerplate import strip_boilerplate
from tallywire.llm.chain_crf import ChainCrf
from tallywire.llm.decontamination import find_contamination
from tallywire.llm.jaccard import jaccard_components
from tallywire.llm.licenses import scan_licenses
from tallywire.llm.mixing import (
    Marginal,
    calibrate_mixture,
    vocabulary_topic,
    word_count,
)
from tallywire.llm.prefix_forest import nearest_neighbours
from tallywire.llm.quality import quality_score, train_quality_model
from tallywire.llm.site_templates import extract_main_text
from tallywire.llm.token_counts import count_tokens
from tallywire.sources.tables import table_location

QUALITY_CUTOFF = 0.3
CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_location(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line quality model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def training_mixture(documents: DataFrame) -> DataFrame:
    """Build a mixture of half the tokens, downweighting large sources, languages and topics."""
    marginals = {
        "source": Marginal(F.col("source"), exponent=0.5),
        "lang": Marginal(F.col("lang"), exponent=0.7),
        "topic": Marginal(vocabulary_topic(), exponent=0.9),
    }
    return calibrate_mixture(documents, marginals, word_count(), token_share=0.5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the cutoff."""
    score = quality_score(quality_model(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is selected."""
    return training_mixture(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def boilerplate_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate lines that recur across documents from the same source."""
    return strip_boilerplate(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "text", "n_lines", "n_lines_dropped"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(documents, shingle_words=4, threshold=0.85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
