"""Readers for city table change requests, stored as Parquet or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.sources.tables import (
    SCHEMAS,
    read_parquet,
    stream_parquet,
    build_file_stream_reader,
)

_LINE_SCHEMA = f"{SCHEMAS['city_posts']}, unreadable string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "unreadable", "maxStringLen": 2**31 - 1}


def _as_posts(records: DataFrame) -> DataFrame:
    """Select post columns, keeping corrupt records as ``body`` so they are rejected, not lost."""
    return records.select("seq", "ts", F.coalesce("body", "unreadable").alias("body"))


def read_posts(
    spark: SparkSession, location: str, json_lines: bool = False
) -> DataFrame:
    """Read stored posts. Each JSON line has ``seq``, the raw ``body`` and an optional ``ts``."""
    if not json_lines:
        return read_parquet(spark, location, "city_posts")
    return _as_posts(spark.read.options(**_JSON_OPTIONS).json(location, _LINE_SCHEMA))


def stream_posts(
    spark: SparkSession,
    input_dir: str,
    json_lines: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_posts`, but stream files as they arrive in ``input_dir``."""
    if not json_lines:
        return stream_parquet(spark, input_dir, "city_posts", files_per_batch)
    reader = build_file_stream_reader(spark, files_per_batch).options(**_JSON_OPTIONS)
    return _as_posts(reader.json(input_dir, _LINE_SCHEMA))
