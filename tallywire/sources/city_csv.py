"""Readers for raw city feeds: UTF-8 CSV files whose columns are resolved by header name.

Spark's CSV reader applies one column order to all files, does not number rows, and reads a file
with quoted line breaks in a single task. Here each file has its own column order, row position
determines last-write-wins precedence, and a feed is often one large file.

Files are therefore read by byte range, in chunks of whole lines. A chunk may start inside or
outside a quoted field, so it is summarized for both cases. Each chunk's quote state and first row
number are resolved from the summaries alone, and the chunks are then split into rows in parallel.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywire.functions.evaluation import with_pushdown_barrier
from tallywire.functions.text import decode_path
from tallywire.operators.skew import lookup_join, repartition_if_few_files
from tallywire.sources.tables import is_parquet, read_parquet
from tallywire.storage import filesystem
from tallywire.storage.scratch import materialize

# Maps output columns to feed headers. "countyCode" is the upstream spelling.
FEED_HEADERS = {"city": "city", "countycode": "countyCode"}

# Commas and line breaks inside quotes are literal only if the opening quote starts the field.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_ROW_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Composite key of a chunk. Sorting by it restores file order.
_CHUNK_KEYS = ["file_name", "range_start", "chunk_no"]


def read_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Read feed rows from a CSV file, a CSV directory, or a Parquet archive of CSV files.

    Returns ``file_name``, ``row_no`` (1-based within each file), ``city`` and ``countycode``.
    """
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"There is no city feed at {location}.")
    if is_parquet(location):
        return unpack_feeds(read_parquet(spark, location, "city_feed_files"))

    chunks = materialize(read_chunks(spark, location))
    chunk_offsets = materialize(_compute_chunk_offsets(chunks))
    boundary_rows = materialize(_merge_boundary_rows(chunk_offsets))
    headers = boundary_rows.filter(F.col("row_no") == 0).select(
        "file_name", _column_positions(F.col("row"))
    )
    rows = boundary_rows.unionByName(_extract_inner_rows(chunks, chunk_offsets))
    return _extract_values(
        lookup_join(rows, headers, ["file_name"], "inner", keys_from=chunk_offsets)
    )


def read_feed_in_order(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_feeds`, with a ``seq`` sort key. Also accepts parsed rows in Parquet."""
    parquet_exists = is_parquet(location) and filesystem.exists(spark, location)
    if parquet_exists and "seq" in spark.read.parquet(location).columns:
        return read_parquet(spark, location, "city_feed")
    return read_feeds(spark, location).withColumn(
        "seq", F.struct("file_name", "row_no")
    )


def unpack_feeds(archive: DataFrame) -> DataFrame:
    """Parse feed rows from an archive table of ``file_name`` and whole-file ``content``."""
    text = F.regexp_replace("content", r"^\uFEFF", "")
    rows = archive.select(
        "*", _column_positions(F.regexp_extract(text, _ROW_PATTERN, 0))
    ).select("file_name", "layout", F.posexplode(_rows(text)).alias("row_no", "row"))
    return _extract_values(repartition_if_few_files(rows, archive))


def read_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read files as ``text`` chunks of LF-terminated lines, one per Arrow batch and file split."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            file_ids = batch["file_name"].dictionary_encode().indices
            boundaries = (
                np.flatnonzero(np.diff(file_ids) | np.diff(batch["range_start"])) + 1
            )
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                lines = pa.ListArray.from_arrays([start, end], batch["line"])
                chunk = batch[start : start + 1].drop_columns("line")
                chunk = chunk.append_column("chunk_no", pa.array([batch_index]))
                yield chunk.append_column("text", pc.binary_join(lines, b"\n"))

    return (
        spark.read.text(location, lineSep="\n")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.col("value").cast("binary"),
        )
        .toDF("file_name", "range_start", "line")
        .mapInArrow(
            build_chunks,
            "file_name string, range_start bigint, chunk_no bigint, text binary",
        )
        .withColumns(
            {
                "file_name": decode_path(F.col("file_name")),
                "text": F.concat(F.col("text").cast("string"), F.lit("\n")),
            }
        )
    )


def _rows(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ROW_PATTERN), 0)


def _split_chunk_rows(in_quotes: Column) -> Column:
    """Split a chunk into rows, prepending an opening quote if it starts inside a quoted field."""
    return _rows(
        F.when(in_quotes, F.concat(F.lit('"'), "text")).otherwise(F.col("text"))
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state, first row number, row count and boundary rows."""

    def summarize_rows(rows_col: str) -> Column:
        last_row = F.try_element_at(rows_col, F.lit(-1))
        # The last row includes the chunk's trailing line feed only if a quote is still open.
        ends_in_quotes = (
            F.coalesce(last_row.endswith("\n"), F.lit(False))
            .cast("int")
            .alias("ends_open")
        )
        boundary_rows = F.get(rows_col, 0).alias("first"), last_row.alias("last")
        return F.struct(
            F.size(rows_col).alias("size"), ends_in_quotes, *boundary_rows
        ).alias(rows_col)

    summaries = chunks.withColumns(
        {
            "plain": _split_chunk_rows(F.lit(False)),
            "quoted": _split_chunk_rows(F.lit(True)),
        }
    ).select(*_CHUNK_KEYS, summarize_rows("plain"), summarize_rows("quoted"))

    # A chunk preserves the quote state, flips it, or resets it to a fixed value. Its initial state
    # is therefore the value of the last preceding reset, toggled once for each flip since then.
    file_window = Window.partitionBy("file_name").orderBy(*_CHUNK_KEYS[1:])
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    plain_end_state = F.col("plain.ends_open")
    quoted_end_state = F.col("quoted.ends_open")
    last_reset = F.last(
        F.when(plain_end_state == quoted_end_state, plain_end_state + F.col("flips")),
        ignorenulls=True,
    )
    in_quotes = F.col("in_quotes")
    return (
        summaries.withColumn(
            "flips", sum_preceding((plain_end_state > quoted_end_state).cast("int"))
        )
        .withColumn("settled", F.coalesce(last_reset.over(preceding_window), F.lit(0)))
        .withColumn("in_quotes", (F.col("settled") + F.col("flips")) % 2 == 1)
        .withColumn(
            "actual", F.when(in_quotes, F.col("quoted")).otherwise(F.col("plain"))
        )
        .withColumn(
            "rows_before", sum_preceding(F.col("actual.size") - in_quotes.cast("int"))
        )
        .withColumn("first_row_no", F.col("rows_before") - in_quotes.cast("int"))
        .select(*_CHUNK_KEYS, "in_quotes", "first_row_no", "actual.*")
    )


def _merge_boundary_rows(chunk_offsets: DataFrame) -> DataFrame:
    """Return the first and last row of each chunk, reassembling rows that span chunks."""
    first_fragment = F.substr("first", F.col("in_quotes").cast("int") + 1)
    boundary_fragments = F.array(
        F.struct(F.col("first_row_no").alias("row_no"), first_fragment.alias("piece")),
        F.struct(
            (F.col("first_row_no") + F.col("size") - 1).alias("row_no"),
            F.col("last").alias("piece"),
        ),
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(*_CHUNK_KEYS[1:], "piece"))
    )["piece"]
    return (
        chunk_offsets.select(
            *_CHUNK_KEYS, F.inline(F.slice(boundary_fragments, 1, F.col("size")))
        )
        .groupBy("file_name", "row_no")
        .agg(F.array_join(sorted_fragments, "").alias("row"))
    )


def _extract_inner_rows(chunks: DataFrame, chunk_offsets: DataFrame) -> DataFrame:
    return (
        chunks.join(chunk_offsets, _CHUNK_KEYS)
        .select(
            "*",
            F.posexplode(_split_chunk_rows(F.col("in_quotes"))).alias("place", "row"),
        )
        .filter(F.col("place").between(1, F.col("size") - 2))
        .select(
            "file_name", (F.col("first_row_no") + F.col("place")).alias("row_no"), "row"
        )
    )


def _fields(row: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), row), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    pattern = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _column_positions(header_row: Column) -> Column:
    """Return each column's 0-based index: the last occurrence if duplicated, null if missing."""
    headers = F.transform(_fields(header_row), _unquote)

    def find_last_index(header: str) -> Column:
        reverse_position = F.nullif(
            F.array_position(F.reverse(headers), header), F.lit(0)
        )
        return (F.size(headers) - reverse_position).cast("int")

    positions = (
        find_last_index(header).alias(name) for name, header in FEED_HEADERS.items()
    )
    return F.struct(*positions).alias("layout")


def _extract_values(rows: DataFrame) -> DataFrame:
    value_cols = [
        F.nullif(_unquote(F.get("fields", F.col("layout")[name])), F.lit("")).alias(
            name
        )
        for name in FEED_HEADERS
    ]
    return (
        rows.filter(F.col("row_no") > 0)
        .withColumn("fields", with_pushdown_barrier(_fields(F.col("row"))))
        .select("file_name", F.col("row_no").cast("bigint"), *value_cols)
    )
