"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.storage.scratch import materialize

# A materialised result is never recomputed, so its shuffle files can be deleted once it is written.
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Maximum number of 64-bit words in a Bloom filter. Caps the broadcast at 16 MB for any key count.
_BLOOM_FILTER_WORDS = 1 << 20


def materialise(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALISE_CONF}
    for name, value in _MATERIALISE_CONF.items():
        conf.set(name, value)
    try:
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def bloom_prefilter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in the materialised ``table``, without shuffling ``df``.

    Use before a join to avoid shuffling wide rows that cannot match. There are no false negatives,
    but the false positive rate rises as the key count exceeds tens of millions.
    """
    return _apply_bloom_filter(df, table, key, passing=True)


def bloom_anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Anti join, scanning ``df`` twice but shuffling only rows that pass :func:`bloom_prefilter`."""
    false_positives_df = bloom_prefilter(df, table, key).join(table, key, "left_anti")
    return _apply_bloom_filter(df, table, key, passing=False).unionByName(
        false_positives_df
    )


def _apply_bloom_filter(
    df: DataFrame, table: DataFrame, key: str, passing: bool
) -> DataFrame:
    word_index = F.expr(f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}), 58) AS int))"
    )
    filter_df = table.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    is_set = F.coalesce("filter_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return (
        df.join(F.broadcast(filter_df), word_index == F.col("filter_word"), "left")
        .filter(is_set == passing)
        .select(*df.columns)
    )


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def column_type_ddl(df: DataFrame, column: str) -> str:
    """Return the column's data type for use in a DDL schema string."""
    return df.select(column).schema[0].dataType.simpleString()


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(
    packed_df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the :func:`pack_row` struct and add ``result_cols``, replacing same-named columns."""
    result_cols = dict(result_cols or {})
    names_by_lowercase = {name.lower(): name for name in result_cols}
    columns = {
        names_by_lowercase.get(name.lower(), name): F.col("row")[name]
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(value.alias(name) for name, value in (columns | result_cols).items())
    )
