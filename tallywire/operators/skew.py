"""Utilities for mitigating data skew caused by hot keys or large files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.session import shuffle_partitions
from tallywire.storage.scratch import materialize

SALT_COL = "_salt"

# Upper bounds on the number of hot keys and the number of salt buckets per key.
_MAX_HOT_KEYS = 1000
_MAX_SALT_BUCKETS = 4096


def is_heavy_hitter_candidate(
    df: DataFrame, value: Column, min_support: float
) -> Column:
    """Return a predicate matching all values whose relative frequency exceeds ``min_support``.

    False positives are possible. Runs one pass with a fixed-size sketch per task and collects at
    most ``1 / min_support`` hashes to the driver.
    """
    value_hash = F.xxhash64(value)
    hashes = (
        df.select(value_hash.alias("hash")).freqItems(["hash"], min_support).first()[0]
    )
    return value_hash.isin(hashes)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner sizes ``table`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


class HotKeySalter:
    """Salts the hot keys of ``df`` to distribute them across all shuffle partitions.

    Join the outputs of :meth:`spread` and :meth:`replicate` on the join keys plus ``SALT_COL``.
    Only lookup rows with hot keys are replicated.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_partitions = shuffle_partitions(df.sparkSession)
        # A key is hot if it would fill a quarter of an average partition by itself.
        min_support = 1 / min(4 * num_partitions, _MAX_HOT_KEYS)
        self._is_hot = is_heavy_hitter_candidate(df, F.struct(*keys), min_support)
        # Salts are hash-partitioned, so an even distribution needs several buckets per partition.
        self._salts = min(8 * num_partitions, _MAX_SALT_BUCKETS)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column, hashed from row content and partition ID for hot keys, otherwise 0.

        This distributes duplicate rows across buckets and is stable across task retries.
        """
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt = F.pmod(
            F.hash(*hashable_cols, F.spark_partition_id()), F.lit(self._salts)
        )
        return df.withColumn(SALT_COL, F.when(self._is_hot, salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        max_salt = F.when(self._is_hot, self._salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COL, F.explode(F.sequence(F.lit(0), max_salt)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and remaining rows for separate processing."""
        return df.filter(self._is_hot), df.filter(~self._is_hot)


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its estimated size exceeds the broadcast threshold.

    The planner estimates an aggregate or join at roughly the size of its input. Materializing
    provides accurate size statistics, which may show that the result can be broadcast.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per join key.

    ``lookup_df`` should come from storage or :func:`materialise_if_large`, and is broadcast if
    small enough. Otherwise both sides are shuffled with the hot keys salted. Detecting hot keys
    scans ``df``; if it is expensive to compute, pass ``keys_from``, a cheaper DataFrame with the
    same keys. ``how`` must be inner or any left join type.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salter = HotKeySalter(df if keys_from is None else keys_from, keys)
    return (
        salter.spread(df)
        .join(salter.replicate(lookup_df), [*keys, SALT_COL], how)
        .drop(SALT_COL)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 2000
) -> DataFrame:
    """Inner join two deduplicated DataFrames, either or both of which may have hot keys.

    Each key's cross product is split into a grid of tiles with about ``tile_rows`` rows per side.
    Rows are hashed along their own side's axis and replicated along the other, so only rows that
    match a hot key are replicated. Both inputs are scanned multiple times.
    """
    sides = {"_left_tile": left, "_right_tile": right}
    tile_counts = [
        df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias(axis))
        for axis, df in sides.items()
    ]
    grid_sizes = materialize(tile_counts[0].join(tile_counts[1], list(keys)))

    def assign_tiles(axis: str, other_axis: str) -> DataFrame:
        return (
            lookup_join(sides[axis], grid_sizes, keys, "inner")
            .withColumn(axis, F.pmod(F.xxhash64(*sides[axis].columns), F.col(axis)) + 1)
            .withColumn(other_axis, F.explode(F.sequence(F.lit(1), F.col(other_axis))))
            .repartition(shuffle_partitions(left.sparkSession), *keys, *sides)
        )

    return (
        assign_tiles(*sides)
        .join(assign_tiles(*reversed(sides)), [*keys, *sides])
        .drop(*sides)
    )


def repartition_if_few_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition ``lines`` across all cores if their source ``files`` fit in one wave of tasks.

    With a single wave, the largest file determines parsing time and the input is small enough to
    shuffle. Larger inputs balance across tasks without a shuffle.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores)
        if files.rdd.getNumPartitions() <= num_cores
        else lines
    )
