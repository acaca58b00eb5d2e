"""Top-k, exact percentiles and fixed-size samples per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.operators.ordered import RunningSum, GroupSum, with_window_measures


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle (for ``k`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows
    per group, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return the ``size``, ``mean`` and named nearest-rank percentiles of ``value_col`` per group.

    Uses value frequencies, so a group's values are never collected into a single task.
    """
    frequency = F.col("count")
    cumulative = with_window_measures(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        reached=RunningSum(frequency),
        size=GroupSum(frequency),
    )
    percentiles = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    mean = F.sum(F.col(value_col).cast("double") * frequency) / F.sum(frequency)
    return cumulative.groupBy(*keys).agg(
        F.sum(frequency).alias("size"), mean.alias("mean"), *percentiles
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per group and ``pct``, with the group ``size`` and estimated ``value_col``.

    Each task shuffles one small sketch per group. Every estimate is an actual value from the
    group, and its rank is off by at most ``rank_error`` times the group size.
    """
    fractions = [percent / 100 for percent in percents]
    summaries = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.percentile_approx(value_col, fractions, round(1 / rank_error)).alias(
            value_col
        ),
    )
    return summaries.withColumn("pct", F.lit(list(percents))).select(
        *keys, "size", F.inline(F.arrays_zip("pct", value_col))
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group, adding ``sample_no`` and ``weight``.

    Selects the rows with the smallest hash of ``id_col``. That column must be unique even for
    duplicate rows, so they are sampled independently and the result does not depend on
    partitioning. Each task shuffles only its top ``size`` rows and a count for each group.
    """
    sample_hash = F.xxhash64(F.lit(seed), id_col)
    sampled = top_k(df, keys, [sample_hash, F.col(id_col)], size, "sample_no")

    group_key = F.struct(*keys).alias("_group")
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = df.groupBy(*keys).agg(weight.alias("weight")).select(group_key, "weight")
    return sampled.select("*", group_key).join(weights, "_group").drop("_group")
