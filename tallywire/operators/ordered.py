"""Window calculations over groups too large for one task.

A Spark window sorts each group in a single task, which fails for a hot key or a global ordering.
:func:`with_window_measures` instead range-partitions the rows, applies the window within each
range, and corrects the few groups that span a boundary using one carry value per range.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywire.session import shuffle_partitions
from tallywire.storage.scratch import materialize

_RANGE_COL = "_range"
_GROUP_COL = "_group"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A window calculation over ``value`` that can be split across range partitions."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return a group's partial aggregate within one range, for use by other ranges."""

    @abstractmethod
    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        """Return a range's carry value, computed from the group's partial aggregates."""

    @abstractmethod
    def result(self, window: WindowSpec, carry: Column) -> Column:
        """Return a row's result, combining its own range with the carry value, if any."""


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value within the group, including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(range_window))

    def result(self, window: WindowSpec, carry: Column) -> Column:
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(self.value).over(running_frame) + F.coalesce(carry, F.lit(0))


class GroupSum(WindowMeasure):
    """The sum over the whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(range_window))

    def result(self, window: WindowSpec, carry: Column) -> Column:
        return F.coalesce(carry, F.sum(self.value).over(_unbounded_frame(window)))


class PreviousNonNull(WindowMeasure):
    """The last non-null value before the current row in its group."""

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(_preceding_frame(range_window))

    def result(self, window: WindowSpec, carry: Column) -> Column:
        return F.coalesce(
            F.last(self.value, ignorenulls=True).over(_preceding_frame(window)), carry
        )


class PrecedingMin(WindowMeasure):
    """The minimum value before the current row in its group."""

    def summary(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        return F.min(summary).over(_preceding_frame(range_window))

    def result(self, window: WindowSpec, carry: Column) -> Column:
        return F.least(F.min(self.value).over(_preceding_frame(window)), carry)


class Lead(WindowMeasure):
    """The value of the next row in the group."""

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carried(self, summary: Column, range_window: WindowSpec) -> Column:
        return F.lead(summary).over(range_window)

    def result(self, window: WindowSpec, carry: Column) -> Column:
        has_next = F.lead(F.lit(True)).over(window)
        return F.when(has_next, F.lead(self.value).over(window)).otherwise(carry)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    With no keys, all rows form one group. Nulls sort first. Rows with equal keys and sort values
    cannot be split across partitions, so ``order_by`` should end with a nearly unique column.
    """
    # Range boundaries are randomly sampled. Materialize so that a retry cannot change them.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {_RANGE_COL: F.spark_partition_id(), _GROUP_COL: F.lit(0)}
        )
    )
    group_key = F.struct(*keys) if keys else F.col(_GROUP_COL)
    carry_values = _compute_carry_values(
        partitioned.withColumn(_GROUP_COL, group_key), bool(keys), order_by, measures
    )

    window = Window.partitionBy(_RANGE_COL, *keys).orderBy(*order_by)
    result_cols = [
        measure.result(window, F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return (
        partitioned.repartitionById(shuffle_partitions(df.sparkSession), _RANGE_COL)
        .withColumn(_GROUP_COL, group_key)
        .join(F.broadcast(carry_values), [_RANGE_COL, _GROUP_COL], "left")
        .select(*df.columns, *result_cols)
    )


def _compute_carry_values(
    df: DataFrame,
    has_keys: bool,
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute the carry values for each range.

    Returns at most two rows per range, since only its first and last groups can span a boundary.
    """
    if has_keys:
        boundary_groups = (
            df.groupBy(_RANGE_COL)
            .agg(F.array(F.min(_GROUP_COL), F.max(_GROUP_COL)).alias(_GROUP_COL))
            .withColumn(_GROUP_COL, F.explode(_GROUP_COL))
        )
        df = df.join(
            F.broadcast(boundary_groups), [_RANGE_COL, _GROUP_COL], "left_semi"
        )
    summaries = df.groupBy(_RANGE_COL, _GROUP_COL).agg(
        *(
            measure.summary(F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    range_window = Window.partitionBy(_GROUP_COL).orderBy(_RANGE_COL)
    carry_cols = [
        measure.carried(F.col(name), range_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    return summaries.select(_RANGE_COL, _GROUP_COL, *carry_cols)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to its key's latest version at or before its time, as struct ``output_col``.

    Both inputs must have ``key``, ``time_col`` and ``tiebreak_col``. Ties on time are resolved by
    the highest tiebreak value, and a version with a null time is valid from the start. The inputs
    are unioned and sorted together, so a row is never paired with more than one version.
    """
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        versions.select(
            key,
            time_col,
            tiebreak_col,
            F.lit(False).alias("_is_row"),
            F.struct("*").alias("_version"),
        ),
        allowMissingColumns=True,
    )
    matched = with_window_measures(
        timeline,
        [key],
        [time_col, "_is_row", tiebreak_col],
        **{output_col: PreviousNonNull(F.col("_version"))},
    )
    return matched.filter("_is_row").select(*df.columns, output_col)
