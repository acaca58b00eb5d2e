"""Gap detection for integer sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.operators.ordered import PreviousNonNull, with_window_measures

_WORD_BITS = 64


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def find_sequence_gaps(df: DataFrame, number: Column) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap in the non-negative ``number`` values.

    Values are packed into 64-bit bitmaps before the shuffle, so a dense sequence is sorted at
    1/64 of its size and duplicates add no cost.
    """
    offset = number % _WORD_BITS
    bitmaps = df.groupBy((number - offset).alias("base")).agg(
        F.bit_or(_bit_mask(offset)).alias("bits")
    )
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
        lambda pos: F.getbit("bits", pos) == 1,
    )
    with_previous = with_window_measures(
        bitmaps.withColumn("highest", F.col("base") + F.array_max(offsets)),
        [],
        ["base"],
        below=PreviousNonNull(F.col("highest")),
    )
    is_contiguous = (F.bit_count("bits") == _WORD_BITS) & F.col("below").eqNullSafe(
        F.col("base") - 1
    )
    adjacent_pairs = (
        with_previous.filter(~is_contiguous)
        .withColumn("present", F.transform(offsets, lambda pos: F.col("base") + pos))
        .withColumn("preceding", F.array_prepend("present", F.col("below")))
        .select(F.inline(F.arrays_zip("preceding", "present")))
    )
    return adjacent_pairs.filter(F.col("present") > F.col("preceding") + 1).select(
        (F.col("preceding") + 1).alias("gap_start"),
        (F.col("present") - 1).alias("gap_end"),
    )
