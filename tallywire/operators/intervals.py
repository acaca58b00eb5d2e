"""Operators on time intervals, measured in whole seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import DAY, period_number


def split_by_day(
    df: DataFrame, seconds_col: str, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``day_no`` as a window partition key, to spread hot keys across days.

    A window that looks back or ahead needs rows across the day boundary. These are duplicated
    into the adjacent day with ``is_own_day`` set to false; drop them after applying the window.
    """
    time = F.col(seconds_col)
    days = F.sequence(
        period_number(time - look_ahead, DAY), period_number(time + look_back, DAY)
    )
    return df.withColumn("day_no", F.explode(days)).withColumn(
        "is_own_day", F.col("day_no") == period_number(time, DAY)
    )
