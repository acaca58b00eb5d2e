"""Profile the charging columns to detect empty, constant, skewed or oversized fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.sources.tables import CHARGING_FIELDS


def _cast_to_string(name: str, dtype: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    value = F.col(name) + 0.0 if dtype == "double" else F.col(name)
    return value.cast("string").alias(name)


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency and maximum length.

    The columns are unpivoted so that they share one scan and one pre-aggregated shuffle.
    """
    frequencies = (
        records.select(
            *(_cast_to_string(name, dtype) for name, dtype in CHARGING_FIELDS.items())
        )
        .unpivot([], list(CHARGING_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_rows = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHARGING_FIELDS))).alias("column_name"),
        F.lit(0).alias("count"),
    )
    string_cols = [name for name, dtype in CHARGING_FIELDS.items() if dtype == "string"]
    length = F.when(F.col("column_name").isin(string_cols), F.length("value"))
    is_null = F.col("value").isNull()
    return (
        frequencies.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
            F.max(length).alias("max_length"),
        )
    )
