"""Incremental refresh of the daily report's partitions from new and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.money import DEBIT_TOTAL_TYPE, reported_revenue
from tallywire.plans.charges import (
    roll_up_totals,
    label_pay_types,
    parse_timed_charges,
    aggregate_charges,
)
from tallywire.sinks.files import replace_partitions
from tallywire.storage.filesystem import join_path
from tallywire.storage.tables import StoredTable

_TOTALS_SCHEMA = (
    f"event_day date, paytype_515 int, record_count bigint, debit {DEBIT_TOTAL_TYPE}"
)
_REPORT_SCHEMA = (
    "pay_type string, record_count bigint, revenue double, load string, event_day date"
)


class DailyReport:
    """Record count and revenue per day and pay type, partitioned by day.

    The unrounded totals of every load are stored alongside the report, so a refresh reads only
    the new records and still produces the same result as a full rebuild.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._loads = StoredTable(
            spark, join_path(location, "loads"), f"{_TOTALS_SCHEMA}, load string"
        )

    def refresh(self, records: DataFrame, pay_types: DataFrame, load: str) -> None:
        """Append the named load idempotently and overwrite the affected day partitions."""
        load_totals = aggregate_charges(
            parse_timed_charges(records), "event_day", "paytype_515"
        )
        self._loads.append(load_totals.withColumn("load", F.lit(load)), tag=load)

        totals = self._loads.read()
        affected_days = totals.filter(F.col("load") == load).select("event_day")
        affected_totals = label_pay_types(
            totals.join(affected_days, "event_day", "left_semi"), pay_types
        )
        daily_metrics = roll_up_totals(affected_totals, "event_day", "pay_type").select(
            "pay_type",
            "record_count",
            reported_revenue(F.col("debit")).cast("double").alias("revenue"),
            F.lit(load).alias("load"),
            "event_day",
        )
        partitioned_by_day = daily_metrics.repartition(
            self.spark.sparkContext.defaultParallelism, "event_day"
        )
        replace_partitions(
            partitioned_by_day, self.location, "report", divided_by="event_day"
        )

    def read(self) -> DataFrame:
        """Read the report. ``load`` identifies the refresh that last wrote the row's partition."""
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(
            join_path(self.location, "report")
        )
