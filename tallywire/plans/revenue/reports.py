"""Build, publish and read the four revenue reports.

All four derive from one aggregate: unrounded totals per quarter hour and pay-type code. Its size
scales with the date range rather than record volume, so each report can be a single file.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import DAY, QUARTER_HOUR, floor_time, format_time
from tallywire.functions.money import reported_revenue
from tallywire.plans.charges import parse_charges, label_pay_types, parse_timed_charges
from tallywire.session import run_together
from tallywire.sinks.files import replace_parquet, write_headed_csv
from tallywire.sources.charging_csv import (
    read_deliveries,
    read_headed_csv,
    read_pay_types,
)
from tallywire.storage.filesystem import join_path
from tallywire.storage.scratch import materialize, scratch_scope

DAILY_REPORT = "report1_daily"

# Maps each report's directory name to its ordered CSV headers and their source columns.
REPORTS = {
    DAILY_REPORT: {"Date": "window_label", "Daily_Revenue_Toman": "revenue"},
    "report2_revenue": {
        "RECORD_DATE": "window_label",
        "Pay type": "pay_type",
        "revenue": "revenue",
    },
    "report3_minmax": {
        "RECORD_DATE": "window_label",
        "Pay type": "pay_type",
        "max_revenue": "max_revenue",
        "min_revenue": "min_revenue",
    },
    "report4_full": {
        "RECORD_DATE": "window_label",
        "Pay type": "pay_type",
        "Record_Count": "record_count",
        "revenue": "revenue",
    },
}
QUARTER_HOUR_REPORTS = tuple(name for name in REPORTS if name != DAILY_REPORT)

# Datetime formats for the start of daily and quarter-hour report windows.
DAY_LABEL_FORMAT = "yyyy/MM/dd"
QUARTER_HOUR_LABEL_FORMAT = "HH:mm:ss yyyy/MM/dd"

UNTIMED_FOLDER = "untimed_records"

_REPORT_COLUMN_TYPES = {
    "window_label": "string",
    "pay_type": "string",
    "record_count": "bigint",
    "revenue": "double",
    "max_revenue": "double",
    "min_revenue": "double",
}


def aggregate_by_quarter_hour(records: DataFrame) -> DataFrame:
    """Compute the base aggregate for all reports from a batch or streaming DataFrame."""
    return _aggregate(
        parse_timed_charges(records), F.window("event_time", "15 minutes")["start"]
    )


def _aggregate(
    charges: DataFrame, window_start: Column, *extra_keys: Column
) -> DataFrame:
    return charges.groupBy(
        window_start.alias("window_start"), "paytype_515", *extra_keys
    ).agg(
        F.count("*").alias("record_count"),
        F.sum("debit").alias("debit"),
        F.max("debit").alias("max_debit"),
        F.min("debit").alias("min_debit"),
    )


def aggregate_with_untimed(records: DataFrame) -> DataFrame:
    """Like :func:`aggregate_by_quarter_hour`, plus one group per ``untimed`` record, in one pass."""
    untimed = F.when(F.col("event_time").isNull(), F.struct(*records.columns)).alias(
        "untimed"
    )
    # Unlike ``window``, flooring keeps rows with a null event time.
    return _aggregate(
        parse_charges(records), floor_time(F.col("event_time"), QUARTER_HOUR), untimed
    )


def split_totals_and_untimed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the totals and the distinct records with invalid timestamps, counted in ``copies``."""
    aggregated = materialize(aggregate_with_untimed(records))
    has_timestamp = F.col("window_start").isNotNull()
    untimed = aggregated.filter(~has_timestamp).select(
        "untimed.*", F.col("record_count").alias("copies")
    )
    return aggregated.filter(has_timestamp).drop("untimed"), untimed


def merge_totals(totals: DataFrame, key: str = "paytype_515") -> DataFrame:
    """Merge partial aggregates into one row per quarter hour and ``key``."""
    return totals.groupBy("window_start", key).agg(
        F.sum("record_count").alias("record_count"),
        F.sum("debit").alias("debit"),
        F.max("max_debit").alias("max_debit"),
        F.min("min_debit").alias("min_debit"),
    )


def _aggregate_by_label(totals: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Merge totals for codes that share a label. A code listed twice is counted twice."""
    return merge_totals(label_pay_types(totals, pay_types), "pay_type")


def _compute_daily_metrics(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy(floor_time(F.col("window_start"), DAY).alias("window_start"))
        .agg(reported_revenue(F.sum("debit")).alias("revenue"))
        .repartition(1)
        .sortWithinPartitions("window_start")
        .withColumn(
            "window_label", format_time(F.col("window_start"), DAY_LABEL_FORMAT)
        )
    )


def _compute_quarter_hour_metrics(labelled: DataFrame) -> DataFrame:
    sorted_totals = labelled.repartition(1).sortWithinPartitions(
        "window_start", "pay_type"
    )
    return sorted_totals.withColumns(
        {
            "window_label": format_time(
                F.col("window_start"), QUARTER_HOUR_LABEL_FORMAT
            ),
            "revenue": reported_revenue(F.col("debit")),
            "max_revenue": reported_revenue(F.col("max_debit")),
            "min_revenue": reported_revenue(F.col("min_debit")),
        }
    )


def publish_reports(
    totals: DataFrame,
    pay_types: DataFrame,
    folder: str,
    report_names: Sequence[str] = tuple(REPORTS),
) -> None:
    """Overwrite each named report under ``folder`` as one time-ordered CSV file with a header.

    Only aggregated rows are shuffled to the task that writes a file. Coalescing instead would make
    that task aggregate every shuffle partition itself, with a hash table for each.
    """
    spark = totals.sparkSession

    def write_report(labelled: DataFrame, name: str) -> None:
        compute_metrics = (
            _compute_daily_metrics
            if name == DAILY_REPORT
            else _compute_quarter_hour_metrics
        )
        columns = [
            F.col(col_name).alias(header) for header, col_name in REPORTS[name].items()
        ]
        write_headed_csv(
            compute_metrics(labelled).select(*columns),
            join_path(folder, name),
            "overwrite",
        )

    with scratch_scope(spark):
        # Materialize the expensive aggregation first so existing reports stay intact if it fails.
        labelled = materialize(_aggregate_by_label(totals, pay_types))
        run_together(
            spark, *(partial(write_report, labelled, name) for name in report_names)
        )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published report, using internal column names in place of the CSV headers."""
    schema = ", ".join(
        f"{col_name} {_REPORT_COLUMN_TYPES[col_name]}"
        for col_name in REPORTS[name].values()
    )
    return read_headed_csv(spark, join_path(folder, name), schema)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Union all four published reports, with a ``report`` column identifying the source."""
    reports = [
        read_report(spark, folder, name).withColumn("report", F.lit(name))
        for name in REPORTS
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return combined.select("report", *_REPORT_COLUMN_TYPES)


def read_quarter_hour_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published quarter-hour metrics, joined on window and pay type."""
    key = F.struct(F.col("window_label").alias("record_date"), "pay_type")
    full_report, minmax_report = (
        read_report(spark, folder, name).withColumn("key", key)
        for name in ("report4_full", "report3_minmax")
    )
    return full_report.join(minmax_report, "key").select(
        "key.*", "record_count", "revenue", "max_revenue", "min_revenue"
    )


def backfill_reports(
    spark: SparkSession, archive: str, pay_types: str, reports: str
) -> None:
    """Rebuild all four reports from an archive of raw charging files.

    Records without a valid timestamp are quarantined in ``untimed_records`` alongside the reports,
    with their source file name. They form separate groups in the same aggregation, so the archive
    is parsed only once.
    """
    with scratch_scope(spark):
        totals, untimed = split_totals_and_untimed(read_deliveries(spark, archive))
        replace_parquet(untimed, reports, UNTIMED_FOLDER)
        publish_reports(totals, read_pay_types(spark, pay_types), reports)
