"""Revenue jobs that read from a directory of input tables and write to temporary storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import timestamp_ntz_literal
from tallywire.plans.revenue import reports, series, statements
from tallywire.plans.revenue.enrichment import write_enriched_records
from tallywire.plans.revenue.forecast import forecast_revenue
from tallywire.plans.revenue.refresh import DailyReport
from tallywire.sources.charging_csv import unpack_deliveries
from tallywire.sources.tables import read_table, read_tables, table_location
from tallywire.storage.scratch import scratch_folder


def sms_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the archived CSV files into the 16 charging columns."""
    return unpack_deliveries(read_table(spark, data_dir, "sms_csv_files"))


def sms_records_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched records partitioned by day and return their time, revenue and pay type."""
    records, pay_types = read_tables(spark, data_dir, "sms_records", "pay_types")
    return write_enriched_records(records, pay_types, scratch_folder(spark)).select(
        "cdr_id_1",
        "cdr_sub_id_2",
        "paytype_515",
        "event_time",
        "revenue_toman",
        "pay_type",
    )


def report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily revenue report and return the published rows."""
    records, pay_types = read_tables(spark, data_dir, "sms_records", "pay_types")
    output_dir = scratch_folder(spark)
    report_name = reports.DAILY_REPORT
    reports.publish_reports(
        reports.aggregate_by_quarter_hour(records), pay_types, output_dir, [report_name]
    )
    return reports.read_report(spark, output_dir, report_name).toDF(
        "date", "daily_revenue_toman"
    )


def report_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three quarter-hour reports and return their joined metrics."""
    records, pay_types = read_tables(spark, data_dir, "sms_records", "pay_types")
    output_dir = scratch_folder(spark)
    report_names = reports.QUARTER_HOUR_REPORTS
    reports.publish_reports(
        reports.aggregate_by_quarter_hour(records), pay_types, output_dir, report_names
    )
    return reports.read_quarter_hour_reports(spark, output_dir)


def revenue_reports_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four reports from the archive and return the quarter-hour metrics."""
    archive_path, pay_types_path = (
        table_location(data_dir, name) for name in ("sms_csv_files", "pay_types")
    )
    output_dir = scratch_folder(spark)
    reports.backfill_reports(spark, archive_path, pay_types_path, output_dir)
    return reports.read_quarter_hour_reports(spark, output_dir)


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Build the daily report as of ``built_at``, refresh it, and flag the overwritten days."""
    records, pay_types = read_tables(spark, data_dir, "sms_records", "pay_types")
    in_initial_load = F.col("file_time") < timestamp_ntz_literal(built_at)
    report = DailyReport(spark, scratch_folder(spark))
    report.refresh(records.filter(in_initial_load), pay_types, load="build")
    report.refresh(records.filter(~in_initial_load), pay_types, load="refresh")
    is_refreshed = (F.col("load") == "refresh").alias("refreshed")
    return report.read().select(
        "event_day", "pay_type", "record_count", "revenue", is_refreshed
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, day and pay type, with subtotals and a grand total."""
    return statements.build_revenue_rollup(
        *read_tables(spark, data_dir, "sms_records", "pay_types")
    )


def revenue_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of records, senders and revenue by business entity, roaming state and service."""
    return statements.build_segment_cube(read_table(spark, data_dir, "sms_records"))


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue restatements caused by late-arriving records."""
    return statements.compute_restatements(read_table(spark, data_dir, "sms_records"))


def network_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traffic and settlement balances between networks."""
    return statements.build_traffic_matrix(read_table(spark, data_dir, "sms_records"))


def quarter_hour_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the quarter-hour revenue series so that outages are visible on a chart."""
    return series.densify_quarter_hours(
        *read_tables(spark, data_dir, "sms_records", "pay_types")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue per pay type with its recent history."""
    return series.compute_daily_trend(
        *read_tables(spark, data_dir, "sms_records", "pay_types")
    )


def busy_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business entity's daily busy hour, for capacity planning."""
    return series.find_busy_hours(read_table(spark, data_dir, "sms_records"))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous hours that indicate an outage or surge."""
    return series.find_anomalous_hours(read_table(spark, data_dir, "sms_records"))


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Return hourly forecast and actual revenue for the week beginning at ``start``."""
    return forecast_revenue(read_table(spark, data_dir, "sms_records"), start)
