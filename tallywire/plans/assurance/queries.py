"""Run assurance jobs on a directory of input tables. All writes go to scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import timestamp_ntz_literal
from tallywire.plans.assurance import deliveries, rating, refunds
from tallywire.plans.assurance.attribution import predict_pay_types
from tallywire.plans.assurance.ledger import Ledger
from tallywire.plans.assurance.profile import profile_columns
from tallywire.plans.assurance.quarantine import quarantine_invalid_records
from tallywire.sources.tables import read_table, read_tables
from tallywire.storage.scratch import scratch_folder


def sms_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and invalid records separately; return the invalid ones with their reasons."""
    records, pay_types = read_tables(spark, data_dir, "sms_records", "pay_types")
    result = quarantine_invalid_records(
        records, pay_types, scratch_folder(spark), scratch_folder(spark)
    )
    return result.quarantined.select(
        "source_file",
        "cdr_id_1",
        "cdr_sub_id_2",
        "record_date",
        "paytype_515",
        "reason",
    )


def sms_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and length of each charging column."""
    return profile_columns(read_table(spark, data_dir, "sms_records"))


def sms_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each source file."""
    return deliveries.audit_files(read_table(spark, data_dir, "sms_records"))


def report_completeness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undelivered records and revenue at each wait time, to help choose a report cutoff."""
    return deliveries.completeness_curve(read_table(spark, data_dir, "sms_records"))


def sms_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 2, 26),
) -> DataFrame:
    """Merge two incremental loads, split by delivery time, into a new ledger and return it."""
    records = read_table(spark, data_dir, "sms_records")
    is_first_load = F.col("file_time") < timestamp_ntz_literal(second_load_from)
    ledger = Ledger(spark, scratch_folder(spark))
    ledger.merge(records.filter(is_first_load), load="first")
    ledger.merge(records.filter(~is_first_load), load="second")
    return ledger.read()


def duplicate_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily record count and revenue attributable to duplicate deliveries."""
    return deliveries.summarise_duplicates_by_day(
        read_table(spark, data_dir, "sms_records")
    )


def split_messages_reassemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multipart messages with their total charge and missing segment count."""
    return deliveries.reassemble_messages(read_table(spark, data_dir, "sms_records"))


def record_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the message number sequence, which may indicate lost revenue."""
    return deliveries.find_message_number_gaps(
        read_table(spark, data_dir, "sms_records")
    )


def pay_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by code, flagging codes that reports leave unlabelled or count repeatedly."""
    return rating.reconcile_pay_types(
        *read_tables(spark, data_dir, "sms_records", "pay_types")
    )


def misrated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that differ from the most frequent price for their tariff."""
    return rating.find_misrated(read_table(spark, data_dir, "sms_records"))


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds with no prior charge of the same amount, a sign of leakage or lost records."""
    return refunds.find_unbacked_refunds(read_table(spark, data_dir, "sms_records"))


def refund_charge_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to charges one-to-one, so that double refunds are flagged as unbacked."""
    return refunds.match_refunds_to_charges(read_table(spark, data_dir, "sms_records"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 records per day and pay-type code for manual billing audits."""
    return rating.draw_audit_sample(read_table(spark, data_dir, "sms_records"))


def pay_type_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Predict the pay type of records with no code or an event time at or after ``cutoff``."""
    return predict_pay_types(read_table(spark, data_dir, "sms_records"), cutoff)
