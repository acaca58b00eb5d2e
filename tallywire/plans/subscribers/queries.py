"""Subscriber job entry points. Jobs read from ``data_dir`` and write only to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywire.plans.subscribers import activity, graph, habits, spend
from tallywire.plans.subscribers.churn import score_churn
from tallywire.plans.subscribers.fraud import score_fraud
from tallywire.plans.subscribers.segments import segment_senders
from tallywire.sources.tables import read_table
from tallywire.storage.scratch import scratch_folder


def sender_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's monthly usage, charges and refunds."""
    return spend.build_monthly_statements(read_table(spark, data_dir, "sms_records"))


def top_senders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by revenue for each day."""
    return spend.find_top_senders(read_table(spark, data_dir, "sms_records"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders by spend, with their cumulative share of revenue."""
    return spend.compute_spend_concentration(read_table(spark, data_dir, "sms_records"))


def sender_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for weekly cohorts of new senders."""
    return spend.build_retention_cohorts(read_table(spark, data_dir, "sms_records"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily spend percentiles per pay type, for bundle design."""
    return spend.estimate_daily_spend_percentiles(
        read_table(spark, data_dir, "sms_records")
    )


def sender_pay_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's history of pay type changes."""
    return habits.build_pay_type_history(read_table(spark, data_dir, "sms_records"))


def bulk_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with a burst of 30 or more records in ten minutes."""
    return habits.find_largest_bursts(read_table(spark, data_dir, "sms_records"))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of messages answered within an hour and the median reply time."""
    return habits.compute_daily_reply_stats(read_table(spark, data_dir, "sms_records"))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active senders from stored daily sketches."""
    records = read_table(spark, data_dir, "sms_records")
    return activity.estimate_active_senders(
        activity.write_daily_sketches(records, scratch_folder(spark))
    )


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual contact graph."""
    return graph.find_contact_components(read_table(spark, data_dir, "sms_records"))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriber communities, such as families and teams."""
    return graph.close_circles(read_table(spark, data_dir, "sms_records"))


def subscriber_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score subscribers by PageRank to identify those whose churn would have the most impact."""
    return graph.compute_influence(read_table(spark, data_dir, "sms_records"))


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into six behavioural segments."""
    return segment_senders(read_table(spark, data_dir, "sms_records"))


def sender_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 11)
) -> DataFrame:
    """Predict each recently active sender's churn probability for the week starting ``cutoff``."""
    return score_churn(read_table(spark, data_dir, "sms_records"), cutoff)


def sender_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score senders for spam, gateway abuse and premium-number fraud."""
    return score_fraud(read_table(spark, data_dir, "sms_records"))
