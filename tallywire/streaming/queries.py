"""Run streaming jobs over all available input in a data directory, using temporary state."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.sources.tables import read_table, stream_table
from tallywire.storage.scratch import scratch_folder
from tallywire.streaming.directory import FailedLookupPostJoin, LookupDemand
from tallywire.streaming.revenue import SlidingRevenue
from tallywire.streaming.senders import SenderSessions


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per pay type over one-hour sliding windows."""
    job = SlidingRevenue(
        spark, scratch_folder(spark), read_table(spark, data_dir, "pay_types")
    )
    job.run(stream_table(spark, data_dir, "sms_records"))
    return job.read()


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by sender and return each session's length and revenue."""
    job = SenderSessions(spark, scratch_folder(spark))
    job.run(stream_table(spark, data_dir, "sms_records"))
    return job.read()


def stream_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup requests by hour and country."""
    job = LookupDemand(
        spark, scratch_folder(spark), read_table(spark, data_dir, "cities")
    )
    job.run(stream_table(spark, data_dir, "lookup_requests"))
    return job.read()


def stream_not_found_then_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed lookups followed by a post for the same city within a day."""
    job = FailedLookupPostJoin(spark, scratch_folder(spark))
    job.run(
        *(stream_table(spark, data_dir, name) for name in ("access_log", "city_posts"))
    )
    return job.read()
