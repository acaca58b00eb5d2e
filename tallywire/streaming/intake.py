"""Ingestion of raw charging files into the records table read by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.sources.charging_csv import stream_deliveries
from tallywire.sources.tables import CHARGING_FIELDS, read_parquet
from tallywire.streaming.job import StreamJob, Writers


class DeliveryIngestion(StreamJob):
    """Appends each delivered file to the ``records`` directory exactly once, without a shuffle.

    Spark's file sink keeps a metadata log of committed files in that directory. Batch and streaming
    readers use the log, so they never see partial or duplicate output from retried batches.
    """

    reads_small_files = True

    def __init__(self, spark: SparkSession, state_dir: str, records: str):
        super().__init__(spark, state_dir)
        self.records = records

    def writers(self, raw_records: DataFrame) -> Writers:
        source_file = raw_records["file_name"].alias("source_file")
        df = raw_records.select(*CHARGING_FIELDS, source_file, "file_time")
        return {
            "records": df.writeStream.format("parquet").option("path", self.records)
        }


def ingest_deliveries(
    spark: SparkSession,
    deliveries: str,
    records: str,
    state: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest charging CSV files from a landing directory into the ``sms_records`` table."""
    stream = stream_deliveries(spark, deliveries, files_per_batch)
    DeliveryIngestion(spark, state, records).run(stream, every=every)
    return read_parquet(spark, records, "sms_records")
