"""Telemetry topic source, backed by Kafka or a directory."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import to_utc_ntz
from tallywire.sources.tables import stream_parquet


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port[,host:port]/topic`` into ``(brokers, topic)``.

    Returns None if ``location`` is not a Kafka URL.
    """
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, not {location!r}.")
    return url.netloc, topic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``telemetry_messages`` schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("ts"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_topic(spark: SparkSession, location: str) -> DataFrame:
    """Stream all messages from a Kafka topic or from a directory of its Parquet dumps."""
    address = parse_kafka_address(location)
    if address is None:
        return stream_parquet(spark, location, "telemetry_messages")
    brokers, topic = address
    return from_kafka_records(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
