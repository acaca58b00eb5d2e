"""Telemetry topic sink, backed by Kafka or a directory."""

import socket
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.sources.topics import parse_kafka_address
from tallywire.storage.filesystem import join_path, make_folder

_CONNECT_TIMEOUT_SECONDS = 5


def is_reachable(spark: SparkSession, destination: str) -> bool:
    """Return whether any Kafka broker accepts a connection, or the directory can be created."""
    address = parse_kafka_address(destination)
    if address is None:
        with suppress(OSError):
            make_folder(spark, destination)
            return True
        return False
    for broker in address[0].split(","):
        host, _, port = broker.rpartition(":")
        with suppress(OSError), socket.create_connection(
            (host, port), _CONNECT_TIMEOUT_SECONDS
        ):
            return True
    return False


def publish(messages: DataFrame, destination: str | None, part: str) -> None:
    """Publish each row's ``message`` without a key. Do nothing if ``destination`` is None.

    A directory sink overwrites the subdirectory ``part`` with one message per line, so
    republishing is idempotent. Kafka delivery is at-least-once.
    """
    if destination is None:
        return
    writer = messages.select(F.col("message").alias("value")).write
    address = parse_kafka_address(destination)
    if address is None:
        writer.mode("overwrite").text(join_path(destination, part))
    else:
        brokers, topic = address
        writer.option("kafka.bootstrap.servers", brokers).save(
            format="kafka", topic=topic
        )


def read_published(spark: SparkSession, topic_dir: str, schema: str) -> DataFrame:
    """Read the JSON messages published to a directory."""
    return spark.read.json(topic_dir, schema, recursiveFileLookup=True)
