"""SparkSession helpers for the jobs. Library results do not depend on these session settings."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or graph step generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tallywire",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point ``s3a://`` paths at an S3-compatible store.

    Credentials are resolved by Hadoop's provider chain, so they never pass through this library.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that Spark cannot coalesce later.

    Uses ``spark.sql.shuffle.partitions``, or one partition per core if it is unset in local mode.
    """
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark):
        return int(
            spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
        )
    return int(spark.conf.get(config_key))


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    Actions inherit the caller's job group and scratch scope. Exceptions propagate to the caller.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
