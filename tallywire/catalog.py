"""Registry of the queries that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywire.plans.assurance import queries as assurance
from tallywire.plans.directory import queries as directory
from tallywire.plans.lookups import queries as lookups
from tallywire.plans.revenue import queries as revenue
from tallywire.plans.subscribers import queries as subscribers
from tallywire.plans.telemetry import queries as telemetry
from tallywire.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        revenue,
        assurance,
        subscribers,
        directory,
        lookups,
        telemetry,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
