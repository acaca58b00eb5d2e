"""Command-line interface. Each command maps to a library function and takes its arguments."""

import argparse
import inspect
import logging
import signal
import sys
import typing
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallywire.catalog import QUERIES
from tallywire.plans.directory.loading import apply_posts, load_feeds
from tallywire.plans.lookups.resolving import serve_lookups
from tallywire.plans.revenue.reports import backfill_reports
from tallywire.plans.telemetry.messages import publish_log
from tallywire.session import build_session, object_store_settings
from tallywire.sources.tables import stream_parquet
from tallywire.streaming.directory import run_city_updates, sync_directory
from tallywire.streaming.intake import ingest_deliveries
from tallywire.streaming.lookups import run_lookup_service
from tallywire.streaming.reports import run_revenue_reports
from tallywire.streaming.revenue import DeduplicatedRevenue, FinalRevenue
from tallywire.streaming.senders import SenderSessions, SpendAlerts
from tallywire.streaming.telemetry import (
    run_access_stats,
    run_telemetry_monitor,
    run_telemetry_publisher,
)

RECORD_JOBS = {
    "deduplicated-revenue": DeduplicatedRevenue,
    "final-revenue": FinalRevenue,
    "sessions": SenderSessions,
    "spend-alerts": SpendAlerts,
}


def run_record_job(
    spark: SparkSession,
    job: str,
    records: str,
    state: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Run the selected streaming job on a directory of incoming charging records."""
    streaming_job = RECORD_JOBS[job](spark, state)
    streaming_job.run(
        stream_parquet(spark, records, "sms_records", files_per_batch), every=every
    )
    if end_of_input:
        streaming_job.finish()
    return streaming_job.read()


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query on a directory of input tables."""
    return QUERIES[name](spark, data_dir)


COMMANDS = {
    "ingest": ingest_deliveries,
    "revenue-stream": run_revenue_reports,
    "revenue-backfill": backfill_reports,
    "record-stream": run_record_job,
    "load-feeds": load_feeds,
    "apply-posts": apply_posts,
    "city-stream": run_city_updates,
    "sync-directory": sync_directory,
    "serve-lookups": serve_lookups,
    "lookup-stream": run_lookup_service,
    "publish-telemetry": publish_log,
    "telemetry-stream": run_telemetry_publisher,
    "access-stats-stream": run_access_stats,
    "monitor-stream": run_telemetry_monitor,
    "query": run_query,
}

# Help text is shared because an argument has the same meaning in every command.
ARGUMENT_HELP = {
    "archive": "a folder of charging CSV files, or a Parquet archive of them",
    "cache": "a Parquet snapshot of the cache entries",
    "data_dir": "the folder of input tables",
    "deliveries": "the folder that receives charging CSV files",
    "destination": "kafka://host:port/topic, or a folder; without it nothing is published",
    "end_of_input": "no more records will come, so publish the quarter hours still open",
    "every": 'keep running, with a batch at this interval, such as "1 minute"',
    "feeds": "a city CSV file, a folder of them, or Parquet that holds the files or their rows",
    "files_per_batch": "the most files to take into one batch",
    "initial": "the cities that a new table starts from",
    "job": "which job to run",
    "json_lines": "the posts are JSON text files, with seq and body on each line",
    "log": "the access log, as Parquet",
    "multi_line": "allow line breaks inside quoted fields",
    "name": "a name that the list command shows",
    "output": "a new folder for the answers",
    "pay_types": "the pay-type codes and labels, as headed CSV or Parquet",
    "posts": "the change requests, as Parquet or JSON lines",
    "records": "the folder that receives charging records as Parquet",
    "reports": "the folder in which the four reports are kept",
    "requests": "the lookups to answer, as Parquet",
    "sorted_posts": "a new folder for the accepted and the rejected posts",
    "state": "the job's own folder; give the same one to resume",
    "table": "the folder of the city table",
    "topic": "kafka://host:port/topic, or a folder that receives Parquet dumps of it",
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    signature = inspect.signature(job)
    for name, parameter in list(signature.parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        add_argument = partial(parser.add_argument, help=ARGUMENT_HELP[name])
        if parameter.default is parameter.empty:
            add_argument(name, choices=RECORD_JOBS if name == "job" else None)
        elif parameter.annotation is bool:
            add_argument(option, action="store_true")
        else:
            add_argument(option, type=typing.get_args(parameter.annotation)[0])
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywire")
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// locations"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        _add_arguments(
            subparsers.add_parser(
                name, help=_docstring_summary(job), description=job.__doc__
            ),
            job,
        )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    endpoint = args.pop("s3_endpoint")
    save_path = args.pop("save", None)
    if command == "list":
        print(
            *(
                f"{name}: {_docstring_summary(query)}"
                for name, query in QUERIES.items()
            ),
            sep="\n",
        )
        return 0
    if command == "query" and args["name"] not in QUERIES:
        parser.error(f"there is no query {args['name']!r}; see 'tallywire list'")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallywire").setLevel(logging.INFO)
    spark = spark or build_session(
        settings=object_store_settings(endpoint) if endpoint else None
    )
    try:
        result = COMMANDS[command](spark, **args)
        if save_path:
            result.write.parquet(save_path)
        elif isinstance(result, DataFrame):
            result.show()
    except (FileNotFoundError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
    return 0
