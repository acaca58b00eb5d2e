"""Tests that order-independent streams match their SQL definitions regardless of batching."""

import random

import pyarrow.parquet as pq
import pytest

from tallywire.definitions import load_sql_definition
from tallywire.sources.tables import read_table, stream_parquet, table_location
from tallywire.streaming.directory import FailedLookupPostJoin, LookupDemand
from tallywire.streaming.revenue import SlidingRevenue
from tallywire.streaming.senders import SenderSessions
from tests.builders import add_stream_file
from tests.comparison import assert_matches_sql, side_by_side

# Enough micro-batches for the jobs' tables to compact once and then receive more data.
NUM_BATCHES = 10

# Job name -> (job class, static tables, streaming tables).
JOBS = {
    "stream_sliding_revenue": (SlidingRevenue, ["pay_types"], ["sms_records"]),
    "stream_sender_sessions": (SenderSessions, [], ["sms_records"]),
    "stream_lookup_demand": (LookupDemand, ["cities"], ["lookup_requests"]),
    "stream_not_found_then_posted": (
        FailedLookupPostJoin,
        [],
        ["access_log", "city_posts"],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark_at_scale, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def make_shuffled_stream(input_dir, table):
        rows = pq.read_table(table_location(awkward_tables, table)).to_pylist()
        random.Random(0).shuffle(rows)
        for batch_index in range(NUM_BATCHES):
            add_stream_file(input_dir, table, rows[batch_index::NUM_BATCHES])
        return stream_parquet(spark_at_scale, str(input_dir), table, files_per_batch=1)

    def compare(name):
        job_class, static_tables, stream_tables = JOBS[name]
        static_dfs = [
            read_table(spark_at_scale, awkward_tables, table) for table in static_tables
        ]
        job = job_class(spark_at_scale, str(root / name), *static_dfs)
        job.run(
            *(
                make_shuffled_stream(root / f"{name}-{table}", table)
                for table in stream_tables
            )
        )
        assert_matches_sql(job.read(), awkward_tables, load_sql_definition(name))

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_match_sql_definition(comparisons, name):
    comparisons[(name,)].result()
