"""Tests for streaming jobs across micro-batches, restarts and replays."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallywire.functions.clock import DAY, HOUR
from tallywire.plans.directory.table import CityTable
from tallywire.plans.telemetry.messages import MESSAGE_SCHEMA
from tallywire.sinks.topics import read_published
from tallywire.sources.tables import stream_parquet
from tallywire.storage import filesystem
from tallywire.streaming.directory import (
    CityUpdates,
    FailedLookupPostJoin,
    LookupDemand,
    sync_directory,
)
from tallywire.streaming.lookups import LookupService
from tallywire.streaming.reports import RevenueReports, run_revenue_reports
from tallywire.streaming.revenue import (
    DeduplicatedRevenue,
    FinalRevenue,
    SlidingRevenue,
)
from tallywire.streaming.senders import SenderSessions, SpendAlerts
from tallywire.streaming.telemetry import (
    AccessStats,
    TelemetryMonitor,
    TelemetryPublisher,
    run_access_stats,
    run_telemetry_publisher,
)
from tests.builders import (
    DIRTY_DELIVERIES,
    at,
    add_stream_file,
    make_df,
    make_lookup,
    make_post,
    make_record,
    write_files,
    write_table,
)
from tests.comparison import assert_rows, read_report_lines


def remove_last_commit(state):
    """Delete each checkpoint's latest commit to simulate a crash before the batch is committed."""
    for commits_dir in state.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def state(tmp_path):
    return tmp_path / "state"


@pytest.fixture
def feed(spark, tmp_path, state, monkeypatch):
    """Return a helper that appends source rows and restarts a job, replaying its last batch first.

    If ``crash_at`` names a table, the first attempt fails just before committing to that table.
    """
    original_create_marker = filesystem.create_marker

    def append_and_restart(job, table, rows, crash_at=None):
        def failing_create_marker(session, location, content=""):
            if f"/state/{crash_at}/_commits/" in location:
                raise OSError("power cut")
            original_create_marker(session, location, content)

        stream_df = stream_parquet(
            spark, add_stream_file(tmp_path / table, table, rows), table
        )
        remove_last_commit(state)
        if crash_at:
            monkeypatch.setattr(filesystem, "create_marker", failing_create_marker)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.run(stream_df)
            monkeypatch.undo()
        job.run(stream_df)

    return append_and_restart


class TestRevenueReports:
    @pytest.fixture
    def run(self, spark, tmp_path, state):
        input_dir = tmp_path / "inbox"
        labels_path = tmp_path / "labels.csv"
        input_dir.mkdir()
        labels_path.write_text("PayType,value\n0,Prepaid\n")

        def write_files_and_run(files, **options):
            for name, times in files.items():
                lines = [f",,,,,,2024/03/{time},0,10000" for time in times]
                (input_dir / name).write_text("\n".join(["header", *lines]))
            paths = map(str, (input_dir, labels_path, tmp_path / "reports", state))
            run_revenue_reports(spark, *paths, **options)
            return read_report_lines(tmp_path / "reports" / "report4_full")[1:]

        return write_files_and_run

    def test_late_records_update_reports_without_double_counting(
        self, spark, run, state
    ):
        initial = run(
            {"a.csv": ["01 00:00:00", "32"], "b.csv": ["09 00:15:00"]},
            files_per_batch=1,
        )
        assert initial == [
            "00:00:00 2024/03/01,Prepaid,1,1.00",
            "00:15:00 2024/03/09,Prepaid,1,1.00",
        ]

        updated = run({"late.csv": ["01 00:14:59"]})
        assert updated == ["00:00:00 2024/03/01,Prepaid,2,2.00", initial[1]]
        assert run({"a.csv": ["05 00:00:00"]}) == updated
        remove_last_commit(state)
        assert run({}) == updated

        invalid_date_df = RevenueReports(spark, str(state), "", "").untimed.read()
        assert_rows(
            invalid_date_df.select("source_file", "record_date"),
            [("a.csv", "2024/03/32")],
        )

    @pytest.mark.parametrize("multi_line", [False, True])
    def test_handles_dirty_files_across_batches(
        self, spark, tmp_path, state, multi_line
    ):
        input_dir, labels_path, reports_dir = (
            tmp_path / name for name in ("inbox", "labels.csv", "reports")
        )
        labels_path.write_text('PayType,value\n0,Prepaid\n1,"Post,paid"\n')
        write_files(input_dir, DIRTY_DELIVERIES)
        paths = map(str, (input_dir, labels_path, reports_dir, state))
        run_revenue_reports(spark, *paths, files_per_batch=1, multi_line=multi_line)

        def build_expected_lines(header, *metrics):
            keys = ["00:00:00 2024/03/01,Prepaid", '00:15:00 2024/03/01,"Post,paid"']
            keys.append("23:45:00 2024/03/02,")
            return [
                f"RECORD_DATE,Pay type,{header}",
                *map(",".join, zip(keys, metrics)),
            ]

        assert {
            folder.name: read_report_lines(folder) for folder in reports_dir.iterdir()
        } == {
            "report1_daily": [
                "Date,Daily_Revenue_Toman",
                "2024/03/01,5.50",
                "2024/03/02,0.01",
            ],
            "report2_revenue": build_expected_lines("revenue", "2.50", "3.00", "0.01"),
            "report3_minmax": build_expected_lines(
                "max_revenue,min_revenue", "2.00,-0.50", "3.00,3.00", "0.01,0.01"
            ),
            "report4_full": build_expected_lines(
                "Record_Count,revenue", "4,2.50", "1,3.00", "1,0.01"
            ),
        }
        assert len(list(state.glob("checkpoints/*"))) == 1

    def test_report_write_failure_stops_job(self, spark, run, tmp_path):
        (tmp_path / "reports").write_text("a file where the folder should be")
        with pytest.raises(StreamingQueryException):
            run({"a.csv": ["01 00:00:00"]}, every="1 second")
        assert not spark.streams.active


def test_sliding_windows_include_late_records(spark, state, feed):
    job = SlidingRevenue(
        spark, str(state), make_df(spark, "pay_types", [(0, "Prepaid")])
    )
    feed(job, "sms_records", [make_record(HOUR - 1)])
    feed(job, "sms_records", [make_record(0, None)])
    expected = [(at(0), "Prepaid", 2, 1.0)]
    for offset in (900, 1800, 2700):
        expected += [(at(offset), "Prepaid", 1, 1.0), (at(-offset), "Prepaid", 1, None)]
    assert_rows(job.read(), expected)


def test_deduplicates_records_regardless_of_arrival_delay(spark, state, feed):
    job = DeduplicatedRevenue(spark, str(state))
    edge_cases = [
        make_record(1, float("nan")),
        make_record(2, cdr_id_1=""),
        make_record(2, cdr_sub_id_2=""),
    ]
    feed(
        job,
        "sms_records",
        [make_record(0), make_record(0), make_record(3, 0.0), *edge_cases],
    )
    duplicates = [make_record(0, delivered=90 * DAY), make_record(3, -0.0), *edge_cases]
    feed(job, "sms_records", [*duplicates, make_record(0, 5000.0)], crash_at="days")
    assert_rows(job.read(), [(date(2024, 3, 1), 6, 3.5)])


def test_published_window_is_never_updated(spark, state, feed):
    job = FinalRevenue(spark, str(state))
    deadline = 900 + 2 * HOUR
    feed(
        job,
        "sms_records",
        [
            make_record(0),
            make_record(1, delivered=deadline),
            make_record(DAY, delivered=0),
        ],
    )
    assert job.published.read().isEmpty()

    boundary_records = [
        make_record(2, delivered=deadline),
        make_record(3, delivered=deadline + 1),
    ]
    feed(job, "sms_records", boundary_records, crash_at="on_time")
    assert_rows(job.published.read().drop("debit"), [(at(0), 3)])

    feed(job, "sms_records", [make_record(4)])
    job.finish()
    job.finish()
    assert_rows(job.read(), [(at(0), 3, 3.0, 2, 2.0), (at(DAY), 1, 1.0, 0, 0.0)])


def test_late_record_merges_two_sessions(spark, state, feed):
    job = SenderSessions(spark, str(state))
    feed(
        job,
        "sms_records",
        [
            make_record(0),
            make_record(3600),
            make_record(5401),
            make_record(9, sender=None),
        ],
    )
    assert job.read().count() == 3
    feed(job, "sms_records", [make_record(1800, None), make_record(5401)])
    assert_rows(
        job.read(),
        [("ann", at(0), at(3600), 3, 2.0), ("ann", at(5401), at(5401), 2, 2.0)],
    )


def test_spend_alert_fires_once_per_sender_per_day(spark, state, feed):
    job = SpendAlerts(spark, str(state), limit=2)
    feed(
        job,
        "sms_records",
        [make_record(0), make_record(1, -50_000.0), make_record(5, 2e4, sender="bob")],
    )
    same_arrival_records = [make_record(6, delivered=9), make_record(7, delivered=9)]
    feed(
        job, "sms_records", [*same_arrival_records, make_record(DAY)], crash_at="spend"
    )
    feed(
        job,
        "sms_records",
        [make_record(8, delivered=2 * DAY, sender=name) for name in ("ann", "bob")],
    )
    day = date(2024, 3, 1)
    assert_rows(job.read(), [("ann", day, at(9), 3.0), ("bob", day, at(5), 2.0)])


def test_posts_are_upserted_into_city_table_across_batches(
    spark, tmp_path, state, feed
):
    city_table = CityTable(
        spark, str(tmp_path / "cities"), make_df(spark, "cities", [(7, "Oslo", "NO")])
    )
    job = CityUpdates(spark, str(state), city_table)
    feed(
        job,
        "city_posts",
        [make_post(2, "Lima", "PE"), make_post(1, "oslo", ""), make_post(3, 5, "XA")],
    )
    feed(job, "city_posts", [make_post(4, "Lima", "PL"), make_post(5, "", "XA")])
    assert_rows(
        city_table.read(),
        [(7, "Oslo", "NO"), (8, "oslo", ""), (9, "Lima", "PL"), (10, "", "XA")],
    )
    assert_rows(job.rejected.read().select("seq", "reason"), [(3, "bad_name")])


def test_duplicate_and_stale_posts_do_not_overwrite_newer_values(
    spark, tmp_path, state, feed
):
    city_table = CityTable(spark, str(tmp_path / "cities"))
    job = CityUpdates(spark, str(state), city_table)
    stale_post = make_post(1, "Lima", "OLD")
    invalid_post = make_post(9, 5, 5)
    feed(job, "city_posts", [stale_post, make_post(2, "Lima", "NEW"), invalid_post])
    feed(job, "city_posts", [make_post(4, "Lima", "NEW")])
    feed(
        job, "city_posts", [stale_post, make_post(3, "Lima", "OVERTAKEN"), invalid_post]
    )
    assert_rows(city_table.read(), [(1, "Lima", "NEW")])
    assert job.rejected.read().count() == 1


def test_sync_loads_feed_once_and_rejects_malformed_posts(spark, tmp_path, state):
    initial_path = write_table(
        tmp_path, "cities", [(1, "Oslo", "NO"), (2, "Oslo", "NO")]
    )
    feeds_dir = write_files(
        tmp_path / "feeds", {"a.csv": "city,countyCode\nLima,FEED\nOslo,XA\n"}
    )

    def write_posts_and_sync(filename, *lines):
        posts_dir = write_files(tmp_path / "posts", {filename: "\n".join(lines)})
        return sync_directory(
            spark,
            feeds_dir,
            posts_dir,
            str(tmp_path / "table"),
            str(state),
            initial_path,
        )

    body = make_post(0, "Lima", "PE")[2]
    expected = [
        (1, "Oslo", "XA", "feed"),
        (2, "Oslo", "NO", "stored"),
        (3, "Lima", "PE", "post"),
    ]
    assert_rows(
        write_posts_and_sync("1.json", json.dumps({"seq": 1, "body": body})), expected
    )
    assert_rows(
        write_posts_and_sync("2.json", '{"seq": 2, "bo', json.dumps({"body": body})),
        expected,
    )
    rejected_df = CityUpdates(spark, str(state), None).rejected.read()
    assert_rows(rejected_df.select("reason"), [("not_an_object",), ("no_seq",)])


def test_lookup_demand_counts_each_request_once(spark, state, feed):
    cities_df = make_df(spark, "cities", [(2, "oslo", "XB"), (1, "Oslo", "NO")])
    job = LookupDemand(spark, str(state), cities_df)
    feed(job, "lookup_requests", [(1, at(HOUR), "OSLO"), (2, at(0), "Os%")])
    feed(job, "lookup_requests", [(3, at(2 * HOUR - 0.5), "oslo")])
    assert_rows(job.read(), [(at(0), None, 1), (at(HOUR), "NO", 2)])


def test_failed_lookups_join_posts_regardless_of_arrival_order(spark, tmp_path, state):
    job = FailedLookupPostJoin(spark, str(state))
    rome = make_lookup(1, 10, "ROME", None)
    lima = make_lookup(2, 0, "Lima", None)
    batches = [
        (
            [rome, rome],
            [make_post(1, "lima", "PE", 0.5), make_post(2, "Rome", "early", 9)],
        ),
        (
            [rome, lima, make_lookup(3, 0, "Lima")],
            [
                make_post(3, "Rome", "IT", DAY + 10),
                make_post(4, "Rome", "late", DAY + 10.001),
            ],
        ),
    ]
    for batch in batches:
        remove_last_commit(state)
        job.run(
            *(
                stream_parquet(
                    spark, add_stream_file(tmp_path / table, table, rows), table
                )
                for table, rows in zip(("access_log", "city_posts"), batch)
            )
        )
    assert_rows(job.read(), [(1, 3, "ROME", "IT", 86_400.0), (2, 1, "Lima", "PE", 0.5)])


def test_hit_counters_persist_across_restarts(spark, tmp_path, state, feed):
    topic = str(tmp_path / "topic")
    job = TelemetryPublisher(spark, str(state), topic)
    cache_hit = make_lookup(2, 0, "Oslo", status="Hit", micros=2675)
    feed(job, "access_log", [make_lookup(-5, 0, "Rome", None, None)])
    feed(
        job,
        "access_log",
        [make_lookup(1, 9, "Oslo", status=None), cache_hit, cache_hit],
    )
    feed(
        job,
        "access_log",
        [cache_hit, make_lookup(4, 0, "Oslo", status="Hit")],
        crash_at="counters",
    )
    assert_rows(
        read_published(spark, topic, MESSAGE_SCHEMA),
        [(1.0, "Miss", 0.0), (2.67, "Hit", 50.0), (1.0, "Hit", 66.67)],
    )


def test_late_lookup_is_published_and_counted_once(spark, tmp_path, state, feed):
    topic = str(tmp_path / "topic")
    job = TelemetryPublisher(spark, str(state), topic)
    late_lookup = make_lookup(1, 0, "Oslo", status="Hit")
    feed(job, "access_log", [make_lookup(2, 0, "Oslo")])
    feed(job, "access_log", [late_lookup, make_lookup(3, 0, "Oslo")])
    feed(job, "access_log", [late_lookup])
    published_df = read_published(spark, topic, MESSAGE_SCHEMA)
    assert_rows(
        published_df, [(1.0, "Miss", 0.0), (1.0, "Hit", 50.0), (1.0, "Miss", 33.33)]
    )
    assert_rows(job.counters.read(), [(3, 1)])


def test_lookup_service_continues_when_destination_is_unreachable(
    spark, tmp_path, state, feed, caplog
):
    cache_path = write_table(tmp_path, "cache_entries", [("city:oslo", "OLD", at(0))])
    cities_path = write_table(
        tmp_path, "cities", [(1, "Oslo", "NO"), (2, "Lima", "PE")]
    )
    log_path = str(tmp_path / "log")
    topic = str(tmp_path / "topic")

    def serve_requests(destination, requests, **options):
        job = LookupService(
            spark, str(state), cache_path, cities_path, log_path, destination
        )
        feed(
            job,
            "lookup_requests",
            [(seq, at(0), name) for seq, name in requests],
            **options,
        )
        return job.read().select(
            "seq", "country_code", "cache_status", "cache_hit_percentage"
        )

    serve_requests(f"{cities_path}/below-a-file", [(1, "OSLO"), (2, "Rome\\")])
    assert "unreachable" in caplog.text
    log_df = serve_requests(topic, [(3, "l_m%")], crash_at="counters")
    assert_rows(
        log_df,
        [(1, "OLD", "Hit", 100.0), (2, None, None, None), (3, "PE", "Miss", 50.0)],
    )
    published_df = read_published(spark, topic, MESSAGE_SCHEMA)
    assert_rows(published_df.drop("response_time_ms"), [("Miss", 50.0)])

    stats_df = run_access_stats(spark, log_path, str(tmp_path / "stats"))
    assert_rows(stats_df.select("total_requests", "total_hits").distinct(), [(2, 1)])


def test_two_publishers_can_share_output_directory(spark, tmp_path):
    log_path = add_stream_file(
        tmp_path / "log", "access_log", [make_lookup(1, 0, "Oslo")]
    )
    topic = tmp_path / "topic"
    for server in ("one", "two"):
        run_telemetry_publisher(spark, log_path, str(tmp_path / server), str(topic))
    assert read_published(spark, str(topic), MESSAGE_SCHEMA).count() == 2


def test_lookups_are_counted_without_a_destination(spark, state, feed):
    job = TelemetryPublisher(spark, str(state), None)
    feed(
        job,
        "access_log",
        [make_lookup(1, 0, "Oslo"), make_lookup(2, 0, "Oslo", status="Hit")],
    )
    assert_rows(job.counters.read().select("lookups", "hits"), [(2, 1)])


def test_access_stats_apply_lru_eviction_and_ttl_expiry(spark, state, feed):
    job = AccessStats(spark, str(state))
    initial_lookups = [make_lookup(n, n, f"K{n:02}") for n in range(1, 12)]
    feed(job, "access_log", initial_lookups)
    assert_rows(
        job.read().select("recency_rank", "cache_key"),
        [(12 - n, f"city:k{n:02}") for n in range(2, 12)],
    )

    new_lookups = [
        make_lookup(0, 609, "k01", "XB", "Hit"),
        make_lookup(20, 5, "k11", "XC"),
    ]
    feed(job, "access_log", initial_lookups + new_lookups)
    totals = (13, 1, 7.69)
    assert_rows(
        job.read(),
        [
            (1, "city:k01", "XB", at(609), *totals),
            (2, "city:k11", "XA", at(11), *totals),
            (3, "city:k10", "XA", at(10), *totals),
        ],
    )


def test_monitor_updates_hourly_metrics_and_quarantines_invalid_messages(
    spark, state, feed
):
    payload = (
        '{"response_time_ms": %s, "cache_status": "%s", "cache_hit_percentage": %s}'
    )
    job = TelemetryMonitor(spark, str(state))
    valid_message = (0, 0, at(9), payload % (1, "Hit", 50))
    feed(
        job,
        "telemetry_messages",
        [valid_message, (0, 1, at(HOUR), payload % ('"1"', "Hit", 50))],
    )
    feed(
        job,
        "telemetry_messages",
        [(1, 0, at(5), payload % (2.5, "Miss", 40)), (1, 1, at(10))],
    )
    assert_rows(
        job.read(),
        [(at(0), 2, 1, 0.5, 1.75, 2.5, 50.0), (at(HOUR), 0, 1, None, None, None, None)],
    )
    invalid_df = job.invalid_messages.read()
    assert_rows(invalid_df.select("partition_no", "msg_offset"), [(0, 1), (1, 1)])
    assert len(list(state.glob("checkpoints/*"))) == 1
