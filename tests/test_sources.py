"""Tests for raw file and topic sources. All malformed input files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from tallywire.sinks.files import write_headed_csv
from tallywire.sinks.topics import publish, read_published
from tallywire.sources.charging_csv import (
    read_deliveries,
    read_pay_types,
    unpack_deliveries,
)
from tallywire.sources.city_csv import read_chunks, read_feeds, unpack_feeds
from tallywire.sources.tables import read_table
from tallywire.sources.topics import from_kafka_records, parse_kafka_address
from tests.builders import DIRTY_DELIVERIES, make_df, write_files
from tests.comparison import assert_rows


def test_deliveries_from_files_match_deliveries_from_archive(
    spark, awkward_tables, tmp_path
):
    archive_df = read_table(spark, awkward_tables, "sms_csv_files")
    for name, content in archive_df.collect():
        (tmp_path / name).write_bytes(content.encode())
    assert_rows(
        read_deliveries(spark, str(tmp_path)), unpack_deliveries(archive_df).collect()
    )


def test_fields_are_mapped_by_position_and_only_malformed_ones_are_nulled(spark):
    lines = ["", "x,y", '007,,,,,"a,""b""",t,1.0,1e3', "x,y", "", '"", ,,,,,t,-1,12d,z']
    archive_df = make_df(spark, "sms_csv_files", [("f", "\r\n".join(lines))])
    columns = ["roamstate_519", "split_cdr_reason_4", "paytype_515", "debit_amount_42"]
    assert_rows(
        unpack_deliveries(archive_df).select(*columns, "serviceflow_498"),
        [
            ("007", 'a,"b"', None, 1000.0, None),
            ("x", None, None, None, None),
            (None, None, -1, None, "z"),
        ],
    )


def test_wide_rows_and_special_characters_do_not_drop_fields(spark, tmp_path):
    files = DIRTY_DELIVERIES | {
        "e.csv": 'header\n"open,,7,,,a\rb,t,0,1' + ',"x"' * 50_000
    }
    debits = [
        ("1", 1e4),
        ("2", 2e4),
        ("3", 3e4),
        ("4", 50.0),
        ("5", -5e3),
        ("6", None),
        ("7", 1.0),
    ]
    unpacked_df = unpack_deliveries(make_df(spark, "sms_csv_files", files.items()))
    assert_rows(
        unpacked_df.select("cdr_id_1", "debit_amount_42"), [*debits, (None, None)]
    )
    assert_rows(
        read_deliveries(spark, write_files(tmp_path, files)), unpacked_df.collect()
    )


def test_pay_types_round_trip_through_csv(spark, awkward_tables, tmp_path):
    pay_types_df = read_table(spark, awkward_tables, "pay_types")
    pay_types_df = pay_types_df.union(
        make_df(spark, "pay_types", [(None, None), (8, "cr\r\nlf\\")])
    )
    write_headed_csv(pay_types_df, str(tmp_path / "labels"))
    assert_rows(read_pay_types(spark, str(tmp_path / "labels")), pay_types_df.collect())


def test_feed_parsing_matches_python_csv_module(spark):
    rng = random.Random(0)
    headers = [
        "city,countyCode",
        '"countyCode",x,"city"',
        "city,city",
        "City,countryCode",
    ]
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = [
        rng.choice(headers) + "\n" + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for _ in range(600)
    ]
    texts.append('city,countyCode\n"' + 'long ""name"",\n' * 5000 + '",XA')
    files = [
        (str(file_no), "\ufeff" * (file_no % 2) + text)
        for file_no, text in enumerate(texts)
    ]
    assert_rows(
        unpack_feeds(make_df(spark, "city_feed_files", files)),
        [
            (
                str(file_no),
                row_no,
                row.get("city") or None,
                row.get("countyCode") or None,
            )
            for file_no, text in enumerate(texts)
            for row_no, row in enumerate(
                csv.DictReader(io.StringIO(text, newline="")), start=1
            )
        ],
    )


def test_read_feeds_accepts_single_file_path(spark, tmp_path):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_bytes('\ufeffcountyCode,city\r\nXA,"Зус,\nмуфол"\r\n'.encode())
    assert_rows(
        read_feeds(spark, str(feed_path)).drop("file_name"), [(1, "Зус,\nмуфол", "XA")]
    )


def test_large_feed_is_parsed_in_parallel_preserving_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\n\n\n", "\r\n", "\r"]
    random_csv = "".join(random.Random(0).choices(tokens, k=20_000))
    texts = {
        "large.csv": f'"x\ny",countyCode,city\n,XA,"{"long" + chr(10) * 9000}"\n{random_csv}\n',
        "other.csv": "city,countyCode\nOslo,NO",
    }
    feed_dir = write_files(
        tmp_path, {name: "\ufeff" + text for name, text in texts.items()}
    )

    chunks_df = read_chunks(session, feed_dir)
    assert chunks_df.rdd.getNumPartitions() > 8
    assert max(len(chunk.text) for chunk in chunks_df.collect()) < 100
    assert_rows(
        read_feeds(session, feed_dir),
        [
            (
                f"file:{feed_dir}/{name}",
                row_no,
                row["city"] or None,
                row["countyCode"] or None,
            )
            for name, text in texts.items()
            for row_no, row in enumerate(
                csv.DictReader(io.StringIO(text, newline="")), start=1
            )
        ],
    )


def test_parse_kafka_address_distinguishes_kafka_uris_from_paths():
    assert parse_kafka_address("kafka://one:9092,two:9092/logs") == (
        "one:9092,two:9092",
        "logs",
    )
    assert parse_kafka_address("s3a://bucket/logs") is None
    with pytest.raises(ValueError):
        parse_kafka_address("kafka://one:9092")


def test_kafka_records_are_converted_to_messages_schema(spark):
    records_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, "
        "CAST('{\"é\":1}' AS BINARY) AS value"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, "telemetry_messages", []).dtypes
    assert_rows(messages_df, [(2, 7, datetime(2024, 3, 10, 2, 30), '{"é":1}')])


def test_publish_is_idempotent_per_part(spark, tmp_path):
    messages_df = make_df(spark, "message string", [('{"city":"Зус"}',)])
    for part in ("one", "two", "two"):
        publish(messages_df, str(tmp_path), part)
    assert_rows(
        read_published(spark, str(tmp_path), "city string"), [("Зус",), ("Зус",)]
    )
