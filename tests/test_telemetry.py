"""Tests for telemetry messages and cache state, using access logs small enough to verify by hand."""

import json

import pytest

from tallywire.plans.telemetry.cache import (
    flag_repeats,
    keep_most_recent,
    get_unexpired_keys,
)
from tallywire.plans.telemetry.messages import MESSAGE_SCHEMA, publish_log
from tallywire.sinks.topics import read_published
from tests.builders import at, make_df, make_lookup, write_table
from tests.comparison import assert_rows

LOG = [
    make_lookup(1, 0, "Oslo", micros=2675),
    make_lookup(2, 10, "OSLO", status="Hit"),
    make_lookup(2, 10, "OSLO", status="Hit"),
    make_lookup(3, 20, "Rome", None, None),
    make_lookup(9, 609, "oslo", status="Hit"),
    make_lookup(5, 1209, "Oslo"),
    make_lookup(6, 1209, "Lima"),
]


def test_publishes_one_message_per_successful_lookup(spark, tmp_path):
    log_path = write_table(tmp_path, "access_log", LOG)
    topic = tmp_path / "topic"
    for _ in range(2):
        publish_log(spark, log_path, str(topic))
    lines = [
        line
        for path in topic.glob("*/part-*")
        for line in path.read_text().splitlines()
    ]
    messages = [json.loads(line) for line in lines]
    assert list(messages[0]) == [
        "response_time_ms",
        "cache_status",
        "cache_hit_percentage",
    ]
    assert sorted(tuple(message.values()) for message in messages) == [
        (1.0, "Hit", 50.0),
        (1.0, "Hit", 66.67),
        (1.0, "Miss", 40.0),
        (1.0, "Miss", 50.0),
        (2.67, "Miss", 0.0),
    ]


def test_log_append_and_rotation_do_not_duplicate_or_drop_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")
    for rows, expected_count in [(LOG[:1], 1), (LOG[:4], 2), (LOG[4:], 5)]:
        publish_log(spark, write_table(tmp_path, "access_log", rows), topic)
        assert read_published(spark, topic, MESSAGE_SCHEMA).count() == expected_count


def test_lookups_are_counted_without_a_destination(spark, tmp_path):
    messages_df = publish_log(spark, write_table(tmp_path, "access_log", LOG))
    assert_rows(
        messages_df.select("seq", "cache_hit_percentage"),
        [(1, 0.0), (2, 50.0), (9, 66.67), (5, 50.0), (6, 40.0)],
    )


def test_each_lookup_refreshes_ttl_and_key_expires_at_boundary(spark):
    assert_rows(
        flag_repeats(make_df(spark, "access_log", LOG)).select(
            "seq", "repeat_within_ttl"
        ),
        [(1, False), (2, True), (9, True), (5, False), (6, False)],
    )


@pytest.mark.parametrize(
    ("second", "kept"),
    [(4, range(4, 0, -1)), (11, range(11, 1, -1)), (602, range(11, 2, -1))],
)
def test_cache_retains_ten_most_recent_unexpired_keys(spark, second, kept):
    log_df = make_df(
        spark, "access_log", [make_lookup(n, n, f"k{n}") for n in range(1, 12)]
    )
    assert_rows(
        keep_most_recent(get_unexpired_keys(log_df, as_of=at(second))).select(
            "recency_rank", "cache_key"
        ),
        [(rank, f"city:k{n}") for rank, n in enumerate(kept, start=1)],
    )
