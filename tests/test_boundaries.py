"""Boundary-value tests for queries, with hand-computed expected results."""

from datetime import date

import pytest

from tallywire.catalog import QUERIES
from tallywire.functions.clock import DAY, HOUR
from tests.builders import at, make_lookup, make_post, make_record, write_table
from tests.comparison import assert_rows


@pytest.fixture
def query(spark_at_scale, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return QUERIES[name](spark_at_scale, str(tmp_path))

    return run_query


def test_key_expires_from_working_set_after_exactly_600_seconds(query):
    def make_ten_lookups(first_seq, second):
        return [make_lookup(first_seq + n, second, f"k{n}") for n in range(10)]

    log = [
        *make_ten_lookups(0, HOUR - 1),
        make_lookup(10, HOUR + 599, "other"),
        make_lookup(11, HOUR, "x", None),
    ]
    log += [
        *make_ten_lookups(20, 3 * HOUR - 1),
        *[make_lookup(30, 3 * HOUR + 598.999999, "other")] * 2,
    ]
    assert_rows(
        query("cache_working_set", access_log=log),
        [
            (at(0), 10, 10, 0),
            (at(HOUR), 1, 1, 0),
            (at(7200), 10, 10, 0),
            (at(10_800), 1, 11, 1),
        ],
    )


def test_burst_requires_30_records_in_under_600_seconds(query):
    def make_burst(sender, last_second):
        initial_records = [
            make_record(0, sender=sender, recipient=f"r{n % 3}") for n in range(29)
        ]
        return [
            *initial_records,
            make_record(last_second, sender=sender, recipient=None),
        ]

    records = (
        make_burst("ann", 599)
        + make_burst("bob", 600)
        + [make_record(DAY, sender="ann")] * 30
    )
    assert_rows(
        query("bulk_sender_bursts", sms_records=records), [("ann", 30, at(599), 3)]
    )


def test_reply_must_be_strictly_later_and_within_one_hour(query):
    def make_exchange(name, sent_at, replied_at):
        return [
            make_record(sent_at, sender=name, recipient="hub"),
            make_record(replied_at, sender="hub", recipient=name),
        ]

    records = (
        make_exchange("at once", 0, 0)
        + make_exchange("just", 0, HOUR)
        + make_exchange("late", 0, HOUR + 1)
    )
    records += make_exchange("midnight", DAY - 4, DAY + 7) * 2
    assert_rows(
        query("reply_times", sms_records=records),
        [(date(2024, 3, 1), 7, 2, 1805.5), (date(2024, 3, 2), 1, 0, None)],
    )


def test_as_of_lookup_includes_posts_at_or_before_request_time(query):
    posts = [
        make_post(2, "Lima", "PE", 10),
        make_post(1, "Lima", "XA", 10),
        make_post(3, "LIMA", "XB", 11),
    ]
    posts += [make_post(4, "Oslo", "XC", 20), make_post(0, "oslo", "XD", 0)]
    lookups = [
        (9.999999, "lima"),
        (10, "lima"),
        (12, "LIMA"),
        (19.999999, "oslo"),
        (20, "oslo"),
    ]
    requests = [(seq, at(second), name) for seq, (second, name) in enumerate(lookups)]
    result_df = query(
        "lookup_as_of",
        lookup_requests=requests,
        city_posts=posts,
        cities=[(9, "Oslo", "NO")],
    )
    expected = [
        (None, None),
        ("Lima", "PE"),
        ("Lima", "PE"),
        ("Oslo", "NO"),
        ("Oslo", "XC"),
    ]
    assert_rows(
        result_df.drop("city"), [(seq, *row) for seq, row in enumerate(expected)]
    )


def test_anomaly_must_exceed_five_median_absolute_deviations(query):
    # The first two hours have a median of 10 and a MAD of 1; the third has a MAD of 0.
    amounts_by_hour = [
        [5, 9, 10, 10, 11, 11, 15],
        [4.5, 9, 10, 10, 11, 11, 15.5],
        [1] * 6 + [99],
    ]
    records = [
        make_record(day * DAY + hour * HOUR, amount * 10_000.0)
        for hour, amounts in enumerate(amounts_by_hour)
        for day, amount in enumerate(amounts)
    ]
    assert_rows(
        query("revenue_anomalies", sms_records=records),
        [
            (at(HOUR), 4.5, 10.0, 1.0, "drop"),
            (at(6 * DAY + HOUR), 15.5, 10.0, 1.0, "surge"),
        ],
    )


def test_forecast_uses_history_regardless_of_age(query):
    records = [make_record(-day * DAY + 12 * HOUR) for day in range(300, 335)]
    forecast_df = query("revenue_forecast", sms_records=records)
    assert_rows(forecast_df.groupBy("forecast").count(), [(1.0, 7), (0.0, 161)])


def test_charge_matches_at_most_one_refund_at_or_after_charge_time(query):
    def make_cdr(second, cdr_id, debit, **fields):
        return make_record(second, debit, cdr_id_1=cdr_id, **fields)

    charges = [
        make_cdr(10, "z", 100.0),
        make_cdr(10, "z", 100.0, delivered=99),
        make_cdr(10, "other", 7.0),
    ]
    charges += [
        make_cdr(30, "c", 100.0),
        make_cdr(30, None, 100.0),
        make_cdr(0, "x", 100.0, sender=None),
    ]
    refund_times = {
        "too early": 9,
        "same instant": 10,
        "second": 20,
        "first in": 40,
        "next in": 40,
    }
    refunds = [
        make_cdr(second, cdr_id, -100.0) for cdr_id, second in refund_times.items()
    ]
    refunds += [
        make_cdr(50, "nobody", -100.0, sender=None),
        make_cdr(0, "untimed", -7.0, record_date=""),
    ]
    paired_df = query("refund_charge_pairing", sms_records=charges + refunds * 2)
    assert_rows(
        paired_df.select("refund_id", "backed", "charge_id", "charge_time"),
        [("same instant", True, "z", at(10)), ("first in", True, None, at(30))]
        + [("next in", True, "c", at(30))]
        + [
            (cdr_id, False, None, None)
            for cdr_id in ("too early", "second", "nobody", "untimed")
        ],
    )
