"""Tests for monthly statements: regular and bulk senders share rules but use different plans."""

import math
from datetime import date

import pytest

from tallywire.functions.clock import DAY
from tallywire.plans.subscribers.spend import build_monthly_statements
from tallywire.sources.tables import CHARGING_FIELDS
from tests.builders import make_df, make_record
from tests.comparison import assert_rows

# Enough synthetic subscribers that only a few can be classified as bulk senders.
SENDERS = [f"sender {i}" for i in range(300)]


@pytest.fixture(scope="module")
def shuffles(spark):
    """Return (partitioning, records written) for each shuffle in the executed plan.

    The input has 3,000 records from regular senders and 1,000 from one sender-recipient pair.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    records = [
        make_record(n, sender=sender, recipient=str(n))
        for n in range(10)
        for sender in SENDERS
    ]
    records += [make_record(n, sender="bulk") for n in range(1000)]
    statements_df = build_monthly_statements(make_df(session, "sms_records", records))
    statements_df.collect()

    exchanges = []
    nodes = [statements_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            partitioning = node.outputPartitioning().toString()
            exchanges.append(
                (partitioning, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return exchanges


def test_most_records_are_shuffled_once(shuffles):
    assert sum(count for _, count in shuffles) < 1.25 * 4000


def test_bulk_sender_is_partitioned_by_record(shuffles):
    assert (
        sum(count for partitioning, count in shuffles if "record_date" in partitioning)
        >= 1000
    )


def make_dirty_records(sender):
    """Return deliberately dirty records for a sender, with no duplicates."""
    base_record = make_record(0, sender=sender)
    unset_string_fields = [name for name in CHARGING_FIELDS if name not in base_record]
    return [
        base_record,
        *(base_record | {name: ""} for name in unset_string_fields),
        base_record | {"paytype_515": None},
        base_record | {"roamstate_519": "2"},
        *(
            make_record(0, debit, sender=sender)
            for debit in (None, math.nan, math.inf, 0.0, -5000.0)
        ),
        *(
            make_record(0, sender=sender, recipient=recipient)
            for recipient in (None, "", "Bob")
        ),
        make_record(DAY, sender=sender),
        make_record(31 * DAY, sender=sender),
        make_record(-DAY, sender=sender, recipient=None),
        make_record(0, sender=sender, recipient="untimed", record_date=None),
        make_record(
            0, sender=sender, recipient="untimed", record_date="2024/03/32 00:00:00"
        ),
    ]


def test_duplicate_and_dirty_records_are_handled_consistently_across_senders(
    spark_at_scale,
):
    records = []
    for delivery_index, sender in enumerate([*SENDERS, "", None] * 2 + ["bulk"] * 200):
        records += [
            record | {"source_file": f"{delivery_index}.csv"}
            for record in make_dirty_records(sender)
        ]
        records.append(make_record(0, -0.0, delivery_index, sender=sender))
    expected_months = [
        (date(2024, 2, 1), 1, 0, 1, 0, 1.0, 0.0),
        (date(2024, 3, 1), 23, 3, 2, 1, 18.0, 0.5),
        (date(2024, 4, 1), 1, 1, 1, 0, 1.0, 0.0),
    ]
    assert_rows(
        build_monthly_statements(make_df(spark_at_scale, "sms_records", records)),
        [
            (sender, *month)
            for sender in [*SENDERS, "", "bulk"]
            for month in expected_months
        ],
    )


def test_empty_input_produces_no_statements(spark):
    assert_rows(build_monthly_statements(make_df(spark, "sms_records", [])), [])
