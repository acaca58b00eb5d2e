"""Tests for the revenue and assurance jobs that write reports and tables."""

from datetime import date

import pytest

from tallywire.functions.clock import DAY
from tallywire.plans.assurance.ledger import Ledger
from tallywire.plans.assurance.quarantine import quarantine_invalid_records
from tallywire.plans.revenue.enrichment import write_enriched_records
from tallywire.plans.revenue.refresh import DailyReport
from tallywire.plans.revenue.reports import (
    backfill_reports,
    publish_reports,
    aggregate_by_quarter_hour,
)
from tests.builders import at, make_df, make_record
from tests.comparison import assert_rows, read_report_lines


@pytest.fixture
def pay_types(spark):
    return make_df(spark, "pay_types", [(0, "Prepaid"), (1, "Postpaid")])


def test_publish_reports_writes_all_four_reports(spark, pay_types, tmp_path):
    charges = [
        (0, 0, 10_000),
        (899, 0, 25_000),
        (600, 0, None),
        (900, 0, 10_050),
        (60, 0, 5000),
    ]
    charges += [(300, 1, 0), (360, 1, -5000), (420, 2, 30_000), (480, None, 10_000)]
    charges += [(DAY - 1, 1, None), (DAY, 1, 123_456_789_012)]
    records = [
        make_record(second, debit, paytype_515=code) for second, code, debit in charges
    ]
    records = make_df(
        spark, "sms_records", [*records, make_record(0, record_date=None)]
    )
    publish_reports(aggregate_by_quarter_hour(records), pay_types, str(tmp_path))

    assert read_report_lines(tmp_path / "report1_daily") == [
        "Date,Daily_Revenue_Toman",
        "2024/03/01,8.51",
        "2024/03/02,12345678.90",
    ]
    rows = [
        ("RECORD_DATE,Pay type", "Record_Count", "revenue", "max_revenue,min_revenue"),
        ("00:00:00 2024/03/01,", "2", "4.00", "3.00,1.00"),
        ("00:00:00 2024/03/01,Postpaid", "2", "-0.50", "0.00,-0.50"),
        ("00:00:00 2024/03/01,Prepaid", "4", "4.00", "2.50,0.50"),
        ("00:15:00 2024/03/01,Prepaid", "1", "1.01", "1.01,1.01"),
        ("23:45:00 2024/03/01,Postpaid", "1", "", ","),
        ("00:00:00 2024/03/02,Postpaid", "1", "12345678.90", "12345678.90,12345678.90"),
    ]
    layouts = {
        "report2_revenue": (0, 2),
        "report3_minmax": (0, 3),
        "report4_full": (0, 1, 2),
    }
    for name, indices in layouts.items():
        assert read_report_lines(tmp_path / name) == [
            ",".join(row[i] for i in indices) for row in rows
        ]


def test_backfill_overwrites_reports_and_quarantines_untimed_records(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    pay_types_path = tmp_path / "labels.csv"
    reports_dir = tmp_path / "reports"
    archive_dir.mkdir()
    pay_types_path.write_text("PayType,value\n0,Prepaid\n0,Listed twice\n")
    for name in ("a.csv", "b.csv"):
        (archive_dir / name).write_text(
            "header\n,,,,,,2024/03/01 00:00:00,0,10000\n" + ",,7\n" * 2
        )
        backfill_reports(spark, str(archive_dir), str(pay_types_path), str(reports_dir))

    assert read_report_lines(reports_dir / "report1_daily")[1:] == ["2024/03/01,4.00"]
    untimed_df = spark.read.parquet(str(reports_dir / "untimed_records"))
    assert_rows(
        untimed_df.select("file_name", "cdr_id_1", "copies"),
        [("a.csv", "7", 2), ("b.csv", "7", 2)],
    )


def test_enriched_records_are_partitioned_by_day_and_fully_overwritten(
    spark, pay_types, tmp_path
):
    write_enriched_records(
        make_df(spark, "sms_records", [make_record(5 * DAY)]), pay_types, str(tmp_path)
    )
    records_df = make_df(
        spark,
        "sms_records",
        [make_record(0, 1.0), make_record(0, None, record_date="x")],
    )
    enriched_df = write_enriched_records(records_df, pay_types, str(tmp_path))
    assert_rows(
        enriched_df.select("event_time", "revenue_toman"),
        [(at(0), 0.0001), (None, None)],
    )
    assert [partition.name for partition in tmp_path.glob("*/event_day=2*")] == [
        "event_day=2024-03-01"
    ]


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, pay_types, tmp_path
):
    report = DailyReport(spark, str(tmp_path))
    report.refresh(
        make_df(spark, "sms_records", [make_record(0, 30.0), make_record(DAY)]),
        pay_types,
        "first",
    )

    def get_second_day_mtimes():
        partition_dir = tmp_path / "report" / "event_day=2024-03-02"
        return {path.name: path.stat().st_mtime_ns for path in partition_dir.iterdir()}

    original_mtimes = get_second_day_mtimes()
    for _ in range(2):
        report.refresh(
            make_df(spark, "sms_records", [make_record(1, 30.0)]), pay_types, "late"
        )
    assert get_second_day_mtimes() == original_mtimes
    # Each of the two small debits would round to zero on its own.
    assert_rows(
        report.read(),
        [
            ("Prepaid", 2, 0.01, "late", date(2024, 3, 1)),
            ("Prepaid", 1, 1.0, "first", date(2024, 3, 2)),
        ],
    )


def test_quarantine_splits_valid_and_invalid_records_preserving_fields(
    spark, pay_types, tmp_path
):
    invalid_by_reason = {
        "missing_time": make_record(0, None, record_date=None),
        "bad_time": make_record(0, None, record_date=""),
        "bad_debit": make_record(0, float("inf"), paytype_515=9),
        "unknown_pay_type": make_record(0, paytype_515=None),
    }
    records_df = make_df(
        spark,
        "sms_records",
        [make_record(0, -1.0), make_record(0, -1.0), *invalid_by_reason.values()],
    )
    output_paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    valid_df, quarantined_df = quarantine_invalid_records(
        records_df, pay_types.union(pay_types), *output_paths
    )
    rows = records_df.collect()
    assert_rows(valid_df, rows[:2])
    assert_rows(
        quarantined_df,
        [(*row, reason) for row, reason in zip(rows[2:], invalid_by_reason)],
    )


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_ledger_keeps_corrections_regardless_of_load_order(spark, tmp_path, order):
    record_key = {"cdr_id_1": "1", "cdr_sub_id_2": "0"}
    loads = {
        "a": [make_record(0, 90_000.0, **record_key)] * 2
        + [make_record(0, cdr_id_1="2")],
        "b": [
            make_record(0, 20_000.0, DAY, **record_key),
            make_record(0, None, DAY, **record_key),
        ],
    }
    ledger = Ledger(spark, str(tmp_path))
    for load_id in order:
        ledger.merge(make_df(spark, "sms_records", loads[load_id]), load_id)
    assert_rows(ledger.read(), [("1", "0", "2024/03/01 00:00:00", 2.0, at(DAY), 4)])
    assert_rows(ledger.unidentified.read().select("cdr_id_1"), [("2",)])
