"""Check that single-file reports are aggregated upstream of the task that writes them."""

import pytest

from tallywire.functions.clock import DAY, QUARTER_HOUR
from tallywire.plans.revenue import queries, reports
from tallywire.streaming.reports import run_revenue_reports
from tests.builders import make_record, write_files, write_table
from tests.comparison import read_report_lines


@pytest.fixture
def writer_plans(monkeypatch, capsys):
    """Capture the part of each report's physical plan that runs in the write task."""
    plans = []
    original_write = reports.write_headed_csv

    def explain_and_write(df, *args):
        df.explain()
        plans.append(capsys.readouterr().out.partition("Exchange SinglePartition")[0])
        original_write(df, *args)

    monkeypatch.setattr(reports, "write_headed_csv", explain_and_write)
    monkeypatch.setattr(
        reports, "run_together", lambda _, *actions: [action() for action in actions]
    )
    return plans


def assert_writers_only_sort(plans, expected_count):
    assert len(plans) == expected_count
    for plan in plans:
        assert "Sort" in plan and "Coalesce" not in plan and "Aggregate" not in plan


def test_daily_report_aggregates_before_write_stage(
    spark_at_scale, tmp_path, writer_plans
):
    write_table(
        tmp_path,
        "sms_records",
        [make_record(n % 5 * DAY + n * 1000) for n in range(20)],
    )
    write_table(tmp_path, "pay_types", [(0, "Prepaid")])
    published = queries.report_daily(spark_at_scale, str(tmp_path)).collect()
    assert published == [(f"2024/03/0{day}", 4.0) for day in range(1, 6)]
    assert_writers_only_sort(writer_plans, 1)


def test_quarter_hour_reports_aggregate_before_write_stage(
    spark_at_scale, tmp_path, writer_plans
):
    records = [make_record(n % 2 * QUARTER_HOUR, paytype_515=n % 3) for n in range(6)]
    write_table(tmp_path, "sms_records", records)
    write_table(tmp_path, "pay_types", [(code, "Prepaid") for code in range(3)])
    assert sorted(
        queries.report_quarter_hour(spark_at_scale, str(tmp_path)).collect()
    ) == [
        ("00:00:00 2024/03/01", "Prepaid", 3, 3.0, 1.0, 1.0),
        ("00:15:00 2024/03/01", "Prepaid", 3, 3.0, 1.0, 1.0),
    ]
    assert_writers_only_sort(writer_plans, 3)


def make_delivery_csv(*days):
    # Synthetic charging records of one toman each.
    return "header\n" + "".join(
        f",,1,,,,2024/03/{day:02d} 00:00:00,0,10000\n" for day in days
    )


def test_backfill_aggregates_before_write_stage(spark_at_scale, tmp_path, writer_plans):
    archive_dir = write_files(
        tmp_path / "archive",
        {"a.csv": make_delivery_csv(2, 1), "b.csv": make_delivery_csv(2)},
    )
    pay_types_path = write_table(tmp_path, "pay_types", [(0, "Prepaid")])
    reports.backfill_reports(
        spark_at_scale, archive_dir, pay_types_path, str(tmp_path / "reports")
    )
    assert read_report_lines(tmp_path / "reports" / "report4_full")[1:] == [
        "00:00:00 2024/03/01,Prepaid,1,1.00",
        "00:00:00 2024/03/02,Prepaid,2,2.00",
    ]
    assert_writers_only_sort(writer_plans, 4)


def stream_daily_lines(spark, base_dir, files):
    inbox_dir = write_files(base_dir / "inbox", files)
    pay_types_path = write_table(base_dir, "pay_types", [(0, "Prepaid")])
    run_revenue_reports(
        spark,
        inbox_dir,
        pay_types_path,
        str(base_dir / "reports"),
        str(base_dir / "state"),
    )
    return read_report_lines(base_dir / "reports" / reports.DAILY_REPORT)[1:]


def test_stream_aggregates_before_write_stage(spark_at_scale, tmp_path, writer_plans):
    lines = stream_daily_lines(
        spark_at_scale, tmp_path, {"a.csv": make_delivery_csv(3, 1, 3)}
    )
    assert lines == ["2024/03/01,1.00", "2024/03/03,2.00"]
    assert_writers_only_sort(writer_plans, 4)


def test_stream_restart_merges_stored_totals_before_write_stage(
    spark_at_scale, tmp_path, writer_plans
):
    stream_daily_lines(spark_at_scale, tmp_path, {"a.csv": make_delivery_csv(2, 3)})
    lines = stream_daily_lines(
        spark_at_scale, tmp_path, {"late.csv": make_delivery_csv(1, 2)}
    )
    assert lines == ["2024/03/01,1.00", "2024/03/02,2.00", "2024/03/03,1.00"]
    assert_writers_only_sort(writer_plans, 8)
