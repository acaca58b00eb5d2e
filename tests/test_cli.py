"""Tests for the command-line interface."""

import os
from datetime import UTC

import pytest

from tallywire.catalog import QUERIES
from tallywire.cli import main
from tallywire.definitions import load_sql_definition
from tests.builders import (
    DIRTY_DELIVERIES,
    at,
    add_stream_file,
    make_post,
    make_record,
    write_files,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_rows


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_saves_result_as_parquet(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "live_keys", small_tables, "--save", output_path], spark) == 0
    assert_matches_sql(
        spark.read.parquet(output_path), small_tables, load_sql_definition("live_keys")
    )


def test_serve_lookups_reads_table_written_by_city_stream(spark, tmp_path, capsys):
    posts_path = add_stream_file(
        tmp_path / "posts", "city_posts", [make_post(1, "Oslo", "NO")]
    )
    table_path = tmp_path / "table"
    stream_args = [
        "city-stream",
        posts_path,
        str(table_path),
        str(tmp_path / "state"),
        "--files-per-batch",
        "1",
    ]
    assert main(stream_args, spark) == 0

    requests_path = write_table(
        tmp_path, "lookup_requests", [{"seq": 1, "city_name": "OS%"}]
    )
    cache_path = write_table(tmp_path, "cache_entries", [])
    assert (
        main(
            [
                "serve-lookups",
                requests_path,
                cache_path,
                str(table_path),
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert "|1|OS%|NO|Miss|" in capsys.readouterr().out.replace(" ", "")


def test_record_stream_prints_result(spark, tmp_path, capsys):
    records_path = add_stream_file(
        tmp_path / "records", "sms_records", [make_record(0, 2_000_000.0)]
    )
    assert (
        main(
            ["record-stream", "spend-alerts", records_path, str(tmp_path / "state")],
            spark,
        )
        == 0
    )
    assert "ann|2024-03-01|2024-03-01 00:00:00|200.0" in capsys.readouterr().out


def test_ingested_raw_files_feed_reports_and_record_streams(spark, tmp_path):
    def run_cli(*args):
        output_path = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert main([*map(str, args), "--save", str(output_path)], spark) == 0
        return spark.read.parquet(str(output_path))

    input_dir = tmp_path / "inbox"
    records_path = tmp_path / "sms_records.parquet"
    write_table(tmp_path, "pay_types", [(0, "Prepaid")])
    # Each file's modification time is 30 days earlier than the previous file's.
    mtimes = {name: at(-i * 30 * 86_400) for i, name in enumerate(DIRTY_DELIVERIES)}
    for name in [*mtimes, "b.csv"]:
        write_files(input_dir, {name: DIRTY_DELIVERIES[name]})
        os.utime(input_dir / name, (0, mtimes[name].replace(tzinfo=UTC).timestamp()))
        records_df = run_cli("ingest", input_dir, records_path, tmp_path / "intake")
    assert_rows(
        records_df.groupBy("source_file", "file_time").count(),
        [(name, mtimes[name], count) for name, count in zip(mtimes, (1, 4, 2))],
    )
    assert_rows(
        run_cli("query", "report_daily", tmp_path),
        [("2024/03/01", 5.5), ("2024/03/02", 0.01)],
    )

    final_revenue_args = [
        "record-stream",
        "final-revenue",
        records_path,
        tmp_path / "final",
    ]
    assert run_cli(*final_revenue_args).isEmpty()
    assert_rows(
        run_cli(*final_revenue_args, "--end-of-input").select("revenue"),
        [(2.5,), (3.0,), (0.005,)],
    )


def test_reports_missing_feed(spark, tmp_path, capsys):
    assert (
        main(["load-feeds", str(tmp_path / "feed.csv"), str(tmp_path / "table")], spark)
        == 1
    )
    assert "no city feed" in capsys.readouterr().err
    assert not (tmp_path / "table").exists()


def test_does_not_overwrite_existing_output_directory(spark, tmp_path, capsys):
    posts_path = add_stream_file(
        tmp_path / "posts", "city_posts", [make_post(1, "Oslo", "NO")]
    )
    assert (
        main(["apply-posts", posts_path, str(tmp_path / "table"), posts_path], spark)
        == 1
    )
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(posts_path).count() == 1


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nothing", "anywhere"])
