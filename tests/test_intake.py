"""Tests for the intake job with many small input files."""

from tallywire.streaming.intake import ingest_deliveries
from tests.builders import write_files
from tests.comparison import assert_rows


def test_small_input_files_are_coalesced_into_one_output_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Synthetic input files with one record each.
    input_dir = write_files(
        tmp_path / "inbox", {f"{n}.csv": f"header\n,,{n}\n" for n in range(100)}
    )
    records_df = ingest_deliveries(
        session, input_dir, str(tmp_path / "records"), str(tmp_path / "state")
    )
    expected = [(f"{n}.csv", str(n)) for n in range(100)]
    assert_rows(records_df.select("source_file", "cdr_id_1"), expected)
    assert len(records_df.inputFiles()) == 1
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
