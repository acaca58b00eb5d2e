"""Streaming job that refreshes the four revenue reports from incoming charging files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywire.functions.money import DEBIT_TOTAL_TYPE
from tallywire.plans.revenue.reports import (
    UNTIMED_FOLDER,
    merge_totals,
    publish_reports,
    split_totals_and_untimed,
)
from tallywire.session import run_together
from tallywire.sources.charging_csv import read_pay_types, stream_deliveries
from tallywire.sources.tables import SCHEMAS
from tallywire.streaming.job import StreamJob, Writers

_TOTALS_SCHEMA = (
    "window_start timestamp_ntz, paytype_515 int, record_count bigint, "
    + ", ".join(
        f"{name} {DEBIT_TOTAL_TYPE}" for name in ("debit", "max_debit", "min_debit")
    )
)


class RevenueReports(StreamJob):
    """Parses each micro-batch once and overwrites the four revenue reports.

    The state has one row per 15-minute window and pay type code, regardless of input volume. It
    never expires, so arbitrarily late records still update the reports. Pay type labels are
    reloaded for each batch. Records without a valid timestamp go to the ``untimed`` table.
    """

    reads_small_files = True

    def __init__(
        self, spark: SparkSession, state_dir: str, pay_types: str, reports: str
    ):
        super().__init__(spark, state_dir)
        self.pay_types = pay_types
        self.reports = reports
        self.untimed = self.table(
            UNTIMED_FOLDER, f"{SCHEMAS['sms_records']}, copies bigint"
        )
        self._totals = self.merging_table("totals", _TOTALS_SCHEMA, merge_totals)

    def writers(self, records: DataFrame) -> Writers:
        records = records.withColumnRenamed("file_name", "source_file")
        return {"reports": self.each_batch(records, self.apply)}

    def apply(self, records: DataFrame, tag: str) -> None:
        """Merge the batch into the totals and republish them in full, so replays are idempotent."""
        totals, untimed = split_totals_and_untimed(records)
        run_together(
            self.spark,
            partial(self.untimed.append, untimed, tag),
            partial(self._totals.upsert, totals, tag),
        )
        pay_types = read_pay_types(self.spark, self.pay_types)
        publish_reports(self._totals.read_parts(), pay_types, self.reports)


def run_revenue_reports(
    spark: SparkSession,
    deliveries: str,
    pay_types: str,
    reports: str,
    state: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    multi_line: bool = False,
) -> None:
    """Refresh the four revenue reports as charging CSV files arrive in a landing directory."""
    records = stream_deliveries(spark, deliveries, files_per_batch, multi_line)
    RevenueReports(spark, state, pay_types, reports).run(records, every=every)
