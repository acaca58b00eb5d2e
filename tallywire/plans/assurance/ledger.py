"""A ledger with one row per charged segment, deduplicated across redeliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.money import DEBIT_TYPE, revenue
from tallywire.plans.charges import parse_charges
from tallywire.session import run_together
from tallywire.sources.tables import SCHEMAS
from tallywire.storage.filesystem import join_path
from tallywire.storage.tables import MergeOnReadTable, StoredTable

SEGMENT_KEYS = ("cdr_id_1", "cdr_sub_id_2")

_ENTRY_SCHEMA = (
    f"cdr_id_1 string, cdr_sub_id_2 string, file_time timestamp_ntz, debit {DEBIT_TYPE}, "
    "record_date string, deliveries bigint"
)


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    """Return each segment's latest delivered version, breaking ties by content, not load order."""
    return (
        entries.groupBy(*SEGMENT_KEYS)
        .agg(
            F.max(F.struct("file_time", "debit", "record_date")).alias("current"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(*SEGMENT_KEYS, "current.*", "deliveries")
    )


class Ledger:
    """A merge-on-read ledger. Each load writes only its own segments; reads resolve versions."""

    def __init__(self, spark: SparkSession, location: str):
        self._entries = MergeOnReadTable(
            spark, join_path(location, "entries"), _ENTRY_SCHEMA, _get_latest_versions
        )
        self.unidentified = StoredTable(
            spark, join_path(location, "unidentified"), SCHEMAS["sms_records"]
        )

    def merge(self, records: DataFrame, load: str) -> None:
        """Upsert the records unless the named load has already been committed.

        Records with a null ID or sub-ID are appended to the ``unidentified`` table.
        """
        has_keys = F.col("cdr_id_1").isNotNull() & F.col("cdr_sub_id_2").isNotNull()
        entries = parse_charges(records.filter(has_keys)).withColumn(
            "deliveries", F.lit(1)
        )
        run_together(
            records.sparkSession,
            lambda: self._entries.upsert(_get_latest_versions(entries), tag=load),
            lambda: self.unidentified.append(records.filter(~has_keys), tag=load),
        )

    def read(self) -> DataFrame:
        """Return the current version and delivery count of each segment."""
        return self._entries.read().select(
            *SEGMENT_KEYS,
            "record_date",
            revenue(F.col("debit")).alias("revenue"),
            "file_time",
            "deliveries",
        )
