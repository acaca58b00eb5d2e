"""Sliding-window, deduplicated and finalized revenue from the stream of charging records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    timestamp_ntz_literal,
    seconds_interval,
)
from tallywire.functions.money import DEBIT_TOTAL_TYPE, revenue, revenue_or_zero
from tallywire.plans.charges import (
    roll_up_totals,
    label_pay_types,
    parse_timed_charges,
    aggregate_charges,
)
from tallywire.plans.revenue.series import explode_hour_windows
from tallywire.sources.tables import CHARGING_FIELDS, SCHEMAS
from tallywire.storage.scratch import materialize
from tallywire.streaming.copies import deduplicate_stream
from tallywire.streaming.job import StreamJob, Writers

_TOTALS_SCHEMA = f"record_count bigint, debit {DEBIT_TOTAL_TYPE}"


def _quarter_hour() -> Column:
    return floor_time(F.col("event_time"), QUARTER_HOUR)


class SlidingRevenue(StreamJob):
    """Computes revenue per pay type over one-hour windows that slide every 15 minutes.

    Each batch is pre-aggregated into 15-minute buckets, so only those few rows are exploded into
    their four overlapping windows. The output table is the only state.
    """

    def __init__(self, spark: SparkSession, state_dir: str, pay_types: DataFrame):
        super().__init__(spark, state_dir)
        self.pay_types = pay_types
        self._windows = self.merging_table(
            "windows",
            f"window_start timestamp_ntz, pay_type string, {_TOTALS_SCHEMA}",
            lambda df: roll_up_totals(df, "window_start", "pay_type"),
        )

    def writers(self, records: DataFrame) -> Writers:
        charges = parse_timed_charges(records).select(
            _quarter_hour().alias("quarter_hour"), "paytype_515", "debit"
        )
        return {"windows": self.each_batch(charges, self.apply)}

    def apply(self, charges: DataFrame, tag: str) -> None:
        """Upsert the windows affected by the batch."""
        totals_by_code = aggregate_charges(charges, "quarter_hour", "paytype_515")
        labeled = label_pay_types(totals_by_code, self.pay_types)
        updates = labeled.withColumn(
            "window_start", explode_hour_windows(F.col("quarter_hour"))
        )
        self._windows.upsert(self._windows.combine(updates), tag)

    def read(self) -> DataFrame:
        """Return the record count and revenue for each non-empty window and pay type."""
        return (
            self._windows.read()
            .withColumn("revenue", revenue(F.col("debit")))
            .drop("debit")
        )


class DeduplicatedRevenue(StreamJob):
    """Computes daily revenue after deduplicating redelivered records."""

    has_large_state = True

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._days = self.merging_table(
            "days",
            f"event_day date, {_TOTALS_SCHEMA}",
            lambda df: roll_up_totals(df, "event_day"),
        )

    def writers(self, records: DataFrame) -> Writers:
        # The state is keyed by a 32-byte digest of the record. Adding zero normalizes -0.0 to 0.0.
        payload = F.struct(*CHARGING_FIELDS).withField(
            "debit_amount_42", F.col("debit_amount_42") + 0.0
        )
        digest = F.unhex(F.sha2(F.to_json(payload), 256)).alias("digest")
        charges = parse_timed_charges(records).select(digest, "event_day", "debit")
        return {
            "days": self.each_batch(deduplicate_stream(charges, "digest"), self.apply)
        }

    def apply(self, new_records: DataFrame, tag: str) -> None:
        """Add previously unseen records to the daily totals."""
        # Materialize even when a replay skips the commit: Spark only saves state on evaluation.
        self._days.upsert(materialize(aggregate_charges(new_records, "event_day")), tag)

    def read(self) -> DataFrame:
        """Return the daily count and revenue of distinct records."""
        return (
            self._days.read()
            .withColumn("revenue", revenue(F.col("debit")))
            .drop("debit")
        )


class FinalRevenue(StreamJob):
    """Finalizes each 15-minute window once and stores late records separately for adjustment.

    The watermark follows ``file_time``, so files should arrive in that order. An event-time
    watermark would be unsafe: one future-dated record caused by clock skew would close windows early.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, grace_seconds: int = 2 * HOUR
    ):
        super().__init__(spark, state_dir)
        self._deadline = F.col("window_start") + seconds_interval(
            QUARTER_HOUR + grace_seconds
        )
        # Keys never repeat, but every batch reads this table, so it still needs compaction.
        self.published = self.merging_table(
            "published", f"window_start timestamp_ntz, {_TOTALS_SCHEMA}", lambda df: df
        )
        self.late_records = self.table(
            "late_records", f"{SCHEMAS['sms_records']}, copies bigint"
        )
        self._on_time = self.merging_table(
            "on_time",
            f"window_start timestamp_ntz, {_TOTALS_SCHEMA}, file_time timestamp_ntz",
            self._add_up,
        )

    @staticmethod
    def _add_up(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy("window_start", *extra_keys).agg(
            F.sum("record_count").alias("record_count"),
            F.sum("debit").alias("debit"),
            F.max("file_time").alias("file_time"),
        )

    def writers(self, records: DataFrame) -> Writers:
        return {"published": self.each_batch(records, self.apply)}

    def apply(self, records: DataFrame, tag: str) -> None:
        """Split the batch into late and on-time records, then publish any windows it closes."""
        is_open = self._is_open()
        is_on_time = (F.col("file_time") <= self._deadline) & is_open
        charges = (
            parse_timed_charges(records)
            .withColumns({"window_start": _quarter_hour(), "record_count": F.lit(1)})
            .withColumn("late", F.when(~is_on_time, F.struct(*records.columns)))
        )
        # Include late records in the grouping key so that the batch is scanned only once.
        totals = materialize(self._add_up(charges, "late"))
        is_late = F.col("late").isNotNull()
        late = totals.filter(is_late)
        self.late_records.append(
            late.select("late.*", F.col("record_count").alias("copies")), tag
        )
        # Late records are excluded from the window totals but still advance the watermark.
        updates = totals.filter(~is_late).unionByName(
            late.select("window_start", "file_time"), allowMissingColumns=True
        )
        self._on_time.upsert(self._add_up(updates), tag)

        max_file_time = self._on_time.read_parts().agg(F.max("file_time")).scalar()
        self._publish(is_open & (self._deadline < max_file_time))

    def finish(self) -> None:
        """Publish all remaining open windows. Call this once the input has ended."""
        self._publish(self._is_open())

    def _is_open(self) -> Column:
        """Return a predicate matching windows later than the last published one."""
        if not self.published.exists():
            return F.lit(True)
        last_window = self.published.read().agg(F.max("window_start")).first()[0]
        return (
            F.lit(True)
            if last_window is None
            else F.col("window_start") > timestamp_ntz_literal(last_window)
        )

    def _publish(self, is_due: Column) -> None:
        due_windows = self._on_time.read().filter(is_due & (F.col("record_count") > 0))
        self.published.upsert(due_windows.drop("file_time"))

    def read(self) -> DataFrame:
        """Return the published and late-record totals for each 15-minute window."""
        late_totals = (
            parse_timed_charges(self.late_records.read())
            .groupBy(_quarter_hour().alias("window_start"))
            .agg(
                F.sum("copies").alias("late_count"),
                F.sum(F.col("debit") * F.col("copies")).alias("late_debit"),
            )
        )
        return (
            self.published.read()
            .join(late_totals, "window_start", "full")
            .select(
                "window_start",
                F.coalesce("record_count", F.lit(0)).alias("record_count"),
                revenue_or_zero(F.col("debit")).alias("revenue"),
                F.coalesce("late_count", F.lit(0)).alias("late_count"),
                revenue_or_zero(F.col("late_debit")).alias("late_revenue"),
            )
        )
