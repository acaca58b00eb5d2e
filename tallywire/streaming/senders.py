"""Per-sender results from the stream of charging records."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    MINUTE,
    period_number,
    seconds_interval,
    to_seconds,
)
from tallywire.functions.money import DEBIT_TOTAL_TYPE, DEBITS_PER_TOMAN, revenue
from tallywire.plans.charges import parse_sender_charges
from tallywire.storage.scratch import materialize
from tallywire.streaming.job import StreamJob, Writers


class SenderSessions(StreamJob):
    """Sessionizes each sender's records, starting a new session after inactivity exceeding ``gap``.

    Spark's session windows either drop late records or emit every session in every batch. Here a
    batch stores only its own sessions, and those within ``gap`` of each other are combined when the
    table's parts are merged, so a late record can extend or bridge sessions at any time.
    """

    def __init__(self, spark: SparkSession, state_dir: str, gap: int = 30 * MINUTE):
        super().__init__(spark, state_dir)
        self.gap = gap
        self._sessions = self.merging_table(
            "sessions",
            "sender string, first_time timestamp_ntz, last_time timestamp_ntz, "
            f"record_count bigint, debit {DEBIT_TOTAL_TYPE}",
            self._join_touching,
        )

    def writers(self, records: DataFrame) -> Writers:
        charges = parse_sender_charges(records).select("sender", "event_time", "debit")
        return {"sessions": self.each_batch(charges, self.apply)}

    def apply(self, charges: DataFrame, batch_tag: str) -> None:
        """Sessionize the micro-batch and upsert its sessions."""
        # Records in a time bucket no longer than the gap always share a session. Pre-aggregating
        # them reduces even a bulk sender to a few dozen rows per day.
        time_bucket = period_number(to_seconds(F.col("event_time")), self.gap)
        partial_sessions = charges.groupBy("sender", time_bucket).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("record_count"),
            F.sum("debit").alias("debit"),
        )
        self._sessions.upsert(self._join_touching(partial_sessions), batch_tag)

    def _join_touching(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("sender").orderBy("first_time")
        max_prior_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_pause",
                F.col("first_time") > max_prior_end + seconds_interval(self.gap),
            )
            .withColumn("session_no", F.count_if("after_pause").over(window))
            .groupBy("sender", "session_no")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("record_count").alias("record_count"),
                F.sum("debit").alias("debit"),
            )
            .drop("session_no")
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including those that may still be extended."""
        return (
            self._sessions.read()
            .withColumn("revenue", revenue(F.col("debit")))
            .drop("debit")
        )


class SpendAlerts(StreamJob):
    """Alerts once when a sender's daily spend reaches ``limit``. Refunds are excluded.

    Files should arrive in ``file_time`` order, with equal timestamps in the same micro-batch.
    """

    _KEY = ["sender", "event_day"]

    def __init__(self, spark: SparkSession, state_dir: str, limit: int | Decimal = 200):
        super().__init__(spark, state_dir)
        self.limit = limit
        self._alerts = self.table(
            "alerts",
            "sender string, event_day date, alerted_at timestamp_ntz, spend double",
        )
        self._spend = self.merging_table(
            "spend",
            f"sender string, event_day date, debit {DEBIT_TOTAL_TYPE}",
            self._add_up,
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        # Sort by day so that Parquet min/max statistics let a batch skip unrelated days.
        totals = df.groupBy(*self._KEY).agg(F.sum("debit").alias("debit"))
        return totals.sortWithinPartitions("event_day")

    def writers(self, records: DataFrame) -> Writers:
        charges = parse_sender_charges(records).select(*self._KEY, "file_time", "debit")
        return {"alerts": self.each_batch(charges, self.apply)}

    def apply(self, charges: DataFrame, batch_tag: str) -> None:
        """Append the alerts triggered by the micro-batch, then update the daily spend.

        This order ensures that a replay after any failure computes its alerts from the same spend.
        """
        delivery_totals = materialize(
            charges.filter(F.col("debit") > 0)
            .groupBy(*self._KEY, "file_time")
            .agg(F.sum("debit").alias("debit"))
        )
        self._alerts.append(self._crossings(delivery_totals), batch_tag)
        self._spend.upsert(self._add_up(delivery_totals), batch_tag)

    def _crossings(self, delivery_totals: DataFrame) -> DataFrame:
        # The distinct days are few enough to collect, and let the scan skip all other days.
        days = delivery_totals.agg(F.collect_set("event_day")).first()[0]
        prior_spend = self._spend.read_parts().filter(F.col("event_day").isin(days))
        # Prior spend has a null file_time and sorts first. Each key has one row per delivery.
        combined_spend = delivery_totals.unionByName(
            prior_spend.join(delivery_totals, self._KEY, "left_semi"),
            allowMissingColumns=True,
        )
        running_total = F.sum("debit").over(
            Window.partitionBy(*self._KEY).orderBy("file_time")
        )
        total = F.col("total")
        limit = F.lit(self.limit * DEBITS_PER_TOMAN)
        return (
            combined_spend.withColumn("total", running_total)
            .filter(F.col("file_time").isNotNull())
            .filter((total >= limit) & (total - F.col("debit") < limit))
            .withColumns({"alerted_at": F.col("file_time"), "spend": revenue(total)})
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()
