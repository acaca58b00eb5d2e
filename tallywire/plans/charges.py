"""Charging record parsing and aggregation shared by all revenue and subscriber jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import parse_record_time
from tallywire.functions.evaluation import with_pushdown_barrier
from tallywire.functions.money import usable_debit
from tallywire.operators.skew import lookup_join

# Values of roamstate_519 for national and international roaming.
ROAMING_STATES = ("1", "2")


def parse_charges(records: DataFrame) -> DataFrame:
    """Add ``event_time``, ``event_day``, ``debit``, ``sender`` and ``recipient`` to all records.

    Invalid timestamps and debit amounts are parsed as null.
    """
    return _with_charge_columns(records, parse_record_time(F.col("record_date")))


def parse_timed_charges(records: DataFrame) -> DataFrame:
    """Like :func:`parse_charges`, but keep only records with a valid event time."""
    event_time = with_pushdown_barrier(parse_record_time(F.col("record_date")))
    return _with_charge_columns(records, event_time).filter(
        F.col("event_time").isNotNull()
    )


def parse_sender_charges(records: DataFrame) -> DataFrame:
    """Like :func:`parse_charges`, but keep only records with a valid event time and a sender."""
    return parse_timed_charges(records).filter(F.col("sender").isNotNull())


def _with_charge_columns(records: DataFrame, event_time: Column) -> DataFrame:
    return records.withColumn("event_time", event_time).withColumns(
        {
            "event_day": F.col("event_time").cast("date"),
            "debit": usable_debit(F.col("debit_amount_42")),
            "sender": F.col("callingpartyimsi_494"),
            "recipient": F.col("calledpartyimsi_495"),
        }
    )


def aggregate_charges(charges: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``record_count`` and total ``debit`` per group."""
    return charges.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.sum("debit").alias("debit")
    )


def roll_up_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the output of :func:`aggregate_charges` to a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"), F.sum("debit").alias("debit")
    )


def label_pay_types(df: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Left join the ``pay_type`` label: one row per lookup match, or a null label if unmatched.

    Reports aggregate by code before labelling, so the join processes only a few rows.
    """
    labels = pay_types.select(
        F.col("paytype").alias("paytype_515"), F.col("value").alias("pay_type")
    )
    return lookup_join(df, labels, ["paytype_515"])


def aggregate_by_pay_type(
    records: DataFrame, pay_types: DataFrame, period: Column, period_name: str
) -> DataFrame:
    """Compute ``record_count`` and total ``debit`` per period and ``pay_type``.

    Records without a valid event time are excluded.
    """
    code_totals = aggregate_charges(
        parse_timed_charges(records), period.alias(period_name), "paytype_515"
    )
    return roll_up_totals(
        label_pay_types(code_totals, pay_types), period_name, "pay_type"
    )


def is_roaming() -> Column:
    """Return a predicate matching messages sent from outside the home network."""
    return F.col("roamstate_519").isin(*ROAMING_STATES)


def positive_debit() -> Column:
    """Return the debit if positive, or null for refunds and free messages."""
    return F.when(F.col("debit") > 0, F.col("debit"))
