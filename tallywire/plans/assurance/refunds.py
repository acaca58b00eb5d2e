"""Reconcile refunds against their original charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.money import revenue, usable_debit
from tallywire.operators.ordered import PrecedingMin, RunningSum, with_window_measures
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.charges import (
    parse_charges,
    parse_sender_charges,
    parse_timed_charges,
)
from tallywire.sources.tables import CHARGING_FIELDS
from tallywire.storage.scratch import materialize

# A refund can only match a charge with the same account key: sender and amount.
_ACCOUNT_KEYS = ["sender", "size"]
_RECORD_KEYS = ["cdr_id_1", "cdr_sub_id_2", "event_time"]


def _filter_refunds(records: DataFrame) -> DataFrame:
    # The filter on the raw amount is pushed down to the scan, so most records are never parsed.
    amount = F.col("debit_amount_42")
    return (
        records.filter(amount < 0)
        .withColumn("size", -usable_debit(amount))
        .filter("size > 0")
    )


def _find_candidate_charges(refunds: DataFrame, records: DataFrame) -> DataFrame:
    """Return charges with a valid event time that share an account key with a refund.

    The semi join drops non-matching charges before parsing.
    """
    amount = F.col("debit_amount_42")
    charges = records.filter(amount > 0).withColumns(
        {"sender": F.col("callingpartyimsi_494"), "size": usable_debit(amount)}
    )
    accounts = materialise_if_large(refunds.select(*_ACCOUNT_KEYS).distinct())
    return parse_timed_charges(
        lookup_join(charges, accounts, _ACCOUNT_KEYS, "left_semi")
    )


def find_unbacked_refunds(records: DataFrame) -> DataFrame:
    """Return refunds with no charge for the same sender and amount at or before the refund time."""
    refunds = materialize(
        parse_sender_charges(_filter_refunds(records)).select(
            *_ACCOUNT_KEYS, *_RECORD_KEYS
        )
    )
    party_cols = ["callingpartyimsi_494", "calledpartyimsi_495"]
    projected_df = records.select(*party_cols, "record_date", "debit_amount_42")
    first_charges = (
        _find_candidate_charges(refunds, projected_df)
        .groupBy(*_ACCOUNT_KEYS)
        .agg(F.min("event_time").alias("charged_at"))
    )
    return (
        lookup_join(refunds, materialise_if_large(first_charges), _ACCOUNT_KEYS)
        .filter(
            F.col("charged_at").isNull() | (F.col("charged_at") > F.col("event_time"))
        )
        .select(
            *_RECORD_KEYS[:2],
            "sender",
            "event_time",
            revenue(F.col("size")).alias("refunded")
        )
    )


def match_refunds_to_charges(records: DataFrame) -> DataFrame:
    """Return each refund with a ``backed`` flag and its matching charge, if any.

    Redeliveries are deduplicated. Matching is FIFO per account key: each refund matches the
    earliest unmatched charge at or before its event time. A running balance (cumulative charge
    count minus cumulative refund count) avoids simulating the queue: a refund is unbacked if and
    only if it brings the balance to a new minimum below zero.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        distinct_df = df.select(
            *CHARGING_FIELDS, *_ACCOUNT_KEYS, "event_time"
        ).distinct()
        return distinct_df.select(*_ACCOUNT_KEYS, *_RECORD_KEYS)

    refunds = materialize(deduplicate(parse_charges(_filter_refunds(records))))
    events = refunds.withColumn("is_refund", F.lit(True)).unionByName(
        deduplicate(_find_candidate_charges(refunds, records)).withColumn(
            "is_refund", F.lit(False)
        )
    )
    is_refund = F.col("is_refund")
    # A refund with a null event time sorts before all charges, so it remains unbacked.
    numbered_events = with_window_measures(
        materialize(events),
        _ACCOUNT_KEYS,
        ["event_time", "is_refund", "cdr_id_1", "cdr_sub_id_2"],
        charge_no=RunningSum((~is_refund).cast("int")),
        refund_no=RunningSum(is_refund.cast("int")),
    )
    numbered_events = materialize(numbered_events)

    balance = F.col("charge_no") - F.col("refund_no")
    with_min_balance = with_window_measures(
        numbered_events.filter(is_refund),
        _ACCOUNT_KEYS,
        ["refund_no"],
        low=PrecedingMin(balance),
    )
    prior_unbacked_count = -F.least("low", F.lit(0))
    matched_charge_no = F.when(
        balance + prior_unbacked_count >= 0, F.col("refund_no") - prior_unbacked_count
    )
    charges = numbered_events.filter(~is_refund).select(
        *_ACCOUNT_KEYS, "charge_no", F.struct(*_RECORD_KEYS).alias("by")
    )
    # Unbacked refunds get distinct negative keys, which never match and avoid skew on hot accounts.
    keyed_refunds = with_min_balance.withColumn(
        "charge_no", matched_charge_no.otherwise(-F.col("refund_no"))
    )
    return keyed_refunds.join(charges, [*_ACCOUNT_KEYS, "charge_no"], "left").select(
        "sender",
        F.col("cdr_id_1").alias("refund_id"),
        F.col("cdr_sub_id_2").alias("refund_sub_id"),
        F.col("event_time").alias("refund_time"),
        revenue(F.col("size")).alias("amount"),
        F.col("by").isNotNull().alias("backed"),
        F.col("by.cdr_id_1").alias("charge_id"),
        F.col("by.cdr_sub_id_2").alias("charge_sub_id"),
        F.col("by.event_time").alias("charge_time"),
    )
