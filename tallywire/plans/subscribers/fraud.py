"""Fraud scoring based on how far a sender's behaviour exceeds the population baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import HOUR, period_number, to_seconds
from tallywire.functions.money import revenue_or_zero
from tallywire.plans.charges import parse_charges, positive_debit
from tallywire.storage.scratch import materialize

PREMIUM_SERVICE = "25"
GATEWAY_SOURCE = "GATEWAY"

# Signals for each fraud pattern. A pattern scores only when all of its signals are elevated.
FRAUD_PATTERNS = {
    # High-volume bursts to recipients who never reply.
    "spam": ("peak_hour_records", "silent_recipients"),
    # A subscription used as an undeclared gateway: handset traffic to many distinct recipients.
    "gateway_abuse": ("handset_records", "handset_recipients"),
    # High message volume and spend on premium numbers.
    "premium_fraud": ("premium_records", "premium_spend"),
}
FRAUD_SIGNALS = tuple(
    signal for signals in FRAUD_PATTERNS.values() for signal in signals
)

# Minimum spread on the log scale, so even a low-variance signal must roughly double to score 1.
_MIN_SPREAD = 0.7


def compute_fraud_signals(records: DataFrame) -> DataFrame:
    """Compute ``record_count`` and ``FRAUD_SIGNALS`` for each sender.

    Records with a null event time count towards every metric except ``peak_hour_records``.
    """
    sender = F.col("sender")
    recipient = F.col("recipient")
    charges = parse_charges(records).filter(sender.isNotNull())
    is_from_handset = ~F.upper(F.trim("eventsource_cate_17")).eqNullSafe(GATEWAY_SOURCE)
    is_premium = F.col("usage_service_type_19") == PREMIUM_SERVICE

    hourly_totals = charges.groupBy(
        sender, period_number(to_seconds(F.col("event_time")), HOUR)
    ).agg(
        F.count("*").alias("record_count"),
        F.count("event_time").alias("timed_records"),
        F.count_if(is_from_handset).alias("handset_records"),
        F.count_if(is_premium).alias("premium_records"),
        F.sum(F.when(is_premium, positive_debit())).alias("premium_debit"),
    )

    # Group by unordered subscriber pair to detect replies without a self-join.
    endpoints = {
        "low": F.least(sender, recipient),
        "high": F.greatest(sender, recipient),
    }
    endpoint_aggs = [
        F.struct(
            F.col(name).alias("sender"),
            F.bool_and(sender == endpoint).alias("is_unanswered"),
            F.bool_or((sender == endpoint) & is_from_handset).alias("by_handset"),
        )
        for name, endpoint in endpoints.items()
    ]
    contact_flags = (
        charges.filter(sender != recipient)
        .withColumns(endpoints)
        .groupBy(*endpoints)
        .agg(F.array(*endpoint_aggs).alias("sides"))
        .select(F.inline("sides"))
    )
    return (
        hourly_totals.unionByName(contact_flags, allowMissingColumns=True)
        .groupBy("sender")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.max("timed_records").alias("peak_hour_records"),
            F.count_if("is_unanswered").alias("silent_recipients"),
            F.sum("handset_records").alias("handset_records"),
            F.count_if("by_handset").alias("handset_recipients"),
            F.sum("premium_records").alias("premium_records"),
            revenue_or_zero(F.sum("premium_debit")).alias("premium_spend"),
        )
        .filter(F.col("record_count") > 0)
    )


def score_fraud(records: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Score senders on ``FRAUD_PATTERNS`` and flag the top pattern if it reaches ``threshold``.

    Signals are log-scaled and normalised to 0 at the population median and 1 at the 95th
    percentile. Unlike the mean, percentiles are robust to outliers from fraudulent senders. A
    pattern's score is its minimum signal score, and ``fraud_score`` is the maximum pattern score.
    """
    sender_signals = materialize(compute_fraud_signals(records))
    # Rounding the logs to two decimals caps each percentile buffer at a few thousand values.
    baseline = sender_signals.agg(
        *(
            F.percentile(F.round(F.log1p(signal), 2), [0.5, 0.95]).alias(signal)
            for signal in FRAUD_SIGNALS
        )
    ).first()

    def score_signal(signal: str) -> Column:
        median, p95 = baseline[signal] or (0.0, 0.0)
        return F.greatest(
            (F.log1p(signal) - median) / max(p95 - median, _MIN_SPREAD), F.lit(0.0)
        )

    scores = {
        f"{name}_score": F.least(*map(score_signal, signals))
        for name, signals in FRAUD_PATTERNS.items()
    }
    max_score = F.greatest(*scores)
    top_pattern = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in FRAUD_PATTERNS)
    )
    return sender_signals.withColumns(scores).withColumns(
        {
            "fraud_score": max_score,
            "suspected": F.when(max_score >= threshold, top_pattern),
        }
    )
