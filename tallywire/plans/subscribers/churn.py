"""Predict which recently active senders will churn in the coming week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.clock import DAY, seconds_between
from tallywire.plans.charges import parse_sender_charges
from tallywire.storage.scratch import materialize

LOOK_BACK_DAYS = 14
LOOK_AHEAD_DAYS = 7


def _build_snapshots(
    records: DataFrame, cutoff: date, training_weeks: int
) -> DataFrame:
    """Build snapshots of recently active senders at ``cutoff`` and at earlier weekly cutoffs.

    Each row holds a sender's activity before ``as_of`` and the churn label for the following week.
    """
    daily_activity = (
        parse_sender_charges(records)
        .groupBy("sender", "event_day")
        .agg(F.count("*").alias("records"), F.max("event_time").alias("last_seen"))
    )
    cutoffs = [
        F.date_sub(F.lit(cutoff), LOOK_AHEAD_DAYS * week)
        for week in range(training_weeks + 1)
    ]
    day_offset = F.datediff("event_day", "as_of")
    is_before_cutoff = day_offset < 0
    return (
        daily_activity.withColumn("as_of", F.explode(F.array(*cutoffs)))
        .filter(day_offset.between(-LOOK_BACK_DAYS, LOOK_AHEAD_DAYS - 1))
        .groupBy("sender", "as_of")
        .agg(
            F.max(F.when(is_before_cutoff, F.col("last_seen"))).alias("last_seen"),
            F.sum(F.when(is_before_cutoff, F.col("records"))).alias("records"),
            F.count_if(is_before_cutoff).alias("active_days"),
            F.count_if(is_before_cutoff & (day_offset >= -LOOK_AHEAD_DAYS)).alias(
                "active_days_last_week"
            ),
            F.bool_and(is_before_cutoff).alias("fell_silent"),
        )
        .filter(F.col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    recency_seconds = seconds_between(
        F.col("last_seen"), F.col("as_of").cast("timestamp_ntz")
    )
    recency_days = recency_seconds.cast("double") / DAY
    activity_features = [
        F.log1p(name) for name in ("records", "active_days", "active_days_last_week")
    ]
    return [recency_days, F.log1p(recency_days), *activity_features]


def _fit_churn_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression."""
    label = F.col("fell_silent").cast("double").alias("label")
    base_rate = examples.agg(F.avg(label)).first()[0]
    if base_rate in (None, 0.0, 1.0):
        # Training needs examples of both classes, so fall back to a constant probability.
        return F.lit(0.5 if base_rate is None else base_rate)

    training_df = examples.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"), label
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training_df)
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_churn(records: DataFrame, cutoff: date, training_weeks: int = 3) -> DataFrame:
    """Return each recently active sender's churn probability and observed outcome.

    Churn means sending nothing in the week starting at ``cutoff``. A logistic regression is trained
    on earlier weekly snapshots, whose labels are all known by ``cutoff``. Later records are used
    only to report ``fell_silent``.

    ``training_weeks`` bounds the training set: each earlier week contributes one example per sender
    active before it. It does not limit which senders are scored.
    """
    snapshots = materialize(_build_snapshots(records, cutoff, training_weeks))
    is_current = F.col("as_of") == F.lit(cutoff)
    probability = _fit_churn_probability(snapshots.filter(~is_current))
    # Round away floating-point noise caused by task completion order.
    return snapshots.filter(is_current).select(
        "sender",
        "last_seen",
        "fell_silent",
        F.round(probability, 6).alias("churn_probability"),
    )
