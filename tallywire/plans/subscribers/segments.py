"""Behavioural segmentation of senders for tariff design."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.money import revenue_or_zero
from tallywire.plans.charges import is_roaming, positive_debit, parse_sender_charges
from tallywire.session import run_together
from tallywire.storage.scratch import materialize

NIGHT_END_HOUR = 6

_SENDERS_PER_TASK = 100_000


def build_sender_profiles(records: DataFrame) -> DataFrame:
    """Compute each sender's volume, recipient count, spend, and night-time and roaming shares."""
    return (
        parse_sender_charges(records)
        .groupBy("sender")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("recipient").alias("recipients"),
            revenue_or_zero(F.sum(positive_debit())).alias("spend"),
            (F.count_if(F.hour("event_time") < NIGHT_END_HOUR) / F.count("*")).alias(
                "night_share"
            ),
            (F.count_if(is_roaming()) / F.count("*")).alias("roaming_share"),
        )
    )


def _feature_columns() -> list[Column]:
    """Return clustering features, log-scaling counts and spend so bulk senders do not dominate."""
    log_features = [F.log1p(name) for name in ("record_count", "recipients", "spend")]
    return [*log_features, F.col("night_share"), F.col("roaming_share")]


def segment_senders(
    records: DataFrame, num_segments: int = 6, num_runs: int = 2
) -> DataFrame:
    """Assign each sender a ``segment``, numbered from lowest to highest usage.

    Runs k-means on the standardised features with ``num_runs`` different seeds and selects the
    model with the lowest training cost.
    """
    profiles = materialize(build_sender_profiles(records))
    # Round away floating-point noise caused by task completion order.
    stddevs = [F.round(F.stddev_pop(feature), 9) for feature in _feature_columns()]
    sender_count, *stddevs = profiles.agg(F.count("*"), *stddevs).first()
    if not any(stddevs):
        return profiles.withColumn("segment", F.lit(0))
    scaled = [
        feature / stddev if stddev else F.lit(0.0)
        for feature, stddev in zip(_feature_columns(), stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    # K-means samples initial centroids by position, so partitioning and order must be deterministic.
    num_partitions = math.ceil(sender_count / _SENDERS_PER_TASK)
    training_df = (
        features_df.repartition(num_partitions, "sender")
        .sortWithinPartitions("sender")
        .select("features")
    )
    training_df.persist()
    try:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
            for seed in range(num_runs)
        ]
        models = run_together(
            records.sparkSession,
            *(partial(kmeans.fit, training_df) for kmeans in estimators),
        )
    finally:
        training_df.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / sender_count, 9)
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *profiles.columns, F.get(segment_ids, "prediction").alias("segment")
    )
