"""Infer a record's pay-type code, so that unlabelled revenue can be attributed."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.clock import timestamp_ntz_literal
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.charges import parse_timed_charges
from tallywire.storage.scratch import materialize

# Minimum share of a price's records for a code to be plausible. Allows at most 200 codes per price.
_MIN_PLAUSIBLE_SHARE = 0.005


def predict_pay_types(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled records before ``cutoff`` and predict the pay-type code of the rest.

    Senders rarely change plan, and each plan has its own prices, so the default prediction is the
    sender's last known code. If that code is rare at the record's price (indicating a plan change)
    or the sender is new, use the most frequent code for that price. If both the sender and the
    price are unseen, fall back to the most frequent code overall.
    """
    code = F.col("paytype_515")
    price = F.struct(
        "usage_service_type_19", "roamstate_519", F.abs("debit").alias("debit")
    )
    charges = parse_timed_charges(records).withColumn("price", price)
    is_training = (
        F.col("event_time") < timestamp_ntz_literal(cutoff)
    ) & code.isNotNull()
    training_df = charges.filter(is_training)

    counts = materialize(training_df.groupBy("price", code).count())
    mode_code = F.min_by(code, F.struct(-F.col("count"), code))
    global_mode = (
        counts.groupBy(code).agg(F.sum("count").alias("count")).agg(mode_code).scalar()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("price"))
    price_codes = (
        counts.withColumn("is_plausible", share >= _MIN_PLAUSIBLE_SHARE)
        .groupBy("price")
        .agg(
            mode_code.alias("price_code"),
            F.collect_set(F.when(F.col("is_plausible"), code)).alias("plausible"),
        )
    )
    sender_codes = training_df.groupBy("sender").agg(
        F.max_by(code, F.struct("event_time", code)).alias("sender_code")
    )

    output_cols = ["cdr_id_1", "cdr_sub_id_2", "record_date", "paytype_515"]
    scoring_df = charges.filter(~is_training).select(*output_cols, "sender", "price")
    with_price_codes = lookup_join(
        scoring_df, materialise_if_large(price_codes), ["price"]
    )
    features = lookup_join(
        with_price_codes,
        materialise_if_large(sender_codes),
        ["sender"],
        keys_from=scoring_df,
    )
    plausible_sender_code = F.when(
        F.array_contains("plausible", F.col("sender_code")), F.col("sender_code")
    )
    prediction = F.coalesce(
        plausible_sender_code, "price_code", "sender_code", global_mode
    )
    return features.select(*output_cols, prediction.alias("predicted_paytype"))
