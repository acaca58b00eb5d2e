"""Pay-type labelling and rating checks for charging records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.money import DEBITS_PER_TOMAN, revenue
from tallywire.operators.ranking import sample_per_group
from tallywire.operators.skew import lookup_join, materialise_if_large
from tallywire.plans.charges import (
    parse_charges,
    parse_timed_charges,
    aggregate_charges,
)

TARIFF_KEYS = ("usage_service_type_19", "roamstate_519", "paytype_515")


def reconcile_pay_types(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Reconcile the pay-type codes in the records against the lookup table.

    Returns one row per code in either input, with a ``status`` describing how reports treat it.
    """
    totals = aggregate_charges(
        parse_charges(records), F.col("paytype_515").alias("paytype")
    )
    lookup_df = pay_types.withColumn("is_listing", F.lit(True))
    record_count = F.coalesce(F.sum("record_count"), F.lit(0))
    label_rows = F.count("is_listing")
    status = (
        F.when(F.col("paytype").isNull(), "no_code")
        .when(label_rows == 0, "unknown")
        .when(label_rows > 1, "multiplied")
        .when(F.count("value") == 0, "unlabelled")
        .when(record_count == 0, "unused")
        .otherwise("ok")
    )
    return (
        totals.unionByName(lookup_df, allowMissingColumns=True)
        .groupBy("paytype")
        .agg(
            record_count.alias("record_count"),
            label_rows.alias("label_rows"),
            revenue(F.sum("debit")).alias("revenue"),
            status.alias("status"),
        )
    )


def find_misrated(records: DataFrame) -> DataFrame:
    """Return charges that differ from the most frequent price for their tariff."""
    amount = F.col("debit_amount_42")
    charges = (
        records.dropna(subset=list(TARIFF_KEYS))
        .filter((amount > 0) & (amount < float("inf")))
        .select("cdr_id_1", "cdr_sub_id_2", *TARIFF_KEYS, amount)
    )
    expected_prices = (
        charges.groupBy(*TARIFF_KEYS, amount)
        .count()
        .groupBy(*TARIFF_KEYS)
        .agg(F.min_by(amount, F.struct(-F.col("count"), amount)).alias("usual_debit"))
    )
    difference = (amount - F.col("usual_debit")) / DEBITS_PER_TOMAN
    return (
        lookup_join(
            charges, materialise_if_large(expected_prices), TARIFF_KEYS, "inner"
        )
        .filter(amount != F.col("usual_debit"))
        .select(*charges.columns, "usual_debit", difference.alias("revenue_difference"))
    )


def draw_audit_sample(
    records: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by day and pay-type code, with a sampling ``weight``.

    The records must be read directly from Parquet, as rows are identified by file name and index.
    """
    strata_cols = ["event_day", "paytype_515"]
    record_cols = ["cdr_id_1", "cdr_sub_id_2", "record_date"]
    with_row_id = records.withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    charges = parse_timed_charges(with_row_id).select(
        *strata_cols, *record_cols, "place"
    )
    sample_df = sample_per_group(charges, strata_cols, "place", sample_size, seed)
    return sample_df.select(*strata_cols, "sample_no", *record_cols, "weight")
