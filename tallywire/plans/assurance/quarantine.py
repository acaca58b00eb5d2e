"""Validate charging records and quarantine those that would distort reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.evaluation import with_pushdown_barrier
from tallywire.operators.skew import lookup_join
from tallywire.plans.charges import parse_charges
from tallywire.session import run_together
from tallywire.sinks.files import write_parquet


class QuarantineResult(NamedTuple):
    """The clean and quarantined output tables."""

    clean: DataFrame
    quarantined: DataFrame


def with_rejection_reason(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation rule, or null for clean records."""
    known_codes = pay_types.select(
        F.col("paytype").alias("paytype_515"), F.lit(True).alias("is_known")
    )
    reason = (
        F.when(F.col("record_date").isNull(), "missing_time")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("debit").isNull(), "bad_debit")
        .when(F.col("is_known").isNull(), "unknown_pay_type")
    )
    charges = parse_charges(
        lookup_join(records, known_codes.distinct(), ["paytype_515"])
    )
    return charges.select(
        *records.columns, with_pushdown_barrier(reason).alias("reason")
    )


def quarantine_invalid_records(
    records: DataFrame,
    pay_types: DataFrame,
    clean_location: str,
    quarantine_location: str,
) -> QuarantineResult:
    """Write clean and quarantined records to two new tables.

    Raises ``RuntimeError`` if their combined row count differs from the input row count.
    """
    validated_df = with_rejection_reason(records, pay_types)
    is_clean = F.col("reason").isNull()
    clean_df, quarantined_df, input_count = run_together(
        records.sparkSession,
        lambda: write_parquet(
            validated_df.filter(is_clean).drop("reason"), clean_location
        ),
        lambda: write_parquet(validated_df.filter(~is_clean), quarantine_location),
        records.count,
    )
    output_count = clean_df.union(quarantined_df.drop("reason")).count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} records were read, but {output_count} were written."
        )
    return QuarantineResult(clean_df, quarantined_df)
