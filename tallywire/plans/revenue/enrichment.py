"""Enrich charging records and store them partitioned by day for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.functions.money import revenue
from tallywire.plans.charges import parse_charges, label_pay_types
from tallywire.sinks.files import replace_parquet


def enrich_records(records: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Add ``event_time``, ``revenue_toman``, ``pay_type`` and ``event_day``, keeping all rows."""
    return parse_charges(label_pay_types(records, pay_types)).select(
        *records.columns,
        "event_time",
        revenue(F.col("debit")).alias("revenue_toman"),
        "pay_type",
        "event_day",
    )


def write_enriched_records(
    records: DataFrame, pay_types: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``enriched_records`` table in ``output_dir`` and return the stored rows."""
    # Late-arriving records would make every task write a small file to every day partition.
    # Rebalancing colocates each day's rows and splits skewed days across as many tasks as needed.
    rebalanced = enrich_records(records, pay_types).hint("rebalance", "event_day")
    return replace_parquet(
        rebalanced, output_dir, "enriched_records", divided_by="event_day"
    )
