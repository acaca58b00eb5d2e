"""Builders for small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough to avoid accidental shingle overlap."""
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def make_documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, and an unhashable map column."""
    names = (
        "row key id set group host items lines cell tokens words size _salt a.b".split()
    )
    extra_columns = [F.lit(name).alias(name) for name in names]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("weight")
    )
