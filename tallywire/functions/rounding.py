"""Rounding for telemetry metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a double into high and low parts that can each be multiplied by 100 exactly
# (Dekker, "A floating-point technique for extending the available precision", 1971).
_VELTKAMP_FACTOR = 2.0**27 + 1


def round_binary(value: Column) -> Column:
    """Round a double to two decimal places using its exact binary value, ties to even.

    This matches Python's ``round``: 2.675 is stored slightly below 2.675 and rounds to 2.67.
    Spark's ``round`` and ``bround`` use the decimal string representation and return 2.68.
    """
    scaled = value * 100
    high = value * _VELTKAMP_FACTOR - (value * _VELTKAMP_FACTOR - value)
    scaling_error = (high * 100 - scaled) + (value - high) * 100
    # The scaling error can only affect the result when the scaled value is an exact tie.
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(scaling_error) / 2
    ).otherwise(0.0)
    return F.rint(scaled + correction) / 100


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two places; null if ``total`` is zero."""
    return round_binary(F.try_divide(part, total) * 100)
