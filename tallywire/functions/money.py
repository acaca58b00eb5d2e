"""Exact decimal arithmetic for monetary amounts.

Debits arrive as doubles. They are cast to decimals before aggregation, so results do not depend
on row order, and are scaled to revenue once per result row rather than once per record.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEBITS_PER_TOMAN = 10_000
DEBIT_LIMIT = 1e14

DEBIT_TYPE = "decimal(18,4)"
# Fits the sum of 10^12 maximum debits, with enough precision left to scale it without loss.
DEBIT_TOTAL_TYPE = "decimal(30,4)"


def usable_debit(amount: Column) -> Column:
    """Cast a debit to four decimal places; null if it is NaN, infinite or implausibly large."""
    # Most debits are integers, and casting through bigint avoids formatting the double as text.
    integer_amount = amount.try_cast("bigint").try_cast(DEBIT_TYPE)
    decimal_amount = F.when(amount == F.rint(amount), integer_amount).otherwise(
        amount.try_cast(DEBIT_TYPE)
    )
    return F.when(F.abs(amount) < DEBIT_LIMIT, decimal_amount)


def _exact_revenue(debit: Column) -> Column:
    return debit.cast(DEBIT_TOTAL_TYPE) * F.lit(Decimal(1) / DEBITS_PER_TOMAN)


def revenue(debit: Column) -> Column:
    """Convert a debit, or a sum of debits, to unrounded revenue."""
    return _exact_revenue(debit).cast("double")


def revenue_or_zero(debit: Column) -> Column:
    """Like :func:`revenue`, but return zero for null, such as the sum of no rows."""
    return F.coalesce(revenue(debit), F.lit(0.0))


def reported_revenue(debit: Column) -> Column:
    """Return revenue for reports as a decimal rounded to two places, ties away from zero."""
    return F.round(_exact_revenue(debit), 2)
