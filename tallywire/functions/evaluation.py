"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of ``expression``.

    Catalyst pushes a filter below a projection by inlining the projected expression, so text that
    is parsed and then filtered would be parsed once per predicate. It does not inline through a
    generator, and this one yields exactly one output row per input row.
    """
    return F.explode(F.array(expression))
