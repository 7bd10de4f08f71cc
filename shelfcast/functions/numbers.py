"""Helpers for null and floating-point values."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat values within this tolerance as equal so that floating-point summation order never breaks a tie.
TOLERANCE = 1e-9


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this allows per-column predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(F.abs(value) < float("inf"), value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
