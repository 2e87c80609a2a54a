"""Arithmetic with explicit handling of nulls and division by zero."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, least, lit, try_divide, when

from segmentry.functions.columns import as_column


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN above infinity, so one check suffices."""
    return F.abs(as_column(value)) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def row_min(*values: Column | str) -> Column:
    """Return the row-wise minimum, ignoring nulls, or null if all values are null."""
    columns = [as_column(value) for value in values]
    return least(*columns) if len(columns) > 1 else columns[0]


def row_sum(*values: Column | str) -> Column:
    """Return the row-wise sum, treating nulls as 0 so the result is never null. Integers are summed as bigint."""
    zero = lit(0).cast("bigint")
    return reduce(operator.add, (coalesce(as_column(value), zero) for value in values))


def clamp_zero(value: Column | str) -> Column:
    """Replace negative values with 0, preserving nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def safe_div(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide, returning 0 when the divisor is 0, even for a null numerator. Otherwise nulls propagate."""
    divisor = as_column(divisor)
    return when(divisor == 0, 0.0).otherwise(as_column(numerator) / divisor)


def finite_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide, returning 0 when the quotient is undefined or not finite, so the result is never null."""
    return coalesce(
        finite_or_null(try_divide(as_column(numerator), as_column(divisor))), lit(0.0)
    )


def round_metric(value: Column | str) -> Column:
    """Round a metric to the four decimal places used for reporting, with half-even rounding."""
    return bround(as_column(value), 4)
