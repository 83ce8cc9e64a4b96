"""Row-wise arithmetic. Everything is computed in doubles, and nulls propagate."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the divisor in safe_divide, so that a divisor of 0 gives a large finite value.
RATIO_EPSILON = 0.0001
DAYS_PER_YEAR = 365


def number(column: Column | str) -> Column:
    """Cast the column to double, so that narrow storage types cannot overflow."""
    return (F.col(column) if isinstance(column, str) else column).cast("double")


def safe_divide(
    dividend: Column | str, divisor: Column | str, guard: float = RATIO_EPSILON
) -> Column:
    """Return ``dividend / (divisor + guard)``, or null if ``divisor + guard`` is 0."""
    return F.try_divide(number(dividend), number(divisor) + guard)


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Return ``minuend - subtrahend``."""
    return number(minuend) - number(subtrahend)


def row_sum(*columns: Column | str) -> Column:
    """Add the columns from left to right."""
    return reduce(operator.add, map(number, columns))


def row_product(*columns: Column | str) -> Column:
    """Multiply the columns from left to right."""
    return reduce(operator.mul, map(number, columns))


def row_mean(*columns: Column | str) -> Column:
    """Return the row-wise mean of the columns."""
    return row_sum(*columns) / len(columns)


def days_to_years(day_offset: Column | str) -> Column:
    """Convert a day offset (negative for past dates) to elapsed years."""
    return (0 - number(day_offset)) / DAYS_PER_YEAR
