"""Numeric expressions with explicit handling of nulls, division by zero and overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    exp,
    getbit,
    greatest,
    ifnull,
    lit,
    try_divide,
    when,
)

from lapsewise.functions.columns import ColumnOrName, as_column


def as_double(value: ColumnOrName) -> Column:
    """Cast to double to avoid integer overflow in sums and products."""
    return as_column(value).cast("double")


def or_zero(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return ifnull(value, lit(0))


def floored(value: ColumnOrName) -> Column:
    """Replace nulls and negative values with 0."""
    return greatest(value, lit(0))


def positive_or_null(value: ColumnOrName) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    value = as_column(value)
    return when(value > 0, value)


def below_limit_or_null(value: ColumnOrName, limit: float) -> Column:
    """Return the value if it is below ``limit``, else null."""
    value = as_column(value)
    return when(value < limit, value)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards 0."""
    return call_function("div", dividend, lit(divisor))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if either input is null or the denominator is 0."""
    return or_zero(try_divide(numerator, denominator))


def capped_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio capped at 1, with no lower bound.

    Division by zero returns 1 (capped infinity) for a positive numerator and null otherwise.
    """
    is_infinite = (as_column(denominator) == 0) & (as_column(numerator) > 0)
    quotient = try_divide(numerator, denominator)
    return when(is_infinite | (quotient > 1), 1.0).otherwise(quotient)


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log odds to a probability. Extreme margins return exactly 0 or 1, never NaN."""
    return 1 / (1 + exp(-as_column(margin)))


def bit_at(position: ColumnOrName) -> Column:
    """Return a long with one bit set. Aggregate with ``bit_or`` to build a fixed-size bitset."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def has_bit(bitmask: ColumnOrName, position: Column | int) -> Column:
    """Return true if the bit at ``position`` is set."""
    return getbit(bitmask, lit(position)) == 1
