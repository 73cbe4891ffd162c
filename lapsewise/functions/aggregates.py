"""Frequency-weighted aggregates over pre-aggregated rows.

Pre-aggregation collapses duplicate rows into one row with a ``copies`` count before the shuffle by
user, so even the most active account has few rows. These aggregates match their unweighted
equivalents on the original rows. Nulls are ignored.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from lapsewise.functions.columns import flag
from lapsewise.functions.numbers import as_double, floored

FREQUENCY_COLUMN = "copies"


def count(value: Column) -> Column:
    """Return the weighted count of non-null values."""
    return F.sum(when(value.isNotNull(), col(FREQUENCY_COLUMN)))


def total(value: Column) -> Column:
    """Return the weighted sum."""
    return F.sum(col(FREQUENCY_COLUMN) * value)


def mean(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the weighted mean over the group, or over ``window`` if given."""
    sums = [total(as_double(value)), count(value)]
    return try_divide(*[agg.over(window) if window else agg for agg in sums])


def sample_std(value: Column, group_mean: Column) -> Column:
    """Return the weighted sample standard deviation, or null for fewer than two values.

    Subtracting the precomputed ``group_mean`` avoids the catastrophic cancellation of the naive
    sum-of-squares formula.
    """
    return sqrt(try_divide(total((value - group_mean) ** 2), count(value) - 1))


def std_from_sums(n: Column, sum_x: Column, sum_squares: Column) -> Column:
    """Return the sample standard deviation from a count, sum and sum of squares.

    Intended for small integers, such as day counts, whose sums are exact.
    """
    n = as_double(n)
    return sqrt(try_divide(floored(n * sum_squares - sum_x * sum_x), n * (n - 1)))


def zero_share(value: Column) -> Column:
    """Return the fraction of zeros in a 0/1 flag."""
    return 1 - mean(value)


def positive_share(value: Column) -> Column:
    """Return the fraction of values greater than 0."""
    return mean(value > 0)


def varies(value: Column) -> Column:
    """Return 1 if the group has more than one distinct value, else 0."""
    return flag(F.min(value) != F.max(value))


def value_range(value: Column) -> Column:
    """Return the range (max minus min) of an integer column."""
    return F.max(value).cast("long") - F.min(value)
