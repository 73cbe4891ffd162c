"""Array column expressions.

Models operate on whole arrays so that query plans stay small regardless of array length.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    concat,
    lit,
    transform,
    zip_with,
)

from lapsewise.functions.columns import ColumnOrName, as_column, flag
from lapsewise.functions.numbers import or_zero, ratio_or_zero


def to_double_array(columns: Iterable[ColumnOrName]) -> Column:
    """Combine zero or more numeric columns of any type into an ``array<double>``."""
    return F.array(*columns).cast("array<double>")


def constant_array(values: Iterable[float]) -> Column:
    """Return the values as a single ``array<double>`` literal."""
    return lit(np.fromiter(values, float))


def one_hot(value: ColumnOrName, categories: Sequence) -> Column:
    """One-hot encode a value. Nulls and unknown categories encode as all zeros."""
    value = as_column(value)
    return transform(lit(list(categories)), lambda category: flag(category == value))


def standardize(
    array: Column, centres: Iterable[float], spreads: Iterable[float]
) -> Column:
    """Standardize each element as ``(x - centre) / spread``.

    Null elements are treated as 0. A spread of zero yields 0.
    """
    centre = constant_array(centres)
    spread = constant_array(spreads)
    return transform(
        array, lambda x, i: ratio_or_zero(or_zero(x) - centre[i], spread[i])
    )


def dot(array: Column, weights: Iterable[float]) -> Column:
    """Return the dot product of the array and ``weights``."""
    products = zip_with(array, constant_array(weights), lambda x, weight: x * weight)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def pad_left(array: ColumnOrName, length: int) -> Column:
    """Return the last ``length`` elements, left-padded with zeros if the array is shorter."""
    return F.slice(concat(array_repeat(lit(0), length), array), -length, length)


def arg_max(array: ColumnOrName) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (array_position(array, array_max(array)) - 1).cast("int")
