"""Helpers for aliasing, flagging and recoding columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null."""
    return all_of(map(isnotnull, columns))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    first_case, *remaining_cases = cases
    expr = when(*first_case)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def recode(value: ColumnOrName, mapping: Mapping, otherwise: Any = None) -> Column:
    """Replace values using ``mapping``. Nulls and unmapped values become ``otherwise``."""
    value = as_column(value)
    return first_match([(value == old, new) for old, new in mapping.items()], otherwise)
