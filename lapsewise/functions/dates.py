"""Date expressions. Raw tables store dates as ``yyyyMMdd`` integers, some of which are invalid."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    get,
    lit,
    make_date,
    sequence,
    trunc,
    when,
)

from lapsewise.functions.columns import ColumnOrName, all_of, as_column
from lapsewise.functions.numbers import or_zero, integer_divide
from lapsewise.periods import Calendar, Month, date_code

_COMMON_MONTH_LENGTHS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _month_part(code: Column) -> Column:
    return (integer_divide(code, 100) % 100).cast("int")


def _common_month_length(month: Column) -> Column:
    """Return the month's length in days in a non-leap year, or 0 for an invalid month."""
    return or_zero(get(lit(_COMMON_MONTH_LENGTHS), month - 1))


def _is_leap_day(code: Column) -> Column:
    def is_feb_29_every(years: int) -> Column:
        return code % (years * 10000) == 229

    return is_feb_29_every(4) & (~is_feb_29_every(100) | is_feb_29_every(400))


def is_real_date(code: ColumnOrName) -> Column:
    """Return true if the integer is a valid eight-digit ``yyyyMMdd`` date. Nulls propagate.

    Uses arithmetic because a date parser throws internally for every invalid value and allocates
    a string for every valid one.
    """
    code = as_column(code)
    is_valid_day = (code % 100).between(1, _common_month_length(_month_part(code)))
    return code.between(10000101, 99991231) & (is_valid_day | _is_leap_day(code))


def all_valid_dates(codes: Iterable[ColumnOrName]) -> Column:
    """Return true if all columns contain valid ``yyyyMMdd`` dates."""
    return all_of(map(is_real_date, codes))


def to_date(code: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date, or null if it is invalid."""
    code = as_column(code)
    year = integer_divide(code, 10000).cast("int")
    return when(is_real_date(code), make_date(year, _month_part(code), code % 100))


def to_date_code(date_col: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_code_between(code: ColumnOrName, start: date, end: date) -> Column:
    """Test an inclusive date range on the raw integer, allowing Parquet predicate pushdown."""
    return as_column(code).between(date_code(start), date_code(end))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(end, start)


def month_number(date_col: ColumnOrName) -> Column:
    """Return the date's absolute month index, as defined by ``Month.number``."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month with the given ``Month.number``."""
    year = integer_divide(month_index, 12).cast("int")
    return make_date(year, as_column(month_index) % 12 + 1, lit(1))


def period_start(date_col: ColumnOrName, unit: str) -> Column:
    """Truncate a date to the start of its day, week or month. Weeks start on Monday."""
    return as_column(date_col) if unit == "day" else trunc(date_col, unit)


def calendar_period_index(date_col: ColumnOrName, calendar: Calendar) -> Column:
    """Return the date's zero-based period index in ``calendar``, or null if out of range."""
    if calendar.unit == "month":
        index = month_number(date_col) - Month.of(calendar.origin).number
    else:
        days = days_between(lit(calendar.origin), date_col)
        index = integer_divide(days, 7).cast("int") if calendar.unit == "week" else days
    return when(as_column(date_col).between(calendar.origin, calendar.last_day), index)


def calendar_spine(calendar: Calendar) -> Column:
    """Return an array with the start date of every period in ``calendar``."""
    first = calendar.origin
    last = calendar.period_start(calendar.length - 1)
    return sequence(lit(first), lit(last), expr(f"INTERVAL 1 {calendar.unit}"))
