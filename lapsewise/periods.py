"""Calendar months, fixed-frequency calendars and the default dates of the churn study."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)
CALENDAR_UNITS = ("day", "week", "month")


def date_code(day: date) -> int:
    """Encode ``day`` as the ``yyyyMMdd`` integer used in the raw tables."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    @classmethod
    def parse(cls, text: str) -> Month:
        year, month = text.split("-")
        return cls(int(year), int(month))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def __add__(self, months: int) -> Month:
        year, month = divmod(self.number + months, 12)
        return Month(year, month + 1)

    @property
    def number(self) -> int:
        """Months since the year 0, so that consecutive months have consecutive numbers."""
        return self.year * 12 + self.month - 1

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return (self + 1).first_day - ONE_DAY

    def through(self, end: Month) -> tuple[Month, ...]:
        """Return every month from this one to ``end``, inclusive."""
        return tuple(self + offset for offset in range(end.number - self.number + 1))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, formatted as ``yyyy-MM-dd..yyyy-MM-dd``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"{self} ends before it begins")

    @classmethod
    def parse(cls, text: str) -> DateRange | Month:
        """Parse a date range, or a ``Month`` if the text is in ``yyyy-MM`` format."""
        if ".." not in text:
            return Month.parse(text)
        return cls(*map(date.fromisoformat, text.split("..")))

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"


Span = DateRange | Month


def month_after(span: Span) -> DateRange:
    """Return the one-month range starting the day after ``span``, clamped to next month's end."""
    first_day = span.last_day + ONE_DAY
    next_month = Month.of(first_day) + 1
    exclusive_end = next_month.first_day + (first_day.day - 1) * ONE_DAY
    return DateRange(first_day, min(exclusive_end - ONE_DAY, next_month.last_day))


@dataclass(frozen=True)
class Calendar:
    """Consecutive days, Monday-to-Sunday weeks or months that cover a date range.

    The first period contains ``start``. A final period that extends past ``end`` would leak future
    data into a model, so it is excluded unless ``keep_partial`` is set.
    """

    unit: str
    start: date
    end: date
    keep_partial: bool = False

    def __post_init__(self) -> None:
        if self.unit not in CALENDAR_UNITS:
            raise ValueError(f"unit must be one of {CALENDAR_UNITS}, not {self.unit!r}")
        if self.length < 1:
            raise ValueError(f"{self.start} to {self.end} holds no whole {self.unit}")

    @property
    def origin(self) -> date:
        """The first day of the first period."""
        if self.unit == "week":
            return self.start - self.start.weekday() * ONE_DAY
        return self.start.replace(day=1) if self.unit == "month" else self.start

    @property
    def length(self) -> int:
        """The number of periods."""
        return (
            self.step_of(self.end) + 1
            if self.keep_partial
            else self.step_of(self.end + ONE_DAY)
        )

    @property
    def last_day(self) -> date:
        """The last day of the last period."""
        return self.period_start(self.length) - ONE_DAY

    def step_of(self, day: date) -> int:
        """Return the zero-based index of the period containing ``day``."""
        if self.unit == "month":
            return Month.of(day).number - Month.of(self.start).number
        return (day - self.origin).days // (7 if self.unit == "week" else 1)

    def period_start(self, step: int) -> date:
        """Return the first day of the period at index ``step``."""
        if self.unit == "month":
            return (Month.of(self.start) + step).first_day
        return self.origin + step * (7 if self.unit == "week" else 1) * ONE_DAY


# The study predicts which users churn when their plan expires in the target month.
TARGET_MONTH = Month(2017, 2)
AS_OF = date(2017, 1, 31)
FIRST_LOG_CUTOFF = date(2016, 3, 1)
LISTENING_START = date(2016, 7, 1)
PAYMENTS_START = date(2016, 1, 1)


@dataclass(frozen=True)
class StudyConfig:
    """The dates that define the cohort and feature window of the compact feature table.

    Eligible users have a log by ``first_log_cutoff`` and a plan expiring in ``target``. They are
    retained if they renew into ``grace``, by default the following month. Features use all history,
    including the label window, unless ``feature_cutoff`` sets an inclusive end date.
    """

    target: Span = TARGET_MONTH
    first_log_cutoff: date = FIRST_LOG_CUTOFF
    feature_cutoff: date | None = None
    grace: Span | None = None


LISTENING_DAYS = Calendar("day", LISTENING_START, AS_OF)
LISTENING_WEEKS = Calendar("week", LISTENING_START, AS_OF)
PAYMENT_MONTHS = Calendar("month", PAYMENTS_START, AS_OF)
