"""Input table profiling: value distributions, data quality checks and row counts over time."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayname,
    isnotnull,
    lit,
    monthname,
    unix_date,
    when,
)

from lapsewise.analysis.listening import has_overflowed_seconds
from lapsewise.execution import run_concurrently
from lapsewise.features.payments import DATES, PLAN_DETAILS
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.dates import is_real_date
from lapsewise.functions.payments import discount, is_overpaid
from lapsewise.operators.profiling import profile, count_rule_failures
from lapsewise.operators.reshape import (
    union_by_name,
    union_with_source,
    to_long,
    parse_date_columns,
)
from lapsewise.operators.statistics import (
    count_categories,
    frequency_table,
    histogram,
    with_empty_bins,
)
from lapsewise.operators.tallies import tally

# Months of the year are compared over whole years only. Both bounds are exclusive.
WHOLE_YEARS_BEFORE = date(2017, 1, 1)
WHOLE_YEARS_AFTER = {"registration": date(2004, 12, 31), "expiry": date(2015, 1, 1)}


def column_profiles(
    tables: Mapping[str, DataFrame], **known_counts: DataFrame
) -> DataFrame:
    """Profile each table's numeric columns, reusing precomputed ``value_counts`` if provided."""
    spark = next(iter(tables.values())).sparkSession
    profiles = run_concurrently(
        spark,
        [partial(profile, df, known_counts.get(name)) for name, df in tables.items()],
    )
    return union_with_source(dict(zip(tables, profiles)), "table_name")


def _invalid_date_rules(*columns: str) -> dict[str, Column]:
    return {f"bad_{column}": ~is_real_date(column) for column in columns}


def quality_rules() -> dict[str, dict[str, Column]]:
    """Return each table's data quality rules, excluding null checks. Nulls never violate them."""
    return {
        "members": {
            **_invalid_date_rules("registration_init_time"),
            "bad_age": ~col("bd").between(1, 100),
            "empty_gender": col("gender") == "",
        },
        "payments": {**_invalid_date_rules(*DATES), "overpaid": is_overpaid()},
        "user_logs": {
            **_invalid_date_rules("log_date"),
            "junk_seconds": has_overflowed_seconds(),
        },
    }


def quality_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per column and ``quality_rules`` violations in each table."""
    rules = quality_rules()
    failures = {
        name: count_rule_failures(df, rules.get(name, {}))
        for name, df in tables.items()
    }
    return union_with_source(failures, "table_name")


def category_frequencies(
    members: DataFrame, payments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build a ranked frequency table for each categorical attribute."""
    with_discount = payments.withColumn("discount_amount", discount())
    counts = [
        count_categories(
            members, {"gender": "NA", "city": "unknown", "registered_via": "unknown"}
        ),
        count_categories(labels, {"is_churn": "unknown"}),
        count_categories(
            with_discount, dict.fromkeys([*PLAN_DETAILS, "discount_amount"], "unknown")
        ),
    ]
    return frequency_table(union_by_name(counts))


def count_by_calendar_period(
    df: DataFrame, column: str, after: date | None, before: date
) -> DataFrame:
    """Count rows by day, weekday and month of year. The exclusive bounds apply only to months."""
    day = col(column)
    is_in_range = (day < before) & (day > after) if after else day < before
    buckets = {
        "day": day.cast("string"),
        "weekday": dayname(day),
        "month": when(is_in_range, monthname(day)),
    }
    daily_counts = parse_date_columns(tally(df, column), column).withColumns(buckets)
    return (
        to_long(daily_counts, [FREQUENCY_COLUMN], buckets, "calendar_unit")
        .filter(isnotnull("value"))
        .groupBy("calendar_unit", col("value").alias("bucket"))
        .agg(F.sum(FREQUENCY_COLUMN).alias("row_count"))
    )


def calendar_counts(
    members: DataFrame, payments: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count registrations, payments, expiries and logs by calendar period."""
    series = {
        "registration": (members, "registration_init_time"),
        "transaction": (payments, "transaction_date"),
        "expiry": (payments, "membership_expire_date"),
        "log": (logs, "log_date"),
    }
    counts = {
        name: count_by_calendar_period(
            df, column, WHOLE_YEARS_AFTER.get(name), WHOLE_YEARS_BEFORE
        )
        for name, (df, column) in series.items()
    }
    return union_with_source(counts, "series")


def date_histogram(df: DataFrame, column: str, series: str, bin_days: int) -> DataFrame:
    """Build a histogram of valid dates, including empty bins. One bin is centred on 1970-01-01."""
    if bin_days < 1:
        raise ValueError("a bin is at least one day wide")
    daily_counts = parse_date_columns(tally(df, column), column).withColumn(
        "series", lit(series)
    )
    bins = histogram(
        daily_counts, ["series"], unix_date(column), bin_days, weight=FREQUENCY_COLUMN
    )
    return with_empty_bins(bins, ["series"]).select(
        "series",
        date_from_unix_date(col("bin_no") * bin_days).alias("bin_center"),
        lit(bin_days).alias("bin_days"),
        "row_count",
    )
