"""Per-user listening features.

The logs are by far the largest table. Each feature starts with one scan and one aggregation with
fixed-size partial results, so shared accounts (hot keys) are reduced map-side. Only
``recent_history`` needs extra scans: it splits out hot keys so all other rows are shuffled once.

Counter sums that overflow 64 bits return null, so one user's bad data cannot fail the job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    stddev_samp,
    try_divide,
    try_sum,
    when,
)

from lapsewise.execution import get_shuffle_partitions
from lapsewise.functions.columns import all_of, alias_columns
from lapsewise.functions.dates import date_code_between, is_real_date, period_start
from lapsewise.functions.numbers import floored, or_zero
from lapsewise.operators.joins import has_hot_key
from lapsewise.operators.reshape import (
    filter_valid_dates,
    collect_latest_values,
    parse_date_columns,
)
from lapsewise.periods import date_code
from lapsewise.sources.schemas import COUNTERS, METRICS

_MOMENTS = ("sum", "mean", "std")
LOG_FEATURES = (
    "date_count",
    *[f"{metric}_{stat}" for metric in METRICS for stat in _MOMENTS],
)


def floored_sums() -> list[Column]:
    """Return the sum of each metric, treating null and negative values as 0."""
    return [try_sum(floored(metric)).alias(metric) for metric in METRICS]


def log_features(logs: DataFrame) -> DataFrame:
    """Compute each user's row count, first date, and metric sums, means and standard deviations.

    Rows with invalid dates are excluded. Statistics with too few values to be defined default to 0.
    """
    features = {"date_count": count("*"), "date_first": F.min("log_date")}
    for metric in METRICS:
        features[f"{metric}_sum"] = try_sum(or_zero(metric))
        features[f"{metric}_mean"] = or_zero(avg(metric))
        features[f"{metric}_std"] = or_zero(stddev_samp(metric))
    valid_logs = logs.filter(is_real_date("log_date"))
    return parse_date_columns(
        valid_logs.groupBy("msno").agg(*alias_columns(features)), "date_first"
    )


def activity_state(logs: DataFrame, group_cols: Sequence[str] = ("msno",)) -> DataFrame:
    """Compute per-user sums and counts that can be merged across releases; see ``activity_totals``.

    Users who are not yet eligible are kept, because late-arriving rows can make them eligible.
    """
    agg_exprs = {"first_log_date": F.min("log_date"), "user_log_entries": count("*")}
    for counter in COUNTERS:
        agg_exprs |= {
            f"sum_{counter}": try_sum(counter),
            f"count_{counter}": count(counter),
        }
    return logs.groupBy(*group_cols).agg(*alias_columns(agg_exprs))


def has_overflowed(counters: Sequence[str] = COUNTERS) -> Column:
    """True for an ``activity_state`` row with a null sum despite a non-zero count."""
    return ~all_of(
        isnotnull(f"sum_{name}") | (col(f"count_{name}") == 0) for name in counters
    )


def merge_activity(
    states: DataFrame, group_cols: Sequence[str] = ("msno",)
) -> DataFrame:
    """Merge partial ``activity_state`` results into one row per group."""
    agg_exprs = {
        "first_log_date": F.min("first_log_date"),
        "user_log_entries": F.sum("user_log_entries"),
    }
    for name in COUNTERS:
        agg_exprs[f"sum_{name}"] = when(
            ~bool_or(has_overflowed([name])), try_sum(f"sum_{name}")
        )
        agg_exprs[f"count_{name}"] = F.sum(f"count_{name}")
    return states.groupBy(*group_cols).agg(*alias_columns(agg_exprs))


def filter_by_first_log_date(state: DataFrame, first_log_cutoff: date) -> DataFrame:
    """Filter ``activity_state`` to users whose first log is on or before the cutoff."""
    return state.filter(col("first_log_date") <= date_code(first_log_cutoff))


def activity_totals(state: DataFrame, first_log_cutoff: date) -> DataFrame:
    """Return each counter's sum and mean for users whose first log is on or before the cutoff."""
    return filter_by_first_log_date(state, first_log_cutoff).select(
        "msno",
        "first_log_date",
        "user_log_entries",
        *[f"sum_{name}" for name in COUNTERS],
        *[
            try_divide(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
            for name in COUNTERS
        ],
    )


def weekly_activity(logs: DataFrame) -> DataFrame:
    """Compute row counts and floored metric sums per user and Monday-to-Sunday week."""
    return (
        filter_valid_dates(logs, "log_date")
        .groupBy("msno", period_start("log_date", "week").alias("week_start"))
        .agg(count("*").alias("log_rows"), *floored_sums())
    )


def _daily_totals(logs: DataFrame, metric: str) -> DataFrame:
    """Sum the metric per user and day, partitioned by user and sorted by date descending.

    Most users have one row per day, so a separate aggregation would just shuffle their rows twice.
    Only hot keys (shared accounts) are pre-aggregated, to avoid partition skew.
    """
    valid_logs = logs.filter(is_real_date("log_date"))
    metric_rows = valid_logs.select("msno", "log_date", or_zero(metric).alias(metric))
    is_hot_key = has_hot_key(logs)
    total = try_sum(metric)
    hot_key_totals = (
        metric_rows.filter(is_hot_key)
        .groupBy("msno", "log_date")
        .agg(total.alias(metric))
    )
    # A user's rows compress well, so the partition count must not be derived from shuffle size.
    num_partitions = get_shuffle_partitions(logs.sparkSession)
    partitioned = (
        metric_rows.filter(~is_hot_key)
        .unionByName(hot_key_totals)
        .repartition(num_partitions, "msno")
    )

    # Unlike an aggregation, these windows need no memory beyond the sort the history already needs.
    user_window = Window.partitionBy("msno").orderBy(desc("log_date"))
    same_day_window = user_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_duplicate = lag("log_date").over(user_window).eqNullSafe(col("log_date"))
    return (
        partitioned.withColumns(
            {metric: total.over(same_day_window), "is_repeat": is_duplicate}
        )
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def recent_history(logs: DataFrame, metric: str, length: int) -> DataFrame:
    """Return each user's ``active_days`` and metric ``history`` for the last ``length`` active days."""
    history = collect_latest_values(
        _daily_totals(logs, metric), "log_date", metric, length
    )
    return history.withColumnRenamed("entries", "active_days")


def established_listener_features(
    logs: DataFrame, cutoff: date, start: date, end: date
) -> DataFrame:
    """Compute row counts and metric means in the date range for users with a log before ``cutoff``."""
    is_before_cutoff = col("log_date") < date_code(cutoff)
    in_range = date_code_between("log_date", start, end)
    agg_exprs = {
        "is_established": bool_or(is_before_cutoff),
        "log_count": count_if(in_range),
        **{f"{metric}_mean": avg(when(in_range, col(metric))) for metric in METRICS},
    }
    return (
        logs.filter((is_before_cutoff | in_range) & is_real_date("log_date"))
        .groupBy("msno")
        .agg(*alias_columns(agg_exprs))
        .filter("is_established")
        .drop("is_established")
    )
