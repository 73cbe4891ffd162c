"""Analysis of listening activity, overall and by churn label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    format_string,
    get,
    hll_sketch_estimate,
    row_number,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.features.members import ATTRIBUTES
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import alias_columns, recode
from lapsewise.functions.dates import (
    date_code_between,
    is_real_date,
    period_start,
    to_date,
)
from lapsewise.functions.numbers import (
    as_double,
    floored,
    below_limit_or_null,
    integer_divide,
)
from lapsewise.operators.density import kernel_density
from lapsewise.operators.joins import attach_labels, join_users, restrict_to_users
from lapsewise.operators.quantiles import QUARTILES, box_stats, user_medians
from lapsewise.operators.ranking import top_rows
from lapsewise.operators.reshape import densify, union_by_name, to_long
from lapsewise.operators.sketches import (
    approx_quantiles,
    distinct_sketches,
    merge_distinct_sketches,
)
from lapsewise.operators.statistics import churn_counts, histogram, with_churn_rate
from lapsewise.periods import Calendar
from lapsewise.sources.schemas import COUNTERS, METRICS, PLAY_BANDS

# A day has 86,400 seconds. Timer overflows produce extreme positive or negative values.
VALID_SECONDS_LIMIT = 1e5
OVERFLOW_SECONDS_THRESHOLD = 1e10

TOP_USERS = 1000
TOP_EXTREMES = 4

PLAY_MEDIANS = {counter.replace("num_", "med_"): counter for counter in COUNTERS}
DAILY_MEDIANS = (*PLAY_MEDIANS, "med_secs")

# Exclusive upper bounds on the per-user means included in the box plots.
BOX_PLOT_LIMITS = {"total_secs": 10_000, "num_unq": 100, "num_100": 100}

# Bin width and bandwidths of the play-count distributions, on the base-10 log scale.
PLAYS_BIN_WIDTH = 0.05
DAILY_PLAYS_BANDWIDTH = 0.1
MEDIAN_PLAYS_BANDWIDTH = 0.2


def has_overflowed_seconds() -> Column:
    """Return a predicate for overflowed ``total_secs`` that supports Parquet filter pushdown."""
    return ~col("total_secs").between(
        -OVERFLOW_SECONDS_THRESHOLD, OVERFLOW_SECONDS_THRESHOLD
    )


def _valid_seconds_or_null(seconds: str) -> Column:
    return when(F.abs(seconds) < VALID_SECONDS_LIMIT, col(seconds))


def most_active(
    log_counts: DataFrame, members: DataFrame, count: int = TOP_USERS
) -> DataFrame:
    """Return the top ``count`` users by ``log_rows``, left-joined to their member attributes."""
    top_users = checkpoint(
        top_rows(log_counts, [desc("log_rows"), "msno"], count, "activity_rank")
    )
    enriched = top_users.join(restrict_to_users(members, top_users), "msno", "left")
    return enriched.select("msno", "activity_rank", "log_rows", *ATTRIBUTES)


def extreme_seconds(logs: DataFrame, count: int = TOP_EXTREMES) -> DataFrame:
    """Return the ``count`` largest overflowed listening times and the total overflow row count."""
    overflowed = logs.filter(has_overflowed_seconds()).select("total_secs")
    return top_rows(overflowed, [desc("total_secs")], count, "extreme_rank").select(
        "extreme_rank",
        "total_secs",
        overflowed.agg(F.count("*")).scalar().alias("extreme_rows"),
    )


def _select_value_counts(
    log_values: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    selected = log_values.filter(col("column_name").isin(*columns))
    return selected.withColumnRenamed("column_name", output_column)


def play_histograms(
    log_values: DataFrame, bin_width: float = PLAYS_BIN_WIDTH
) -> DataFrame:
    """Build a log-scale histogram of each daily counter from the logs' ``value_counts``."""
    plays = _select_value_counts(log_values, COUNTERS, "counter")
    bins = histogram(
        plays, ["counter"], "value", bin_width, log_scale=True, weight=FREQUENCY_COLUMN
    )
    order = recode(
        "counter", {name: index for index, name in enumerate(COUNTERS, start=1)}
    )
    return bins.select(
        "counter", order.alias("counter_order"), "bin_no", "row_count", "share"
    )


def daily_seconds_density(log_values: DataFrame) -> DataFrame:
    """Estimate the log-scale density of valid daily seconds from the logs' ``value_counts``."""
    seconds = _select_value_counts(log_values, ["total_secs"], "metric")
    density = kernel_density(
        seconds,
        ["metric"],
        _valid_seconds_or_null("value"),
        log_scale=True,
        weight=FREQUENCY_COLUMN,
    )
    return density.withColumnRenamed("point", "log_secs")


def play_band_densities(log_values: DataFrame) -> DataFrame:
    """Estimate the log-scale density of daily plays per band from the logs' ``value_counts``."""
    plays = _select_value_counts(log_values, PLAY_BANDS, "band")
    densities = kernel_density(
        plays,
        ["band"],
        "value",
        DAILY_PLAYS_BANDWIDTH,
        log_scale=True,
        weight=FREQUENCY_COLUMN,
    )
    return densities.withColumnRenamed("point", "log_plays")


def churn_by_log_count(log_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count users by ``log_rows``, with labelled users' churn rate and confidence interval."""
    grouped = log_counts.join(labels, "msno", "left").groupBy("log_rows")
    return with_churn_rate(
        grouped.agg(F.count("*").alias("all_users"), *churn_counts())
    )


def daily_medians(
    logs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] = DAILY_MEDIANS,
    log_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the given ``DAILY_MEDIANS`` per labelled user. Pass ``log_counts`` to save a scan."""
    if not set(columns) <= set(DAILY_MEDIANS):
        raise ValueError(f"the medians are {', '.join(DAILY_MEDIANS)}")
    median_inputs = {**PLAY_MEDIANS, "med_secs": _valid_seconds_or_null("total_secs")}
    selected_inputs = {name: median_inputs[name] for name in columns}
    return user_medians(logs, labels, selected_inputs, key_counts=log_counts)


def median_density(
    medians: DataFrame,
    column: str,
    bandwidth: float | None = None,
    log_scale: bool = True,
) -> DataFrame:
    """Estimate a ``daily_medians`` column's density by label, on an axis such as ``log_secs``."""
    axis_column = column.replace("med_", "log_" if log_scale else "")
    densities = kernel_density(medians, ["is_churn"], column, bandwidth, log_scale)
    return densities.withColumnRenamed("point", axis_column)


def median_play_densities(medians: DataFrame) -> DataFrame:
    """Estimate the log-scale density of users' ``daily_medians`` by counter and churn label."""
    plays = to_long(medians, ["is_churn"], PLAY_MEDIANS, "measure")
    densities = kernel_density(
        plays, ["measure", "is_churn"], "value", MEDIAN_PLAYS_BANDWIDTH, log_scale=True
    )
    return densities.withColumnRenamed("point", "log_plays")


def listening_profiles(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the log count and mean of each metric for every labelled user with logs."""
    aggregates = {
        "log_count": F.count("*"),
        **{f"{name}_mean": avg(name) for name in METRICS},
    }
    return labels.join(logs.groupBy("msno").agg(*alias_columns(aggregates)), "msno")


def listening_boxplot_stats(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute box-plot statistics for per-user log counts and metric means by churn label."""
    means = {
        name: below_limit_or_null(f"{name}_mean", limit)
        for name, limit in BOX_PLOT_LIMITS.items()
    }
    users = listening_profiles(logs, labels).withColumns(means)
    values = to_long(users, ["is_churn"], ["log_count", *means], "measure")
    return box_stats(values, ["measure", "is_churn"], "value", "users")


def cohort_trend(
    logs: DataFrame,
    members: DataFrame,
    labels: DataFrame,
    metric: str,
    calendar: Calendar,
) -> DataFrame:
    """Average the floored metric by label and period over all labelled members who ever listened.

    Dividing by cohort size counts inactive users as 0 without zero-filling rows per user.
    The centred column subtracts the label's mean over all periods.
    """
    # Out-of-range dates only contribute to cohort size, so group them into one null period.
    day = when(
        date_code_between("log_date", calendar.origin, calendar.last_day),
        to_date("log_date"),
    )
    user_period_totals = (
        logs.filter(is_real_date("log_date"))
        .groupBy("msno", period_start(day, calendar.unit).alias("log_date"))
        .agg(F.sum(as_double(floored(metric))).alias("total"))
    )
    is_first = row_number().over(Window.partitionBy("msno").orderBy("log_date")) == 1
    cohort_totals = checkpoint(
        join_users(user_period_totals, labels, members.select("msno"))
        .withColumn("is_first", is_first)
        .groupBy("is_churn", "log_date")
        .agg(F.sum("total").alias("total"), count_if("is_first").alias("newcomers"))
    )
    cohort_sizes = cohort_totals.groupBy("is_churn").agg(
        F.sum("newcomers").alias("users")
    )
    metric_name = metric.removeprefix("num_")
    total = col("total")
    user_count = col("users")
    mean_total = avg(total).over(Window.partitionBy("is_churn"))
    return densify(
        cohort_totals.drop("newcomers"), cohort_sizes, "log_date", calendar
    ).select(
        "is_churn",
        "log_date",
        user_count,
        (total / user_count).alias(f"mean_{metric_name}"),
        ((total - mean_total) / user_count).alias(f"centered_{metric_name}"),
    )


def counter_extremes(logs: DataFrame, count: int) -> DataFrame:
    """Return per-user counter sums that overflow a long, plus the next ``count`` by magnitude."""
    decimal_sums = {name: F.sum(col(name).cast("decimal(28, 0)")) for name in COUNTERS}
    user_totals = checkpoint(logs.groupBy("msno").agg(*alias_columns(decimal_sums)))
    sums = to_long(user_totals, ["msno"], COUNTERS, "counter")
    total = col("value")
    sums = sums.filter(total.isNotNull()).withColumn(
        "overflows", total.try_cast("long").isNull()
    )
    in_range = sums.filter(~col("overflows")).orderBy(
        F.abs(total).desc(), "msno", "counter"
    )
    extremes = sums.filter("overflows").union(in_range.limit(count))
    return extremes.select(
        "msno", "counter", as_double(total).alias("total"), "overflows"
    )


def approx_active_users(logs: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct user counts per month and overall."""
    valid_logs = logs.filter(is_real_date("log_date"))
    logs_with_month = valid_logs.withColumn("month", integer_divide("log_date", 100))
    monthly_sketches = checkpoint(distinct_sketches(logs_with_month, ["month"], "msno"))
    month = col("month")
    year_month = format_string("%04d-%02d", integer_divide(month, 100), month % 100)
    return union_by_name(
        [monthly_sketches, merge_distinct_sketches(monthly_sketches)]
    ).select(
        when(month.isNull(), "all").otherwise(year_month).alias("log_month"),
        col("row_count").alias("log_rows"),
        hll_sketch_estimate("sketch").alias("active_users"),
    )


def approx_quartiles(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute approximate quartiles of each metric by churn label."""
    labelled_logs = attach_labels(logs.drop("log_date"), labels)
    quartiles = {name: get("quantiles", index) for index, name in enumerate(QUARTILES)}
    return approx_quantiles(
        labelled_logs, ["is_churn"], METRICS, QUARTILES.values()
    ).select(
        "is_churn",
        col("column_name").alias("metric"),
        "value_count",
        *alias_columns(quartiles),
    )
