"""Summary tables for charts and statistical tests: frequencies, rates, histograms and rank sums."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    log10,
    sequence,
    when,
)

from lapsewise.execution import create_local_df
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import ColumnOrName, as_column
from lapsewise.functions.intervals import exact_interval
from lapsewise.functions.numbers import or_zero
from lapsewise.operators.quantiles import cumulative_value_weights
from lapsewise.operators.ranking import add_row_numbers, running_totals
from lapsewise.operators.reshape import cast_columns, to_categories
from lapsewise.operators.tallies import tally

CONFIDENCE = 0.95


def count_categories(df: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Return ``row_count`` per ``attribute`` and ``category``, given ``{column: null label}``."""
    combinations = cast_columns(tally(df, *attributes), attributes, "string")
    return (
        to_categories(
            combinations.fillna(dict(attributes)),
            [FREQUENCY_COLUMN],
            [*attributes],
            "attribute",
        )
        .groupBy("attribute", "category")
        .agg(F.sum(FREQUENCY_COLUMN).alias("row_count"))
    )


def frequency_table(counts: DataFrame) -> DataFrame:
    """Add each category's percentage and ``frequency_rank`` to ``count_categories`` output."""
    order = [desc("row_count"), "category"]
    ranked = running_totals(
        counts, ["attribute"], order, {"rows": "row_count", "rank": lit(1)}
    )
    return ranked.select(
        *counts.columns,
        (100.0 * col("row_count") / col("rows_total")).alias("pct"),
        col("rank_up_to").cast("int").alias("frequency_rank"),
    )


def rank_categories(df: DataFrame, statistic: Column, rank_col: str) -> DataFrame:
    """Rank each ``attribute``'s rows from 1 by descending statistic, then by ``category``."""
    ranked = add_row_numbers(
        df, ["attribute"], [statistic.desc(), "category"], rank_col
    )
    return cast_columns(ranked, [rank_col], "int")


def with_rate_interval(
    counts: DataFrame,
    successes: Column,
    trials: Column,
    rate_col: str,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add a percentage and its exact interval (``lower_pct``, ``upper_pct``); null if no trials."""
    bounds = col("_bounds")
    rates = {
        rate_col: successes / trials,
        "lower_pct": bounds["lower"],
        "upper_pct": bounds["upper"],
    }
    return (
        counts.withColumn("_bounds", exact_interval(successes, trials, confidence))
        .withColumns(
            {column: when(trials > 0, 100 * rate) for column, rate in rates.items()}
        )
        .drop("_bounds")
    )


def churn_counts() -> list[Column]:
    """Return aggregate expressions that count labelled ``users`` and ``churners``."""
    return [
        count("is_churn").alias("users"),
        or_zero(F.sum("is_churn")).alias("churners"),
    ]


def with_churn_rate(counts: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Add ``churn_pct`` and its exact confidence interval to ``churn_counts`` aggregates."""
    return with_rate_interval(
        counts, col("churners"), col("users"), "churn_pct", confidence
    )


def histogram(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    bin_width: float,
    log_scale: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return ``row_count`` and ``share`` per group and bin. Bin n is centred on ``n * bin_width``.

    With ``log_scale`` (base 10), non-positive values are excluded. ``weight`` optionally names a
    frequency weight column.
    """
    value = as_column(value)
    scaled_value = log10(value) if log_scale else value
    return (
        df.filter(value > 0 if log_scale else value.isNotNull())
        .groupBy(*by, floor(scaled_value / bin_width + 0.5).cast("int").alias("bin_no"))
        .agg(F.sum(weight or lit(1)).alias("row_count"))
        .withColumn(
            "share", col("row_count") / F.sum("row_count").over(Window.partitionBy(*by))
        )
    )


def with_empty_bins(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Zero-fill the missing ``histogram`` bins between each group's first and last bin."""
    current_bin = col("bin_no")
    next_bin = coalesce(
        lead(current_bin).over(Window.partitionBy(*by).orderBy(current_bin)),
        current_bin + 1,
    )
    exploded = bins.withColumn("_following", next_bin).withColumn(
        "_bin", explode(sequence(current_bin, col("_following") - 1))
    )
    metrics = [
        when(col("_bin") == current_bin, col(name)).otherwise(0).alias(name)
        for name in ("row_count", "share")
    ]
    return exploded.select(*by, col("_bin").alias("bin_no"), *metrics)


def ecdf(df: DataFrame, by: Sequence[str], column: str, count_col: str) -> DataFrame:
    """Return the count, cumulative count and empirical CDF per group and distinct value."""
    return cumulative_value_weights(df, by, column).select(
        *by,
        col("value").alias(column),
        col("weight").alias(count_col),
        col("weight_up_to").alias(f"{count_col}_up_to"),
        (col("weight_up_to") / col("weight_total")).alias("ecdf"),
    )


def rank_sum_test(
    users: DataFrame, column: str, alternative: str = "less"
) -> DataFrame:
    """Test whether churners' values are ``less``, ``greater`` or ``different``; return one row.

    Uses the normal approximation to the rank-sum test of Mann and Whitney (1947), corrected
    for ties and continuity. ``z`` and ``p_value`` are null if a class is empty or all values tie.
    """
    if alternative not in ("less", "greater", "different"):
        raise ValueError("alternative must be less, greater or different")
    value_counts = users.filter(isnotnull(column)).groupBy(column).agg(*churn_counts())
    tie_count = col("users")
    mean_rank = col("users_up_to") - (tie_count - 1) / 2
    churners, total, distinct_count, rank_sum, tie_term = (
        running_totals(value_counts, [], [column], {"users": tie_count})
        .select(
            or_zero(F.sum("churners")),
            or_zero(F.sum(tie_count)),
            count("*"),
            or_zero(F.sum(col("churners") * mean_rank)),
            F.sum(tie_count**3 - tie_count),
        )
        .first()
    )
    retained = total - churners
    w = rank_sum - churners * (churners + 1) / 2

    z = p_value = None
    if churners and retained and distinct_count > 1:
        variance = (
            churners * retained / 12 * (total + 1 - tie_term / (total * (total - 1)))
        )
        z, p_value = _normal_test(
            w - churners * retained / 2, math.sqrt(variance), alternative
        )
    return create_local_df(
        users.sparkSession,
        "churners bigint, retained bigint, w double, z double, p_value double",
        [(churners, retained, w, z, p_value)],
    )


def _normal_test(
    centred_statistic: float, stddev: float, alternative: str
) -> tuple[float, float]:
    def normal_cdf(z: float) -> float:
        return math.erfc(-z / math.sqrt(2)) / 2

    if alternative == "less":
        z = (centred_statistic + 0.5) / stddev
        return z, normal_cdf(z)
    if alternative == "greater":
        z = (centred_statistic - 0.5) / stddev
        return z, normal_cdf(-z)
    z = math.copysign(max(abs(centred_statistic) - 0.5, 0), centred_statistic) / stddev
    return z, 2 * normal_cdf(-abs(z))
