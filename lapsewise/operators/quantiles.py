"""Exact quantiles without collecting a whole group in one task.

Spark's ``percentile`` keeps all of a group's distinct values in one aggregation buffer. This module
counts the values, ranks them with a distributed running total, and aggregates only the two
values adjacent to each quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import ColumnOrName, as_column, alias_columns
from lapsewise.functions.numbers import as_double, integer_divide
from lapsewise.operators.joins import exclude_users, join_lookup, restrict_to_users
from lapsewise.operators.ranking import running_totals
from lapsewise.operators.reshape import to_long
from lapsewise.operators.tallies import tally

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
MAX_BUFFERED_ROWS = 100_000


def cumulative_value_weights(
    df: DataFrame, by: Sequence[str], value: ColumnOrName, weight_col: str | None = None
) -> DataFrame:
    """Compute the ``weight`` and its ``running_totals`` per group and distinct non-null ``value``.

    Each row has weight 1 unless ``weight_col`` is given.
    """
    counts = (
        df.filter(isnotnull(value))
        .groupBy(*by, as_column(value).alias("value"))
        .agg(F.sum(weight_col or lit(1)).alias("weight"))
    )
    return running_totals(counts, by, ["value"], {"weight": "weight"})


def quantile(probability: float) -> Column:
    """Aggregate ``cumulative_value_weights`` into a quantile, interpolated at ``p * (n - 1)``."""

    def value_at(index: Column) -> Column:
        return as_double(F.min(when(col("weight_up_to") > index, col("value"))))

    position = (col("weight_total") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float] = QUARTILES,
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and each ``name: probability`` quantile per group that has values."""
    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return (
        cumulative_value_weights(df, by, value, weight_col)
        .groupBy(*by)
        .agg(F.sum("weight").alias("value_count"), *alias_columns(quantiles))
    )


def box_stats(
    df: DataFrame, by: Sequence[str], value: ColumnOrName, count_col: str
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    # Wrap the group keys in a struct to make the join below null-safe.
    keyed = df.select(struct(*by).alias("box"), as_double(value).alias("value"))
    cumulative = cumulative_value_weights(keyed, ["box"], "value")
    quartiles = cumulative.groupBy("box").agg(
        *alias_columns({n: quantile(p) for n, p in QUARTILES.items()})
    )

    q1, q3 = col("q1"), col("q3")
    iqr_margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = col("value").between(q1 - iqr_margin, q3 + iqr_margin)
    inlier_value = when(is_inlier, col("value"))
    stats = {
        count_col: F.sum("weight"),
        "low_whisker": F.min(inlier_value),
        **{name: F.max(name) for name in QUARTILES},
        "high_whisker": F.max(inlier_value),
        "outliers": F.sum(when(is_inlier, 0).otherwise(col("weight"))),
    }
    return (
        join_lookup(
            cumulative.select("box", "value", "weight"), checkpoint(quartiles), ["box"]
        )
        .groupBy("box")
        .agg(*alias_columns(stats))
        .select("box.*", *stats)
    )


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower, upper = [
        get(array_col, integer_divide(n, 2).cast("int")) for n in (size - 1, size)
    ]
    return lower / 2 + upper / 2


def _buffered_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Repartition first: a user's rows are scattered across input partitions, so map-side
    # aggregation buffers would hold one value each and only increase the shuffle size.
    return (
        df.repartition("msno")
        .groupBy("msno")
        .agg(*alias_columns({name: sort_array(collect_list(name)) for name in columns}))
        .withColumns({name: _median_of_sorted(name) for name in columns})
    )


def _distributed_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = to_long(df, ["msno"], columns, "measure")
    medians = exact_quantiles(long_df, ["msno", "measure"], "value", {"median": 0.5})
    return medians.groupBy("msno").pivot("measure", list(columns)).max("median")


def user_medians(
    facts: DataFrame,
    users: DataFrame,
    values: Mapping[str, ColumnOrName],
    max_buffered_rows: int = MAX_BUFFERED_ROWS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of each ``name: value`` for every row of ``users`` that has facts.

    Rows are first counted per user, unless ``key_counts`` is provided. Hot users, with more than
    ``max_buffered_rows`` rows, are distributed across tasks. All other users' values are sorted
    in memory, which is faster.
    """
    columns = list(values)
    df = facts.select("msno", *alias_columns(values))
    counts = (
        tally(facts, "msno")
        if key_counts is None
        else key_counts.toDF("msno", FREQUENCY_COLUMN)
    )
    hot_users = checkpoint(
        counts.filter(col(FREQUENCY_COLUMN) > max_buffered_rows).select("msno")
    )
    if hot_users.isEmpty():
        return users.join(
            _buffered_medians(df.join(users, "msno", "left_semi"), columns), "msno"
        )

    regular_facts = exclude_users(df, hot_users).join(users, "msno", "left_semi")
    hot_medians = _distributed_medians(restrict_to_users(df, hot_users), columns)
    medians = _buffered_medians(regular_facts, columns).unionByName(
        hot_users.join(hot_medians, "msno", "left")
    )
    return users.join(medians, "msno")
