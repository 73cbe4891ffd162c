"""Fitted column scalers and category lists.

Each is fitted in one aggregation and applied as plain arithmetic. They intentionally differ from
MLlib: scaling uses the population standard deviation, a constant column scales to 0, and categories
are sorted by value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    get,
    lit,
    ln,
    posexplode,
    sqrt,
    stddev_pop,
    when,
)

from lapsewise.execution import collect_bounded
from lapsewise.functions.arrays import to_double_array
from lapsewise.functions.columns import ColumnOrName, as_column
from lapsewise.functions.numbers import clip

MAX_CATEGORIES = 10_000
LOG_CAP_DEVIATIONS = 2


@dataclass(frozen=True)
class Moments:
    """Mean, population standard deviation, min and max of non-null values; 0 if there are none."""

    mean: float = 0.0
    deviation: float = 0.0
    low: float = 0.0
    high: float = 0.0


def fit_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Moments]:
    """Compute each column's moments. ``weight`` optionally names a frequency weight column."""
    if not columns:
        return {}
    value = col("_value")
    # Unpivot to long format so one small aggregation handles any number of columns.
    long_df = df.select(
        "*", posexplode(to_double_array(columns)).alias("_position", "_value")
    )
    per_column = long_df.filter(value.isNotNull()).groupBy("_position")

    mean, stddev = avg(value), stddev_pop(value)
    if weight is not None:
        mean = F.sum(col(weight) * value) / F.sum(weight)
        means = dict(per_column.agg(mean).collect())
        column_mean = get(
            lit([means.get(i, 0.0) for i in range(len(columns))]), "_position"
        )
        stddev = sqrt(F.sum(col(weight) * (value - column_mean) ** 2) / F.sum(weight))

    # Floating-point error can give a constant column a nonzero stddev, so compare min and max.
    low, high = F.min(value), F.max(value)
    stddev = when(low == high, 0.0).otherwise(stddev)
    moments = dict.fromkeys(columns, Moments())
    for position, *stats in per_column.agg(mean, stddev, low, high).collect():
        moments[columns[position]] = Moments(*stats)
    return moments


def _rescale(value: Column, offset: float, scale: float) -> Column:
    return (value - offset) / scale if scale > 0 else when(value.isNotNull(), 0.0)


def z_score(value: ColumnOrName, moments: Moments) -> Column:
    """Standardize the value to a z-score. A constant column gives 0, and nulls are preserved."""
    return _rescale(as_column(value), moments.mean, moments.deviation)


def min_max(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]`` and scale it to [0, 1]; 0 if the bounds are equal."""
    return _rescale(clip(value, low, high), low, high - low)


def capped_min_max(value: ColumnOrName, moments: Moments) -> Column:
    """Apply ``min_max`` with the upper bound capped at two standard deviations above the mean.

    The cap preserves resolution among the least active users, where differences matter.
    """
    cap = moments.mean + LOG_CAP_DEVIATIONS * moments.deviation
    return min_max(value, moments.low, min(moments.high, cap))


def log_normalize(
    df: DataFrame, columns: Mapping[str, str], offset: float, weight: str | None = None
) -> DataFrame:
    """Scale skewed non-negative columns to [0, 1]. ``columns`` maps output to source names.

    Applies ``capped_min_max`` to ``ln(value + offset)``. ``df`` is read more than once.
    ``weight`` optionally names a frequency weight column.
    """
    log_df = df.withColumns(
        {name: ln(col(source) + offset) for name, source in columns.items()}
    )
    moments = fit_moments(log_df, list(columns), weight)
    return log_df.withColumns(
        {name: capped_min_max(name, moments[name]) for name in columns}
    )


def fit_categories(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_CATEGORIES
) -> dict[str, list]:
    """Return each column's sorted distinct non-null values; raise if over ``limit`` in total."""
    if not columns:
        return {}
    distinct = df.groupingSets([[name] for name in columns], *columns).count()
    category_rows = collect_bounded(
        distinct, limit, f"categories in {', '.join(columns)}"
    )
    return {
        name: sorted(row[name] for row in category_rows if row[name] is not None)
        for name in columns
    }
