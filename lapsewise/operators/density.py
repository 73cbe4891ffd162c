"""Gaussian kernel density estimation (KDE) for groups of any size.

Values are first aggregated into narrow bins, and each bin contributes only to nearby grid points.
The cost after the first aggregation thus depends on the distribution's width, not the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.functions.columns import ColumnOrName
from lapsewise.functions.numbers import as_double, positive_or_null, or_zero
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.quantiles import quantile, cumulative_value_weights

DENSITY_POINTS = 512

# Bins are 1/64 of a bandwidth wide, and kernels are truncated at 10 bandwidths.
# The combined approximation error in the density is well below 0.1%.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 10


@dataclass(frozen=True)
class _Grid:
    """Evenly spaced grid points, indexed from 0 to ``last``."""

    origin: float
    step: float
    last: int

    def point(self, index: Column) -> Column:
        return self.origin + index * self.step

    def numbers(self) -> Column:
        return sequence(lit(0), lit(self.last))

    def numbers_around(self, centre: Column, radius: Column) -> Column:
        start_index = floor(try_divide(centre - radius - self.origin, lit(self.step)))
        end_index = ceil(try_divide(centre + radius - self.origin, lit(self.step)))
        return sequence(greatest(start_index, lit(0)), least(end_index, lit(self.last)))


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("weight") * value)


def _join_curve_params(values_df: DataFrame, params_df: DataFrame) -> DataFrame:
    return join_lookup(
        values_df.select("curve", "value", "weight"), params_df, ["curve"]
    )


def _compute_curve_params(values_df: DataFrame, bandwidth: float | None) -> DataFrame:
    """Compute each curve's min, max, size and bandwidth (default: Silverman's rule, 1986)."""
    value, size, iqr = map(col, ["value", "size", "iqr"])
    stats_df = values_df.groupBy("curve").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("weight").alias("size"),
        (quantile(0.75) - quantile(0.25)).alias("iqr"),
        (_weighted_sum(value) / F.sum("weight")).alias("mean"),
    )
    if bandwidth is not None:
        return stats_df.drop("iqr", "mean").withColumn(
            "bandwidth", lit(float(bandwidth))
        )

    stddev = sqrt(try_divide(_weighted_sum((value - col("mean")) ** 2), size - 1))
    scale = when(iqr > 0, least(stddev, iqr / 1.34)).otherwise(stddev)
    silverman_bandwidth = when(col("low") < col("high"), 0.9 * scale * size**-0.2)
    return (
        _join_curve_params(values_df, checkpoint(stats_df))
        .groupBy(stats_df.columns)
        .agg(silverman_bandwidth.alias("bandwidth"))
    )


def _sum_kernels(values_df: DataFrame, grid: _Grid) -> DataFrame:
    """Sum the unnormalised kernels per curve at each grid point within the cutoff of any value."""
    value, centre, bandwidth = map(col, ["value", "centre", "bandwidth"])
    bin_index = floor((value - grid.origin) / bandwidth * _CELLS_PER_BANDWIDTH)
    kernel = exp(-0.5 * ((grid.point(col("point_no")) - centre) / bandwidth) ** 2)
    bin_weight = F.sum("weight")
    return (
        values_df.groupBy("curve", "bandwidth", bin_index)
        .agg(
            bin_weight.alias("mass"),
            (_weighted_sum(value) / bin_weight).alias("centre"),
        )
        .withColumn(
            "point_no", explode(grid.numbers_around(centre, _KERNEL_CUTOFF * bandwidth))
        )
        .groupBy("curve", "point_no")
        .agg(F.sum(col("mass") * kernel).alias("height"))
    )


def kernel_density(
    rows: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    bandwidth: float | None = None,
    log_scale: bool = False,
    points: int = DENSITY_POINTS,
    weight: str | None = None,
) -> DataFrame:
    """Estimate each group's density on a shared uniform grid from the global min to the global max.

    Returns the ``by`` columns, ``point_no``, ``point``, ``bandwidth`` and ``density``. With
    ``log_scale``, values are log10-transformed and non-positive ones are dropped. If no bandwidth
    is given, groups with fewer than two distinct values are omitted. ``weight`` optionally names a
    frequency weight column.
    """
    if points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError("a density needs at least two points and a positive bandwidth")
    scaled_value = log10(positive_or_null(value)) if log_scale else as_double(value)
    keyed_df = rows.withColumns({"curve": struct(*by), "value": scaled_value})
    values_df = cumulative_value_weights(keyed_df, ["curve"], "value", weight)
    params_df = checkpoint(_compute_curve_params(values_df, bandwidth))

    min_value, max_value = params_df.select(
        or_zero(F.min("low")), or_zero(F.max("high"))
    ).first()
    grid = _Grid(min_value, (max_value - min_value) / (points - 1), points - 1)
    params_df = params_df.filter(isnotnull("bandwidth")).select(
        "curve", "size", "bandwidth"
    )
    normaliser = col("size") * col("bandwidth") * math.sqrt(2 * math.pi)
    return (
        params_df.withColumn("point_no", explode(grid.numbers()))
        .join(
            _sum_kernels(_join_curve_params(values_df, params_df), grid),
            ["curve", "point_no"],
            "left",
        )
        .select(
            "curve.*",
            "point_no",
            grid.point(col("point_no")).alias("point"),
            "bandwidth",
            (or_zero("height") / normaliser).alias("density"),
        )
    )
