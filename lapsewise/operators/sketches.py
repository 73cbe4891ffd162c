"""Approximate aggregates using mergeable sketches: one scan, and only the sketches are shuffled.

A large table is read by hundreds of thousands of tasks, each producing one sketch per group. These
are merged in two stages so that no task has to read all of a group's sketches.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
    xxhash64,
)

from lapsewise.functions.arrays import constant_array
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.numbers import as_double, or_zero
from lapsewise.operators.reshape import to_long

MERGE_GROUPS = 1024

# Quantile rank error is below 0.04% with 99% confidence (Karnin, Lang and Liberty, 2016).
QUANTILE_SKETCH_SIZE = 8192
# A distinct count has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _group_for_merge(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_merge", spark_partition_id() % MERGE_GROUPS).groupBy(
        *by, "_merge"
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Iterable[float],
) -> DataFrame:
    """Estimate ``quantiles`` per group and non-empty ``column_name``, with exact ``value_count``.

    Each estimate is an observed value, and the estimates are monotonic in the probabilities.
    """
    sketch_size = QUANTILE_SKETCH_SIZE
    sketches = (
        _group_for_merge(df.select(*by, *columns), by)
        .agg(
            *alias_columns(
                {
                    name: kll_sketch_agg_double(as_double(name), sketch_size)
                    for name in columns
                }
            )
        )
        .groupBy(*by)
        .agg(
            *alias_columns(
                {name: kll_merge_agg_double(name, sketch_size) for name in columns}
            )
        )
    )
    estimates = kll_sketch_get_quantile_double("value", constant_array(probabilities))
    return (
        to_long(sketches, by, columns, "column_name")
        .withColumn("value_count", kll_sketch_get_n_double("value"))
        .filter(col("value_count") > 0)
        .select(*by, "column_name", "value_count", estimates.alias("quantiles"))
    )


def distinct_sketches(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return each group's exact ``row_count`` and a ``sketch`` for ``hll_sketch_estimate``."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS)
    grouped = _group_for_merge(df.select(*by, column), by)
    partials = grouped.agg(count("*").alias("row_count"), sketch.alias("sketch"))
    return merge_distinct_sketches(partials, by)


def merge_distinct_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``distinct_sketches`` to coarser groups without rescanning the source rows."""
    return sketches.groupBy(*by).agg(
        or_zero(F.sum("row_count")).alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
