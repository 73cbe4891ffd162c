"""Running totals and row numbers for groups of any size.

A window function sends each group to one task. This module instead splits rows into evenly sized
range partitions, so a large group spans many partitions. Each partition is summed independently
and then offset by the group's total in the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from lapsewise.execution import checkpoint, get_shuffle_partitions
from lapsewise.functions.columns import ColumnOrName, alias_columns
from lapsewise.functions.numbers import or_zero

_RANGE_ID = "_slice"


def _pin_range_partitions(df: DataFrame) -> DataFrame:
    """Add the partition ID and checkpoint, so later passes share the sampled range boundaries.

    Callers use the input partition ID as the last range key, so that ties can also be split.
    """
    return checkpoint(df.withColumn(_RANGE_ID, spark_partition_id()))


def _partition_offsets(
    partitioned: DataFrame, by: Sequence[str], weights: Mapping[str, ColumnOrName]
) -> DataFrame:
    """For each partition and group, sum the weight in preceding and in all other partitions.

    Only a partition's first and last groups can cross its boundaries, so the result always has at
    most two rows per partition.
    """
    group_window = Window.partitionBy(*by)
    subtotals = partitioned.groupBy(_RANGE_ID, *by).agg(
        *[F.sum(weight).alias(f"_{name}") for name, weight in weights.items()]
    )
    offsets = {"_slices": count("*").over(group_window)}
    for name in weights:
        subtotal = col(f"_{name}")
        offsets[f"_{name}_up_to"] = (
            F.sum(subtotal).over(group_window.orderBy(_RANGE_ID)) - subtotal
        )
        offsets[f"_{name}_total"] = F.sum(subtotal).over(group_window) - subtotal
    return (
        subtotals.withColumns(offsets)
        .filter(col("_slices") > 1)
        .select(struct(_RANGE_ID, *by).alias("_place"), *offsets)
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weights: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add ``<name>_up_to`` and ``<name>_total`` for each ``name: weight``.

    ``_up_to`` is the group's cumulative sum including the current row, with ties accumulated row
    by row; ``_total`` is the sum over the whole group. Weights must not be null. The result is
    globally sorted by ``by`` and ``order_by`` when read in partition order.
    """
    partitioned = _pin_range_partitions(
        df.repartitionByRange(*by, *order_by, spark_partition_id())
    )
    num_partitions = partitioned.rdd.getNumPartitions()

    window = Window.partitionBy(_RANGE_ID, *by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in weights.items():
        sums[f"{name}_up_to"] = F.sum(weight).over(running_window)
        sums[f"{name}_total"] = F.sum(weight).over(total_window)
    if num_partitions <= 1:
        return partitioned.coalesce(1).withColumns(sums).drop(_RANGE_ID)

    offsets = broadcast(_partition_offsets(partitioned, by, weights))
    global_sums = {name: col(name) + or_zero(f"_{name}") for name in sums}
    return (
        partitioned.repartitionById(num_partitions, _RANGE_ID)
        .withColumns(sums)
        .join(offsets, struct(_RANGE_ID, *by) == col("_place"), "left")
        .select(*df.columns, *alias_columns(global_sums))
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 without gaps, as a 64-bit ``row_number`` would."""
    numbered = running_totals(df, by, order_by, {output_col: lit(1)})
    return numbered.withColumnRenamed(f"{output_col}_up_to", output_col).drop(
        f"{output_col}_total"
    )


def _row_number_in_run(key: str) -> Column:
    """Number each run of equal keys in a partition from 1, avoiding a window's extra shuffle."""

    @arrow_udf("long")
    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_number = None, 0
        for keys in batches:
            indices = np.arange(len(keys))
            is_new_key = np.append(
                keys[0] != last_key, pc.not_equal(keys[1:], keys[:-1])
            )
            numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_new_key, indices, -last_number))
            )
            last_key, last_number = keys[-1], numbers[-1]
            yield pa.array(numbers)

    # The result depends on preceding rows, so mark it nondeterministic to block filter pushdown.
    return assign_row_numbers.asNondeterministic()(key)


def add_fact_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number raw fact rows per non-null ``key``, like ``add_row_numbers`` but with one shuffle.

    The partition count is fixed because one user's sorted rows compress to a very small size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    shuffled = df.repartitionByRange(
        num_partitions, key, *order_by, spark_partition_id()
    )
    partitioned = _pin_range_partitions(shuffled.sortWithinPartitions(key, *order_by))
    offsets = broadcast(_partition_offsets(partitioned, [key], {output_col: lit(1)}))
    return (
        partitioned.withColumn(output_col, _row_number_in_run(key))
        .join(offsets, struct(_RANGE_ID, key) == col("_place"), "left")
        .select(
            *df.columns,
            (col(output_col) + or_zero(f"_{output_col}_up_to")).alias(output_col),
        )
    )


def build_value_index(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the distinct values of a column, numbered from 1 in ascending order."""
    return add_row_numbers(df.select(column).distinct(), [], [column], output_col)


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with their 1-based row numbers."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
