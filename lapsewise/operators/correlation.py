"""Pearson correlation of every pair of columns, using pairwise complete observations.

Fifty columns produce over a thousand pairs, far too many aggregates for one codegen class. Each
task therefore reduces its partition to one set of co-moments per pair with matrix products, and
Spark merges the partial results (Chan, Golub and LeVeque, 1983).
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when

from lapsewise.functions.numbers import as_double, clip

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_PARTIAL_SCHEMA = (
    "feature_a string, feature_b string, size double, products double, "
    + ", ".join(f"{stat}_{side} double" for side in "ab" for stat in _PER_COLUMN_STATS)
)


class _CoMoments(NamedTuple):
    """Square matrices; entry (i, j) describes column i over rows where i and j are non-null."""

    size: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _summarise(batch: pa.RecordBatch) -> Iterator[_CoMoments]:
    """Group the batch's rows by missing-value pattern and yield each group's co-moments."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    null_patterns, pattern_ids = np.unique(
        np.packbits(np.isnan(values), axis=1), axis=0, return_inverse=True
    )
    for pattern_id in range(len(null_patterns)):
        block = values[pattern_ids.ravel() == pattern_id]
        non_null_mask = ~np.isnan(block[0])
        pair_mask = np.outer(non_null_mask, non_null_mask)
        mean = block.mean(axis=0)
        centred = np.nan_to_num(block - mean)
        products = centred.T @ centred
        yield _CoMoments(
            size=pair_mask * float(len(block)),
            products=products,
            mean=np.where(pair_mask, mean[:, None], 0),
            squares=pair_mask * np.diag(products)[:, None],
            low=np.where(pair_mask, block.min(axis=0)[:, None], np.inf),
            high=np.where(pair_mask, block.max(axis=0)[:, None], -np.inf),
        )


def _merge_comoments(left: _CoMoments, right: _CoMoments) -> _CoMoments:
    size = left.size + right.size
    right_fraction = right.size / np.maximum(size, 1)
    delta = right.mean - left.mean
    return _CoMoments(
        size=size,
        products=left.products
        + right.products
        + delta * delta.T * left.size * right_fraction,
        mean=left.mean + delta * right_fraction,
        squares=left.squares
        + right.squares
        + delta * delta * left.size * right_fraction,
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
    )


def _partial_comoments(names: Sequence[str], batches: Iterator[pa.RecordBatch]):
    zeros = np.zeros((len(names), len(names)))
    initial = _CoMoments(zeros, zeros, zeros, zeros, zeros + np.inf, zeros - np.inf)
    moments = reduce(
        _merge_comoments,
        (stats for batch in batches for stats in _summarise(batch)),
        initial,
    )
    a, b = np.triu_indices(len(names), k=1)
    yield pa.record_batch(
        {
            "feature_a": pa.array(names).take(a),
            "feature_b": pa.array(names).take(b),
            "size": moments.size[a, b],
            "products": moments.products[a, b],
            **{f"{stat}_a": getattr(moments, stat)[a, b] for stat in _PER_COLUMN_STATS},
            **{f"{stat}_b": getattr(moments, stat)[b, a] for stat in _PER_COLUMN_STATS},
        }
    )


def _mean_delta(side: str) -> Column:
    """Return the partition mean minus the global mean for one column of a pair."""
    window = Window.partitionBy("feature_a", "feature_b")
    size, mean = col("size"), col(f"mean_{side}")
    return mean - try_divide(F.sum(size * mean).over(window), F.sum(size).over(window))


def _merged_moment(
    moment_col: str, left_delta_col: str, right_delta_col: str
) -> Column:
    return F.sum(
        col(moment_col) + col("size") * col(left_delta_col) * col(right_delta_col)
    )


def correlations(
    df: DataFrame, columns: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Return one row per pair ``feature_a < feature_b`` with its complete row count and ``r``.

    ``r`` is null unless both columns vary among those rows.
    """
    names = sorted(columns)
    values_df = df.select(*map(as_double, names))
    # An all-null row affects no statistics, but ensures every pair is emitted even for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        [lit(None)] * len(names)
    )
    partials_df = values_df.union(null_row_df).mapInArrow(
        partial(_partial_comoments, names), _PARTIAL_SCHEMA
    )

    norm_a = sqrt(_merged_moment("squares_a", "shift_a", "shift_a"))
    norm_b = sqrt(_merged_moment("squares_b", "shift_b", "shift_b"))
    r = try_divide(_merged_moment("products", "shift_a", "shift_b"), norm_a * norm_b)
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    return (
        partials_df.withColumns(
            {"shift_a": _mean_delta("a"), "shift_b": _mean_delta("b")}
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            F.sum("size").cast("long").alias(count_col),
            when(both_vary, clip(r, -1.0, 1.0)).alias("r"),
        )
    )
