"""Aggregate duplicate rows into counts before a shuffle, and expand them afterwards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
)

from lapsewise.execution import get_shuffle_partitions
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import ColumnOrName, alias_columns
from lapsewise.functions.numbers import integer_divide

COPIES_PER_CHUNK = 50_000


def tally(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count in ``copies``."""
    return rows.groupBy(*columns).agg(count("*").alias(FREQUENCY_COLUMN))


def modes_per_user(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each user's ``<column>_nunique`` and ``<column>_most_common`` (smallest on ties).

    Values with equal frequency are grouped first. That avoids a sort to break ties, so every step
    is a hash aggregation, and none needs a shuffle if ``counts`` is partitioned by user.
    """
    position, frequency, tie_count = map(col, ["position", "frequency", "tied"])
    aggregates = {}
    for index, column in enumerate(columns):
        matches_column = position == index
        aggregates[f"{column}_nunique"] = F.sum(
            when(matches_column, tie_count).otherwise(0)
        ).cast("int")
        aggregates[f"{column}_most_common"] = max_by(
            "smallest", when(matches_column, frequency)
        )
    return (
        counts.select(
            "msno",
            FREQUENCY_COLUMN,
            posexplode(array(*columns)).alias("position", "value"),
        )
        .filter(isnotnull("value"))
        .groupBy("msno", "position", "value")
        .agg(F.sum(FREQUENCY_COLUMN).alias("frequency"))
        .groupBy("msno", "position", "frequency")
        .agg(F.min("value").alias("smallest"), count("*").alias("tied"))
        .groupBy("msno")
        .agg(*alias_columns(aggregates))
    )


def expand_copies(counts: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_no``.

    To avoid skew, rows with more than ``chunk`` copies are chunked and distributed round-robin.
    """
    columns = [name for name in counts.columns if name != FREQUENCY_COLUMN]
    copies = col(FREQUENCY_COLUMN)
    chunk_start = col("_chunk_start")

    def explode_range(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        return rows.select(*columns, explode(sequence(first, last)).alias("copy_no"))

    num_partitions = get_shuffle_partitions(counts.sparkSession)
    partition_id = pmod(
        F.hash(*columns) + integer_divide(chunk_start, chunk), lit(num_partitions)
    )
    chunks = (
        counts.filter(copies > chunk)
        .withColumn("_chunk_start", explode(sequence(lit(1), copies, lit(chunk))))
        .repartitionById(num_partitions, partition_id.cast("int"))
    )
    unchunked = explode_range(counts.filter(copies.between(1, chunk)), lit(1), copies)
    return unchunked.unionByName(
        explode_range(chunks, chunk_start, least(chunk_start + chunk - 1, copies))
    )
