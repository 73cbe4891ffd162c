"""Table reshaping: long and wide formats, calendar gap filling and per-user sequences."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lapsewise.execution import get_shuffle_partitions
from lapsewise.functions.arrays import to_double_array, pad_left
from lapsewise.functions.columns import ColumnOrName, alias_columns
from lapsewise.functions.dates import (
    all_valid_dates,
    calendar_spine,
    calendar_period_index,
    to_date,
)
from lapsewise.periods import Calendar


def parse_date_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Parse ``yyyyMMdd`` integer columns as dates. Invalid dates become null."""
    return df.withColumns({column: to_date(column) for column in columns})


def filter_valid_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given ``yyyyMMdd`` columns are valid, and parse those as dates."""
    return parse_date_columns(df.filter(all_valid_dates(columns)), *columns)


def cast_columns(df: DataFrame, columns: Iterable[str], data_type: str) -> DataFrame:
    """Cast the given columns to ``data_type``."""
    return df.withColumns({column: col(column).cast(data_type) for column in columns})


def select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select and rename columns using a ``new name: zero-based position`` mapping."""
    num_cols = len(df.columns)
    if missing := [
        name for name, position in positions.items() if not 0 <= position < num_cols
    ]:
        raise ValueError(
            f"a table of {num_cols} columns has none for {', '.join(missing)}"
        )
    numbered = df.toDF(*[f"column_{position}" for position in range(num_cols)])
    return numbered.select(
        *alias_columns({name: f"column_{i}" for name, i in positions.items()})
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(key).alias(source_col), "*") for key, df in dfs.items()
    )


def to_long(
    df: DataFrame, id_cols: Sequence[str], columns: Iterable[str], var_col: str
) -> DataFrame:
    """Unpivot ``columns`` to long format, with names in ``var_col`` and values in ``value``.

    Unlike ``unpivot``, this preserves the input partitioning, which can avoid a later shuffle.
    """
    structs = [struct(lit(c).alias(var_col), col(c).alias("value")) for c in columns]
    return df.select(*id_cols, inline(array(*structs)))


def to_categories(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], var_col: str
) -> DataFrame:
    """Unpivot mixed-type columns with ``to_long``, casting each value to a string ``category``."""
    long_df = to_long(cast_columns(df, columns, "string"), id_cols, columns, var_col)
    return long_df.withColumnRenamed("value", "category")


def count_crosstab(
    df: DataFrame, by: Sequence[str], column: str, output_cols: Mapping[int | str, str]
) -> DataFrame:
    """Count each group's rows per listed value of ``column``; absent values count 0."""
    counts = {
        name: count_if(col(column) == value) for value, name in output_cols.items()
    }
    return df.groupBy(*by).agg(*alias_columns(counts))


def densify(
    sparse: DataFrame, groups: DataFrame, period_col: str, calendar: Calendar
) -> DataFrame:
    """Return one row per row of ``groups`` and calendar period, filling gaps in ``sparse`` with 0.

    ``sparse`` must have at most one row per group and ``period_col``, the period's start date.
    """
    keys = [name for name in groups.columns if name in sparse.columns] + [period_col]
    spine = groups.withColumn(period_col, explode(calendar_spine(calendar)))
    measures = [name for name in sparse.columns if name not in keys]
    return spine.join(sparse, keys, "left").fillna(0, measures)


def _pad_entries(entries: Column, num_steps: int, num_channels: int) -> Column:
    """Expand sorted ``(step, channels)`` entries into a dense array, zero-filling missing steps."""

    def zero_padding(previous_entry: Column, next_step: Column | int) -> Column:
        gap = next_step - coalesce(previous_entry["step"], lit(-1)) - 1
        return array_repeat(array_repeat(lit(0.0), num_channels), gap)

    def prepend_padding(entry: Column, position: Column) -> Column:
        padding = zero_padding(get(entries, position - 1), entry["step"])
        return array_append(padding, entry["channels"])

    trailing_padding = zero_padding(try_element_at(entries, lit(-1)), num_steps)
    return concat(flatten(transform(entries, prepend_padding)), trailing_padding)


def collect_periods(
    df: DataFrame,
    period_col: str,
    calendar: Calendar,
    channels: Sequence[ColumnOrName],
    users: DataFrame | None = None,
) -> DataFrame:
    """Collect each user's rows, at most one per period, as sorted ``entries`` of step and channels.

    A period outside the calendar has a null step. ``users`` filters the result without shuffling
    ``df`` again.
    """
    step = calendar_period_index(period_col, calendar).alias("step")
    entry = struct(step, to_double_array(channels).alias("channels"))
    entries = df.select("msno", entry.alias("entry"))
    # Fix the partition count: padding inflates the rows, so shuffle size understates the work.
    entries = entries.repartition(get_shuffle_partitions(df.sparkSession), "msno")
    if users is not None:
        entries = entries.join(users.select("msno"), "msno")
    return entries.groupBy("msno").agg(
        sort_array(collect_list("entry")).alias("entries")
    )


def pad_periods(
    collected: DataFrame,
    calendar: Calendar,
    num_channels: int,
    rescale: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Convert ``collect_periods`` output to ``steps``, a zero-padded periods-by-channels array.

    ``rescale`` is applied to the channels of each period that has a row.
    """
    in_range = F.filter("entries", lambda entry: entry["step"].isNotNull())
    if rescale is not None:
        in_range = transform(
            in_range,
            lambda entry: entry.withField("channels", rescale(entry["channels"])),
        )
    steps = _pad_entries(col("inside"), calendar.length, num_channels)
    return collected.withColumn("inside", in_range).select("msno", steps.alias("steps"))


def to_sequences(
    df: DataFrame,
    period_col: str,
    calendar: Calendar,
    channels: Sequence[str],
    users: DataFrame | None = None,
) -> DataFrame:
    """Build sequences with ``collect_periods`` and ``pad_periods``, padding after the shuffle.

    A user whose rows all fall outside the calendar gets an all-zero sequence.
    """
    collected = collect_periods(df, period_col, calendar, channels, users)
    return pad_periods(collected, calendar, len(channels))


def sequence_columns(
    sequences: DataFrame, channel: int, output_cols: Sequence[str]
) -> DataFrame:
    """Expand one channel of ``steps`` to wide format, with one named column per step."""
    steps = col("steps")
    step_cols = {name: steps[step][channel] for step, name in enumerate(output_cols)}
    return sequences.select("msno", *alias_columns(step_cols))


def collect_latest_values(
    df: DataFrame, order_by: str, value: str, length: int
) -> DataFrame:
    """Return each user's row count as ``entries`` and last ``length`` values as ``history``.

    The history is sorted ascending by ``order_by`` and left-padded with zeros if it is too short.
    Each user is processed in a single task, so pass aggregated rows (e.g. daily), not raw facts.
    """
    if length < 1:
        raise ValueError("a history needs a length of at least 1")
    recency_window = Window.partitionBy("msno").orderBy(desc(order_by))
    recent = sort_array(
        collect_list(when(col("age") <= length, struct(order_by, value)))
    )
    return (
        df.withColumn("age", row_number().over(recency_window))
        .groupBy("msno")
        .agg(
            F.max("age").alias("entries"),
            pad_left(recent[value], length).alias("history"),
        )
    )
