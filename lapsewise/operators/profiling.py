"""Table profiling: column statistics, data quality rule violations and user coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from lapsewise.execution import create_local_df
from lapsewise.functions import aggregates as tallied
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.arrays import to_double_array
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.numbers import or_zero
from lapsewise.operators.quantiles import QUARTILES, quantile
from lapsewise.operators.ranking import running_totals
from lapsewise.operators.reshape import union_by_name, union_with_source, to_long
from lapsewise.operators.tallies import tally


def _numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def value_counts(table: DataFrame) -> DataFrame:
    """Return the frequency of each ``value`` per numeric ``column_name``, including nulls.

    A single scan provides the input for profiles, histograms and density estimates.
    """
    columns = _numeric_columns(table)
    values = table.select(
        posexplode(to_double_array(columns)).alias("position", "value")
    )
    column_name = get(lit(columns), "position").alias("column_name")
    return tally(values, "position", "value").select(
        column_name, "value", FREQUENCY_COLUMN
    )


def profile(table: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Compute row count, null count, min, max, mean and exact quartiles per numeric column.

    The table is scanned once, or not at all if its ``value_counts`` are passed as ``counts``.
    """
    counts = value_counts(table) if counts is None else counts
    non_null_count = when(isnull("value"), 0).otherwise(col(FREQUENCY_COLUMN))
    cumulative = running_totals(
        counts, ["column_name"], ["value"], {"weight": non_null_count}
    )

    q1, median, q3 = map(quantile, QUARTILES.values())
    stats = {
        "row_count": F.sum(FREQUENCY_COLUMN),
        "null_count": F.sum(FREQUENCY_COLUMN) - F.sum(non_null_count),
        "min_value": F.min("value"),
        "q1": q1,
        "median_value": median,
        "mean_value": tallied.mean(col("value")),
        "q3": q3,
        "max_value": F.max("value"),
    }
    return (
        create_local_df(
            table.sparkSession, "column_name string", zip(_numeric_columns(table))
        )
        .join(
            cumulative.groupBy("column_name").agg(*alias_columns(stats)),
            "column_name",
            "left",
        )
        .fillna(0, ["row_count", "null_count"])
    )


def count_rule_failures(table: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count nulls per column and rows matching each ``name: failure condition`` in one pass."""
    conditions = {f"null_{name}": isnull(name) for name in table.columns} | dict(rules)
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return (
        table.agg(count("*").alias("total_rows"), *alias_columns(counts))
        .unpivot("total_rows", list(conditions), "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "total_rows")
    )


def user_presence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per user in any table, with per-table row counts and ``is_churn`` if known.

    One of the tables must be the labels. A union and a single aggregation replace a join
    per table.
    """
    tagged = [df.withColumn("table_no", lit(n)) for n, df in enumerate(tables.values())]
    counts = {name: count_if(col("table_no") == n) for n, name in enumerate(tables)}
    return (
        union_by_name(tagged)
        .groupBy("msno")
        .agg(F.max("is_churn").alias("is_churn"), *alias_columns(counts))
    )


def key_coverage(presence: DataFrame, members_col: str) -> DataFrame:
    """Summarise users, orphans and label coverage for each table in ``user_presence``."""
    label = col("is_churn")
    is_orphan = col(members_col) == 0
    is_labelled = label.isNotNull()

    def build_coverage(table: str) -> Column:
        row_count = col(table)
        is_present = row_count > 0
        return struct(
            lit(table).alias("table_name"),
            or_zero(F.sum(row_count)).alias("row_count"),
            count_if(is_present).alias("users"),
            count_if(is_present & is_orphan).alias("orphan_users"),
            or_zero(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_present & is_labelled).alias("labelled_users"),
            count_if(~is_present & is_labelled).alias("labelled_absent"),
            avg(when(is_present, label)).alias("churn_share"),
        )

    tables = presence.drop("msno", "is_churn").columns
    summary = presence.agg(array(*map(build_coverage, tables)).alias("coverage"))
    return summary.select(inline("coverage"))


def orphan_users(presence: DataFrame, members_col: str) -> DataFrame:
    """Return the users in ``user_presence`` that have no member row, with per-table row counts."""
    tables = presence.drop("msno", "is_churn", members_col).columns
    return (
        presence.filter(col(members_col) == 0)
        .unpivot("msno", tables, "table_name", "row_count")
        .filter(col("row_count") > 0)
        .select("table_name", "msno", "row_count")
    )


def audit_split(presence: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Summarise rows, users and churn rate per table and ``split`` of a split ``user_presence``."""
    is_present = col("value") > 0
    per_table = to_long(presence, ["split", "is_churn"], tables, "table_name")
    return per_table.groupBy("table_name", "split").agg(
        F.sum("value").alias("row_count"),
        count_if(is_present).alias("users"),
        avg(when(is_present, col("is_churn"))).alias("churn_share"),
    )


def verify_split(labels: DataFrame, members: DataFrame) -> None:
    """Raise ``ValueError`` unless every user appears once in each table with the same ``split``."""
    unioned = union_with_source({"labels": labels, "members": members}, "side")
    is_once_in_each = (count("*") == 2) & (F.min("side") != F.max("side"))
    is_valid = is_once_in_each & (F.min("split") == F.max("split"))
    invalid = (
        unioned.groupBy("msno")
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .count()
    )
    if invalid:
        raise ValueError(
            f"{invalid} users are in several splits or lack a label or a member row"
        )
