"""Schema validation and type coercion for source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from lapsewise.functions.dates import to_date_code
from lapsewise.sources.schemas import DATE_COLUMNS, COLUMN_ALIASES, PRICE_COLUMNS


def _convert_column(
    source_field: StructField, target_field: StructField
) -> Column | None:
    column = col(source_field.name)
    source_type = source_field.dataType
    target_type = target_field.dataType
    if target_field.name in DATE_COLUMNS and isinstance(source_type, DateType):
        return to_date_code(column)
    if target_field.name in PRICE_COLUMNS and isinstance(source_type, NumericType):
        return F.round(column).cast(target_type)
    both_integral = isinstance(source_type, IntegralType) and isinstance(
        target_type, IntegralType
    )
    is_widening = isinstance(source_type, NumericType) and isinstance(
        target_type, DoubleType
    )
    return (
        column.cast(target_type)
        if both_integral or is_widening or isinstance(source_type, NullType)
        else None
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``, matching by name and dropping extra columns.

    Dates are converted to ``yyyyMMdd`` integers, prices are rounded to whole units, and integers
    are cast to the target width. A missing column or an incompatible type raises a ``ValueError``
    naming the column.
    """
    if df.schema == schema:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        source_field = source_fields.get(field.name) or source_fields.get(
            COLUMN_ALIASES.get(field.name)
        )
        if source_field is None:
            raise ValueError(
                f"{table_name} has no column {field.name}, only {', '.join(df.columns)}"
            )
        source_type = source_field.dataType.simpleString()
        target_type = field.dataType.simpleString()
        column = (
            col(source_field.name)
            if source_type == target_type
            else _convert_column(source_field, field)
        )
        if column is None:
            raise ValueError(
                f"column {field.name} of {table_name} holds {source_type}, not {target_type}"
            )
        columns.append(column.alias(field.name))
    return df.select(columns)
