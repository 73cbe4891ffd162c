"""CSV I/O that round-trips whitespace, quotes, newlines, empty strings and nulls losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lapsewise.sources.files import list_names

_DIALECT = {"escape": '"', "lineSep": "\n"}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is overridden, so it is set to a sentinel made of Unicode noncharacters.
_NULL_MARKER = "\ufdd0\ufdef"


def write_csv(
    frame: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files to a new directory, one per task, with dates as ``yyyy-MM-dd``."""
    frame.write.options(
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    ).partitionBy(*partition_by).csv(path)


def _reader(spark: SparkSession, header: bool) -> DataFrameReader:
    return spark.read.options(header=header, multiLine=True, **_DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read a CSV export with an explicit schema. Columns are matched by position."""
    return _reader(spark, header).schema(schema).csv(path, nullValue=_NULL_MARKER)


def _leading_files(spark: SparkSession, csv_dir: str, min_rows: int) -> list[str]:
    """Return a directory's first CSV files, doubling the count until they cover ``min_rows``."""
    files = [
        f"{csv_dir}/{name}"
        for name in list_names(spark, csv_dir)
        if name.endswith(".csv")
    ]
    reader = _reader(spark, header=True).schema("first_field string")
    num_files = 1
    while num_files < len(files) and reader.csv(files[:num_files]).count() < min_rows:
        num_files *= 2
    return files[:num_files]


def preview_csv(
    spark: SparkSession, csv_dir: str, max_rows: int, text: Sequence[str] = ()
) -> DataFrame:
    """Read up to ``max_rows`` rows from a CSV export with a header, inferring the schema.

    Only the leading files are opened, so cost scales with ``max_rows`` rather than export size.
    Empty strings become null. Columns in ``text`` are read as strings to preserve ids like ``007``.
    """
    files = _leading_files(spark, csv_dir, max_rows)
    inferred_schema = _reader(spark, header=True).csv(files, inferSchema=True).schema
    fields = [
        StructField(f.name, StringType()) if f.name in text else f
        for f in inferred_schema
    ]
    return (
        _reader(spark, header=True)
        .schema(StructType(fields))
        .csv(files)
        .limit(max_rows)
    )
