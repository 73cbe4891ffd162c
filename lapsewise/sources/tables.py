"""Batch and streaming readers for the input tables.

``data_dir`` contains one ``<table>.parquet`` file or directory per table, on any file system that
Spark can read. ``catalog:<namespace>`` reads catalog tables of the same names instead.

Stored data is validated against the declared schema and converted by ``conform_to_schema``.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from string import Formatter
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import StructType

from lapsewise.execution import run_concurrently
from lapsewise.sources.conversion import conform_to_schema
from lapsewise.sources.files import exists, is_directory
from lapsewise.sources.schemas import TABLES

CATALOG_PREFIX = "catalog:"
PAYMENT_RELEASES = ("payments", "payments_v2")
LOG_RELEASES = ("user_logs", "user_logs_v2")


def _catalog_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"


def _read_stored_files(reader: DataFrameReader, like: str, *paths: str) -> DataFrame:
    """Read Parquet with the schema inferred from one file, falling back to the declared schema."""
    try:
        return reader.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return reader.schema(TABLES[like]).parquet(*paths)


def list_release_files(
    spark: SparkSession, data_dir: str, name: str, like: str
) -> list[str]:
    """List file paths relative to the table root. Return ``[]`` for a missing or catalog table."""
    path = f"{data_dir}/{name}.parquet"
    if data_dir.startswith(CATALOG_PREFIX) or not exists(spark, path):
        return []
    files = spark.read.schema(TABLES[like]).parquet(path).inputFiles()
    return sorted(unquote(file).rpartition(f"/{name}.parquet")[2] for file in files)


def read_release(
    spark: SparkSession,
    data_dir: str,
    name: str,
    like: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` with the declared schema of table ``like``.

    ``files`` optionally limits the read to a subset of the paths from ``list_release_files``.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(_catalog_name(data_dir, name)), TABLES[like], name
        )
    path = f"{data_dir}/{name}.parquet"
    if files is None:
        return conform_to_schema(
            _read_stored_files(spark.read, like, path), TABLES[like], name
        )
    subset_df = _read_stored_files(
        spark.read.option("basePath", path), like, *[path + file for file in files]
    )
    return conform_to_schema(subset_df, TABLES[like], name)


def read_releases(
    spark: SparkSession, data_dir: str, names: Sequence[str], like: str
) -> DataFrame:
    """Read and union several releases of table ``like``, keeping duplicates."""
    return reduce(
        DataFrame.union, [read_release(spark, data_dir, name, like) for name in names]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_release(spark, data_dir, name, like=name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_named_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(_catalog_name(data_dir, name))
    return exists(spark, f"{data_dir}/{name}.parquet")


def read_payment_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the payment releases, keeping duplicates and adding a 1-based ``release_no``.

    Only the first release is required.
    """
    releases = [
        read_table(spark, data_dir, name).withColumn("release_no", lit(release_no))
        for release_no, name in enumerate(PAYMENT_RELEASES, start=1)
        if release_no == 1 or _has_table(spark, data_dir, name)
    ]
    return reduce(DataFrame.unionByName, releases)


def query_tables(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL that references input tables as ``{payments}`` and bind parameters as ``:name``."""
    names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return spark.sql(sql, args=dict(parameters or {}), **tables)


def _stream_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Infer the stored schema, ignoring corrupt files so old ones cannot block stream startup."""
    if not exists(spark, path):
        return TABLES[name]
    return _read_stored_files(
        spark.read.option("ignoreCorruptFiles", True), name, path
    ).schema


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if data_dir.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(_catalog_name(data_dir, name)), TABLES[name], name
        )
    path = f"{data_dir}/{name}.parquet"
    # A non-glob source path must be a directory, so use a glob for a single-file table.
    source_path = (
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    reader = reader.schema(_stream_schema(spark, path, name))
    return conform_to_schema(reader.parquet(source_path), TABLES[name], name)


def read_new_files(
    spark: SparkSession, data_dir: str, name: str, after_micros: int
) -> DataFrame:
    """Batch-read a streamed table's files modified after ``after_micros``.

    Adds ``file_time``, the file modification time in epoch microseconds.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        raw_df = spark.table(_catalog_name(data_dir, name))
    else:
        path = f"{data_dir}/{name}.parquet"
        raw_df = spark.read.schema(_stream_schema(spark, path, name)).parquet(path)
    file_time = unix_micros("_metadata.file_modification_time")
    conformed_df = conform_to_schema(raw_df, TABLES[name], name)
    return conformed_df.filter(file_time > after_micros).withColumn(
        "file_time", file_time
    )
