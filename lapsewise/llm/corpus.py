"""Read corpus documents and assign unique row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from lapsewise.execution import checkpoint
from lapsewise.operators.ranking import add_row_numbers

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (1 for good, 0 for bad) for the labelled documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_columns)


def with_surrogate_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the input ``row`` struct and a unique ``key`` in id order.

    Operators shuffle keys instead of text. If ``doc_id`` is unique and non-null, it is used as the
    key; checking this scans only that column. Otherwise, row numbers are assigned.
    """
    df = select_texts(docs, struct("*").alias("row"))
    invalid_ids = (
        df.groupBy("doc_id").count().filter(isnull("doc_id") | (col("count") > 1))
    )
    if invalid_ids.count() == 0:
        # The explicit not-null filter lets inner and outer joins reuse one shuffle of the text.
        return df.withColumn("key", col("doc_id")).filter(isnotnull("key"))
    order_by = [asc_nulls_last("doc_id"), "text", xxhash64(col("row").cast("string"))]
    return checkpoint(add_row_numbers(df, [], order_by, "key"))


def select_rows_by_key(keyed_docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the original rows from the output of ``with_surrogate_key``.

    Each row appears once per occurrence of its key in ``selected_keys``.
    """
    return keyed_docs.join(selected_keys.select("key"), "key").select("row.*")
