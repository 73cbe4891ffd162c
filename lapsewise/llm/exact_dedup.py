"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Incoming digests are checked against it
with a sort-merge anti-join, so only the new data is shuffled, regardless of index size. Unseen
digests are appended. No Python runs on the executors.
"""

from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    regexp_replace,
    sha2,
    unhex,
)

from lapsewise.execution import checkpoint, get_shuffle_partitions
from lapsewise.llm.corpus import WHITE_SPACE, with_surrogate_key, select_rows_by_key
from lapsewise.operators.joins import salted_join
from lapsewise.sources.files import list_names, read_json, write_json

_LAYOUT = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of a text after collapsing each whitespace run to one space."""
    # Single spaces are already normalised, and skipping them avoids most replacements.
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    return unhex(sha2(regexp_replace(text, whitespace_pattern, " "), 256))


class DigestIndex:
    """Persistent index mapping each text digest to the id of its canonical document.

    All state is stored in ``folder``, so a later session can reopen the index. ``buckets`` only
    applies when the index is created and defaults to the session's shuffle partition count. Allow
    one bucket per few million texts at the index's eventual size. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        if _LAYOUT not in list_names(spark, folder):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            write_json(spark, f"{folder}/{_LAYOUT}", layout)
        self._spark = spark
        self._buckets = int(read_json(spark, f"{folder}/{_LAYOUT}")["buckets"])
        # Spark stores bucketing metadata in the catalog, so register an external table.
        self._table = (
            f"digest_index_{sha256(folder.encode()).hexdigest()[:16]}_{self._buckets}"
        )
        location = f"{folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT)
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS
            LOCATION '{location}'"""
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df`` to the bucketed index. Expects one row per ``digest``."""
        bucketed = df.repartition(self._buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", how)

    def add(self, digests: DataFrame) -> None:
        """Append each ``digest`` not yet in the index, with its smallest ``doc_id``.

        This is idempotent, so an interrupted run is safe to retry.
        """
        # Without the checkpoint, Spark pushes the anti-join below the aggregation, which would
        # cause skew by sending all duplicates of a text to one task.
        self._append(
            checkpoint(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id")))
        )

    def compact_into(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``folder`` as one sorted file per bucket, and return the copy.

        Each append writes a file to every bucket, so a frequently updated index needs periodic
        compaction. Pass ``buckets`` to rebucket an index that has outgrown its bucket count. The
        source index is unchanged, and an interrupted compaction is safe to retry.
        """
        compacted = DigestIndex(self._spark, folder, buckets or self._buckets)
        compacted._append(self.entries())
        return compacted

    def _append(self, entries: DataFrame) -> None:
        self.join(entries, "left_anti").write.insertInto(self._table)


def _split_into_batches(digests: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into at most ``num_batches`` batches of similar size, in ascending id order."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        quantiles and digests.select(percentile_approx("key", quantiles)).first()[0]
    )
    if not bounds:
        return [digests]
    key = col("key")
    range_filters = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        digests.filter(cond)
        for cond in (key <= bounds[0], *range_filters, key > bounds[-1])
    ]


def _index_digests(
    keyed_docs: DataFrame, index: DigestIndex, instalments: int
) -> DataFrame:
    """Compute each row's ``digest``, add the digests to the index in batches and return them."""
    digests = checkpoint(
        keyed_docs.select("key", "doc_id", text_digest(col("text")).alias("digest"))
    )
    for batch in _split_into_batches(digests, instalments):
        index.add(batch)
    return digests


def _duplicate_groups(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Return ``group_size``, ``keep_id`` and ``keep_key`` for each ``digest``.

    ``keep_key`` is null if the canonical document is not in ``digests``.
    """
    # Repeated rows can share the canonical id, in which case only the first is kept.
    first_keys = digests.groupBy("digest", "doc_id").agg(F.min("key").alias("keep_key"))
    groups = index.join(
        digests.groupBy("digest").agg(count("*").alias("group_size")), "inner"
    )
    is_canonical = (col("digest") == col("own")) & col("doc_id").eqNullSafe(
        col("keep_id")
    )
    groups = groups.join(
        first_keys.withColumnRenamed("digest", "own"), is_canonical, "left"
    )
    return checkpoint(groups.drop("own", "doc_id"))


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, instalments: int = 1
) -> DataFrame:
    """Add documents to the index and map each one to its canonical document.

    Texts are compared after collapsing each whitespace run to one space; null is treated as empty.
    An already indexed text keeps its recorded canonical document, and a new text uses its smallest
    id. Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this input with the same text),
    ``kept`` and ``digest`` for each input row. Only one copy of a repeated row is kept, and a row
    with a null id is kept only if no row with an id has the same text.

    Set ``instalments`` to process a large input in batches of ascending ids. Each batch is checked
    against the previous ones and committed separately. Batching does not affect the result.
    """
    digests = _index_digests(with_surrogate_key(docs), index, instalments)
    groups = _duplicate_groups(digests, index)
    group_sizes = groups.select("digest", "group_size")
    matched = salted_join(digests, groups, ["digest"], "inner", group_sizes)
    is_kept = col("key").eqNullSafe(col("keep_key")).alias("kept")
    return matched.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, instalments: int = 1
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    keyed_docs = with_surrogate_key(docs)
    groups = _duplicate_groups(_index_digests(keyed_docs, index, instalments), index)
    return select_rows_by_key(keyed_docs, groups.withColumnRenamed("keep_key", "key"))
