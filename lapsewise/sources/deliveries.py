"""Readers for raw feed lines from the ``upload_lines`` table or a directory of CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from lapsewise.execution import checkpoint
from lapsewise.operators.ranking import running_totals
from lapsewise.sources.feeds import Feed
from lapsewise.sources.tables import read_table

# Covers about 60 TB of text at Spark's default split size, at a few hundred bytes per block.
MAX_BROADCAST_BLOCKS = 500_000


def read_feed_lines(
    spark: SparkSession, data_dir: str, feed: Feed, csv_dir: str | None = None
) -> DataFrame:
    """Read a feed's raw lines from ``csv_dir`` if set, otherwise from ``upload_lines``."""
    if csv_dir is None:
        return read_table(spark, data_dir, "upload_lines").filter(
            col("feed") == feed.name
        )
    return read_folder_lines(spark, csv_dir, feed)


def read_folder_lines(spark: SparkSession, csv_dir: str, feed: Feed) -> DataFrame:
    """Read all lines of the files in a directory into the ``upload_lines`` schema.

    Files are ordered by path. Large files are split into blocks and read in parallel, so line
    numbers are each line's position in its block, offset by the line count of preceding blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    # Checkpoint so that both passes see the same file splits.
    lines = checkpoint(
        spark.read.text(csv_dir, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("raw_line"),
        )
    )
    line_count = col("size")
    first_id = col("first")
    block_stats = lines.groupBy(block_keys).agg(
        count("*").alias("size"), F.min("read_order").alias("first")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = running_totals(block_stats, [], block_keys, {"lines": line_count}).select(
        *block_keys,
        (col("lines_up_to") - line_count + 1 - first_id).alias("to_delivery"),
        (F.sum(line_count).over(file_window) - line_count + 1 - first_id).alias(
            "to_file"
        ),
    )
    if offsets.count() <= MAX_BROADCAST_BLOCKS:
        offsets = broadcast(offsets)
    return lines.join(offsets, block_keys).select(
        (col("read_order") + col("to_delivery")).alias("line_id"),
        lit(feed.name).alias("feed"),
        "file_name",
        (col("read_order") + col("to_file")).alias("line_no"),
        "raw_line",
    )


def fingerprint(lines: DataFrame) -> str:
    """Return a deterministic fingerprint based only on file names, line ids and line contents."""
    row_hash = xxhash64("file_name", "line_id", "raw_line")
    line_count, digest = lines.agg(count("*"), bit_xor(row_hash)).first()
    return f"{line_count} lines with digest {digest}"
