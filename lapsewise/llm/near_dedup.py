"""Near-duplicate clustering using Order MinHash candidates and banded alignment.

Documents with identical word sequences are first deduplicated. Documents that share a sketch are
candidates, and sketch buckets with the same minimum document key are merged into one candidate
group (a *cell*), so a text is shuffled once per cell rather than once per pair. Tasks align texts
in *blocks* of bounded size and emit only the edges that merge clusters; candidate pairs are never
materialized.

A cell too large for one block is processed in two passes. The first uses random overlapping blocks
to merge most of a large duplicate cluster in linear time. The second compares each document outside
the cell's largest cluster with all others. It prunes documents that provably share too few shingles
with any other cluster, such as those with only one passage in common. No candidate is missed.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lapsewise.execution import checkpoint
from lapsewise.llm.batches import Columns, list_array, map_batches, map_chunks
from lapsewise.llm.components import connected_components
from lapsewise.llm.corpus import with_surrogate_key, select_rows_by_key
from lapsewise.llm.order_minhash import OrderMinHash, label_occurrences
from lapsewise.llm.words import split_words
from lapsewise.operators.joins import salted_join

BLOCK_WORDS = 400_000

# A document's load is its word count plus this overhead, which also caps the documents per block.
_DOCUMENT_LOAD_OVERHEAD = 1000


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    return np.split(words.hashes().astype("<u4"), words.offsets[1:-1])


def _compute_sketches(keyed_docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        hashed_docs = _word_hashes(chunk["text"])
        sketches = np.concatenate(
            [minhash.sketch(words) for words in hashed_docs]
        ).view(np.int64)
        return {
            "key": chunk["key"],
            "doc_id": chunk["doc_id"],
            "wording": list(map(xxhash.xxh3_128_digest, hashed_docs)),
            "load": [len(words) + _DOCUMENT_LOAD_OVERHEAD for words in hashed_docs],
            "sketches": list_array(
                sketches, minhash.sketches * np.arange(len(hashed_docs) + 1)
            ),
        }

    schema = "key long, doc_id long, wording binary, load long, sketches array<long>"
    return map_chunks(keyed_docs.drop("row"), sketch_chunk, schema)


def _pack_word_hashes(keyed_docs: DataFrame, members: DataFrame) -> DataFrame:
    def pack_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "key": chunk["key"],
            "words": list(map(bytes, _word_hashes(chunk["text"]))),
        }

    texts = keyed_docs.join(members, "key", "left_semi").select("key", "text")
    return map_chunks(texts, pack_chunk, "key long, words binary")


def _with_group_aggregates(
    df: DataFrame, group_col: str, *aggregates: Column, least_rows: int = 1
) -> DataFrame:
    """Add group aggregates to each row, dropping groups with fewer than ``least_rows`` rows."""
    groups = df.groupBy(group_col).agg(count("*").alias("rows"), *aggregates)
    groups = checkpoint(groups.filter(col("rows") >= least_rows))
    return salted_join(
        df, groups.drop("rows"), [group_col], "inner", groups.select(group_col, "rows")
    )


def _required_block_count(load: Column, block_words: int) -> Column:
    return ceil(load / block_words)


def _cell_members(unique_docs: DataFrame, block_words: int) -> DataFrame:
    """Return ``cell``, ``key`` and ``load`` per cell member, and the cell's number of ``blocks``."""
    doc_sketches = unique_docs.select(
        "key", "load", explode("sketches").alias("sketch")
    )
    shared_sketches = _with_group_aggregates(
        doc_sketches, "sketch", F.min("key").alias("cell"), least_rows=2
    )
    members = checkpoint(shared_sketches.drop("sketch").distinct())
    num_blocks = least(
        _required_block_count(F.sum("load"), block_words), ceil(count("*") / 2)
    )
    return _with_group_aggregates(members, "cell", num_blocks.alias("blocks"))


def _random_block(num_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("cell", "key", lit(salt)), num_blocks)


def _find_duplicate_links(
    assignments: DataFrame, word_hashes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Align documents within each comparison group (``meetings``) and return cluster merge edges."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges = set()
        for _, group in groupby(rows, itemgetter(0)):
            _, roots, packed_hashes = zip(*group)
            merged_roots = minhash.merge_classes(
                roots, [np.frombuffer(buf, "<u4") for buf in packed_hashes]
            )
            edges.update(
                edge for edge in zip(roots, merged_roots.tolist()) if edge[0] != edge[1]
            )
        yield {"node": [node for node, _ in edges], "root": [root for _, root in edges]}

    exploded = assignments.join(word_hashes, "key").select(
        explode("meetings").alias("meeting"), "root", "words"
    )
    partitioned = exploded.repartition("meeting").sortWithinPartitions(
        "meeting", "root"
    )
    return map_batches(partitioned, align_partition, "node long, root long")


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Assign each cell member to up to two random blocks, so clusters connect across blocks."""
    num_blocks = 2 * col("blocks") - 1
    block_ids = [xxhash64("cell", _random_block(num_blocks, salt)) for salt in range(2)]
    group_ids = array_distinct(array(block_ids))
    return members.select("key", col("key").alias("root"), group_ids.alias("meetings"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "key"), "key", "left")
    return joined.withColumn("root", coalesce("root", "key"))


def _find_isolated_keys(hashed_docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return keys of documents with too many cluster-exclusive shingles to match another cluster."""

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        packed_hashes = chunk["words"].to_pylist()
        shingles = [
            minhash.shingles(np.frombuffer(buf, "<u4")) for buf in packed_hashes
        ]
        counts = list(map(len, shingles))
        return {
            "shingle": np.concatenate(list(map(label_occurrences, shingles))).view(
                np.int64
            ),
            "key": np.repeat(chunk["key"].to_numpy(), counts),
            "root": np.repeat(chunk["root"].to_numpy(), counts),
        }

    shingles = map_chunks(
        hashed_docs, explode_shingles, "shingle long, key long, root long", by="words"
    )
    # Count each shingle for its min and max key only, to avoid a join. Undercounting just prunes less.
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("root") == F.max("root")).alias("is_private"),
        array_distinct(array(F.min("key"), F.max("key"))).alias("keys"),
    )
    exclusive_keys = shingle_stats.filter("is_private").select(
        explode("keys").alias("key")
    )
    lengths = hashed_docs.select("key", (length("words") / 4).alias("length"))
    exclusive_counts = exclusive_keys.groupBy("key").count().join(lengths, "key")
    return exclusive_counts.filter(
        col("count") > (1 - minhash.similarity) * col("length") + 1e-6
    )


def _remaining_block_pairs(members: DataFrame, block_words: int) -> DataFrame:
    """Pair each block outside a cell's largest cluster with every block in that cell."""
    clusters = members.groupBy("cell", "root").agg(
        F.sum(least("load", lit(block_words))).alias("load"), count("*").alias("rows")
    )
    cells = clusters.groupBy("cell").agg(
        F.sum("rows").alias("rows"),
        max_by("root", "load").alias("largest"),
        _required_block_count(F.max("load"), block_words).alias("inner"),
        _required_block_count(F.sum("load") - F.max("load"), block_words).alias(
            "outer"
        ),
    )
    cells = checkpoint(cells.filter(col("outer") > 0))
    num_inner = col("inner")
    num_outer = col("outer")
    in_largest = col("root") == col("largest")
    block = when(in_largest, num_outer + _random_block(num_inner)).otherwise(
        _random_block(num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    group_ids = transform(
        paired_blocks,
        lambda other: xxhash64("cell", least(block, other), greatest(block, other)),
    )
    joined = salted_join(
        members, cells, ["cell"], "inner", cells.select("cell", "rows")
    )
    return joined.select("key", "root", group_ids.alias("meetings"))


def _find_cluster_roots(
    keyed_docs: DataFrame,
    unique_docs: DataFrame,
    minhash: OrderMinHash,
    block_words: int,
) -> DataFrame:
    """Map each unique document (``node``) to its cluster's minimum key (``root``), omitting roots."""
    members = checkpoint(_cell_members(unique_docs, block_words))
    word_hashes = checkpoint(_pack_word_hashes(keyed_docs, members))
    roots = connected_components(
        _find_duplicate_links(_assign_overlapping_blocks(members), word_hashes, minhash)
    )

    large_cell_members = checkpoint(
        _with_root(members.filter(col("blocks") > 1), roots)
    )
    if large_cell_members.isEmpty():
        return roots
    hashed_docs = checkpoint(
        word_hashes.join(large_cell_members.select("key", "root").distinct(), "key")
    )
    candidates = checkpoint(
        large_cell_members.join(
            _find_isolated_keys(hashed_docs, minhash), "key", "left_anti"
        )
    )
    block_pairs = _remaining_block_pairs(candidates, block_words)
    merged_roots = connected_components(
        _find_duplicate_links(block_pairs, hashed_docs.drop("root"), minhash)
    )
    remapped = salted_join(roots, merged_roots.toDF("root", "merged"), ["root"], "left")
    return merged_roots.union(remapped.select("node", coalesce("merged", "root")))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Deduplicate on the word-sequence digest (``wording``), keeping the minimum key, id and a count."""
    return sketches.groupBy("wording", "load", "sketches").agg(
        F.min("key").alias("key"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )


def find_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the cluster id (``class_id``) and a ``kept`` flag for each input row.

    A cluster is a connected component of the near-duplicate graph. Its first document is kept and
    provides the cluster id. Text is lowercased and split on whitespace, so null, empty and blank
    texts form one cluster. Only one of any duplicate rows is kept, and null ids sort last.
    ``block_words`` limits how much text a task aligns at once.
    """
    keyed_docs = with_surrogate_key(docs)
    sketches = checkpoint(_compute_sketches(keyed_docs, minhash))
    unique_docs = checkpoint(_deduplicate_sketches(sketches))
    roots = _find_cluster_roots(keyed_docs, unique_docs, minhash, block_words)

    docs_with_root = _with_root(unique_docs.select("key", "wording", "first_id"), roots)
    clusters = _with_group_aggregates(
        checkpoint(docs_with_root), "root", F.min("first_id").alias("class_id")
    )
    digest_counts = unique_docs.select("wording", "copies")
    doc_digests = sketches.select("key", "doc_id", "wording")
    clustered_docs = salted_join(
        doc_digests, clusters.drop("key"), ["wording"], "inner", digest_counts
    )
    return clustered_docs.select(
        "doc_id", "class_id", (col("key") == col("root")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    keyed_docs = with_surrogate_key(docs)
    unique_docs = checkpoint(
        _deduplicate_sketches(_compute_sketches(keyed_docs, minhash))
    )
    roots = _find_cluster_roots(keyed_docs, unique_docs, minhash, block_words)
    return select_rows_by_key(
        keyed_docs, unique_docs.join(roots, col("key") == col("node"), "left_anti")
    )
