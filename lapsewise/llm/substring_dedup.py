"""Exact substring deduplication using suffix arrays over small shards.

A *window* is the substring of ``length`` bytes at a given position. A suffix array of the whole
corpus would not fit on one machine, so windows are sharded such that duplicates are co-located:

1. The *anchor* (minimizer) of a window is the minimum hash of its substrings of a third of its
   length. Equal windows have equal anchors, and a run of adjacent windows shares one. A window
   whose anchor occurs once in the corpus is unique, which filters out most of the text.
2. The remaining runs are candidates, sharded by the location of their anchor's first occurrence.
   A copied passage therefore stays contiguous and lands in the same shard as its original.
3. In each shard, a suffix array and its LCP array group equal windows and identify the first
   occurrence of each. All other candidate windows are removed.

Anchors too frequent for one shard, as in boilerplate, are pre-aggregated instead: their segments
and then their windows are deduplicated across all tasks, keeping the first occurrence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    nvl2,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewise.execution import checkpoint
from lapsewise.llm.batches import (
    Columns,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    segment_positions,
)
from lapsewise.llm.corpus import with_surrogate_key
from lapsewise.llm.suffix_array import permuted_lcp, suffix_array
from lapsewise.llm.words import sliding_uint64
from lapsewise.operators.joins import MAX_HOT_KEYS

_POSITION_BITS = 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLE_ONE_IN = 64


@dataclass(frozen=True)
class ShardingConfig:
    """Per-task memory limits. These settings never affect the result.

    Anchors that first occur in the same ``block_bytes`` block of a document share a shard, and each
    contributes at most ``anchor_bytes`` of text. Shards are batched for sorting until the batch
    reaches ``sort_bytes``.
    """

    block_bytes: int = 2048
    anchor_bytes: int = 32 << 10
    sort_bytes: int = 1 << 20


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend rolling aggregates from ``width`` to ``target_width`` elements by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _anchor_runs(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window run's anchor, start and size, and whether the anchor repeats within it."""
    ngram_size = max(8, length // 3)
    position_mask = np.uint64((1 << _POSITION_BITS + 1) - 1)
    for block_start in range(0, len(data) - length + 1, 1 << _POSITION_BITS):
        block = data[block_start : block_start + (1 << _POSITION_BITS) + length - 1]
        hashes = sliding_uint64(block)[:-8] * _HASH_MULTIPLIER
        hashes = _rolling_reduce(
            hashes, 8, ngram_size, lambda a, b: (a ^ (a >> 32)) * _HASH_MULTIPLIER + b
        )
        # Pack the position into the low bits so the rolling minimum also gives the argmin.
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = _rolling_reduce(packed, 1, length - ngram_size + 1, np.minimum)
        changes = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        anchors = hashes[minima[changes[:-1]] & position_mask]
        bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        starts = changes[bounds]
        recurs = bounds[1:] - bounds[:-1] > 1
        yield anchors[bounds[:-1]].view(np.int64), block_start + starts[:-1], np.diff(
            starts
        ), recurs


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        runs = [
            (np.full(len(run[0]), key), *run)
            for key, text in zip(*chunk.to_pydict().values())
            for run in _anchor_runs(np.frombuffer(text, np.uint8), length)
        ]
        columns = map(np.concatenate, zip(*runs))
        return dict(zip(("key", "anchor", "start", "windows", "recurs"), columns))

    eligible_texts = texts.filter(F.length("text") >= length).select("key", "text")
    schema = "key long, anchor long, start int, windows int, recurs boolean"
    return map_chunks(eligible_texts, extract_anchors, schema)


def _find_hot_anchors(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> list[int]:
    """Return the most frequent anchors in a sample. These are only used to mitigate skew."""
    sample = texts.filter(pmod(xxhash64("key"), _SAMPLE_ONE_IN) == 0)
    counts = _find_anchors(sample, length).groupBy("anchor").count()
    hot_anchors = counts.filter(
        col("count") * _SAMPLE_ONE_IN * length > 4 * sharding.anchor_bytes
    )
    return [row.anchor for row in hot_anchors.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _assign_ranges_to_shards(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each document's candidate window ranges and their shards in the ``dealt`` column.

    The shard is null for skewed anchors, which are too frequent for a single shard.
    """
    is_hot = col("anchor").isin(_find_hot_anchors(texts, length, sharding))
    runs = _find_anchors(texts, length).withColumn("is_hot", is_hot)
    salted_anchor = when(col("is_hot"), xxhash64("key", "start")).otherwise(
        col("anchor")
    )

    by_anchor = Window.partitionBy("anchor")
    total_bytes = F.sum(col("windows") + length - 1).over(by_anchor)
    is_skewed = col("is_hot") | (total_bytes > sharding.anchor_bytes)
    first_block = F.min(struct("key", floor(col("start") / sharding.block_bytes))).over(
        by_anchor
    )
    candidates = (
        runs.withColumn("anchor", salted_anchor)
        .select(
            "key",
            "start",
            "windows",
            when(~is_skewed, xxhash64(first_block)).alias("shard"),
            (
                is_skewed | col("recurs") | (total_bytes >= col("windows") + length)
            ).alias("shared"),
        )
        .filter("shared")
    )

    # Merge adjacent runs in the same shard (gaps and islands). Skewed runs are left unmerged so
    # that their duplicates remain identical.
    running_total = F.sum("windows").over(
        Window.partitionBy("key", "shard").orderBy("start")
    )
    island_id = col("start") + col("windows") - nvl2("shard", running_total, lit(0))
    return (
        candidates.repartition("key")
        .withColumn("skipped", island_id)
        .groupBy("key", "shard", "skipped")
        .agg(
            F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows")
        )
        .groupBy("key")
        .agg(collect_list(struct("start", "windows", "shard")).alias("dealt"))
    )


def _extract_segments(length: int, chunk: pa.RecordBatch) -> Columns:
    row_indices = chunk["dealt"].value_parent_indices()
    ranges = chunk["dealt"].flatten()
    texts = chunk["text"].to_pylist()
    locations = zip(
        *(array.to_numpy().tolist() for array in (row_indices, *ranges.flatten()[:2]))
    )
    return {
        "shard": ranges.field("shard"),
        "key": chunk["key"].take(row_indices),
        "start": ranges.field("start"),
        "piece": [
            texts[row][pos : pos + windows + length - 1]
            for row, pos, windows in locations
        ],
    }


def _pieces(candidate_texts: DataFrame, length: int, crowded: bool) -> DataFrame:
    ranges = F.filter("dealt", lambda candidate: candidate["shard"].isNull() == crowded)
    df = candidate_texts.select("key", "text", ranges.alias("dealt")).filter(
        size("dealt") > 0
    )
    schema = "shard long, key long, start int, piece binary"
    return map_chunks(df, partial(_extract_segments, length), schema)


def find_first_occurrences(
    segments: Sequence[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and size of each run of first-occurrence windows."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array(list(map(len, segments)))
    offsets = lengths_to_offsets(sizes)
    in_bounds = np.repeat(offsets[1:], sizes) - np.arange(len(data)) >= length

    sa = suffix_array(data)
    group_starts = np.flatnonzero((permuted_lcp(data, sa) < length).take(sa))
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(np.where(in_bounds.take(sa), sa, len(data)), group_starts)
    ] = True
    is_first[-1] = False

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    return segment_indices, starts - offsets[segment_indices], ends - starts


def _iter_sort_batches(
    batches: Iterator[pa.RecordBatch], sort_bytes: int
) -> Iterator[dict]:
    """Yield batches of whole shards, mapping each distinct segment to its first location."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    locations, batch_bytes = {}, 0
    for _, shard_rows in groupby(rows, itemgetter(0)):
        for _, key, start, segment in shard_rows:
            if segment not in locations:
                locations[segment] = key, start
                batch_bytes += len(segment)
        if batch_bytes >= sort_bytes:
            yield locations
            locations, batch_bytes = {}, 0
    if locations:
        yield locations


def _first_occurrences_by_shard(
    segments: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    def deduplicate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for locations in _iter_sort_batches(batches, sharding.sort_bytes):
            segment_indices, offsets, windows = find_first_occurrences(
                list(locations), length
            )
            keys, starts = np.array(list(locations.values()), np.int64)[
                segment_indices
            ].T
            yield {"key": keys, "start": starts + offsets, "windows": windows}

    sorted_segments = segments.repartition("shard").sortWithinPartitions(
        "shard", "key", "start"
    )
    return map_batches(
        sorted_segments, deduplicate_partition, "key long, start int, windows int"
    )


def _first_occurrences_by_digest(segments: DataFrame, length: int) -> DataFrame:
    def deduplicate_by(df: DataFrame, column: str) -> DataFrame:
        first_location = F.min(struct("key", "start")).alias("first")
        return df.groupBy(column).agg(first_location).select(column, "first.*")

    def hash_windows(chunk: pa.RecordBatch) -> Columns:
        distinct_segments = chunk["piece"].to_pylist()
        counts = np.array(list(map(len, distinct_segments))) - length + 1
        return {
            "digest": [
                xxhash.xxh3_128_digest(segment[pos : pos + length])
                for segment in distinct_segments
                for pos in range(len(segment) - length + 1)
            ],
            "key": np.repeat(chunk["key"].to_numpy(), counts),
            "start": np.repeat(chunk["start"].to_numpy(), counts)
            + segment_positions(counts),
        }

    schema = "digest binary, key long, start int"
    windows = map_chunks(
        deduplicate_by(segments, "piece"), hash_windows, schema, by="piece"
    )
    return deduplicate_by(windows, "digest").select(
        "key", "start", lit(1).alias("windows")
    )


def _remove_duplicate_ranges(length: int, chunk: pa.RecordBatch) -> Columns:
    """Remove the bytes covered by the windows in each (start, stop) pair of ``edges``."""
    deduplicated_texts, removed_spans = [], []
    for text, window_bounds in zip(
        chunk["text"].to_pylist(), chunk["edges"].to_pylist()
    ):
        spans = []
        for start, stop in zip(window_bounds[::2], window_bounds[1::2]):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop + length - 1))
        bounds = [0, *chain.from_iterable(spans), len(text)]
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        removed_spans.append(spans)
    return {
        "doc_id": chunk["doc_id"],
        "kept": deduplicated_texts,
        "removed": removed_spans,
    }


def _duplicate_range_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the alternating start and stop offsets of each document's duplicate window runs.

    First occurrences lie within the candidate ranges, so endpoints shared by two ranges cancel out.
    """
    ranges = (
        candidates.select("key", inline("dealt"))
        .drop("shard")
        .unionByName(first_occurrences)
    )
    endpoints = explode(F.array("start", col("start") + col("windows"))).alias("end")
    counts = (
        ranges.repartition("key").select("key", endpoints).groupBy("key", "end").count()
    )
    boundaries = sort_array(collect_list("end")).alias("edges")
    return counts.filter(col("count") % 2 == 1).groupBy("key").agg(boundaries)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences are ordered by document id, then by start offset.
    Substrings may overlap but never cross documents, and are matched against the original input.
    Returns one row per input row with ``doc_id``, the ``kept`` bytes, and the ``removed`` spans with
    their ``start`` and exclusive ``end``. A span may split a character, so ``kept`` is binary.

    Nothing is removed from null, empty or short texts. Among duplicate rows the first keeps its
    text, and rows with a null id are ordered last.
    """
    if not 8 <= length <= 1 << _POSITION_BITS:
        raise ValueError(f"length must be from 8 to {1 << _POSITION_BITS} bytes")
    keyed_docs = with_surrogate_key(docs)
    texts = keyed_docs.select("key", col("text").cast("binary"))
    candidates = checkpoint(_assign_ranges_to_shards(texts, length, sharding))

    candidate_texts = texts.join(candidates, "key")
    first_occurrences = _first_occurrences_by_shard(
        _pieces(candidate_texts, length, crowded=False), length, sharding
    )
    first_occurrences = first_occurrences.union(
        _first_occurrences_by_digest(
            _pieces(candidate_texts, length, crowded=True), length
        )
    )

    boundaries = keyed_docs.select("key", "doc_id").join(
        _duplicate_range_boundaries(candidates, first_occurrences), "key", "left"
    )
    annotated_texts = texts.join(boundaries, "key").withColumn(
        "edges", coalesce("edges", F.array())
    )
    schema = "doc_id long, kept binary, removed array<struct<start: int, end: int>>"
    return map_chunks(
        annotated_texts, partial(_remove_duplicate_ranges, length), schema
    )
