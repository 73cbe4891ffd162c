"""Quality filtering by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed features, one on known high-quality target text and
one on the whole raw corpus. A document's importance weight is its likelihood ratio under the two
models. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement in proportion to their weights. Only scores are shuffled: the k-th score becomes a
threshold that is applied as a filter when the documents are scanned.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from lapsewise.execution import checkpoint
from lapsewise.llm.batches import (
    Columns,
    chunk_slices,
    iter_chunks,
    map_batches,
    ship_package,
)
from lapsewise.llm.corpus import with_surrogate_key
from lapsewise.llm.words import ngram_hashes, splitmix64_hash, split_words
from lapsewise.operators.ranking import add_row_numbers


@dataclass(frozen=True)
class ResamplingConfig:
    """Sample size and model settings for importance resampling.

    ``keep`` is the number of documents to select, by default the number of high-quality documents
    estimated from the labels. Features are hashed into ``buckets``. Both models are scaled to the
    size of the target text and get ``smoothing`` pseudo-counts per bucket, so features too rare to
    estimate there have negligible weight. The target model is fitted on a random sample of at most
    ``max_target_documents``, whose ids are broadcast.
    """

    keep: int | None = None
    buckets: int = 1 << 14
    smoothing: float = 20.0
    max_target_documents: int = 200_000
    seed: int = 1


# Word shape encodes the first and last character: letters as a or A, digits as 0, others unchanged.
_WORD_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)
_REPEATED_WORD_MARKER = 1


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document indices and hash buckets for unigrams and bigrams of words and word shapes.

    A word that repeats the previous one is replaced with a marker token, so consecutive repetition
    maps to the same feature regardless of the word.
    """
    words = split_words(texts)
    doc_indices = words.owners
    word_hashes = words.hashes()
    first = _WORD_SHAPE_TABLE[words.data[words.starts]]
    last = _WORD_SHAPE_TABLE[words.data[words.ends - 1]]
    shape_hashes = splitmix64_hash(first << 8 | last)
    same_doc = doc_indices[1:] == doc_indices[:-1]
    repeat_indices = (
        np.flatnonzero(same_doc & (word_hashes[1:] == word_hashes[:-1])) + 1
    )

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)

    for tokens in (word_hashes, shape_hashes):
        tokens[repeat_indices] = _REPEATED_WORD_MARKER
        yield doc_indices, to_buckets(tokens)
        yield doc_indices[1:][same_doc], to_buckets(ngram_hashes(tokens, 2)[same_doc])


def _fit_log_ratios(
    keyed_docs: DataFrame, keyed_labels: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Return the log ratio of target-model to raw-model probability for each bucket."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * config.buckets, np.int64)
        for chunk in iter_chunks(batches):
            bucket_offsets = config.buckets * chunk["is_target"].to_numpy(
                zero_copy_only=False
            )
            for doc_indices, buckets in _hash_ngram_features(
                chunk["text"], config.buckets
            ):
                counts += np.bincount(
                    bucket_offsets[doc_indices] + buckets, minlength=len(counts)
                )
        non_target, target = np.split(counts, 2)
        seen = np.flatnonzero(non_target + target)
        yield {
            "bucket": seen,
            "target": target[seen],
            "raw": (non_target + target)[seen],
        }

    target_sample = (
        keyed_labels.filter("is_good")
        .orderBy(xxhash64(lit("target"), lit(config.seed), "key"))
        .limit(config.max_target_documents)
        .select("key", lit(True).alias("is_target"))
    )
    flagged_docs = keyed_docs.join(broadcast(target_sample), "key", "left").fillna(
        {"is_target": False}
    )
    partial_counts = map_batches(
        flagged_docs.select("text", "is_target"),
        count_features,
        "bucket long, target long, raw long",
    )
    totals = partial_counts.groupBy("bucket").sum("target", "raw").toArrow()
    seen, target, raw = (column.to_numpy() for column in totals.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(config.buckets)
    log_ratios[seen] = np.log(
        (target + config.smoothing) / (expected + config.smoothing)
    )
    return log_ratios


def _with_importance_scores(
    keyed_docs: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    """Add ``log_weight`` and ``score``, the log weight plus Gumbel noise.

    Both depend only on a row's text and key, so recomputing them gives bit-identical results.
    """
    ship_package(keyed_docs.sparkSession)

    @arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        log_weights = np.zeros(len(texts))
        for chunk in chunk_slices(texts):
            chunk_texts = texts[chunk]
            for doc_indices, buckets in _hash_ngram_features(
                chunk_texts, len(log_ratios)
            ):
                log_weights[chunk] += np.bincount(
                    doc_indices, log_ratios[buckets], len(chunk_texts)
                )
        return pa.array(log_weights)

    random_bits = shiftrightunsigned(xxhash64(lit("gumbel"), lit(seed), "key"), 12)
    gumbel_noise = -log(-log((random_bits + 0.5) / 2.0**52))
    weighted_docs = keyed_docs.withColumn("log_weight", compute_log_weights("text"))
    return weighted_docs.withColumn("score", col("log_weight") + gumbel_noise)


def _estimate_good_count(scores: DataFrame, keyed_labels: DataFrame) -> int:
    """Estimate the number of high-quality documents, stratifying labels by log weight sign.

    Nearly all documents in a stratum share a label, so a few labels give a close estimate. A
    stratum with no labels falls back to the models' prediction.
    """
    is_target_like = (col("log_weight") >= 0).cast("double").alias("side")
    strata = scores.join(keyed_labels, "key", "left").groupBy(is_target_like)
    stratum_stats = strata.agg(
        count("*").alias("n"), avg(col("is_good").cast("int")).alias("good")
    )
    (estimate,) = stratum_stats.select(
        F.sum(col("n") * coalesce("good", "side"))
    ).first()
    return round(estimate or 0)


def _score_and_rank(
    keyed_docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the full rows, rescored on each read, and a ranking of their checkpointed scores."""
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    keyed_labels = checkpoint(
        keyed_docs.join(doc_labels, "doc_id").select("key", "is_good")
    )
    scored_docs = _with_importance_scores(
        keyed_docs, _fit_log_ratios(keyed_docs, keyed_labels, config), config.seed
    )
    scores = checkpoint(scored_docs.select("key", "doc_id", "log_weight", "score"))
    sample_size = (
        _estimate_good_count(scores, keyed_labels)
        if config.keep is None
        else config.keep
    )
    ranking = add_row_numbers(scores, [], [desc("score"), "key"], "rank")
    return scored_docs, ranking.withColumn("kept", col("rank") <= sample_size)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, the noisy ``score``, ``rank`` and ``kept`` per input row.

    ``labels`` has columns ``doc_id`` and ``quality``. The target set is the documents whose labels
    are all 1; null labels and labels with no matching document are ignored. If there are no labels,
    every document is kept. A null or empty text has log weight 0. Duplicate rows get independent
    noise, and ties are broken by the smaller id.
    """
    _, ranking = _score_and_rank(with_surrogate_key(docs), labels, config)
    return ranking.drop("key")


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents that ``score_quality`` keeps, with all their columns."""
    scored_docs, ranking = _score_and_rank(with_surrogate_key(docs), labels, config)
    cutoff = ranking.filter("kept").orderBy(desc("rank")).first()
    if cutoff is None:
        return docs.limit(0)
    passes_tiebreak = (col("score") == cutoff.score) & (col("key") <= cutoff.key)
    return scored_docs.filter((col("score") > cutoff.score) | passes_tiebreak).select(
        "row.*"
    )
