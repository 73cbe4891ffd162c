"""Weighted MinHash fingerprints using improved consistent weighted sampling (ICWS; Ioffe, 2010).

Each text is treated as a bag of words weighted by term frequency. Each sample selects one word and
a quantised level of its weight, using gamma variates that depend only on the word. Two texts match
on a sample with probability equal to their generalised Jaccard similarity: the sum of per-word
minimum counts divided by the sum of per-word maximum counts. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    zip_with,
)

from lapsewise.llm.batches import chunk_slices, ship_package
from lapsewise.llm.corpus import select_texts
from lapsewise.llm.words import random_uint64, splitmix64_hash, split_words

# Process samples and words in batches to bound memory and keep the working set in CPU cache.
_SAMPLE_BATCH_SIZE = 32
_WORD_BATCH_SIZE = 1024
_CHUNK_SIZE = 3 << 20


def _bits_to_uniforms(bits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield three independent uniform variates in (0, 1) from each random 64-bit value."""
    for shift in (0, 21, 42):
        bit_field = (bits >> shift).astype(np.int32) & (1 << 21) - 1
        yield (bit_field.astype(np.float32) + 0.5) * 2.0**-21


def _draw_weighted_samples(
    hashes: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each weighted word's ICWS log score and level. A sample selects the lowest score."""
    bits = splitmix64_hash(hashes ^ seeds)
    u1, u2, beta = _bits_to_uniforms(bits)
    uniforms = _bits_to_uniforms(splitmix64_hash(bits))
    r = -np.log(u1 * u2)
    c = -np.log(next(uniforms) * next(uniforms))
    level = np.floor(np.log(counts, dtype=np.float32) / r + beta)
    return np.log(c) - r * (level - beta + 1), level


def _weighted_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct (word hash, count) pairs and each text's indices into those pairs."""
    words = split_words(pc.utf8_lower(texts))
    bags = [
        np.unique(hashes if len(hashes) else np.zeros(1, np.uint64), return_counts=True)
        for hashes in np.split(words.hashes(), words.offsets[1:-1])
    ]
    hashes, counts = map(np.concatenate, zip(*bags))
    pair_ids = (
        pa.array(hashes + counts.view(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    unique_indices = np.empty(pair_ids.max() + 1, np.int64)
    unique_indices[pair_ids] = np.arange(len(pair_ids))
    end_offsets = np.cumsum([len(unique_hashes) for unique_hashes, _ in bags])
    return (
        hashes[unique_indices],
        counts[unique_indices],
        np.split(pair_ids, end_offsets[:-1]),
    )


@dataclass(frozen=True)
class WeightedSampler:
    """Computes weighted MinHash fingerprints of length ``samples``.

    Similarity estimates have an error of about 0.5 / sqrt(samples). Texts are lowercased and split
    on whitespace. Null, empty and blank texts share one fingerprint that matches no other text.
    Fingerprints are only comparable if they come from identically configured samplers.
    """

    samples: int = 128
    seed: int = 1

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, with a 16-bit hash of each sample's selected word and level."""
        hashes, counts, doc_pair_ids = _weighted_words(texts)
        seeds = random_uint64(self.samples, self.seed)
        selected = np.empty((len(texts), self.samples), np.int64)
        for sample_start in range(0, self.samples, _SAMPLE_BATCH_SIZE):
            cols = slice(sample_start, sample_start + _SAMPLE_BATCH_SIZE)
            scores = np.empty((len(hashes), len(seeds[cols])), np.float32)
            for word_start in range(0, len(hashes), _WORD_BATCH_SIZE):
                rows = slice(word_start, word_start + _WORD_BATCH_SIZE)
                scores[rows], _ = _draw_weighted_samples(
                    hashes[rows, None], counts[rows, None], seeds[cols]
                )
            selected[:, cols] = [
                ids[scores.take(ids, axis=0).argmin(axis=0)] for ids in doc_pair_ids
            ]
        _, levels = _draw_weighted_samples(hashes[selected], counts[selected], seeds)
        return splitmix64_hash(
            (hashes[selected] ^ ~seeds) + levels.astype(np.uint64)
        ).astype(np.int16)

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of each text as an array of samples."""
        ship_package(SparkSession.active())

        @arrow_udf("array<smallint>")
        def fingerprints(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[row_slice] for row_slice in chunk_slices(texts, _CHUNK_SIZE)
            )
            signatures = [
                signature for chunk in chunks for signature in self.signatures(chunk)
            ]
            return pa.array(signatures, pa.list_(pa.int16()))

        return fingerprints(coalesce(text, lit("")))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the similarity of two fingerprints as the fraction of matching samples."""
        matches = zip_with(left, right, lambda x, y: x == y)
        return size(array_remove(matches, False)) / self.samples


def fingerprint_documents(
    docs: DataFrame, sampler: WeightedSampler = WeightedSampler()
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each input row.

    A fingerprint depends only on the text, so identical texts and repeated rows get the same one.
    """
    return select_texts(docs).select(
        "doc_id", sampler.fingerprint(col("text")).alias("fingerprint")
    )
