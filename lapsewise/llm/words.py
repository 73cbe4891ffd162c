"""Vectorized word splitting and hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapsewise.llm.batches import lengths_to_offsets, segment_positions, raw_bytes

SPACES = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate random uint64 values that are reproducible across machines and NumPy versions."""
    state = splitmix64_hash(np.array([seed], np.int64).view(np.uint64))
    return splitmix64_hash(
        state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].astype(np.uint64)
    for shift in range(1, ngram_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + count]
    return splitmix64_hash(combined)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``data``. Text i has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * segment_positions(block_counts)
        remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
        blocks = sliding_uint64(self.data)[
            np.repeat(self.starts, block_counts) + block_offsets
        ]
        blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        block_hashes = splitmix64_hash(
            blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO
        )
        return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def split_words(texts: pa.Array, separators: bytes = SPACES) -> WordSpans:
    """Split texts on the given ASCII separators and return the non-empty word spans."""
    data, text_offsets = raw_bytes(texts)
    lookup_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(is_word_byte[bounds[:-1]])
    starts = bounds[word_indices]
    return WordSpans(
        data, starts, bounds[word_indices + 1], np.searchsorted(starts, text_offsets)
    )
