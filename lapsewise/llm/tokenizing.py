"""Tokenization of Arrow string arrays using the tokenizers library, with a per-word cache."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapsewise.llm.batches import raw_bytes

# Each lookup scans the whole word cache, so chunks are larger than elsewhere.
ENCODING_CHUNK_SIZE = 3 << 20

_REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 2000
_PROBE_TEXT = (
    "It's  a café,\n\n  isn't it?\tYes: 12 345.6 \u00a0 中文 e\u0301 \u0301 End.\n x "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token crosses: before a word's leading space and after its letters."""
    # In UTF-8, non-ASCII whitespace begins with one of the bytes C2, E1, E2 and E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_letter = (data | 0x20) - ord("a") < 26
    is_delimiter = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_delimiter[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """A tokenizer, loaded from its JSON definition, that caches token ids per word.

    Most tokenizers pre-tokenize on spaces and punctuation, so ``wordwise`` encoding gives the same
    ids many times faster. A tokenizer that gives different ids on a probe text raises
    ``ValueError`` and needs ``wordwise=False``. No special tokens are added, and nothing is
    truncated or padded.

    Broadcast the encoder so that each Python worker reuses its bounded cache across tasks.
    """

    def __init__(self, definition: str, wordwise: bool = True) -> None:
        self._definition = definition
        self._wordwise = wordwise
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        if self.encode(pa.array([_PROBE_TEXT])) != self._encode_each([_PROBE_TEXT]):
            raise ValueError("this tokenizer's tokens cross words; use wordwise=False")

    def __reduce__(self):
        return TextEncoder, (self._definition, self._wordwise)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default as Spark runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, segments: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]

        matches = pc.index_in(self._pieces, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        encoded = [
            self._encode_each(
                cache_misses[start : start + _PIECES_PER_CALL].to_pylist()
            )
            for start in range(0, len(cache_misses), _PIECES_PER_CALL)
        ]
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = raw_bytes(texts)
        bounds = (
            _word_boundaries(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        offsets = ids.offsets.take(np.searchsorted(bounds, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)
