"""Byte-level BPE encoding and decoding over Arrow batches.

The tokenizers library merges characters, not bytes, so each byte is mapped to a printable character
(Radford et al., 2019). Decoding inverts that mapping. A token may end mid-character, so bytes are
decoded as UTF-8 only after all tokens in a row are concatenated. No shuffle is required.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from lapsewise.llm.batches import (
    Columns,
    list_array,
    map_chunks,
    lengths_to_offsets,
    raw_bytes,
)
from lapsewise.llm.corpus import select_texts
from lapsewise.llm.tokenizing import ENCODING_CHUNK_SIZE, TextEncoder

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_to_unicode_table() -> str:
    """Build the byte-to-character lookup table.

    Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    """
    fallbacks = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return "".join(
        ch if ch.isprintable() and ch != " " else next(fallbacks) for ch in latin1_chars
    )


class ByteBpe:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        table = byte_to_unicode_table()
        vocab = {
            token.decode("latin-1").translate(table): rank
            for token, rank in ranks.items()
        }
        if not set(table) <= set(vocab):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocab, key=vocab.get)
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._encoder = TextEncoder(tokenizer.to_str())

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unassigned ids."""
        unicode_to_byte = {
            ord(ch): byte for byte, ch in enumerate(byte_to_unicode_table())
        }
        tokens = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in self._encoder.tokenizer.get_vocab().items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())

    def _spell(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bytes, token offsets (in bytes) and row offsets (in tokens)."""
        try:
            tokens = self._token_bytes.take(ids.flatten())
        except pa.ArrowIndexError as error:
            raise ValueError(f"an id is not in the vocabulary: {error}") from error
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return *raw_bytes(tokens), lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_offsets, row_offsets = self._spell(ids)
        buffers = [None, pa.py_buffer(token_offsets[row_offsets]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(
            pa.binary()
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in code points.

        Each row must encode a complete text. A character split across several tokens is included
        in each of their spans.
        """
        data, token_offsets, row_offsets = self._spell(ids)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        row_starts = np.repeat(
            char_offsets[token_offsets[row_offsets[:-1]]], np.diff(row_offsets)
        )
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - row_starts
        ends = char_offsets[token_offsets[1:]] - row_starts
        return list_array(starts, row_offsets), list_array(ends, row_offsets)


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, offsets: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``token_ids``.

    ``offsets`` adds ``token_starts`` and ``token_ends`` in code points. ``round_trip`` adds the
    ``decoded`` bytes and a ``lossless`` flag indicating whether they match the input text.
    Null or empty text yields no tokens. Duplicate rows and rows with null ids are encoded as usual.
    """
    bpe_bc = docs.sparkSession.sparkContext.broadcast(bpe)
    schema = "doc_id long, token_ids array<int>"
    if offsets:
        schema += ", token_starts array<int>, token_ends array<int>"
    if round_trip:
        schema += ", decoded binary, lossless boolean"

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = bpe_bc.value.encode(chunk["text"])
        columns = {"doc_id": chunk["doc_id"], "token_ids": ids}
        if offsets:
            columns["token_starts"], columns["token_ends"] = bpe_bc.value.offsets(ids)
        if round_trip:
            columns["decoded"] = bpe_bc.value.decode(ids)
            columns["lossless"] = pc.equal(
                columns["decoded"], chunk["text"].cast(pa.binary())
            )
        return columns

    return map_chunks(
        select_texts(docs), encode_chunk, schema, chunk_size=ENCODING_CHUNK_SIZE
    )


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id``, the ``decoded`` bytes and ``text``.

    If a row starts or ends mid-character (e.g. a window of a longer text), the bytes are exact and
    the text contains U+FFFD. Null lists are treated as empty. Unknown token ids raise an error.
    """
    bpe_bc = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "decoded": bpe_bc.value.decode(chunk["token_ids"]),
        }

    df = encoded.select("doc_id", "token_ids")
    decoded = map_chunks(
        df, decode_chunk, "doc_id long, decoded binary", by="token_ids"
    )
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))
