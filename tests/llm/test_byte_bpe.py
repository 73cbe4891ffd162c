"""Tests for byte-level BPE against whole-text encoding by tiktoken and the tokenizers library."""

import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm import tokenizing
from lapsewise.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from lapsewise.llm.queries import BYTE_BPE_RANKS
from lapsewise.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)

FRAGMENTS = [
    *" \n\t\r.,'sA1é中😀\x00\x1c\x85\xa0\u1680\u2003\u3000\u0301",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(tokenizer_file(BYTE_BPE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_per_word_encoding_matches_tiktoken(bpe, expected_ids, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(bpe, expected_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    for seed in range(6):
        assert bpe.encode(pa.array([generate_text(400, seed)]))[
            0
        ].as_py() == expected_ids(generate_text(400, seed))


def test_edge_case_rows_round_trip(spark, bpe, expected_ids):
    encoded_df = encode_documents(
        create_edge_case_df(spark), bpe, round_trip=True
    ).checkpoint()
    texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (doc_id, expected_ids(text), text.encode(), True) for doc_id, text in texts
    )
    assert to_sorted_tuples(
        decode_documents(encoded_df, bpe).drop("decoded")
    ) == to_sorted_tuples(texts)
    assert encode_documents(table(spark, []), bpe).count() == 0


def test_offsets_cover_characters_split_across_tokens(spark, bpe):
    texts = ["naïve 中文 😀 end", "", "  two  spaces\n"]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    actual = collect_by_doc_id(
        encode_documents(create_documents_df(spark, texts), bpe, offsets=True)
    )
    for doc_id, text in enumerate(texts):
        spans = list(zip(actual[doc_id]["token_starts"], actual[doc_id]["token_ends"]))
        assert spans == reference_tokenizer.encode(text).offsets


def test_decode_preserves_bytes_when_truncated_mid_character(spark, bpe):
    encoded_df = encode_documents(create_documents_df(spark, ["a😀"]), bpe)
    truncated_df = encoded_df.withColumn("token_ids", F.slice("token_ids", 1, 2))
    (row,) = decode_documents(truncated_df, bpe).collect()
    assert row.text == "a\ufffd" and "a😀".encode().startswith(row.decoded)


@pytest.mark.parametrize("unknown", [-1, 60_000, None])
def test_decode_rejects_unknown_token_id(bpe, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        bpe.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))
