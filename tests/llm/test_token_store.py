"""Tests for storing token IDs in compressed binary files."""

import json
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from lapsewise.llm.queries import WORD_BPE
from lapsewise.llm.token_store import (
    CompressionConfig,
    read_token_store,
    write_token_store,
)
from lapsewise.llm.tokenizing import tokenizer_file
from tests.helpers import read_parquet_records
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)


def expected_rows(doc_ids, texts) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    return list(zip(doc_ids, accumulate(map(len, token_ids), initial=0), token_ids))


@pytest.mark.usefixtures("as_if_large")
def test_shards_contain_one_frame_per_document_in_order(spark, out):
    texts = [
        generate_text(25, seed) + " It's <|endoftext|> ΟΔΟΣ. 12" for seed in range(400)
    ]
    compression = CompressionConfig(dictionary_bytes=4096, sample_documents=200)
    write_token_store(
        create_documents_df(spark, texts),
        str(out),
        tokenizer_file(WORD_BPE),
        2,
        compression,
    )
    expected = expected_rows(range(400), texts)

    shards = sorted((out / "shards").glob("*.bin"))
    dictionary = zstandard.ZstdCompressionDict((out / "dictionary.zstd").read_bytes())
    frames = b"".join(shard.read_bytes() for shard in shards)
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    assert len(shards) > 1
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for *_, ids in expected
    )
    assert len(frames) < 0.85 * size_without_dictionary

    # Orphan files from failed task attempts are ignored because they are not in the index.
    (out / "shards" / "00000000-abandoned.bin").write_bytes(b"made-up debris")
    assert to_sorted_tuples(read_token_store(spark, str(out))) == to_sorted_tuples(
        expected
    )
    filtered_df = read_token_store(spark, str(out), col("doc_id").isin(7, 8, 10, 399))
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        expected[doc_id] for doc_id in (7, 8, 10, 399)
    )


def test_edge_case_rows_round_trip(spark, out):
    write_token_store(create_edge_case_df(spark), str(out), tokenizer_file(WORD_BPE), 2)
    doc_ids, texts, _ = zip(*make_edge_case_rows())
    assert to_sorted_tuples(read_token_store(spark, str(out))) == to_sorted_tuples(
        expected_rows(doc_ids, texts)
    )


def test_rejects_overwrite_and_mismatched_dictionary(spark, out):
    write_token_store(table(spark, []), str(out), tokenizer_file(WORD_BPE), 2)
    assert read_token_store(spark, str(out)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, []), str(out), tokenizer_file(WORD_BPE), 2)

    mismatched_dir = out.with_name("other")
    mismatched_dir.mkdir()
    (mismatched_dir / "manifest.json").write_bytes((out / "manifest.json").read_bytes())
    (mismatched_dir / "dictionary.zstd").write_bytes(b"made-up replacement")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(mismatched_dir))


def test_large_token_ids_and_multiword_tokens(spark, out, tmp_path):
    tokenizer_path = str(tmp_path / "whole_texts.json")
    Tokenizer(models.WordLevel({"?": 0, "two words": 70_000}, "?")).save(tokenizer_path)
    docs = create_documents_df(spark, ["two words", "more than two"])
    with pytest.raises(ValueError, match="wordwise"):
        write_token_store(docs, str(out), tokenizer_path, 1)
    write_token_store(docs, str(out), tokenizer_path, 1, wordwise=False)
    assert json.loads((out / "manifest.json").read_text())["id_type"] == "<u4"
    assert to_sorted_tuples(read_token_store(spark, str(out))) == [
        (0, 0, [70_000, 1]),
        (1, 2, [0, 1]),
    ]
    assert [row["n_tokens"] for row in read_parquet_records(spark, out / "index")] == [
        2,
        2,
    ]
