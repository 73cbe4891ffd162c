"""Tests comparing job outputs on the stored corpus with simple reference implementations."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lapsewise.cli import build_parser
from lapsewise.jobs import discover_jobs
from lapsewise.llm import queries
from lapsewise.llm.fingerprints import WeightedSampler
from lapsewise.llm.license_notices import MENTIONS
from lapsewise.llm.tokenizing import tokenizer_file
from lapsewise.plans.definitions import load_sql_definition
from tests.llm.corpora import to_sorted_tuples, collect_by_doc_id
from tests.llm.test_substring_dedup import brute_force_substring_dedup


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    """Load the stored texts, keyed and ordered by ``doc_id``."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_source_mix(spark, small_dir, texts):
    plan = collect_by_doc_id(queries.source_mix(spark, small_dir))
    sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    for doc_id, text in texts.items():
        row = plan[doc_id]
        assert (
            row["size"] == len(text.encode().split())
            and row["taken"] <= 2 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes |= {row["source"]: row["size"]}

    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    low = 0
    high = 2 * sizes.total()
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(mid * weights[source], 2 * sizes[source]) for source in sizes
        }
        low, high = (
            (mid, high) if sum(targets.values()) < 1.5 * sizes.total() else (low, mid)
        )
    assert all(
        row["target"] == pytest.approx(targets[row["source"]]) for row in plan.values()
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_secret_findings(spark, small_dir, texts):
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        spans.sort(key=lambda span: span[1])
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        expected.append(
            (doc_id, *counts, digest(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert to_sorted_tuples(
        queries.secret_findings(spark, small_dir).drop("spans")
    ) == to_sorted_tuples(expected)


def test_document_fingerprints(spark, small_dir, texts):
    sampler = WeightedSampler()
    assert to_sorted_tuples(
        queries.document_fingerprints(spark, small_dir)
    ) == to_sorted_tuples(
        (doc_id, sampler.signatures(pa.array([text]))[0].tolist())
        for doc_id, text in texts.items()
    )


def test_byte_bpe_round_trip(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert to_sorted_tuples(
        queries.byte_bpe_round_trip(spark, small_dir)
    ) == to_sorted_tuples(
        (
            doc_id,
            len(encoding),
            digest(" ".join(map(str, encoding.ids))),
            digest(texts[doc_id]),
        )
        for doc_id, encoding in zip(texts, tokenizer.encode_batch(list(texts.values())))
    )


def test_token_store_contents(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_BPE))
    expected, offset = [], 0
    for doc_id, encoding in zip(texts, tokenizer.encode_batch(list(texts.values()))):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_tuples(
        queries.token_store_contents(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_license_findings(spark, small_dir, texts):
    findings = collect_by_doc_id(queries.license_findings(spark, small_dir))
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        labels_by_position = {
            pos: label
            for phrase, label in MENTIONS.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        }
        row = findings[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert ("cc-by-nc-4.0" in row["labels"]) == ("cc by nc 4 0" in " ".join(words))


def test_repeated_substrings(spark, small_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert to_sorted_tuples(
        queries.repeated_substrings(spark, small_dir)
    ) == to_sorted_tuples(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            digest(deduped),
        )
        for doc_id, deduped, spans in brute_force_substring_dedup(
            texts, texts.values(), 100
        )
    )


def test_exact_duplicates(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql_definition("exact_duplicates")).fetchall()
    assert to_sorted_tuples(
        queries.exact_duplicates(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_every_job_has_a_subcommand():
    jobs = discover_jobs(queries)
    parser = build_parser(jobs)
    assert [
        parser.parse_args([name, "--data-dir", "tables"]).job for name in jobs
    ] == list(jobs)
