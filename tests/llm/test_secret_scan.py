"""Tests for secret scanning. All credentials, users and hosts here are fake."""

import random
import re

import pytest

from lapsewise.llm.secret_scan import DETECTORS, SECRET, scan_secrets
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    table,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp7Xq/9ZkLm2PwRt5VnYu8Hs"


def scan_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    results = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts), **options)
    )
    return [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in results[doc_id]["findings"]
        ]
        for doc_id in range(len(texts))
    ]


def brute_force_secret_spans(text: str, reach: int) -> list[tuple]:
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n(?=\n|\[\w+\]\n)", text)
    ]
    candidates = [
        (
            match.start(),
            rank,
            match.end(),
            detector,
            sum(pos < match.start() for pos in scope_boundaries),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.check.replace("*+", "*(?![ \"'])"), match[0])
    ]
    return [
        (detector.kind, start, end)
        for start, _, end, detector, scope in sorted(candidates)
        if not detector.weak
        or any(
            scope == other_scope
            and (detector.role == SECRET) != (other_detector.role == SECRET)
            and 0 <= max(other_start - end, start - other_end) <= reach
            for other_start, _, other_end, other_detector, other_scope in candidates
        )
    ]


def test_high_confidence_secret_spans_use_code_point_offsets(spark):
    texts = [
        '😀é Api_KEY": "abcd1234" and ' + "0f" * 16,
        "token=token = abcdefghij",
        "password=1234567 AKIA12345678901 " + "a" * 31,
        "AKIA123456789012",
        "secret=" + "a" * 32,
    ]
    assert scan_secret_spans(spark, texts) == [
        [("assign", 3, 22), ("hex", 28, 60)],
        [],
        [],
        [("access", 0, 16)],
        [("assign", 0, 39), ("hex", 7, 39)],
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    texts = [
        FAKE_SECRET,
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}",
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET}",
        f"{FAKE_ACCESS_KEY_ID}\n[other]\n{FAKE_SECRET}",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 400}{FAKE_SECRET}",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 401}{FAKE_SECRET}",
        "user=alex host=db.example.org",
        "user=alex passwd=tiny1 host=db.example.org",
        f"https://example.org/?page={FAKE_SECRET}",
    ]
    assert [
        [kind for kind, _, _ in spans] for spans in scan_secret_spans(spark, texts)
    ] == [
        [],
        ["access", "opaque"],
        ["access"],
        ["access"],
        ["access", "opaque"],
        ["access"],
        [],
        ["account", "short", "endpoint"],
        [],
    ]


def test_random_inputs_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET,
        "token: ",
        "=",
        "'",
        "abcde",
        "9f" * 17,
        "login=sam",
        "ftp://a.test",
    ]
    fillers = [" ", " ", "x\nx", "x\n\nx", "x\n[dev]\nx", "😀 ü ", " plain words " * 3]
    texts = [
        "".join(rng.choices(fragments + fillers, k=size))
        for size in [*range(150), 3000]
    ]
    assert scan_secret_spans(spark, texts, reach=25) == [
        brute_force_secret_spans(text, 25) for text in texts
    ]


def test_returns_one_result_per_edge_case_row(spark):
    assert to_sorted_tuples(
        scan_secrets(create_edge_case_df(spark))
    ) == to_sorted_tuples((row[0], []) for row in make_edge_case_rows())
    duplicates_df = table(spark, [(None, FAKE_ACCESS_KEY_ID, None)] * 2)
    assert [len(row.findings) for row in scan_secrets(duplicates_df).collect()] == [
        1,
        1,
    ]
    assert scan_secrets(table(spark, [])).count() == 0


def test_rejects_zero_reach(spark):
    with pytest.raises(ValueError, match="reach"):
        scan_secrets(table(spark, []), reach=0)
