"""Tests for suffix arrays and substring deduplication against brute-force references."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lapsewise.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from lapsewise.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    make_near_duplicate,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"ab", b"aaab" * 5])).map(
        b"".join
    )
)
@example(
    (
        generate_text(700, 1)
        + make_near_duplicate(generate_text(700, 1), 9, 1)
        + "z" * 700
    ).encode()
)
@example(bytes(random.Random(1).choices(b"ab", k=9000)))
def test_suffix_array_and_lcp_match_brute_force(data):
    expected_order = sorted(range(len(data)), key=lambda start: data[start:])
    array = np.frombuffer(data, np.uint8)
    assert suffix_array(array).tolist() == expected_order
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected_order], expected_order)
    ]
    assert (
        permuted_lcp(array, suffix_array(array))[expected_order].tolist()
        == expected_lcp
    )


def brute_force_substring_dedup(doc_ids, texts, min_length) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in zip(doc_ids, texts):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (doc_id, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(), spans)
        )
    return to_sorted_tuples(results)


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(64, 600, 5000)],
    ids=["usual", "tight"],
)
@pytest.mark.usefixtures("as_if_large")
def test_duplicates_shared_passages_and_periodic_text_match_brute_force(
    spark, sharding
):
    base_text = generate_text(4000, 1)
    passage = generate_text(60, 2)
    ascii_text = generate_text(200, 3).encode().hex()
    texts = [
        make_near_duplicate(base_text, 30, 1),
        base_text,
        base_text,
        *[
            f"{generate_text(20, n)} {passage} {generate_text(n % 9, -n)}"
            for n in range(10, 150)
        ],
        "tick tock " * 12,
        "ab" * 50 + "a",
        "cd" * 51,
        ascii_text,
        "<" + ascii_text[10:109] + ">",
        "<" + ascii_text[200:300] + ascii_text[500:600] + ">",
        ascii_text[700:760],
        ascii_text[760:820],
    ]
    result = remove_duplicate_substrings(
        create_documents_df(spark, texts), sharding=sharding
    )
    assert to_sorted_tuples(result) == brute_force_substring_dedup(
        range(len(texts)), texts, 100
    )


def test_dense_short_repeats_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé", [6, 6, 1], k=rng.randrange(200))) for _ in range(150)
    ]
    result = remove_duplicate_substrings(
        create_documents_df(spark, texts), 14, ShardingConfig(32, 900, 3000)
    )
    assert to_sorted_tuples(result) == brute_force_substring_dedup(
        range(150), texts, 14
    )


def test_edge_case_rows_match_brute_force(spark):
    doc_ids, texts, _ = zip(*make_edge_case_rows())
    assert to_sorted_tuples(
        remove_duplicate_substrings(create_edge_case_df(spark))
    ) == brute_force_substring_dedup(doc_ids, texts, 100)
    assert remove_duplicate_substrings(table(spark, [])).count() == 0
