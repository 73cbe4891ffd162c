"""Tests for Order MinHash, banded alignment and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lapsewise.execution import checkpoint, create_local_df
from lapsewise.llm import components as graph
from lapsewise.llm.components import connected_components
from lapsewise.llm.near_dedup import (
    BLOCK_WORDS,
    drop_near_duplicates,
    find_near_duplicates,
)
from lapsewise.llm.order_minhash import OrderMinHash, within_edit_distance
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    make_near_duplicate,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)


def edit_distance(left, right) -> int:
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    row = offsets
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def components(count: int, edges) -> list[int]:
    roots = list(range(count))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(texts) -> list[int]:
    words = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1))] for w in words
    ]
    counts = list(map(Counter, shingles))

    def are_near_duplicates(a: int, b: int) -> bool:
        max_length = max(len(shingles[a]), len(shingles[b]))
        is_candidate = 2 * (counts[a] & counts[b]).total() >= max_length
        return (
            is_candidate and 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        )

    pairs = combinations(range(len(texts)), 2)
    return components(
        len(texts), [pair for pair in pairs if are_near_duplicates(*pair)]
    )


sequences = st.lists(
    st.sampled_from([[0], [1], [2], [1] * 70]), min_size=1, max_size=12
)


@settings(deadline=None, max_examples=200)
@given(sequences, sequences)
def test_banded_alignment_is_exact_at_edit_distance_threshold(left, right):
    left = np.concatenate(left)
    right = np.concatenate(right)
    distance = edit_distance(left, right)
    assert within_edit_distance(left, right, distance) and within_edit_distance(
        left, right, distance + 3
    )
    assert distance == 0 or not within_edit_distance(left, right, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=2000)
    words = np.arange(1, 2001, dtype=np.uint32)

    def collision_rate(other) -> float:
        return (minhash.sketch(words) == minhash.sketch(other)).mean()

    assert collision_rate(words.copy()) == 1
    # A collision needs all three sampled elements in the same half, or among the first occurrences.
    assert collision_rate(np.roll(words, 1000)) == pytest.approx(1 / 4, abs=0.04)
    assert collision_rate(np.tile(words, 2)) == pytest.approx(1 / 8, abs=0.03)


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *[(max(nodes[200:]), node) for node in nodes[200:]],
    ]
    rows = [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]]
    components_df = connected_components(
        create_local_df(spark, "node long, root long", rows)
    )
    expected = components(300, edges)
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        pair for pair in enumerate(expected) if pair[0] != pair[1]
    )


@pytest.mark.usefixtures("as_if_large")
def test_giant_component_does_not_cause_partition_skew(spark, monkeypatch):
    max_partition_sizes = []

    def checkpoint_spy(df):
        df = checkpoint(df)
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        max_partition_sizes.append(max(row["count"] for row in partition_counts))
        return df

    monkeypatch.setattr(graph, "checkpoint", checkpoint_spy)
    edges_df = spark.range(1, 40_001, 1, 8).selectExpr(
        "id AS node", "bigint(id > 1) AS root"
    )
    assert to_sorted_tuples(connected_components(edges_df).groupBy("root").count()) == [
        (0, 40_000)
    ]
    assert len(max_partition_sizes) > 2 and max(max_partition_sizes) < 12_000


@pytest.mark.parametrize(
    "block_words", [BLOCK_WORDS, 4000], ids=["whole cells", "split cells"]
)
def test_clusters_match_brute_force(spark, block_words):
    base_text = generate_text(100, 1)
    shared_prefix = generate_text(70, 2)
    halves = (generate_text(80, 3), generate_text(80, 4))
    chain = [generate_text(100, 5)]
    for step in range(8):
        chain.append(make_near_duplicate(chain[-1], 3, step))
    texts = [
        *[make_near_duplicate(base_text, 2 + seed % 5, seed) for seed in range(60)],
        *[f"{shared_prefix} {generate_text(25, seed)}" for seed in range(100, 130)],
        *chain,
        *[
            base_text,
            base_text,
            base_text.upper(),
            " ".join(halves),
            " ".join(halves[::-1]),
        ],
        *["one two", "one three", "again " * 100, "again " * 110, "again " * 300],
    ]
    random.Random(2).shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = collect_by_doc_id(
        find_near_duplicates(create_documents_df(spark, texts), block_words=block_words)
    )
    assert [actual[doc_id]["class_id"] for doc_id in range(len(texts))] == expected
    assert all(
        row["kept"] == (expected[doc_id] == doc_id) for doc_id, row in actual.items()
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_edge_case_df(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "source", "root")
    ) == to_sorted_tuples(
        (*row, "mine")
        for i, row in enumerate(make_edge_case_rows())
        if i not in (2, 3, 5, 11)
    )
    assert find_near_duplicates(table(spark, [])).count() == 0
