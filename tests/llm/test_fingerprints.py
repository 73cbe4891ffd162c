"""Tests for document fingerprinting with consistent weighted sampling."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lapsewise.llm.fingerprints import WeightedSampler, fingerprint_documents
from tests.llm.corpora import (
    to_sorted_tuples,
    make_near_duplicate,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)


@pytest.mark.parametrize(
    "left, right",
    [
        ("a", "a " * 4),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a b c", "d e f"),
        ("The cat É", "é the\nCAT"),
        (generate_text(300, 1), generate_text(300, 2)),
        (generate_text(300, 1), make_near_duplicate(generate_text(300, 1), 40, 1)),
    ],
    ids=range(6),
)
def test_collision_rate_matches_weighted_jaccard_similarity(left, right):
    a = Counter(left.lower().split())
    b = Counter(right.lower().split())
    left_sig, right_sig = WeightedSampler(samples=6000).signatures(
        pa.array([left, right])
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        (a & b).total() / (a | b).total(), abs=0.02
    )


def test_fingerprint_depends_only_on_document_text(spark):
    sampler = WeightedSampler()
    expected = [
        (doc_id, sampler.signatures(pa.array([text or ""]))[0].tolist())
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        fingerprint_documents(create_edge_case_df(spark))
    ) == to_sorted_tuples(expected)
    assert fingerprint_documents(table(spark, [])).collect() == []


def test_similarity_is_fraction_of_matching_samples(spark):
    sampler = WeightedSampler(samples=50)
    texts = [generate_text(100, 1), make_near_duplicate(generate_text(100, 1), 20, 1)]
    pairs_df = table(spark, [(0, *texts), (1, None, " "), (2, "", "word")])
    similarity = sampler.likeness(
        *[sampler.fingerprint(col(name)) for name in ("text", "source")]
    )
    left_sig, right_sig = sampler.signatures(pa.array(texts))
    assert to_sorted_tuples(pairs_df.select("doc_id", similarity)) == [
        (0, (left_sig == right_sig).mean()),
        (1, 1),
        (2, 0),
    ]
