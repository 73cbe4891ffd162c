"""Tests for quality filtering by importance resampling, using deliberately corrupted texts."""

from collections import Counter

import pytest

from lapsewise.execution import create_local_df
from lapsewise.llm.quality import (
    ResamplingConfig,
    filter_quality_documents,
    score_quality,
)
from tests.helpers import settings
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    has_shuffle,
    create_edge_case_df,
    generate_text,
    table,
)

CORRUPTIONS = (
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: words[:1] * len(words),
)


def create_labels_df(spark, rows):
    return create_local_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate synthetic texts and corrupt every fifth one."""
    clean = [generate_text(30 + doc_id % 90, doc_id) for doc_id in range(600)]
    return [
        text if doc_id % 5 else " ".join(CORRUPTIONS[doc_id % 3](text.split()))
        for doc_id, text in enumerate(clean)
    ]


@pytest.mark.parametrize("max_target_documents", [1000, 60])
def test_classifies_unlabelled_documents_correctly(spark, texts, max_target_documents):
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    )
    config = ResamplingConfig(max_target_documents=max_target_documents)
    scored = collect_by_doc_id(
        score_quality(create_documents_df(spark, texts), labels, config)
    )
    assert sum(scored[n]["kept"] == (n % 5 > 0) for n in range(200, 600)) >= 398


@pytest.mark.usefixtures("as_if_large")
def test_keeps_exactly_top_k_documents_by_score(spark, texts):
    labels = create_labels_df(
        spark, [(1, 1), (2, 1), (2, 1), (3, None), (None, 1), (9999, 1)]
    )
    scored = collect_by_doc_id(
        score_quality(
            create_documents_df(spark, texts), labels, ResamplingConfig(keep=123)
        )
    )
    ranked = sorted(scored.values(), key=lambda row: -row["score"])
    assert [row["rank"] for row in ranked] == list(range(1, 601))
    assert [row["kept"] for row in ranked] == [True] * 123 + [False] * 477
    noise = [row["score"] - row["log_weight"] for row in ranked]
    assert sum(noise) / 600 == pytest.approx(0.577, abs=0.15)


@pytest.mark.usefixtures("as_if_large")
def test_threshold_filter_matches_sample_across_batch_sizes_without_shuffle(
    spark, texts, capsys
):
    docs = create_documents_df(spark, texts)
    labels = create_labels_df(spark, [(1, 1), (2, 1)])
    sampled_df = score_quality(docs, labels, ResamplingConfig(keep=123)).filter("kept")
    filtered_df = filter_quality_documents(docs, labels, ResamplingConfig(keep=123))
    assert not has_shuffle(filtered_df, capsys)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
            sampled_df.select("doc_id")
        )


def test_zero_sample_size_returns_empty_df_with_same_columns(spark):
    docs = create_documents_df(spark, ["some words", None])
    filtered_df = filter_quality_documents(
        docs, create_labels_df(spark, []), ResamplingConfig(keep=0)
    )
    assert filtered_df.columns == docs.columns and filtered_df.isEmpty()


def test_predictions_match_held_out_labels_on_stored_corpus(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    scored = collect_by_doc_id(score_quality(docs, labels.filter("doc_id % 2 = 0")))
    held_out = labels.filter("doc_id % 2 = 1").collect()
    confusion_matrix = Counter(
        (row.quality, scored[row.doc_id]["kept"]) for row in held_out
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]


def test_edge_case_rows_pass_through_unchanged_without_labels(spark):
    docs = create_edge_case_df(spark)
    assert to_sorted_tuples(
        filter_quality_documents(docs, create_labels_df(spark, []))
    ) == to_sorted_tuples(docs)


def test_empty_text_has_zero_log_weight_and_empty_input_produces_no_rows(spark):
    labels = create_labels_df(spark, [(2, 1)])
    scored = collect_by_doc_id(
        score_quality(
            create_documents_df(spark, [None, "", "good words", "BAD!!"]), labels
        )
    )
    assert scored[0]["log_weight"] == scored[1]["log_weight"] == 0
    assert scored[2]["log_weight"] > 0 > scored[3]["log_weight"]
    assert score_quality(table(spark, []), labels).count() == 0
