"""Tests for source mixing with entropy balancing."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapsewise.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    has_shuffle,
    create_edge_case_df,
    make_edge_case_rows,
    table,
)

WEIGHTS = {"big": 1, "mid": 2, "small": 5, None: 1}


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["big"] * 300 + ["mid"] * 150 + ["small"] * 20 + [None] * 60 + ["unwanted"] * 10
    )
    return table(
        spark, [(n, "w " * rng.randint(1, 200), s) for n, s in enumerate(sources)]
    )


def test_allocation_redistributes_excess_until_all_caps_are_met():
    weights = np.array([5.0, 2, 1, 0])
    assert list(allocate_capped_shares(80, weights, np.array([99, 99, 99, 99]))) == [
        50,
        20,
        10,
        0,
    ]
    assert list(allocate_capped_shares(80, weights, np.array([20, 30, 99, 99]))) == [
        20,
        30,
        30,
        0,
    ]
    assert list(allocate_capped_shares(80, weights, np.array([20, 0, 10, 99]))) == [
        20,
        0,
        10,
        0,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sampled_source_size_is_within_half_a_document_of_target(docs):
    config = MixConfig(WEIGHTS, budget=1.0)
    plan = collect_by_doc_id(plan_mix(docs, config))
    targets = {row["source"]: row["target"] for row in plan.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in plan.values())
    )
    assert (
        targets["mid"] == pytest.approx(2 * targets["big"]) and targets["unwanted"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in plan.values() if row["source"] == source]
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target) <= 100
        )
        assert all(
            row["rate"] == pytest.approx(target / row["source_size"])
            for row in source_rows
        )
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in source_rows)
    assert {row["copies"] for row in plan.values() if row["source"] == "small"} == {2}
    assert collect_by_doc_id(plan_mix(docs.repartition(5), config)) == plan


def test_rates_are_exponentially_tilted_to_match_target_mean(docs):
    scored_df = docs.withColumn("score", col("doc_id") % 10)
    plan = collect_by_doc_id(
        plan_mix(scored_df, MixConfig(WEIGHTS, budget=0.7, means={"score": 6.0}))
    )
    word_counts = np.array([row["size"] * row["rate"] for row in plan.values()])
    assert np.average([n % 10 for n in plan], weights=word_counts) == pytest.approx(
        6.0, abs=1e-4
    )
    for source in WEIGHTS:
        source_rows = [row for row in plan.values() if row["source"] == source]
        expected_size = sum(row["size"] * row["rate"] for row in source_rows)
        assert expected_size == pytest.approx(source_rows[0]["target"], rel=1e-5)
    log_rate_diffs = np.diff(np.log([plan[n]["rate"] for n in range(10)]))
    assert log_rate_diffs[0] > 0 and log_rate_diffs == pytest.approx(
        log_rate_diffs[0], abs=1e-6
    )
    assert max(row["rate"] for row in plan.values()) == 2


@pytest.mark.usefixtures("as_if_large")
def test_replicates_documents_as_planned_without_shuffle(docs, capsys):
    scored_df = docs.withColumn("turn", col("doc_id") % 10)
    config = MixConfig(WEIGHTS, budget=0.9, means={"turn": 4.8}, tolerance=1e-3)
    copies = dict(plan_mix(scored_df, config).select("doc_id", "copies").collect())
    mixed_df = mix_sources(scored_df, config)
    assert not has_shuffle(mixed_df, capsys)
    assert set(copies.values()) == {0, 1, 2}
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(
        row for row in to_sorted_tuples(scored_df) for _ in range(copies[row[0]])
    )


def test_null_and_non_finite_values_are_imputed_with_target_mean(docs):
    scores = lit([5.0, None, np.nan, np.inf, -np.inf, 0.0, 8.0])
    scored_df = docs.withColumn("score", scores[(col("doc_id") % 7).cast("int")])
    plan = collect_by_doc_id(
        plan_mix(scored_df, MixConfig({"big": 1}, budget=0.3, means={"score": 5.0}))
    )
    baseline_rate, *imputed_rates, low_rate, high_rate = (
        plan[n]["rate"] for n in range(7)
    )
    assert imputed_rates == [baseline_rate] * 4 and low_rate < baseline_rate < high_rate


@pytest.mark.parametrize(
    "weights", [{"a": -1}, {"a": np.nan}, {"b": np.inf}, lambda _: [1]]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="one finite weight"):
        MixConfig(weights).weights_of(["a", "b"])


def test_rejects_infeasible_target_mean(docs):
    config = MixConfig(WEIGHTS, means={"doc_id": 10_000.0}, max_steps=5)
    with pytest.raises(ValueError, match="no mix"):
        plan_mix(docs, config)


def test_replicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_edge_case_df(spark)
    upsample_config = MixConfig(lambda sources: [1] * len(sources), budget=2)
    assert to_sorted_tuples(mix_sources(docs, upsample_config)) == to_sorted_tuples(
        to_sorted_tuples(docs) * 2
    )
    assert to_sorted_tuples(
        plan_mix(docs, upsample_config).select("doc_id", "size")
    ) == to_sorted_tuples(
        (doc_id, len((text or "").split())) for doc_id, text, _ in make_edge_case_rows()
    )


def test_empty_or_blank_input_produces_no_rows(spark):
    assert plan_mix(table(spark, []), MixConfig(WEIGHTS)).count() == 0
    assert (
        mix_sources(
            table(spark, [(1, None, "big"), (2, " ", None)]), MixConfig(WEIGHTS)
        ).count()
        == 0
    )
