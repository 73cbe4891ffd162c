"""Tests for batch scoring with pretrained models."""

import numpy as np
import pytest

from lapsewise.execution import create_local_df
from lapsewise.models import recurrent
from lapsewise.plans.scoring import jobs
from tests.awkward import INVALID_FEATURE_NAMES
from tests.helpers import (
    collect_by_user,
    run_sql_definition,
    create_input_df,
    log,
    collect_records,
    run_sql,
    settings,
    read_parquet_records,
    write_tables,
)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def final_state(steps: list[list[float]], weights: dict[str, np.ndarray]) -> np.ndarray:
    h = c = np.zeros(16)
    for x in steps:
        gates = (
            x @ weights["kernel"] + h @ weights["recurrent_kernel"] + weights["bias"]
        )
        i, f, g, o = gates.reshape(4, 16)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
    return h


def reference_lstm_score(
    steps: list[list[float]], weights: dict[str, np.ndarray]
) -> float:
    h = final_state(steps, weights)
    return sigmoid(h @ weights["output_kernel"] + weights["output_bias"]).item()


@pytest.fixture
def matrices(awkward_dir) -> list[dict]:
    return run_sql(awkward_dir, "FROM network_weights")


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_sequence_scores_match_per_user_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = {
        row["tensor_name"]: np.reshape(row["cells"], (row["n_rows"], row["n_cols"]))
        for row in run_sql(data_dir, "FROM network_weights")
    }
    sequences = run_sql_definition(data_dir, "weekly_sequences")
    expected = {
        row["msno"]: reference_lstm_score(row["steps"], weights) for row in sequences
    }
    scored = collect_records(jobs.score_sequences(spark, data_dir))
    assert {row["msno"]: row["probability"] for row in scored} == pytest.approx(
        expected, abs=1e-9
    )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scored)


def test_identical_sequences_get_same_score_across_batches(spark, matrices):
    network = recurrent.load_lstm(
        create_input_df(spark, "network_weights", matrices), channels=7
    )
    steps_expr = "array_repeat(array(0.1D, 0.9D, 0.3D, 0D, 1D, 0.7D, 0.2D), 5) AS steps"
    sequences = spark.range(0, 1001, 1, 2).selectExpr("string(id) AS msno", steps_expr)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}):
        scores = collect_by_user(
            recurrent.score_sequences(sequences, network, 5, 7), "probability"
        )
    assert len(scores) == 1001 and len(set(scores.values())) == 1


def test_multiclass_network_predicts_argmax(spark):
    rows = [("a", [[1, 0, 0], [0, 0, 2]]), ("b", [[0, 3, 0], [1, 0, 0]])]
    sequences = create_local_df(spark, "msno string, steps array<array<double>>", rows)
    scored = recurrent.classify_sequences(
        sequences, lambda batch: batch.sum(axis=1), 2, 3
    )
    assert collect_by_user(scored, "prediction") == {"a": 2, "b": 1}


def test_histories_are_classified_with_custom_embedding(spark, matrices, tmp_path):
    rng = np.random.default_rng(1)
    weights = {
        m["tensor_name"]: np.reshape(m["cells"], (m["n_rows"], -1)) for m in matrices
    }
    weights |= {
        "embedding": rng.normal(size=(4, 7)),
        "output_kernel": rng.normal(size=(16, 3)),
    }
    data_dir = write_tables(
        tmp_path,
        user_logs=[
            log("a", 20170101 + day, num_unq=n)
            for day, n in enumerate([-15, 10, 11, 500])
        ],
        network_weights=[
            dict(zip(matrices[0], (name, *matrix.shape, matrix.ravel())))
            for name, matrix in weights.items()
        ],
    )
    (result,) = jobs.classify_histories(
        spark, data_dir, "network_weights", length=5
    ).collect()
    hidden_state = final_state(weights["embedding"][[0, 0, 1, 2, 3]], weights)
    exp_logits = np.exp(hidden_state @ weights["output_kernel"])
    assert result.probabilities == pytest.approx(exp_logits / exp_logits.sum())
    assert result.predicted_class == exp_logits.argmax() + 1


def test_invalid_weights_are_rejected_before_scoring(spark, matrices):
    def load_network(rows: list[dict], channels: int = 7):
        return recurrent.load_lstm(
            create_input_df(spark, "network_weights", rows), channels
        )

    with pytest.raises(ValueError, match="kernel has shape"):
        load_network(matrices, channels=4)
    with pytest.raises(ValueError, match="lacks kernel"):
        load_network(matrices[1:])
    with pytest.raises(ValueError, match="does not hold 7x64"):
        load_network([{**matrices[0], "cells": [1.0]}, *matrices[1:]])


def test_linear_scores_are_written_and_unmatched_weights_reported(
    spark, awkward_dir, out, report
):
    scored = jobs.batch_score_users(spark, awkward_dir, str(out))
    assert len(read_parquet_records(spark, out / "predictions")) == scored.count() > 0
    assert report()["unmatched_weights"] == sorted(INVALID_FEATURE_NAMES)
