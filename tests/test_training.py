"""Tests for training jobs: holdout performance, reports, and saved models."""

import math
from datetime import date
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from lapsewise.features.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewise.models.encoding import COMPACT_SET
from lapsewise.models.training import predict
from lapsewise.periods import Month
from lapsewise.plans import datasets
from lapsewise.plans.features.jobs import churn_feature_table
from lapsewise.plans.scoring.jobs import score_expiring_users
from lapsewise.plans.training import jobs
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    collect_by_user,
    compute_confusion_metrics,
    run_sql_definition,
    pairwise_auc,
    filter_by_split,
    collect_records,
    run_sql,
    write_tables,
)


def make_sequence_loader(*sources: str):
    return lambda spark, data_dir: datasets.load_network_inputs(
        spark, data_dir, sources
    )[0].dropna()


def probabilities(rows: list[dict]) -> dict[str, float]:
    return {row["msno"]: row["probability"] for row in rows}


@pytest.mark.parametrize(
    "job, inputs, least_auc",
    [
        (jobs.full_logistic_model, datasets.full_users, 0.66),
        (jobs.log_only_logistic_model, None, 0.6),
        (jobs.member_logistic_model, None, 0.55),
        (jobs.forest_model, datasets.full_users, 0.65),
        (jobs.weekly_sequence_classifier, make_sequence_loader("weekly"), 0.64),
        (jobs.daily_sequence_classifier, make_sequence_loader("daily"), 0.58),
        (
            jobs.multi_source_classifier,
            make_sequence_loader(*datasets.ALL_SOURCES),
            0.64,
        ),
    ],
)
def test_model_meets_minimum_holdout_auc(
    spark, large_dir, out, report, job, inputs, least_auc
):
    rows = collect_records(job(spark, large_dir, str(out)))
    assert pairwise_auc(filter_by_split(rows, "val", "test")) >= least_auc
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)

    train = filter_by_split(rows, "train")
    test = filter_by_split(rows, "test")
    assert len(test) == math.ceil(len(rows) / 5)
    assert 3 * sum(row["is_churn"] for row in train) == len(train)
    assert fmean(probabilities(train).values()) == pytest.approx(1 / 3, abs=0.02)
    assert (
        compute_confusion_metrics(test).items() <= report()["metrics"]["test"].items()
    )

    if inputs:
        rescored = predict(
            PipelineModel.load(str(out / "model")), inputs(spark, large_dir)
        )
        assert collect_by_user(rescored, "probability") == pytest.approx(
            probabilities(rows)
        )


def test_production_model_trains_and_scores_end_to_end(spark, large_dir, out, report):
    rows = collect_records(jobs.train_churn_model(spark, large_dir, str(out)))
    holdout = filter_by_split(rows, "val", "test")
    train = pd.DataFrame(filter_by_split(rows, "train"))
    assert pairwise_auc(holdout) >= 0.58
    assert (
        report()["metrics"]["val"]["f1"]
        == compute_confusion_metrics(filter_by_split(rows, "val"))["f1"]
    )

    num_retained, num_churned = train.groupby("is_churn").copies.sum()
    assert (num_retained, num_churned) == (
        (train.is_churn == 0).sum(),
        round(num_retained / 3),
    )
    assert {row["copies"] for row in holdout} == {0}
    assert np.average(train.probability, weights=train.copies) == pytest.approx(
        0.25, abs=0.01
    )

    rescored = score_expiring_users(spark, large_dir, str(out / "model"))
    assert collect_by_user(rescored, "probability") == pytest.approx(
        probabilities(rows)
    )


def test_model_generalises_to_next_month(spark, large_dir, out):
    january = {"target_month": Month(2017, 1), "feature_cutoff": date(2016, 12, 31)}
    february = {"target_month": Month(2017, 2), "feature_cutoff": date(2017, 1, 31)}
    january_rows = collect_records(
        jobs.train_churn_model(spark, large_dir, str(out), **january)
    )
    rescored = score_expiring_users(spark, large_dir, str(out / "model"), **january)
    assert collect_by_user(rescored, "probability") == pytest.approx(
        probabilities(january_rows)
    )

    forecast = score_expiring_users(spark, large_dir, str(out / "model"), **february)
    labels = churn_feature_table(spark, large_dir, **february).select(
        "msno", "is_churn"
    )
    assert pairwise_auc(collect_records(forecast.join(labels, "msno"))) >= 0.58


def test_production_model_uses_sixty_features_and_excludes_label():
    assert len(set(COMPACT_SET.columns) - {"msno", "is_churn", "split"}) == 60
    assert len(COMPACT_SET.columns) == 60


@pytest.mark.parametrize(
    "job, options",
    [
        (jobs.full_logistic_model, {"c": 1.0}),
        (jobs.multi_source_classifier, {"sources": ["members", "daily"]}),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, job, options
):
    rows = collect_records(job(spark, awkward_dir, **options))
    holdout = probabilities(filter_by_split(rows, "val", "test"))
    tables = generate_edge_case_tables()
    for row in tables["churn_labels"]:
        row["is_churn"] ^= row["msno"] in holdout
    flipped_rows = collect_records(
        job(spark, write_tables(tmp_path, **tables), **options)
    )
    assert probabilities(flipped_rows) == pytest.approx(probabilities(rows))


def test_feature_weights_minimise_regularised_log_loss(spark, small_dir):
    result = pd.DataFrame(
        collect_records(jobs.feature_importance(spark, small_dir))
    ).set_index("feature")
    users = (
        pd.DataFrame(run_sql_definition(small_dir, "full_feature_table"))
        .fillna(0)
        .convert_dtypes()
    )
    numeric = users[list(NUMERIC_FEATURES)].astype(float)
    categorical = users[list(CATEGORICAL_FEATURES)].astype("category")
    design = pd.get_dummies(categorical, drop_first=True, dtype=float).join(
        ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    )
    assert sorted(result.index) == sorted(["intercept", *design])

    weights = result.weight[design.columns]
    fitted = 1 / (1 + np.exp(-design @ weights - result.weight["intercept"]))
    gradient = design.T @ (fitted - users.is_churn.astype(float)) + weights
    # The L2 penalty alone has curvature 1, so this bounds the optimality gap.
    assert (gradient**2).sum() / 2 < 1e-3
    assert np.allclose(
        result.importance[design.columns], 100 * weights.abs() / weights.abs().max()
    )
    negative_ranks = result.negative_rank.dropna().sort_values()
    assert list(negative_ranks.index) == list(weights.nsmallest(10).index)


@pytest.mark.parametrize("tables", ["large_dir", "small_dir"])
def test_member_glm_maximises_likelihood(spark, request, tables, out, report):
    data_dir = request.getfixturevalue(tables)
    terms = pd.DataFrame(
        collect_records(jobs.member_glm(spark, data_dir, str(out)))
    ).set_index("term")
    members = pd.DataFrame(
        run_sql(data_dir, "FROM members JOIN churn_labels USING (msno)")
    )
    member_matrix = pd.DataFrame(run_sql_definition(data_dir, "member_matrix"))
    users = member_matrix.dropna().merge(members.convert_dtypes())
    encoded = pd.get_dummies(users, columns=["city", "registered_via"]).assign(
        intercept=1
    )
    design = encoded[terms.index].to_numpy(float)
    labels = users.is_churn.to_numpy(float)

    fitted = 1 / (1 + np.exp(-design @ terms.estimate.to_numpy()))
    assert design.T @ (labels - fitted) == pytest.approx(0, abs=1e-5)
    fisher_info = design.T * (fitted * (1 - fitted)) @ design
    assert np.allclose(
        terms.std_error, np.sqrt(np.diag(np.linalg.inv(fisher_info))), rtol=1e-4
    )
    assert set(terms.users) == {len(users)}

    scored = users.assign(probability=fitted).to_dict("records")
    assert report()["auc"] == pytest.approx(pairwise_auc(scored), abs=1e-4)
    assert report()["converged"] is (not report()["diverging_terms"])
