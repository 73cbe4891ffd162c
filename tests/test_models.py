"""Tests for the learners, checking each fitted model against its objective function."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from lapsewise.execution import create_local_df
from lapsewise.models.encoding import FeatureSet
from lapsewise.models.glm import fit_glm
from lapsewise.models.logistic import LogisticLearner
from lapsewise.models.network import (
    INITIAL_ITERATIONS,
    MlpLearner,
    SequenceInput,
    build_pooling_stage,
)
from lapsewise.models.training import predict, build_training_set
from tests.helpers import collect_by_user, collect_records

FEATURES = FeatureSet(
    categorical=("plan",), scaled=("signal", "noise"), unscaled=("wide",)
)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, size = np.random.default_rng(11), 600
    pdf = pd.DataFrame(
        {
            "msno": map(str, range(size)),
            "plan": rng.choice(["basic", "family", "student"], size),
            "signal": rng.normal(500, 100, size),
            "noise": rng.normal(0, 1, size),
            "wide": rng.normal(0, 5, size),
            "copies": rng.integers(0, 4, size),
        }
    )
    margin = (pdf.signal - 550) / 50 + (pdf.plan == "student") + pdf.wide / 10
    return pdf.assign(is_churn=(rng.logistic(size=size) < margin).astype(int))


@pytest.fixture
def users(spark, table):
    schema = (
        "msno string, plan string, signal double, noise double, wide double, copies bigint, "
        "is_churn int"
    )
    return create_local_df(spark, schema, table.itertuples(index=False))


def loss_gradient(table: pd.DataFrame, model) -> tuple[float, np.ndarray]:
    """Return the summed log loss's intercept and weight gradients, repeating rows by `copies`."""
    pdf = table.loc[table.index.repeat(table.copies)]
    z_scores = [(x - x.mean()) / x.std(ddof=0) for x in (pdf.signal, pdf.noise)]
    design = np.column_stack(
        [pdf.plan == "family", pdf.plan == "student", *z_scores, pdf.wide]
    )
    margin = design @ model.coefficients.toArray() + model.intercept
    residual = 1 / (1 + np.exp(-margin)) - pdf.is_churn.to_numpy()
    return residual.sum(), design.T @ residual


@pytest.mark.parametrize("c", [0.01, 100])
def test_l2_fit_minimises_objective(users, table, c):
    model = LogisticLearner(c, "l2", tol=1e-10).fit(build_training_set(users, FEATURES))
    intercept_grad, weight_grad = loss_gradient(table, model)
    assert intercept_grad == pytest.approx(0, abs=1e-3)
    assert weight_grad + model.coefficients.toArray() / c == pytest.approx(0, abs=1e-3)


def test_l1_fit_minimises_objective_and_zeroes_noise_weight(users, table):
    c = 0.03
    training_set = build_training_set(users, FEATURES)
    model = LogisticLearner(c, "l1", tol=1e-10).fit(training_set)
    weights = dict(zip(training_set.encoding.names(), model.coefficients.toArray()))
    assert weights["signal"] > 0 and weights["noise"] == 0
    for weight, gradient in zip(weights.values(), loss_gradient(table, model)[1]):
        assert gradient * c == pytest.approx(
            -np.sign(weight), abs=1e-3 if weight else 1
        )


def test_unseen_and_missing_values_are_scored(spark, users):
    training_set = build_training_set(users, FEATURES)
    model = training_set.pipeline(LogisticLearner().fit(training_set))
    new_users_df = create_local_df(
        spark,
        "msno string, plan string, signal double, noise double, wide double",
        [
            ("baseline", "basic", 0, 0, 0),
            ("unseen", "gift", 0, 0, 0),
            ("blank", *[None] * 4),
        ],
    )
    assert (
        len(set(collect_by_user(predict(model, new_users_df), "probability").values()))
        == 1
    )


def test_training_rejects_empty_input(users):
    with pytest.raises(ValueError, match="no users"):
        build_training_set(users.limit(0), FEATURES)
    with pytest.raises(ValueError, match="no users"):
        fit_glm(users.limit(0), ["signal"])


def test_pooling_covers_each_step_once_and_log_scales_outliers(spark):
    sequence_input = SequenceInput("steps", steps=6, channels=1, is_raw=True)
    assert list(sequence_input.windows()) == [(5, 1), (3, 2), (0, 3)]
    stage, features = build_pooling_stage([sequence_input])
    df = create_local_df(
        spark, "steps array<array<double>>", [([[0], [0], [0], [0], [3], [9e15]],)]
    )
    pooled = stage.transform(df).select(*features.columns).first()
    assert list(pooled) == pytest.approx([math.log(9e15), math.log(4) / 2, 0])


def test_mlp_trains_while_validation_loss_improves(spark):
    points_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "sin(id) AS x", "cos(3.7 * id) AS y"
    )

    def fit_and_get_max_iter(label_expr: str) -> int:
        labelled_df = points_df.selectExpr(
            "string(id) AS msno", "x", "y", f"int({label_expr}) AS is_churn"
        )
        model = MlpLearner(hidden=[6]).fit(
            build_training_set(labelled_df, FeatureSet(scaled=("x", "y")))
        )
        assert model.getLayers() == [2, 6, 2]
        return model.getMaxIter()

    assert (
        fit_and_get_max_iter("x * y > 0")
        > fit_and_get_max_iter("hash(id) > 0")
        >= INITIAL_ITERATIONS
    )


def create_two_by_two_df(spark, *extra_rows: tuple):
    """Create 100 rows with x = 0 (10% churn) and 100 with x = 1 (30% churn), plus `extra_rows`."""
    rows = [(x, 0, int(i < 10 + 20 * x)) for x in (0, 1) for i in range(100)]
    return create_local_df(spark, "x int, rare int, is_churn int", [*rows, *extra_rows])


LOG_ODDS_RATIO = math.log(30 / 70 * 90 / 10)
LOG_ODDS_RATIO_STANDARD_ERROR = math.sqrt(1 / 10 + 1 / 90 + 1 / 30 + 1 / 70)


def test_glm_matches_closed_form_on_two_by_two_table(spark):
    fit = fit_glm(create_two_by_two_df(spark), ["x", "rare"])
    terms = {row["term"]: row for row in collect_records(fit.summary(spark))}
    assert fit.converged and set(terms) == {"intercept", "x"}
    assert terms["intercept"]["estimate"] == pytest.approx(math.log(10 / 90))
    assert terms["x"]["estimate"] == pytest.approx(LOG_ODDS_RATIO)
    assert terms["x"]["std_error"] == pytest.approx(LOG_ODDS_RATIO_STANDARD_ERROR)
    deviance = -2 * sum(count * math.log(count / 100) for count in (10, 90, 30, 70))
    assert (terms["x"]["deviance"], terms["x"]["aic"]) == pytest.approx(
        (deviance, deviance + 4)
    )


def test_collinear_and_diverging_terms_do_not_affect_other_estimates(spark):
    df = create_two_by_two_df(spark, (1, 1, 0), (0, 1, 0)).selectExpr(
        "*", "1 - x AS mirror"
    )
    fit = fit_glm(df, ["x", "mirror", "rare"])
    assert (fit.converged, fit.collinear, fit.diverging) == (
        False,
        ["mirror"],
        ["rare"],
    )
    assert fit.estimates["x"] == pytest.approx(LOG_ODDS_RATIO, abs=1e-5)
    assert fit.std_errors["x"] == pytest.approx(LOG_ODDS_RATIO_STANDARD_ERROR, abs=1e-5)


def test_logistic_fit_caps_partitions_at_core_count(spark, users, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    small_set = build_training_set(users, FEATURES)
    large_set = replace(
        small_set, rows=small_set.rows.repartition(8 * cores), size=400_000 * cores
    )
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    LogisticLearner().fit(large_set)
    assert partition_counts == [cores]
