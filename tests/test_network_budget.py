"""Tests for MLP early stopping when the validation loss never increases."""

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, exp

from lapsewise.models import network
from lapsewise.models.encoding import FeatureSet
from lapsewise.models.training import build_training_set


@pytest.mark.parametrize(
    "loss_after, expected",
    [
        (lambda max_iter: 0.3 + 8 / max_iter, 320),
        (lambda max_iter: 0.6 - 1e-5 * max_iter, 80),
    ],
)
def test_training_stops_when_validation_loss_plateaus(
    spark, monkeypatch, loss_after, expected
):
    users_df = spark.range(50).selectExpr(
        "string(id) AS msno", "id AS x", "1 AS is_churn"
    )
    iteration_counts = []

    def fake_fit(_, training_set, df, iterations):
        iteration_counts.append(iterations)
        assert iterations <= 2 * expected
        return SQLTransformer(
            statement=f"SELECT *, {loss_after(iterations)} AS loss FROM __THIS__"
        )

    def fake_predict(model, df):
        return model.transform(df).withColumn("probability", exp(-col("loss")))

    monkeypatch.setattr(network.MlpLearner, "_fit", fake_fit)
    monkeypatch.setattr(network, "predict", fake_predict)
    network.MlpLearner().fit(build_training_set(users_df, FeatureSet(scaled=("x",))))
    assert iteration_counts[-1] == expected
