"""Regularised logistic regression and its feature weights."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from lapsewise.execution import create_local_df
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.models.training import CLASSIFIER_COLUMNS, TrainingSet

_ELASTIC_NET_PARAMS = {"l2": 0.0, "l1": 1.0}


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the summed log loss plus ``penalty / c``; the intercept is not regularised.

    The ``l2`` penalty is half the sum of squared weights; ``l1`` is the sum of absolute weights.
    """

    c: float = 1.0
    penalty: str = "l2"
    tol: float = 1e-4
    max_iterations: int = 10_000

    def __post_init__(self) -> None:
        if self.c <= 0 or self.penalty not in _ELASTIC_NET_PARAMS:
            raise ValueError("c must be positive and the penalty l1 or l2")

    def fit(self, training: TrainingSet) -> LogisticRegressionModel:
        """Fit by distributed L-BFGS. MLlib averages the loss, so the penalty is scaled to match."""
        return LogisticRegression(
            **CLASSIFIER_COLUMNS,
            weightCol=FREQUENCY_COLUMN,
            family="binomial",
            regParam=1 / (self.c * training.size),
            elasticNetParam=_ELASTIC_NET_PARAMS[self.penalty],
            standardization=False,
            tol=self.tol,
            maxIter=self.max_iterations,
        ).fit(training.gradient_rows())


def build_comparison_logistic(c: float, penalty: str = "l2") -> LogisticLearner:
    """Build a learner with the stopping criteria used to compare feature sets and penalties."""
    return LogisticLearner(c, penalty, tol=7e-4, max_iterations=1500)


def feature_weights(
    training: TrainingSet, model: LogisticRegressionModel, top_n_negative: int = 10
) -> DataFrame:
    """Return coefficients by feature, with ``importance`` (0-100) and the most negative ranked."""
    weights = list(
        zip(model.coefficients.toArray().tolist(), training.encoding.names())
    )
    max_abs = max(abs(weight) for weight, _ in weights)
    negative_features = [name for weight, name in sorted(weights) if weight < 0][
        :top_n_negative
    ]
    ranks = {name: rank for rank, name in enumerate(negative_features, start=1)}
    rows = [
        (
            name,
            weight,
            100 * (abs(weight) / max_abs) if max_abs else None,
            ranks.get(name),
        )
        for weight, name in weights
    ]
    return create_local_df(
        training.rows.sparkSession,
        "feature string, weight double, importance double, negative_rank int",
        [("intercept", model.intercept, None, None), *rows],
    )
