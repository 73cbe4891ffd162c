"""Unregularised logistic regression with standard errors, for explaining churn.

MLlib's GLM reports no standard errors when the design matrix is singular, which a single small
category without churners can cause. This module therefore implements Newton's method directly: in
each iteration, every task sums the deviance, score and Fisher information of its partition, and
Spark aggregates those small arrays.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.execution import checkpoint, create_local_df
from lapsewise.functions.arrays import to_double_array, dot
from lapsewise.functions.numbers import sigmoid
from lapsewise.operators.scaling import fit_moments

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "intercept"
MAX_STEPS = 25
MAX_TERMS = 1000
# The fit stops once a step is expected to lower the deviance by less than this.
_DEVIANCE_TOLERANCE = 1e-6
# A coefficient whose final Newton step exceeds this is reported as diverging.
_DIVERGENCE_THRESHOLD = 0.1
_COLLINEARITY_TOLERANCE = 1e-10


class _IterationStats(NamedTuple):
    users: int
    deviance: float
    score: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class GlmFit:
    """Estimates and standard errors by term, and the terms that have no unique finite estimate."""

    estimates: dict[str, float]
    std_errors: dict[str, float]
    collinear: list[str]
    diverging: list[str]
    converged: bool
    users: int
    deviance: float

    def predict(self, users: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` column."""
        margin = dot(_design_vector(self.estimates), self.estimates.values())
        return users.withColumn("probability", sigmoid(margin))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table with two-sided Wald p-values. Collinear terms have nulls."""
        aic = self.deviance + 2 * (len(self.estimates) + len(self.collinear))
        rows = [(term, None, None, None, None) for term in self.collinear]
        for term, estimate in self.estimates.items():
            std_error = self.std_errors[term]
            z_value = estimate / std_error if std_error else None
            p_value = math.erfc(abs(z_value) / math.sqrt(2)) if std_error else None
            rows.append((term, estimate, std_error, z_value, p_value))
        return create_local_df(
            spark,
            "term string, estimate double, std_error double, z_value double, p_value double, "
            "users bigint, deviance double, aic double",
            [(*row, self.users, self.deviance, aic) for row in rows],
        )


def _design_vector(terms: Iterable[str]) -> Column:
    return to_double_array(lit(1) if term == INTERCEPT else term for term in terms)


def _partial_sums(weights: np.ndarray, batches: Iterator[pa.RecordBatch]):
    num_terms = len(weights)
    sums = np.zeros(2 + num_terms + num_terms * num_terms)
    for batch in batches:
        design = np.asarray(batch["design"].flatten()).reshape(-1, num_terms)
        sign = 2.0 * np.asarray(batch["is_churn"]) - 1
        loss = np.logaddexp(0, -sign * (design @ weights))
        error = -np.expm1(-loss)
        information = (design.T * (error * np.exp(-loss))) @ design
        sums += np.r_[
            len(design), 2 * loss.sum(), design.T @ (sign * error), information.ravel()
        ]
    yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def _compute_newton_sums(design_df: DataFrame, weights: np.ndarray) -> _IterationStats:
    partials_df = design_df.mapInArrow(
        partial(_partial_sums, weights), "cell long, value double"
    )
    totals = partials_df.groupBy("cell").sum("value").toArrow().sort_by("cell")
    sums = totals.column(1).to_numpy()
    num_terms = len(weights)
    information = sums[2 + num_terms :].reshape(num_terms, num_terms)
    return _IterationStats(
        int(sums[0]), float(sums[1]), sums[2 : 2 + num_terms], information
    )


def _find_independent_terms(information: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that are not linear combinations of earlier terms."""
    residual = information.copy()
    independent_mask = np.zeros(len(residual), dtype=bool)
    for i in range(len(residual)):
        if residual[i, i] > _COLLINEARITY_TOLERANCE * information[i, i]:
            independent_mask[i] = True
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return independent_mask


def _covariance(information: np.ndarray, independent_mask: np.ndarray) -> np.ndarray:
    """Invert the information matrix for the independent terms, returning 0 for the others.

    Scaling the diagonal to 1 first stops a term with near-zero information from degrading the
    numerical accuracy of the others.
    """
    norms = np.sqrt(np.diag(information))
    scale = np.divide(
        1, norms, out=np.zeros_like(norms), where=independent_mask & (norms > 0)
    )
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(information * scale_matrix, rcond=1e-14, hermitian=True)
        * scale_matrix
    )


def fit_glm(
    users: DataFrame,
    features: Sequence[str],
    max_steps: int = MAX_STEPS,
    max_terms: int = MAX_TERMS,
) -> GlmFit:
    """Fit ``is_churn`` by maximum likelihood on non-null features, dropping constant ones.

    Each Newton step collects a terms-by-terms matrix to the driver, so more than ``max_terms``
    features raises ``ValueError``.
    """
    if len(features) > max_terms:
        raise ValueError(f"a GLM takes at most {max_terms} features")
    if users.isEmpty():
        raise ValueError("there are no users to train on")
    moments = fit_moments(users, ["is_churn", *features])
    terms = [INTERCEPT] + [name for name in features if moments[name].deviation > 0]
    design_df = checkpoint(
        users.select("is_churn", _design_vector(terms).alias("design"))
    )

    weights = np.zeros(len(terms))
    if 0 < (churn_rate := moments["is_churn"].mean) < 1:
        weights[0] = math.log(churn_rate / (1 - churn_rate))
    stats = _compute_newton_sums(design_df, weights)
    independent_mask = _find_independent_terms(stats.information)

    step_size, within_tolerance = 1.0, False
    for _ in range(max_steps):
        step = _covariance(stats.information, independent_mask) @ stats.score
        within_tolerance = bool(step @ stats.score < _DEVIANCE_TOLERANCE)
        trial_stats = _compute_newton_sums(design_df, weights + step_size * step)
        if trial_stats.deviance > stats.deviance * (1 + 1e-9) + _DEVIANCE_TOLERANCE:
            step_size /= 2
            continue
        weights, stats, step_size = weights + step_size * step, trial_stats, 1.0
        if within_tolerance:
            break

    std_errors = np.sqrt(
        np.abs(np.diag(_covariance(stats.information, independent_mask)))
    )
    diverging = [
        term for term, delta in zip(terms, step) if abs(delta) > _DIVERGENCE_THRESHOLD
    ]
    return GlmFit(
        estimates={
            terms[i]: float(weights[i]) for i in np.flatnonzero(independent_mask)
        },
        std_errors={
            terms[i]: float(std_errors[i]) for i in np.flatnonzero(independent_mask)
        },
        collinear=[terms[i] for i in np.flatnonzero(~independent_mask)],
        diverging=diverging,
        converged=within_tolerance and not diverging,
        users=stats.users,
        deviance=stats.deviance,
    )
