"""Exact binomial proportion confidence intervals (Clopper and Pearson, 1934).

Spark has no beta distribution, so the bounds are computed in an Arrow UDF. The UDF only runs on
aggregated rows, one per category.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lapsewise.functions.columns import ColumnOrName

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOG_ODDS_RANGE = 60.0
_BISECTIONS = 56
_MAX_FRACTION_TERMS = 100_000


def _beta_lower_tail(x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray):
    """Evaluate the Beta(a, b) CDF by continued fraction, which converges quickly below the mean."""
    numerator = np.ones_like(x)
    denominator = 1 / (1 - (a + b) * x / (a + 1))
    fraction = denominator.copy()
    for m in range(1, _MAX_FRACTION_TERMS):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        prev_fraction = fraction
        for term in (even, odd):
            numerator = 1 + term / numerator
            denominator = 1 / (1 + term * denominator)
            fraction = fraction * numerator * denominator
        if np.allclose(fraction, prev_fraction, rtol=1e-13, atol=0):
            break
    return np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) * fraction / a


def lower_bound(
    successes: np.ndarray, trials: np.ndarray, tail_prob: float
) -> np.ndarray:
    """Return the lower confidence bound: the rate where ``P(X >= successes) = tail_prob``."""
    a = np.maximum(successes, 1).astype(float)
    b = np.maximum(trials, 1) - a + 1
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    # Bisect in log-odds space so rates near 0 and near 1 have the same relative precision.
    high = np.log(a / b)
    low = high - _LOG_ODDS_RANGE
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_too_low = (
            _beta_lower_tail(1 / (1 + np.exp(-mid)), a, b, log_beta) < tail_prob
        )
        low = np.where(is_too_low, mid, low)
        high = np.where(is_too_low, high, mid)
    return np.where(successes > 0, 1 / (1 + np.exp(-low)), 0.0)


def exact_interval(
    successes: ColumnOrName, trials: ColumnOrName, level: float = 0.95
) -> Column:
    """Return the two-sided interval as a ``(lower, upper)`` struct. Counts must be non-null."""
    if not 0.5 <= level < 1:
        raise ValueError("the confidence level must be at least 0.5 and below 1")
    tail_prob = (1 - level) / 2

    @arrow_udf("lower double, upper double")
    def bounds(success_counts: pa.Array, trial_counts: pa.Array) -> pa.Array:
        k = np.asarray(success_counts)
        n = np.asarray(trial_counts)
        lower, failure_lower = np.split(
            lower_bound(np.r_[k, n - k], np.r_[n, n], tail_prob), 2
        )
        return pa.StructArray.from_arrays(
            [lower, 1 - failure_lower], ["lower", "upper"]
        )

    return bounds(successes, trials)
