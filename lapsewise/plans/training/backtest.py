"""Walk-forward monthly backtesting of the production model."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.execution import run_concurrently, create_local_df
from lapsewise.features.tables import monthly_snapshots
from lapsewise.models.logistic import LogisticLearner
from lapsewise.models.training import oversampled_training_set, predict
from lapsewise.models.tuning import (
    LogisticSearch,
    best_position,
    make_folds,
    run_trials,
)
from lapsewise.operators.metrics import binary_metrics, roc_auc
from lapsewise.operators.reshape import union_by_name
from lapsewise.operators.sampling import DEFAULT_SEED
from lapsewise.periods import FIRST_LOG_CUTOFF, TARGET_MONTH, Month
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_tables

BACKTEST_MONTHS = Month(2016, 12).through(TARGET_MONTH)

# A month's labels are only available once the following grace month has ended.
_TRAIN_MONTH_OFFSET = -2

_SCORES_SCHEMA = (
    "target_month date, msno string, train_month date, is_churn int, "
    "feature_discount_mean double, sum_num_unq bigint, probability double, prediction int"
)


def _tune_logistic(
    train: DataFrame, search: LogisticSearch, seed: int
) -> LogisticLearner:
    folds = make_folds(
        train, partial(oversampled_training_set, seed=seed), search.folds, seed
    )
    candidates = search.draw(seed)
    trials = run_trials(candidates, folds, search.trials_at_once)
    return candidates[
        best_position([fmean(metrics["f1"] for metrics in trial) for trial in trials])
    ]


def backtest_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_months: Sequence[Month] = BACKTEST_MONTHS,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    c: float = 1.0,
    tol: float = 1e-4,
    search: LogisticSearch | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest the production model by simulating monthly retraining and scoring.

    Each month's users are scored on point-in-time features as of its first day. The model is
    trained on the snapshot from two months earlier, the latest with complete labels. If ``search``
    is set, ``c`` and ``tol`` are tuned by cross-validation on that snapshot. The report contains
    precision, recall, F1 and ROC AUC per month.
    """
    output = JobOutput(spark, output_dir, "backtest_churn_model")
    train_months = {month: month + _TRAIN_MONTH_OFFSET for month in target_months}
    inputs = read_tables(spark, data_dir, "members", "payments", "user_logs")
    months = [*target_months, *train_months.values()]
    snapshots = monthly_snapshots(*inputs, months, first_log_cutoff)
    snapshots = output.table(snapshots, "snapshots", ["target_month"])
    empty_df = create_local_df(spark, _SCORES_SCHEMA, [])

    def backtest_month(month: Month, train_month: Month) -> DataFrame:
        users = snapshots.filter(col("target_month") == month.first_day)
        train_df = snapshots.filter(col("target_month") == train_month.first_day)
        if users.isEmpty():
            return empty_df
        learner = (
            LogisticLearner(c=c, tol=tol)
            if search is None
            else _tune_logistic(train_df, search, seed)
        )
        training_set = oversampled_training_set(train_df, seed)
        users = users.withColumn("train_month", lit(train_month.first_day))
        return predict(training_set.pipeline(learner.fit(training_set)), users).select(
            empty_df.columns
        )

    monthly_predictions = run_concurrently(
        spark, [partial(backtest_month, *pair) for pair in train_months.items()]
    )
    predictions = output.table(union_by_name(monthly_predictions), "predictions")
    group_keys = ["target_month"]
    metrics = (
        binary_metrics(predictions, group_keys)
        .join(roc_auc(predictions, group_keys), group_keys)
        .collect()
    )
    metrics.sort()
    output.report(
        metrics={str(Month.of(row.target_month)): row.asDict() for row in metrics}
    )
    return predictions
