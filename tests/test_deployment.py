"""Tests for backtesting the production model and scoring with a saved model."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from lapsewise.features.tables import (
    COMPACT_FEATURES,
    compact_features,
    monthly_snapshots,
)
from lapsewise.periods import DateRange, Month, StudyConfig, date_code, month_after
from lapsewise.plans.labels.jobs import label_by_window
from lapsewise.plans.scoring import jobs
from lapsewise.plans.training.backtest import backtest_churn_model
from lapsewise.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    collect_by_user,
    compute_confusion_metrics,
    pairwise_auc,
    collect_records,
)

INPUTS = ("members", "payments", "user_logs")


@pytest.mark.parametrize(
    "span, following",
    [
        ("2017-02", "2017-03-01..2017-03-31"),
        ("2017-01-05..2017-01-14", "2017-01-15..2017-02-14"),
        ("2017-01-01..2017-01-30", "2017-01-31..2017-02-28"),
    ],
)
def test_grace_period_lasts_one_month_after_target_period(span, following):
    assert str(month_after(DateRange.parse(span))) == following


def test_monthly_snapshots_match_point_in_time_features(spark, small_dir):
    members, payments, logs = read_tables(spark, small_dir, *INPUTS)
    months = [Month(2017, 1), Month(2016, 10)]
    expected = []
    for month in months:
        first_day = date_code(month.first_day)
        prior_payments = payments.where(f"transaction_date < {first_day}")
        prior_logs = logs.where(f"log_date < {first_day}")
        labels = collect_by_user(
            label_by_window(spark, small_dir, target_month=month), "is_churn"
        )
        expected += [
            {**row, "target_month": month.first_day, "is_churn": labels[row["msno"]]}
            for row in collect_records(
                compact_features(
                    members, prior_payments, prior_logs, StudyConfig(month)
                )
            )
        ]
    assert_same_rows(monthly_snapshots(members, payments, logs, months), expected)


def test_backtest_scores_users_and_reports_metrics_per_month(
    spark, large_dir, out, report
):
    rows = collect_records(backtest_churn_model(spark, large_dir, str(out)))
    for month in Month(2016, 12).through(Month(2017, 2)):
        month_rows = [row for row in rows if row["target_month"] == month.first_day]
        metrics = report()["metrics"][str(month)]
        assert {row["train_month"] for row in month_rows} == {(month + -2).first_day}
        assert (
            metrics["auc"] == pytest.approx(pairwise_auc(month_rows))
            and metrics["auc"] >= 0.6
        )
        assert compute_confusion_metrics(month_rows).items() <= metrics.items()


def test_saved_model_scores_later_months_and_stored_tables(spark, small_dir, out):
    scores = pd.DataFrame(
        collect_records(jobs.score_with_saved_model(spark, small_dir, None, str(out)))
    )
    members, payments, logs = read_tables(spark, small_dir, *INPUTS)
    later_payments, later_logs = read_tables(
        spark, small_dir, "payments_v2", "user_logs_v2"
    )
    february_df = compact_features(members, payments, logs)
    april_df = compact_features(
        members,
        payments.union(later_payments),
        logs.union(later_logs),
        StudyConfig(Month(2017, 4)),
    )
    users = pd.concat(
        pd.DataFrame(collect_records(df)).assign(target_month=date(2017, month, 1))
        for month, df in [(2, february_df), (4, april_df)]
    )
    matched = users.merge(scores)
    assert (
        len(matched) == len(users) == len(scores) and scores.target_month.nunique() == 2
    )

    # Log odds cannot be recovered from probabilities that have rounded to 0 or 1.
    matched = matched[matched.probability.between(1e-6, 1 - 1e-6)]
    features = matched[list(COMPACT_FEATURES)]
    design_matrix = pd.get_dummies(features, columns=["city"]).fillna(0).astype(float)
    log_odds = np.log(matched.probability / (1 - matched.probability))
    weights, *_ = np.linalg.lstsq(design_matrix, log_odds)
    assert np.allclose(design_matrix @ weights, log_odds, atol=1e-6)

    model_dir = f"{out}/training/model"
    february_scores = scores[scores.target_month == date(2017, 2, 1)]
    reordered_df = february_df.select(*reversed(COMPACT_FEATURES), "msno")
    reordered_df.toDF(*[f"x{n}" for n in range(60)], "msno").write.parquet(
        f"{out}/features"
    )
    scores_by_position = jobs.score_feature_table(
        spark, str(out), model_dir, positions=range(59, -1, -1)
    )
    scores_by_name = dict(zip(february_scores.msno, february_scores.probability))
    assert collect_by_user(scores_by_position, "probability") == pytest.approx(
        scores_by_name
    )

    february_df.drop("sum_num_50").write.parquet(f"{out}/incomplete")
    with pytest.raises(ValueError, match="lacks the model's features sum_num_50"):
        jobs.score_feature_table(spark, str(out), model_dir, table="incomplete")
