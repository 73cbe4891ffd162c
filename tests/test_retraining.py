"""Tests for the resumable retraining pipeline."""

import pytest

from lapsewise.periods import Month
from lapsewise.plans.training.retraining import RetrainingRun, retrain_and_publish
from lapsewise.sources.versions import VersionStore
from tests.helpers import (
    assert_same_rows,
    pairwise_auc,
    filter_by_split,
    collect_records,
)

STAGES = {
    "features": "build_features",
    "tuning": "tune",
    "training": "train",
    "scoring": "score",
}


def list_version_labels(spark, store_dir) -> list[str]:
    return [
        version.label for version in VersionStore(spark, str(store_dir)).newest_first()
    ][::-1]


def test_publishes_best_trial_and_scores_all_users(spark, large_dir, out, report):
    rows = collect_records(retrain_and_publish(spark, large_dir, str(out), "spring"))
    assert pairwise_auc(filter_by_split(rows, "val", "test")) >= 0.55

    trials = (
        VersionStore(spark, str(out / "runs/spring")).find("tuning").details["trials"]
    )
    best_trial = max(trials, key=lambda trial: trial["f1"])
    assert len(trials) == 2
    assert {(row["model_version"], row["c"]) for row in rows} == {
        ("churn-spring", best_trial["c"])
    }
    assert list(report()["stage_seconds"]) == list(STAGES)


def test_run_resumed_at_each_stage_matches_uninterrupted_run(
    spark, small_dir, out, monkeypatch
):
    def interrupt_after(stage):
        def run_and_interrupt(run: RetrainingRun, path: str) -> None:
            stage(run, path)
            raise InterruptedError

        return run_and_interrupt

    for num_completed, method in enumerate(STAGES.values()):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                RetrainingRun, method, interrupt_after(getattr(RetrainingRun, method))
            )
            retrain_and_publish(spark, small_dir, str(out))
        assert (
            list_version_labels(spark, out / "runs/2017-02")
            == list(STAGES)[:num_completed]
        )

    expected = collect_records(retrain_and_publish(spark, small_dir))
    for _ in range(2):
        assert_same_rows(retrain_and_publish(spark, small_dir, str(out)), expected)
    assert list_version_labels(spark, out / "runs/2017-02") == list(STAGES)
    assert list_version_labels(spark, out / "models") == ["churn-2017-02"]


def test_runs_can_share_output_dir_but_not_run_id(spark, small_dir, out):
    retrain_and_publish(
        spark, small_dir, str(out), target_month=Month(2017, 1), trials=1
    )
    with pytest.raises(ValueError, match="other settings"):
        retrain_and_publish(spark, small_dir, str(out), run_id="2017-01", trials=1)
    retrain_and_publish(spark, small_dir, str(out), trials=1)
    assert list_version_labels(spark, out / "models") == [
        "churn-2017-01",
        "churn-2017-02",
    ]


def test_month_without_users_fails_before_any_stage_completes(spark, small_dir, out):
    with pytest.raises(ValueError, match="expires in 1990-01"):
        retrain_and_publish(spark, small_dir, str(out), target_month=Month(1990, 1))
    assert list_version_labels(spark, out / "runs/1990-01") == []


def test_rejects_path_traversal_in_run_id(spark, small_dir, out):
    with pytest.raises(ValueError, match="run id"):
        retrain_and_publish(spark, small_dir, str(out), run_id="../elsewhere")
