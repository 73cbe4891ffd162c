"""Scheduled retraining pipeline, from raw tables to a published model and its predictions.

Output directory layout::

    runs/<run id>/   one version per completed stage: features, tuning, training, scoring
    models/          one version per published model; earlier versions are retained

Each stage reads only the persisted output of earlier stages, so a resumed run follows the same
code path as an uninterrupted one.
"""

import re
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.features.tables import compact_features
from lapsewise.models.logistic import LogisticLearner
from lapsewise.models.training import (
    TrainingSet,
    build_holdout_set,
    oversampled_training_set,
    predict,
)
from lapsewise.models.tuning import Fold, LogisticSearch, best_position, run_trials
from lapsewise.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    VAL,
    filter_splits,
    split_by_weight,
)
from lapsewise.periods import FIRST_LOG_CUTOFF, TARGET_MONTH, Span, StudyConfig
from lapsewise.sources.outputs import JobOutput, write_table
from lapsewise.sources.tables import read_tables
from lapsewise.sources.versions import VersionStore


@dataclass(frozen=True)
class RunSettings:
    """All settings that determine a run's results."""

    data_dir: str
    study: StudyConfig
    trials: int
    seed: int

    def as_text(self) -> dict[str, str]:
        return {name: str(value) for name, value in vars(self).items()}


class RetrainingRun:
    """The stages of a retraining run. Each writes to the given path and returns its metadata."""

    def __init__(
        self, spark: SparkSession, output: JobOutput, run_id: str, settings: RunSettings
    ) -> None:
        if not re.fullmatch(r"\w[\w.-]*", run_id, re.ASCII):
            raise ValueError(
                "a run id consists of letters, digits, dots, dashes and underscores"
            )
        self._spark = spark
        self._settings = settings
        self._models = VersionStore(spark, output.path("models"))
        self.stages = VersionStore(spark, output.path(f"runs/{run_id}"))
        self.model_version = f"churn-{run_id}"

    @cached_property
    def _users(self) -> DataFrame:
        return self._spark.read.parquet(self.stages.find("features").path)

    @cached_property
    def _training(self) -> TrainingSet:
        return oversampled_training_set(
            filter_splits(self._users, TRAIN), self._settings.seed
        )

    def build_features(self, path: str) -> dict[str, Any]:
        """Write the feature table, partitioned into train, val and test splits."""
        settings = self._settings
        inputs = read_tables(
            self._spark, settings.data_dir, "members", "payments", "user_logs"
        )
        features = compact_features(*inputs, settings.study)
        if write_table(
            split_by_weight(features, seed=settings.seed), path, ["split"]
        ).isEmpty():
            raise ValueError(
                f"no established user's plan expires in {settings.study.target}"
            )
        return settings.as_text()

    def tune(self, _path: str) -> dict[str, Any]:
        """Fit each hyperparameter candidate on the training split and record its validation F1."""
        search = LogisticSearch(trials=self._settings.trials)
        candidates = search.draw(self._settings.seed)
        holdout = Fold(
            self._training,
            build_holdout_set(self._training, filter_splits(self._users, VAL)),
        )
        results = run_trials(candidates, [holdout], search.trials_at_once)
        scores = [metrics["f1"] for (metrics,) in results]
        return {
            "trials": [
                {**asdict(learner), "f1": f1} for learner, f1 in zip(candidates, scores)
            ],
            "best": asdict(candidates[best_position(scores)]),
        }

    def train(self, _path: str) -> dict[str, Any]:
        """Fit and publish a model with the best hyperparameters, unless already published."""
        best_params = self.stages.find("tuning").details["best"]

        def fit_and_save(path: str) -> dict[str, Any]:
            self._training.pipeline(
                LogisticLearner(**best_params).fit(self._training)
            ).save(path)
            return best_params

        return {
            "model_version": self._models.publish_once(
                self.model_version, fit_and_save
            ).label
        }

    def score(self, path: str) -> None:
        """Load the published model and score every user."""
        published = self._models.find(self.model_version)
        predict(PipelineModel.load(published.path), self._users).select(
            "msno",
            "is_churn",
            "split",
            lit(published.label).alias("model_version"),
            lit(published.details["c"]).alias("c"),
            "probability",
            "prediction",
        ).write.parquet(path)

    def finish(self) -> DataFrame:
        """Run any incomplete stages and return the predictions."""
        original_settings = self.stages.publish_once(
            "features", self.build_features
        ).details
        if original_settings != self._settings.as_text():
            raise ValueError(
                f"this run id was started with other settings: {original_settings}"
            )
        self.stages.publish_once("tuning", self.tune)
        self.stages.publish_once("training", self.train)
        return self._spark.read.parquet(
            self.stages.publish_once("scoring", self.score).path
        )


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    target_month: Span = TARGET_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    feature_cutoff: date | None = None,
    trials: int = 2,
    seed: int = DEFAULT_SEED,
    grace_month: Span | None = None,
) -> DataFrame:
    """Build features, tune, train, publish a model version and score with it; safe to restart.

    The run id defaults to the target month. The report lists each stage's duration in seconds.
    """
    output = JobOutput(spark, output_dir, "retrain_and_publish")
    study = StudyConfig(target_month, first_log_cutoff, feature_cutoff, grace_month)
    settings = RunSettings(data_dir, study, trials, seed)
    run = RetrainingRun(spark, output, run_id or str(target_month), settings)
    predictions = run.finish()
    stages = reversed(list(run.stages.newest_first()))
    output.report(
        model_version=run.model_version,
        stage_seconds={stage.label: stage.seconds for stage in stages},
    )
    return predictions
