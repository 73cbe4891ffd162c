"""Shared classifier utilities: training set encoding, prediction and evaluation."""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lapsewise.execution import checkpoint
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.numbers import as_double
from lapsewise.models.encoding import COMPACT_SET, FEATURES, FeatureEncoding, FeatureSet
from lapsewise.operators.metrics import binary_metrics, with_prediction
from lapsewise.operators.sampling import oversample

CLASS_PROBABILITIES = "class_probabilities"
CLASSIFIER_COLUMNS = {
    "featuresCol": FEATURES,
    "labelCol": "is_churn",
    "probabilityCol": CLASS_PROBABILITIES,
    "predictionCol": "",
    "rawPredictionCol": "",
}

# Every training iteration is a Spark job, so tasks must be large enough to amortise scheduling.
# The partition count depends only on the data size, because MLlib seeds its RNG per partition.
CELLS_PER_TASK = 250_000
SMALL_TASKS = 256
MAX_CELLS_PER_TASK = 16_000_000
# Gradients are cheap to compute per cell, so gradient-based training needs even larger tasks.
GRADIENT_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Encoded and checkpointed training data that can be reused across classifiers."""

    encoding: FeatureEncoding
    rows: DataFrame
    size: int

    def pipeline(self, classifier: Transformer) -> PipelineModel:
        """Combine the encoding and a fitted classifier into a pipeline over raw feature columns."""
        return PipelineModel([self.encoding, classifier])

    def gradient_rows(self) -> DataFrame:
        """Coalesce to at most one partition per core, unless they would be too large to cache.

        Gradient-based training makes hundreds of passes, and every task reports to the driver on
        each one. It uses no per-partition randomness, so partitioning only affects rounding.
        """
        num_cells = self.size * len(self.encoding.names())
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(num_cores, num_cells // GRADIENT_CELLS_PER_TASK)
        return self.rows.coalesce(
            max(1, parallelism, math.ceil(num_cells / MAX_CELLS_PER_TASK))
        )


class Learner(Protocol):
    """An unfitted classifier and its hyperparameters."""

    def fit(self, training: TrainingSet) -> Transformer:
        """Return a fitted classifier that reads the encoded ``features`` column."""


def _num_partitions(cells: int) -> int:
    return max(
        1,
        min(cells // CELLS_PER_TASK, SMALL_TASKS),
        math.ceil(cells / MAX_CELLS_PER_TASK),
    )


def build_training_set(train: DataFrame, features: FeatureSet) -> TrainingSet:
    """Fit the feature encoding on ``train`` only and apply it.

    If oversampling added a ``copies`` column, it is used as the sample weight, which is equivalent
    to duplicating rows. Rows are partitioned and sorted by user ID so that training does not depend
    on input order.
    """
    weight_col = FREQUENCY_COLUMN if FREQUENCY_COLUMN in train.columns else None
    sample_weight = col(weight_col) if weight_col else lit(1)
    train = train.filter(sample_weight > 0)
    num_users, total_weight = train.select(count("*"), F.sum(sample_weight)).first()
    if not num_users:
        raise ValueError("there are no users to train on")

    encoding = features.fit(train, weight_col)
    encoded_df = (
        encoding.transform(train)
        .select(
            "msno",
            "is_churn",
            FEATURES,
            as_double(sample_weight).alias(FREQUENCY_COLUMN),
        )
        .repartition(_num_partitions(num_users * len(encoding.names())), "msno")
        .sortWithinPartitions("msno")
    )
    return TrainingSet(encoding, checkpoint(encoded_df), total_weight)


def oversampled_training_set(train: DataFrame, seed: int) -> TrainingSet:
    """Build the production training set: compact features, 1:3 churned to retained users."""
    return build_training_set(checkpoint(oversample(train, seed=seed)), COMPACT_SET)


def build_holdout_set(training: TrainingSet, users: DataFrame) -> DataFrame:
    """Apply the training encoding to holdout users and checkpoint them for repeated evaluation."""
    return checkpoint(
        training.encoding.transform(users).select("msno", "is_churn", FEATURES)
    )


def predict(model: Transformer, users: DataFrame) -> DataFrame:
    """Add the churn ``probability`` and the 0/1 ``prediction``."""
    churn_probability = vector_to_array(col(CLASS_PROBABILITIES))[1]
    scored_df = model.transform(users).withColumn("probability", churn_probability)
    return with_prediction(scored_df.select(*users.columns, "probability"))


def evaluate(model: Transformer, users: DataFrame) -> dict[str, float]:
    """Return a model's confusion matrix counts and ``binary_metrics`` on labelled users."""
    return binary_metrics(predict(model, users)).first().asDict()
