"""A feed-forward neural network over activity sequences.

MLlib has no recurrent layers, so temporal pooling is used instead: a sequence is averaged over
windows that double in length going back from its last step. This yields a few dozen features that
capture recent activity at high resolution and older activity as a baseline.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    col,
    lit,
    log1p,
    zip_with,
)

from lapsewise.models.encoding import FeatureSet
from lapsewise.models.training import CLASSIFIER_COLUMNS, TrainingSet, predict
from lapsewise.operators.metrics import log_loss
from lapsewise.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    VAL,
    filter_splits,
    split_by_weight,
)

INITIAL_ITERATIONS = 5
VALIDATION_FRACTION = 0.2
# With many users a small network barely overfits, so validation loss keeps decreasing slowly for
# thousands of iterations. Stop once the mean improvement per iteration falls below this.
MIN_IMPROVEMENT = 1e-4
# Ignore MIN_IMPROVEMENT up to this many iterations, as slow progress may be an initial plateau.
WARMUP_ITERATIONS = 100


@dataclass(frozen=True)
class VectorInput:
    """A column of fixed-length arrays whose values need no further scaling."""

    column: str
    width: int

    def names(self) -> list[str]:
        """Return the names of the columns that ``unpack`` adds."""
        return [f"{self.column}_{i}" for i in range(self.width)]

    def unpack(self, users: DataFrame) -> DataFrame:
        """Add one column per array element."""
        vector = col(self.column)
        return users.withColumns(
            {name: vector[i] for i, name in enumerate(self.names())}
        )


@dataclass(frozen=True)
class SequenceInput:
    """An array column of shape (steps, channels), log-transformed before pooling if ``is_raw``."""

    column: str
    steps: int
    channels: int
    shortest_window: int = 1
    is_raw: bool = False

    def windows(self) -> list[tuple[int, int]]:
        """Return the zero-based start index and length of each window, most recent first."""
        windows = []
        end = self.steps
        length = self.shortest_window
        while end > 0:
            length = min(length, end)
            end -= length
            windows.append((end, length))
            length *= 2
        return windows

    def _pooled(self) -> list[VectorInput]:
        return [
            VectorInput(f"{self.column}_{first}", self.channels)
            for first, _ in self.windows()
        ]

    def _channel_means(self, first: int, length: int) -> Column:
        def update_mean(mean: Column, value: Column) -> Column:
            return mean + (log1p(value) if self.is_raw else value) / length

        # Most steps are all zeros and contribute nothing to the means, so skip them.
        zeros = array_repeat(lit(0.0), self.channels)
        active_steps = array_remove(F.slice(self.column, first + 1, length), zeros)
        return aggregate(
            active_steps, zeros, lambda acc, x: zip_with(acc, x, update_mean)
        )

    def names(self) -> list[str]:
        """Return the names of the columns that ``unpack`` adds."""
        return [name for window in self._pooled() for name in window.names()]

    def unpack(self, users: DataFrame) -> DataFrame:
        """Add one column per window and channel, holding the channel's mean over that window."""
        for pooled, window in zip(self._pooled(), self.windows()):
            users = pooled.unpack(
                users.withColumn(pooled.column, self._channel_means(*window))
            )
        return users


NetworkInput = SequenceInput | VectorInput


class PoolingTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that converts sequences and vectors into scalar feature columns."""

    sequences = Param(Params._dummy(), "sequences", "the fields of each sequence input")
    vectors = Param(Params._dummy(), "vectors", "the fields of each vector input")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for fields in self.getOrDefault(self.sequences):
            dataset = SequenceInput(*fields).unpack(dataset)
        for fields in self.getOrDefault(self.vectors):
            dataset = VectorInput(*fields).unpack(dataset)
        return dataset


def build_pooling_stage(
    inputs: Sequence[NetworkInput],
) -> tuple[PoolingTransformer, FeatureSet]:
    """Build the pooling stage for ``inputs`` and the feature set that encodes its output."""
    sequences = [spec for spec in inputs if isinstance(spec, SequenceInput)]
    vectors = [spec for spec in inputs if isinstance(spec, VectorInput)]
    stage = PoolingTransformer()
    stage.set(stage.sequences, list(map(astuple, sequences)))
    stage.set(stage.vectors, list(map(astuple, vectors)))
    features = FeatureSet(
        scaled=tuple(name for spec in sequences for name in spec.names()),
        unscaled=tuple(name for spec in vectors for name in spec.names()),
    )
    return stage, features


@dataclass(frozen=True)
class MlpLearner:
    """Multilayer perceptron with sigmoid layers of the ``hidden`` sizes, trained on log loss.

    Early stopping provides the regularisation. Unless ``iterations`` is set, the iteration limit is
    doubled until the loss on a 20% validation split of the training users stops improving enough.
    """

    hidden: Sequence[int] = (8,)
    iterations: int | None = None
    seed: int = DEFAULT_SEED

    def _fit(
        self, training: TrainingSet, rows: DataFrame, iterations: int
    ) -> MultilayerPerceptronClassificationModel:
        return MultilayerPerceptronClassifier(
            **CLASSIFIER_COLUMNS,
            layers=[len(training.encoding.names()), *self.hidden, 2],
            maxIter=iterations,
            seed=self.seed,
        ).fit(rows)

    def _best_budget(self, training: TrainingSet) -> int:
        split_weights = {TRAIN: 1 - VALIDATION_FRACTION, VAL: VALIDATION_FRACTION}
        users = split_by_weight(training.gradient_rows(), split_weights, self.seed)
        train_df = filter_splits(users, TRAIN)
        val_df = filter_splits(users, VAL)
        if train_df.isEmpty() or val_df.isEmpty():
            return INITIAL_ITERATIONS
        best_iter = INITIAL_ITERATIONS
        best_loss = math.inf
        n_iter = INITIAL_ITERATIONS
        while True:
            scored_df = predict(self._fit(training, train_df, n_iter), val_df)
            loss = round(log_loss(scored_df).first().log_loss, 6)
            min_delta = (
                MIN_IMPROVEMENT * (n_iter - best_iter)
                if n_iter > WARMUP_ITERATIONS
                else 0
            )
            if not loss < best_loss - min_delta:
                return best_iter
            best_iter = n_iter
            best_loss = loss
            n_iter = 2 * n_iter

    def fit(self, training: TrainingSet) -> MultilayerPerceptronClassificationModel:
        """Fit by distributed L-BFGS. With a fixed seed, runs follow the same optimisation path."""
        iterations = self.iterations or self._best_budget(training)
        return self._fit(training, training.gradient_rows(), iterations)
