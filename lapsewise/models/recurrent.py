"""Batch scoring with a pretrained recurrent network loaded from a table of weight matrices."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, col, transform

from lapsewise.execution import collect_bounded
from lapsewise.functions.arrays import arg_max
from lapsewise.functions.numbers import clip
from lapsewise.operators.metrics import with_prediction

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score users in fixed-size blocks. This keeps the working set in the CPU cache and makes results
# bitwise identical regardless of a user's position in the batch.
BLOCK_SIZE = 192

HISTORY_LENGTH = 10
TOKEN_WIDTH = 10

# Maps an array of shape (users, steps, channels) to one scalar or vector output per user.
Predictor = Callable[[np.ndarray], np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


@dataclass(frozen=True)
class _LstmLayer:
    """One LSTM layer with gates in the order input, forget, cell, output."""

    kernel: np.ndarray
    recurrent_kernel: np.ndarray
    bias: np.ndarray

    @property
    def units(self) -> int:
        return len(self.recurrent_kernel)

    def check_shapes(self, channels: int, **extra_shapes: tuple[int, int]) -> None:
        """Validate weight shapes against the number of input channels and ``extra_shapes``."""
        expected_shapes = {
            "kernel": (channels, 4 * self.units),
            "recurrent_kernel": (self.units, 4 * self.units),
            "bias": (1, 4 * self.units),
        }
        for name, shape in (expected_shapes | extra_shapes).items():
            if getattr(self, name).shape != shape:
                raise ValueError(
                    f"{name} has shape {getattr(self, name).shape}, not {shape}"
                )

    def final_state(self, sequences: np.ndarray) -> np.ndarray:
        """Return each user's final hidden state for input of shape (users, steps, channels)."""
        hidden = cell = np.zeros((len(sequences), self.units))
        for step in sequences.swapaxes(0, 1):
            gates = step @ self.kernel + hidden @ self.recurrent_kernel + self.bias
            input_gate, forget_gate, candidate, output_gate = np.split(gates, 4, axis=1)
            cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = _sigmoid(output_gate) * np.tanh(cell)
        return hidden


@dataclass(frozen=True)
class Lstm(_LstmLayer):
    """An LSTM layer followed by a sigmoid output unit."""

    output_kernel: np.ndarray
    output_bias: np.ndarray

    def __call__(self, sequences: np.ndarray) -> np.ndarray:
        """Return one probability per user for input of shape (users, steps, channels)."""
        hidden = self.final_state(sequences)
        return _sigmoid(
            (hidden * self.output_kernel.T).sum(axis=1) + self.output_bias.item()
        )


@dataclass(frozen=True)
class TokenClassifier(_LstmLayer):
    """Multiclass classifier with an ``embedding`` row per token, an LSTM and a softmax output."""

    embedding: np.ndarray
    output_kernel: np.ndarray

    def __call__(self, sequences: np.ndarray) -> np.ndarray:
        """Return each user's class probabilities for single-channel sequences of token IDs."""
        token_ids = sequences[..., 0].astype(int)
        logits = self.final_state(self.embedding[token_ids]) @ self.output_kernel
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def read_matrices(df: DataFrame, names: Sequence[str]) -> dict[str, np.ndarray]:
    """Read the named matrices from a ``network_weights`` table."""
    rows = collect_bounded(
        df.filter(col("tensor_name").isin(*names)), len(names), "matrices"
    )
    matrices = {}
    for row in rows:
        if len(row.cells) != row.n_rows * row.n_cols or None in row.cells:
            raise ValueError(
                f"{row.tensor_name} does not hold {row.n_rows}x{row.n_cols} numbers"
            )
        matrices[row.tensor_name] = np.reshape(row.cells, (row.n_rows, row.n_cols))
    if missing := [name for name in names if name not in matrices]:
        raise ValueError(f"the network lacks {', '.join(missing)}")
    return matrices


def load_lstm(weights_df: DataFrame, channels: int) -> Lstm:
    """Load an ``Lstm`` from a ``network_weights`` table and validate its shapes."""
    network = Lstm(**read_matrices(weights_df, [field.name for field in fields(Lstm)]))
    network.check_shapes(channels, output_kernel=(network.units, 1), output_bias=(1, 1))
    return network


def load_token_classifier(weights_df: DataFrame) -> TokenClassifier:
    """Load a ``TokenClassifier`` from a ``network_weights`` table and validate its shapes."""
    names = [field.name for field in fields(TokenClassifier)]
    network = TokenClassifier(**read_matrices(weights_df, names))
    num_classes = network.output_kernel.shape[1]
    network.check_shapes(
        network.embedding.shape[1], output_kernel=(network.units, num_classes)
    )
    return network


def _predict_outputs(network: Predictor, steps: int, channels: int) -> Column:
    """Apply the network to the ``steps`` column and return its outputs as an array column."""

    @arrow_udf("array<double>")
    def forward(batch: pa.Array) -> pa.Array:
        n_rows = len(batch)
        values = np.asarray(batch.flatten().flatten()).reshape(n_rows, steps, channels)
        padded = np.pad(values, [(0, BLOCK_SIZE - n_rows % BLOCK_SIZE), (0, 0), (0, 0)])
        blocks = padded.reshape(-1, BLOCK_SIZE, steps, channels)
        outputs = np.vstack(
            [network(block).reshape(BLOCK_SIZE, -1) for block in blocks]
        )[:n_rows]
        offsets = np.arange(n_rows + 1) * outputs.shape[1]
        return pa.ListArray.from_arrays(offsets, outputs.ravel().astype(float))

    return forward("steps")


def score_sequences(
    df: DataFrame, network: Predictor, steps: int, channels: int
) -> DataFrame:
    """Return ``msno``, ``probability`` and ``prediction`` from a single-output network."""
    scored_df = df.select(
        "msno", _predict_outputs(network, steps, channels)[0].alias("probability")
    )
    return with_prediction(scored_df)


def classify_sequences(
    df: DataFrame, network: Predictor, steps: int, channels: int
) -> DataFrame:
    """Return ``msno``, the class ``probabilities`` and their argmax as ``prediction``."""
    scored_df = df.select(
        "msno", _predict_outputs(network, steps, channels).alias("probabilities")
    )
    return scored_df.withColumn("prediction", arg_max("probabilities"))


def classify_histories(
    df: DataFrame,
    network: TokenClassifier,
    length: int = HISTORY_LENGTH,
    token_width: int = TOKEN_WIDTH,
) -> DataFrame:
    """Return ``msno``, ``probabilities`` and a 1-based ``predicted_class`` per padded ``history``.

    Each value is mapped to the token ID ``ceil(value / token_width)``. Out-of-range IDs are clipped
    to the first or last embedding row.
    """

    def tokenize(value: Column) -> Column:
        return array(clip(ceil(value / token_width), 0, len(network.embedding) - 1))

    steps = transform("history", tokenize)
    classified_df = classify_sequences(
        df.withColumn("steps", steps), network, length, 1
    )
    predicted_class = (col("prediction") + 1).alias("predicted_class")
    return classified_df.select("msno", "probabilities", predicted_class)
