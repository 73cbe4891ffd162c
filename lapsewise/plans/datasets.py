"""Per-user input datasets for the modelling jobs.

Each dataset is checkpointed because splitting, encoding and scoring read it repeatedly and must not
rescan the logs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features import sequences
from lapsewise.features.members import member_matrix
from lapsewise.features.tables import compact_features, full_features
from lapsewise.models.encoding import FeatureSet
from lapsewise.models.network import (
    NetworkInput,
    SequenceInput,
    VectorInput,
    build_pooling_stage,
)
from lapsewise.operators.sampling import balanced_split, split_by_weight
from lapsewise.periods import (
    LISTENING_DAYS,
    LISTENING_WEEKS,
    PAYMENT_MONTHS,
    StudyConfig,
)
from lapsewise.sources.schemas import METRICS
from lapsewise.sources.tables import read_table, read_tables

ALL_SOURCES = ("members", "weekly", "monthly")


def load_compact_dataset(
    spark: SparkSession, data_dir: str, study: StudyConfig, seed: int
) -> DataFrame:
    """Build the compact feature table and split it 60/20/20."""
    inputs = read_tables(spark, data_dir, "members", "payments", "user_logs")
    return checkpoint(split_by_weight(compact_features(*inputs, study), seed=seed))


def full_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the full feature table."""
    inputs = read_tables(
        spark, data_dir, "members", "payments", "user_logs", "churn_labels"
    )
    return checkpoint(full_features(*inputs))


def load_balanced_full_dataset(
    spark: SparkSession, data_dir: str, seed: int
) -> DataFrame:
    """Split the full feature table 64/16/20, with a 2:1 retained-to-churned training ratio."""
    return balanced_split(full_users(spark, data_dir), seed=seed)


def _load_network_input(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[DataFrame, NetworkInput]:
    read = partial(read_table, spark, data_dir)
    match source:
        case "members":
            matrix = member_matrix(read("members"))
            return matrix.vectors(), VectorInput("member_vector", len(matrix.names))
        case "daily":
            # Daily sequences are not scaled, so it is safe to filter out unlabelled members early.
            labelled_members = read("members").join(
                read("churn_labels"), "msno", "left_semi"
            )
            sequence_df = sequences.daily_sequences(read("user_logs"), labelled_members)
            shape = (LISTENING_DAYS.length, len(METRICS))
            return sequence_df, SequenceInput(
                "daily_steps", *shape, shortest_window=7, is_raw=True
            )
        case "weekly":
            sequence_df = sequences.weekly_sequences(read("user_logs"), read("members"))
            return sequence_df, SequenceInput(
                "weekly_steps", LISTENING_WEEKS.length, len(METRICS)
            )
        case "monthly":
            sequence_df = sequences.monthly_sequences(read("payments"), read("members"))
            shape = (PAYMENT_MONTHS.length, len(sequences.PAYMENT_CHANNELS))
            return sequence_df, SequenceInput("monthly_steps", *shape)
    raise ValueError(f"a source is members, daily, weekly or monthly, not {source!r}")


def load_network_inputs(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> tuple[DataFrame, list[NetworkInput]]:
    """Return all labelled users with a column per source (null if missing), and the input specs."""
    loaded = run_concurrently(
        spark, [partial(_load_network_input, spark, data_dir, s) for s in sources]
    )
    labels = read_table(spark, data_dir, "churn_labels")
    aligned_df = sequences.align_inputs(
        labels, {spec.column: df for df, spec in loaded}
    )
    return aligned_df, [spec for _, spec in loaded]


def _pooled(table: DataFrame, spec: NetworkInput) -> DataFrame:
    """Pool a source's feature column into a struct to avoid joining padded sequences."""
    pooling_stage, features = build_pooling_stage([spec])
    pooled_df = pooling_stage.transform(table.toDF("msno", spec.column))
    return pooled_df.select("msno", struct(*features.columns))


def load_pooled_dataset(
    spark: SparkSession, data_dir: str, sources: Sequence[str], seed: int
) -> tuple[DataFrame, Transformer, FeatureSet]:
    """Return a balanced split of the users present in every source, with pooled sequences.

    Also returns the pooling stage and the feature set that encodes its output columns.
    """
    loaded = run_concurrently(
        spark, [partial(_load_network_input, spark, data_dir, s) for s in sources]
    )
    pooling_stage, features = build_pooling_stage([spec for _, spec in loaded])
    labels = read_table(spark, data_dir, "churn_labels")
    inputs = {f"{spec.column}_pooled": _pooled(df, spec) for df, spec in loaded}
    aligned_df = sequences.align_inputs(labels, inputs, complete=True)
    pooled_df = aligned_df.select("msno", "is_churn", *[f"{name}.*" for name in inputs])
    return balanced_split(checkpoint(pooled_df), seed=seed), pooling_stage, features
