"""Batch scoring jobs for models trained by this project or externally."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.features.listening import recent_history
from lapsewise.features.sequences import weekly_sequences
from lapsewise.features.tables import COMPACT_FEATURES, compact_features
from lapsewise.models import recurrent
from lapsewise.models.linear import MAX_TERMS, load_linear_model
from lapsewise.models.training import predict
from lapsewise.operators.reshape import select_by_position
from lapsewise.periods import (
    FIRST_LOG_CUTOFF,
    LISTENING_WEEKS,
    TARGET_MONTH,
    Span,
    StudyConfig,
)
from lapsewise.plans.training.jobs import train_churn_model
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.schemas import METRICS
from lapsewise.sources.tables import (
    LOG_RELEASES,
    PAYMENT_RELEASES,
    read_release,
    read_releases,
    read_table,
    read_tables,
)

# The second data releases run through the month after the target month.
SCORING_MONTH = TARGET_MONTH + 2


def batch_score_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_table: str = "linear_weights",
    target_month: Span = TARGET_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    feature_cutoff: date | None = None,
    max_weights: int = MAX_TERMS,
) -> DataFrame:
    """Score users expiring in the target month with a linear model loaded from a weights table.

    Each weight in ``weights_table`` refers to a column of ``churn_feature_table``, a city as
    ``city_N``, or the ``intercept``. The report lists weights with no matching feature.
    """
    output = JobOutput(spark, output_dir, "batch_score_users")
    inputs = read_tables(spark, data_dir, "members", "payments", "user_logs")
    users = compact_features(
        *inputs, StudyConfig(target_month, first_log_cutoff, feature_cutoff)
    )
    weights = read_release(spark, data_dir, weights_table, like="linear_weights")
    model = load_linear_model(weights, users.columns, max_weights)
    predictions = output.table(model.score(users), "predictions")
    output.report(unmatched_weights=model.unmatched)
    return predictions


def score_expiring_users(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    target_month: Span = TARGET_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    feature_cutoff: date | None = None,
    payment_releases: Sequence[str] = ("payments",),
    log_releases: Sequence[str] = ("user_logs",),
) -> DataFrame:
    """Score users expiring in the target month with a saved production model.

    Runs inference only, so labels are not required. A model trained with a ``feature_cutoff``
    needs the equivalent cutoff for this month. The output includes three features to help
    interpret the scores.
    """
    users = compact_features(
        read_table(spark, data_dir, "members"),
        read_releases(spark, data_dir, payment_releases, like="payments"),
        read_releases(spark, data_dir, log_releases, like="user_logs"),
        StudyConfig(target_month, first_log_cutoff, feature_cutoff),
    )
    predictions = predict(PipelineModel.load(model_dir), users.drop("is_churn")).select(
        lit(target_month.first_day).alias("target_month"),
        "msno",
        col("registration_length").cast("long"),
        "feature_discount_mean",
        "sum_num_unq",
        "probability",
        "prediction",
    )
    return JobOutput(spark, output_dir, "score_expiring_users").table(
        predictions, "predictions"
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    target_month: Span = TARGET_MONTH,
    coming_month: Span = SCORING_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
) -> DataFrame:
    """Score users in both ``target_month`` and ``coming_month`` with the same saved model.

    Features for ``coming_month`` also use the later payment and log releases. If ``model_dir`` is
    not set, a model is first trained on the target month and saved.
    """
    output = JobOutput(spark, output_dir, "score_with_saved_model")
    cutoff_kwargs = {"first_log_cutoff": first_log_cutoff}
    if model_dir is None:
        training_dir = output.path("training")
        train_churn_model(
            spark, data_dir, training_dir, target_month=target_month, **cutoff_kwargs
        )
        model_dir = f"{training_dir}/model"

    def score_month(month: Span, **releases: Sequence[str]) -> DataFrame:
        month_dir = output.path(str(month))
        return score_expiring_users(
            spark, data_dir, model_dir, month_dir, month, **cutoff_kwargs, **releases
        )

    coming_predictions = score_month(
        coming_month, payment_releases=PAYMENT_RELEASES, log_releases=LOG_RELEASES
    )
    return score_month(target_month).union(coming_predictions)


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    table: str = "features",
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Score a stored feature table, such as ``churn_feature_table`` output, with a saved model.

    Feature columns are resolved by name, or by zero-based ``positions`` given in the feature order
    of ``churn_feature_table``. The job fails if a feature is missing.
    """
    users = spark.read.parquet(f"{data_dir}/{table}")
    if positions is not None:
        feature_positions = dict(zip(COMPACT_FEATURES, positions))
        users = select_by_position(
            users, {"msno": users.columns.index("msno"), **feature_positions}
        )
    predictions = predict(PipelineModel.load(model_dir), users)
    output = JobOutput(spark, output_dir, "score_feature_table")
    return output.table(
        predictions.select("msno", "probability", "prediction"), "predictions"
    )


def score_sequences(
    spark: SparkSession, data_dir: str, weights_table: str = "network_weights"
) -> DataFrame:
    """Score each member's weekly listening sequence with an LSTM trained outside Spark.

    The five weight matrices are loaded from ``weights_table`` and their shapes validated first.
    """
    weights = read_release(spark, data_dir, weights_table, like="network_weights")
    network = recurrent.load_lstm(weights, channels=len(METRICS))
    sequences = weekly_sequences(*read_tables(spark, data_dir, "user_logs", "members"))
    return recurrent.score_sequences(
        sequences, network, LISTENING_WEEKS.length, len(METRICS)
    )


def classify_histories(
    spark: SparkSession,
    data_dir: str,
    weights_table: str,
    length: int = recurrent.HISTORY_LENGTH,
    songs_per_token: int = recurrent.TOKEN_WIDTH,
) -> DataFrame:
    """Classify users from their most recent active days with a network trained outside Spark.

    ``weights_table`` contains an ``embedding``, the three matrices of an LSTM layer, and an
    ``output_kernel`` with one column per class.
    """
    weights = read_release(spark, data_dir, weights_table, like="network_weights")
    histories = recent_history(
        read_table(spark, data_dir, "user_logs"), "num_unq", length
    )
    network = recurrent.load_token_classifier(weights)
    return recurrent.classify_histories(histories, network, length, songs_per_token)
