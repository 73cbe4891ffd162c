"""Jobs that evaluate each served model version against the supplied labels.

All non-null predictions for labelled users are evaluated, including duplicates. A probability above
0.5 is classified as churn.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import metrics
from lapsewise.operators.joins import attach_labels
from lapsewise.sources.tables import read_tables

_MODEL_KEYS = ["model_version"]


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    served_df, labels = read_tables(
        spark, data_dir, "served_predictions", "churn_labels"
    )
    predictions = served_df.select("msno", "probability", *_MODEL_KEYS, *extra_columns)
    return attach_labels(
        predictions.filter(predictions.probability.isNotNull()), labels
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by true and predicted label for each model version."""
    return metrics.confusion_matrix(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each model version.

    Class imbalance inflates accuracy; precision, recall and F1 are computed for the churn class. A
    metric with a zero denominator is reported as 0.
    """
    return metrics.binary_metrics(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss for each model version, penalising confident misclassifications.

    The true-class probability is clipped to [1e-15, 1 - 1e-15] to keep the loss finite.
    """
    return metrics.log_loss(_read_labelled_predictions(spark, data_dir), _MODEL_KEYS)


def smoothed_batch_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch-averaged F1 per model version, for comparison with network training logs.

    F1 is computed per request batch and then averaged. A batch with no true positives scores 0.
    """
    return metrics.smoothed_batch_f1(
        _read_labelled_predictions(spark, data_dir, "batch_id"), "batch_id", _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for each model version, to support threshold selection.

    Returns one point per distinct probability, each with the exact AUC of its curve.
    """
    return metrics.roc_curve(_read_labelled_predictions(spark, data_dir), _MODEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model version to within 0.002, without sorting the prediction log."""
    return metrics.approx_roc_auc(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )
