"""Classification metrics. Inputs have the ``is_churn`` label and the predicted ``probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    ln,
    try_divide,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.functions.columns import flag
from lapsewise.functions.numbers import as_double, clip, ratio_or_zero
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.ranking import running_totals
from lapsewise.operators.sketches import approx_quantiles

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
CHURN_THRESHOLD = 0.5
PROBABILITY_CLIP = 1e-15
F1_SMOOTHING = 1e-7

# Number of quantiles used to summarise each class. Including the sketch's own error, each CDF is
# off by at most 0.00065, which bounds the ROC AUC error at 0.0013.
_AUC_QUANTILE_POINTS = 2000


def _has_churned() -> Column:
    return col("is_churn") == 1


def _predicts_churn() -> Column:
    return col("probability") > CHURN_THRESHOLD


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the 0/1 ``prediction`` column. A probability of exactly 0.5 predicts retention."""
    return scored.withColumn("prediction", flag(_predicts_churn()))


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` per group, true label and predicted label."""
    grouped = with_prediction(scored).groupBy(*by, "is_churn", "prediction")
    return grouped.agg(count("*").alias("row_count"))


def _confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    churned = _has_churned()
    predicted = _predicts_churn()
    return scored.groupBy(*by).agg(
        count_if(churned & predicted).alias("tp"),
        count_if(~churned & predicted).alias("fp"),
        count_if(churned & ~predicted).alias("fn"),
        count_if(~churned & ~predicted).alias("tn"),
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, and churn precision, recall and F1 (0 if undefined)."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return _confusion_counts(scored, by).withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "churn_precision": ratio_or_zero(tp, tp + fp),
            "churn_recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy, clipping probabilities to avoid ``log(0)``."""
    probability = col("probability")
    true_class_prob = when(_has_churned(), probability).otherwise(1 - probability)
    loss = -ln(clip(true_class_prob, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP))
    return scored.groupBy(*by).agg(
        count("*").alias("scored_rows"), avg(loss).alias("log_loss")
    )


def smoothed_batch_f1(
    scored: DataFrame, batch_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean per-batch F1, smoothed to avoid 0/0, as logged in neural network training."""
    tp, fp, fn, _ = map(col, CONFUSION_COUNTS)
    precision = tp / (tp + fp + F1_SMOOTHING)
    recall = tp / (tp + fn + F1_SMOOTHING)
    f1 = 2 * precision * recall / (precision + recall + F1_SMOOTHING)
    return (
        _confusion_counts(scored, [*by, batch_col])
        .groupBy(*by)
        .agg(count("*").alias("batches"), avg(f1).alias("mean_f1"))
    )


def _class_counts() -> list[Column]:
    churned = _has_churned()
    return [count_if(churned).alias("churned"), count_if(~churned).alias("retained")]


def _counts_by_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct probability, with running totals in descending order."""
    counts = scored.groupBy(*by, "probability").agg(*_class_counts())
    weights = {"churned": "churned", "retained": "retained"}
    return running_totals(counts, by, [desc("probability")], weights)


def _auc_expr() -> Column:
    """Build the AUC aggregate: the share of correctly ranked pairs, with ties counting half."""
    churned_above = col("churned_up_to") - col("churned") / 2
    num_pairs = as_double(F.sum("churned")) * F.sum("retained")
    return try_divide(F.sum(col("retained") * churned_above), num_pairs).alias("auc")


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting half. It is null if a class is absent."""
    return _counts_by_threshold(scored, by).groupBy(*by).agg(_auc_expr())


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve, along with the group's exact ``auc``."""
    points = _counts_by_threshold(scored, by)
    auc_by_group = checkpoint(points.groupBy(*by).agg(_auc_expr()))
    return join_lookup(points, auc_by_group, by).select(
        *by,
        col("probability").alias("threshold"),
        col("churned_up_to").alias("tp"),
        col("retained_up_to").alias("fp"),
        try_divide("churned_up_to", "churned_total").alias("tpr"),
        try_divide("retained_up_to", "retained_total").alias("fpr"),
        "auc",
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 in one pass, shuffling only a quantile sketch per class.

    Unlike fixed binning, the error bound holds even for tightly clustered probabilities.
    """
    ranks = [(i + 0.5) / _AUC_QUANTILE_POINTS for i in range(_AUC_QUANTILE_POINTS)]
    sketches = approx_quantiles(scored, [*by, "is_churn"], ["probability"], ranks)
    quantile_points = sketches.withColumn(
        "probability", explode("quantiles")
    ).repartition(*by)

    churned = _has_churned()
    class_count = col("value_count")
    counts = quantile_points.groupBy(*by, "probability").agg(
        *_class_counts(),
        F.max(when(churned, class_count).otherwise(0)).alias("churn_rows"),
        F.max(when(~churned, class_count).otherwise(0)).alias("retained_rows"),
    )
    desc_window = Window.partitionBy(*by).orderBy(desc("probability"))
    return (
        counts.withColumn("churned_up_to", F.sum("churned").over(desc_window))
        .groupBy(*by)
        .agg(
            *[F.max(name).alias(name) for name in ("churn_rows", "retained_rows")],
            _auc_expr(),
        )
    )
