"""Jobs that train a churn model, save it with its encoders under ``model`` and score every user.

The experiments split labelled users 64/16/20 and undersample the training split to two retained
users per churner. Each job reports confusion matrix counts, precision, recall and F1 per split.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features.members import MEMBER_FEATURES, member_features, member_matrix
from lapsewise.features.tables import log_only_features
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import all_not_null
from lapsewise.models.encoding import COMPACT_SET, FULL_SET, LOG_ONLY_SET, FeatureSet
from lapsewise.models.forest import Forest
from lapsewise.models.glm import MAX_STEPS, MAX_TERMS, fit_glm
from lapsewise.models.logistic import (
    LogisticLearner,
    feature_weights,
    build_comparison_logistic,
)
from lapsewise.models.network import MlpLearner
from lapsewise.models.training import Learner, predict, build_training_set
from lapsewise.operators.metrics import binary_metrics, roc_auc
from lapsewise.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    balanced_split,
    filter_splits,
    oversample,
)
from lapsewise.periods import FIRST_LOG_CUTOFF, TARGET_MONTH, Span, StudyConfig
from lapsewise.plans import datasets
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_tables

_SCORE_COLUMNS = (
    "msno",
    "is_churn",
    "split",
    FREQUENCY_COLUMN,
    "probability",
    "prediction",
)


def _save_training_outputs(
    output: JobOutput, model: PipelineModel, predictions: DataFrame, **report_fields
) -> DataFrame:
    """Save the model and its predictions, report metrics, and return the saved predictions."""

    def save_and_evaluate() -> tuple[DataFrame, list]:
        columns = [name for name in _SCORE_COLUMNS if name in predictions.columns]
        saved_df = output.table(predictions.select(columns), "predictions")
        return saved_df, binary_metrics(saved_df, ["split"]).collect()

    (saved_df, metrics), _ = run_concurrently(
        predictions.sparkSession,
        [save_and_evaluate, lambda: model.save(output.path("model"))],
    )
    output.report(
        metrics={row.split: row.asDict() for row in sorted(metrics)}, **report_fields
    )
    return saved_df


def _train(
    output: JobOutput, users: DataFrame, features: FeatureSet, learner: Learner
) -> DataFrame:
    training_set = build_training_set(filter_splits(users, TRAIN), features)
    model = training_set.pipeline(learner.fit(training_set))
    return _save_training_outputs(output, model, predict(model, users))


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    tol: float = 1e-4,
    seed: int = DEFAULT_SEED,
    target_month: Span = TARGET_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    feature_cutoff: date | None = None,
    grace_month: Span | None = None,
) -> DataFrame:
    """Train the production model: logistic regression on ``churn_feature_table``.

    Churners in the training split are oversampled to one per three retained users, and ``copies``
    is each user's frequency in the training set. A smaller ``c`` means stronger regularisation.
    """
    output = JobOutput(spark, output_dir, "train_churn_model")
    study = StudyConfig(target_month, first_log_cutoff, feature_cutoff, grace_month)
    users = datasets.load_compact_dataset(spark, data_dir, study, seed)
    holdout_df = users.filter(col("split") != TRAIN).withColumn(
        FREQUENCY_COLUMN, lit(0)
    )
    users = checkpoint(
        oversample(filter_splits(users, TRAIN), seed=seed).unionByName(holdout_df)
    )
    return _train(output, users, COMPACT_SET, LogisticLearner(c=c, tol=tol))


def full_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1000.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a logistic regression on all 64 aggregate features."""
    output = JobOutput(spark, output_dir, "full_logistic_model")
    users = datasets.load_balanced_full_dataset(spark, data_dir, seed)
    return _train(output, users, FULL_SET, build_comparison_logistic(c))


def log_only_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a logistic regression on the 22 listening features only."""
    output = JobOutput(spark, output_dir, "log_only_logistic_model")
    inputs = read_tables(spark, data_dir, "members", "user_logs", "churn_labels")
    users = balanced_split(checkpoint(log_only_features(*inputs)), seed=seed)
    return _train(output, users, LOG_ONLY_SET, build_comparison_logistic(c))


def member_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate the baseline model: logistic regression on member attributes only."""
    output = JobOutput(spark, output_dir, "member_logistic_model")
    members = member_features(*read_tables(spark, data_dir, "members", "churn_labels"))
    users = balanced_split(checkpoint(members), seed=seed)
    return _train(
        output, users, FULL_SET.only(MEMBER_FEATURES), build_comparison_logistic(c)
    )


def forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 1000,
    max_depth: int = 2,
    min_leaf: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a random forest on the 64 aggregate features to test whether interactions help."""
    output = JobOutput(spark, output_dir, "forest_model")
    users = datasets.load_balanced_full_dataset(spark, data_dir, seed)
    forest = Forest(trees, max_depth, min_leaf, seed=seed)
    return _train(output, users, FULL_SET.without_scaling(), forest)


def _train_network(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    sources: Sequence[str],
    network: MlpLearner,
) -> DataFrame:
    users, pooling_stage, features = datasets.load_pooled_dataset(
        spark, data_dir, sources, network.seed
    )
    training_set = build_training_set(filter_splits(users, TRAIN), features)
    classifier = network.fit(training_set)
    classifier_pipeline = training_set.pipeline(classifier)
    model = PipelineModel([pooling_stage, *classifier_pipeline.stages])
    return _save_training_outputs(
        output,
        model,
        predict(classifier_pipeline, users),
        iterations=classifier.getMaxIter(),
    )


def weekly_sequence_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: Sequence[int] = MlpLearner.hidden,
    iterations: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate an MLP on weekly listening sequences."""
    output = JobOutput(spark, output_dir, "weekly_sequence_classifier")
    return _train_network(
        spark, data_dir, output, ["weekly"], MlpLearner(hidden, iterations, seed)
    )


def daily_sequence_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden: Sequence[int] = MlpLearner.hidden,
    iterations: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate an MLP on daily listening sequences, to compare with the weekly model.

    The saved model log-transforms all values, which limits the effect of invalid outliers.
    """
    output = JobOutput(spark, output_dir, "daily_sequence_classifier")
    return _train_network(
        spark, data_dir, output, ["daily"], MlpLearner(hidden, iterations, seed)
    )


def multi_source_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = datasets.ALL_SOURCES,
    hidden: Sequence[int] = MlpLearner.hidden,
    iterations: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate one MLP on member attributes, listening sequences and payment sequences.

    ``sources`` are any of ``members``, ``daily`` or ``weekly`` listening and ``monthly`` payments.
    """
    output = JobOutput(spark, output_dir, "multi_source_classifier")
    return _train_network(
        spark, data_dir, output, sources, MlpLearner(hidden, iterations, seed)
    )


def member_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_steps: int = MAX_STEPS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Test which member attributes are significant churn predictors, controlling for the others.

    Returns the estimate, standard error and p-value for each term of an unregularised logistic
    regression. The report includes convergence status, terms with no finite estimate, and ROC
    AUC.
    """
    output = JobOutput(spark, output_dir, "member_glm")
    members, labels = read_tables(spark, data_dir, "members", "churn_labels")
    matrix = member_matrix(members)
    complete_cases = matrix.named_columns().filter(
        all_not_null(["bd_scaled", "reg_days_scaled"])
    )
    users = checkpoint(complete_cases.join(labels, "msno"))
    model = fit_glm(users, matrix.names, max_steps, max_terms)
    output.report(
        converged=model.converged,
        diverging_terms=model.diverging,
        collinear_terms=model.collinear,
        auc=roc_auc(model.predict(users)).first().auc,
    )
    return model.summary(spark)


def feature_importance(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Compute feature importance and effect direction from logistic regression coefficients.

    The model is fitted on all users. ``importance`` is a coefficient's magnitude relative to the
    largest, and ``negative_rank`` ranks the ten features most associated with retention.
    """
    training_set = build_training_set(datasets.full_users(spark, data_dir), FULL_SET)
    return feature_weights(
        training_set, LogisticLearner(c=c, tol=1e-6).fit(training_set)
    )
