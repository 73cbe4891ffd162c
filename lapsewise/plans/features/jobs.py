"""Jobs that build per-user feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features import listening, members, payments, tables, transactions
from lapsewise.functions.payments import is_complete
from lapsewise.models.encoding import FEATURES, FULL_SET
from lapsewise.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    filter_splits,
    split_by_weight,
    split_exact,
)
from lapsewise.periods import (
    AS_OF,
    FIRST_LOG_CUTOFF,
    TARGET_MONTH,
    Month,
    Span,
    StudyConfig,
)
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_table, read_tables


def churn_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Span = TARGET_MONTH,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
    feature_cutoff: date | None = None,
    seed: int = DEFAULT_SEED,
    grace_month: Span | None = None,
) -> DataFrame:
    """Build a training dataset with a label and 60 features per user, split 60/20/20.

    Includes users with a log by ``first_log_cutoff`` whose plan expires in the target month.
    Payments and logs after ``feature_cutoff`` are excluded from the features. The report counts the
    payment and member records rejected as incomplete.
    """
    inputs = read_tables(spark, data_dir, "members", "payments", "user_logs")
    study = StudyConfig(target_month, first_log_cutoff, feature_cutoff, grace_month)
    features = tables.compact_features(*inputs, study)
    members_df, payments_df, _ = inputs
    output = JobOutput(spark, output_dir, "churn_feature_table")
    output_df, rejected_payment_count, rejected_member_count = run_concurrently(
        spark,
        [
            lambda: output.table(
                split_by_weight(features, seed=seed), "features", ["split"]
            ),
            payments_df.filter(~is_complete()).count,
            members_df.filter(~tables.is_valid_member()).count,
        ],
    )
    output.report(
        rejected_payments=rejected_payment_count, rejected_members=rejected_member_count
    )
    return output_df


def member_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export each labelled member's attributes and tenure in days since registration.

    Missing genders become ``Unknown``. Outlier ages are kept, and invalid dates give a null tenure.
    """
    inputs = read_tables(spark, data_dir, "members", "churn_labels")
    features = members.member_features(*inputs, as_of)
    return JobOutput(spark, output_dir, "member_features").csv(
        features, "member_features"
    )


def log_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export per-user listening duration, volume and variability features in 23 columns.

    All logs with a valid date are used without cleaning. Statistics with too few values default to
    0, and sums that overflow are null; ``extreme_counter_totals`` lists the users with overflows.
    """
    features = listening.log_features(read_table(spark, data_dir, "user_logs"))
    return JobOutput(spark, output_dir, "log_features").csv(features, "log_features")


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum listening metrics per user and Monday-to-Sunday week to smooth day-of-week effects.

    Logs with invalid dates are dropped. Null and negative values are treated as 0.
    """
    return listening.weekly_activity(read_table(spark, data_dir, "user_logs"))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's payment features for all payers, regardless of plan expiry.

    The features are an always-auto-renews flag, the mean discount and the payment methods used.
    Payments with missing values are excluded.
    """
    return payments.payment_summary(read_table(spark, data_dir, "payments"))


def transaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
) -> DataFrame:
    """Export per-user plan, price and payment frequency features in 35 columns.

    Uses only complete payments where both dates are valid. ``potential_churn`` flags plans that
    expire in the target month without auto-renewal.
    """
    payments_df = read_table(spark, data_dir, "payments")
    features = transactions.transaction_features(payments_df, target_month)
    return JobOutput(spark, output_dir, "transaction_features").csv(
        features, "transaction_features"
    )


def transaction_features_repaired(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
    drop_unrepaired: bool = False,
    floor_gaps: bool = False,
) -> DataFrame:
    """Export 34 payment features, imputing missing plan details to avoid false overpayments.

    Payments are first repaired as in ``repair_plans``. ``drop_unrepaired`` drops overpaid rows
    that still have no plan days. ``floor_gaps`` treats null and negative gaps as 0 instead of
    skipping them.
    """
    features = transactions.repaired_transaction_features(
        read_table(spark, data_dir, "payments"),
        target_month,
        drop_unrepaired,
        floor_gaps,
    )
    output = JobOutput(spark, output_dir, "transaction_features_repaired")
    return output.csv(features, "transaction_features_repaired")


def repair_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing plan details for payments where the amount paid exceeds the list price.

    The list price is set to the amount paid, and the plan length is looked up by price. Rows that
    still have 0 plan days are dropped. The report counts repaired and dropped rows.
    """
    repaired_df = payments.repair_plans(read_table(spark, data_dir, "payments"))
    JobOutput(spark, output_dir, "repair_plans").report(
        **payments.count_repairs(repaired_df)
    )
    return payments.drop_unrepairable(repaired_df)


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment date and expiry date gaps between each user's consecutive payments.

    For a first payment, or when the date does not advance, the gap is null and the floored gap 0.
    """
    return payments.transaction_gaps(read_table(spark, data_dir, "payments"))


def full_feature_table(
    spark: SparkSession, data_dir: str, target_month: Month = TARGET_MONTH
) -> DataFrame:
    """Build the full feature table for model experiments, with one row per labelled user.

    The 64 features comprise member, log and payment features, plus three cross-source features.
    """
    inputs = read_tables(
        spark, data_dir, "members", "payments", "user_logs", "churn_labels"
    )
    return tables.full_features(*inputs, target_month)


def no_log_feature_table(
    spark: SparkSession, data_dir: str, target_month: Month = TARGET_MONTH
) -> DataFrame:
    """Build a feature table from members and repaired payments, without scanning the logs."""
    inputs = read_tables(spark, data_dir, "members", "payments", "churn_labels")
    return tables.no_log_features(*inputs, target_month)


def log_only_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the 22 listening features, to measure their standalone predictive power."""
    inputs = read_tables(spark, data_dir, "members", "user_logs", "churn_labels")
    return tables.log_only_features(*inputs)


def member_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Encode member attributes as numeric features for neural network or regression models.

    Age and tenure are standardised to z-scores. Gender, channel and city are one-hot encoded, each
    with a reference category dropped. The export has one named column per indicator.
    """
    matrix = members.member_matrix(read_table(spark, data_dir, "members"), as_of)
    JobOutput(spark, output_dir, "member_matrix").csv(
        matrix.named_columns(), "member_matrix"
    )
    return matrix.table


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scale: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the full feature table 64/16/20 and encode it as one model-agnostic array per user.

    Encoding and scaling are fitted on the training split only, to prevent data leakage. The
    fitted ``encoding`` is saved for later scoring, and the report lists the feature names.
    """
    split_df = split_exact(checkpoint(full_feature_table(spark, data_dir)), seed=seed)
    encoding = (FULL_SET if scale else FULL_SET.without_scaling()).fit(
        filter_splits(split_df, TRAIN)
    )
    output = JobOutput(spark, output_dir, "design_matrix")
    encoding.save(output.path("encoding"))
    output.report(feature_names=encoding.names())
    return split_df.select(
        "msno", "is_churn", "split", encoding.as_array().alias(FEATURES)
    )
