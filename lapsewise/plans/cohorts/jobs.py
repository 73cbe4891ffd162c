"""Jobs that compare user cohorts, mainly churned versus retained users.

They use the supplied labels. Every rate includes its exact 95% confidence interval because many
cohorts are small. Quartiles are exact unless the job name says otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analysis import features, listening, members, payments
from lapsewise.execution import checkpoint
from lapsewise.operators.joins import count_rows_per_user
from lapsewise.periods import AS_OF, LISTENING_START, Calendar
from lapsewise.plans.features.jobs import full_feature_table
from lapsewise.sources.schemas import validate_metric
from lapsewise.sources.tables import read_payment_releases, read_table, read_tables


def _read_with_labels(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, table, "churn_labels")


def churn_rate_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genders, cities and registration channels by churn rate.

    A member with a missing value is excluded from that attribute only.
    """
    return members.churn_by_demographic(*_read_with_labels(spark, data_dir, "members"))


def churn_rate_by_payment_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by usual payment method, plan, renewal and cancellation status.

    A user's usual value is their mode, with ties broken by earliest occurrence.
    """
    return payments.churn_by_habit(*_read_with_labels(spark, data_dir, "payments"))


def churn_rate_by_log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by log row count, to check whether infrequent listeners churn more.

    ``all_users`` includes unlabelled users; the rate covers labelled users only.
    """
    logs, labels = _read_with_labels(spark, data_dir, "user_logs")
    return listening.churn_by_log_count(count_rows_per_user(logs, "log_rows"), labels)


def gender_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate gender and label to show how many labelled users have a known gender."""
    return members.gender_by_label(*_read_with_labels(spark, data_dir, "members"))


def male_share_by_city_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of male members per city and registration channel.

    Includes only members aged 11 to 99 whose gender is male or female.
    """
    return members.male_share(read_table(spark, data_dir, "members"))


def median_age_by_city_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median age per city and registration channel, for members aged 11 to 99."""
    return members.median_age(read_table(spark, data_dir, "members"))


def age_box_stats_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by median member age, with box plot statistics for ages 11 to 99."""
    return members.age_boxes_by_city(read_table(spark, data_dir, "members"))


def age_ecdf_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of ages 1 to 99 for churned and retained users."""
    return members.age_ecdf(*_read_with_labels(spark, data_dir, "members"))


def age_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether churners are significantly younger than retained users.

    Uses a rank test because ages are skewed and heavily tied. A small p-value indicates younger.
    """
    return members.churners_are_younger(*_read_with_labels(spark, data_dir, "members"))


def age_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age density separately for churned and retained users."""
    return members.age_density_by_label(*_read_with_labels(spark, data_dir, "members"))


def user_listening_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled user's daily listening medians, which are robust to outliers.

    No date filter is applied; only durations of 100,000 seconds or more are excluded.
    """
    return listening.daily_medians(*_read_with_labels(spark, data_dir, "user_logs"))


def listening_density_by_label(
    spark: SparkSession,
    data_dir: str,
    column: str = "med_secs",
    bandwidth: float | None = None,
    log_scale: bool = True,
) -> DataFrame:
    """Estimate the density of users' median daily listening for each label.

    ``column`` is any of the medians that ``user_listening_medians`` returns. If ``bandwidth`` is
    omitted, it is chosen per label from the spread and number of users.
    """
    medians = listening.daily_medians(
        *_read_with_labels(spark, data_dir, "user_logs"), [column]
    )
    return listening.median_density(medians, column, bandwidth, log_scale)


def user_listening_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled user's log count and listening means from the latest log release."""
    return listening.listening_profiles(
        *_read_with_labels(spark, data_dir, "user_logs_v2")
    )


def listening_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot stats of listening frequency and volume in the latest release.

    Daily means of at least 10,000 seconds or 100 songs are excluded from that metric only.
    """
    return listening.listening_boxplot_stats(
        *_read_with_labels(spark, data_dir, "user_logs_v2")
    )


def payment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics of total amount paid and plan length.

    Uses both payment releases. Mean plan lengths of 300 days or more are excluded from that metric.
    """
    labels = read_table(spark, data_dir, "churn_labels")
    return payments.spending_boxplot_stats(
        read_payment_releases(spark, data_dir), labels
    )


def approx_listening_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quartiles of each metric over all log rows, using sketches.

    Each estimate is an observed value with a rank error within 0.1%.
    """
    return listening.approx_quartiles(*_read_with_labels(spark, data_dir, "user_logs"))


def log_activity_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user activity by registration channel, payment method and renewal setting.

    Covers the payments of labelled members aged 11 to 99 who have logs.
    """
    logs, labels = _read_with_labels(spark, data_dir, "user_logs")
    log_counts = checkpoint(count_rows_per_user(logs, "log_rows"))
    inputs = read_tables(spark, data_dir, "members", "payments")
    return payments.activity_by_method(*inputs, log_counts, labels)


def cohort_listening_trend(
    spark: SparkSession,
    data_dir: str,
    metric: str = "num_unq",
    period: str = "day",
    start: date = LISTENING_START,
    end: date = AS_OF,
    keep_partial_period: bool = True,
) -> DataFrame:
    """Compute mean listening per class over time, to check whether activity declines before churn.

    ``period`` is ``day`` or ``week``. Inactive users count as 0. The centred column subtracts the
    class baseline to isolate the trend.

    Full weeks keep the means comparable, from the week containing ``start`` to the week containing
    ``end``. If ``keep_partial_period`` is false, a week that extends past ``end`` is excluded.
    """
    inputs = read_tables(spark, data_dir, "user_logs", "members", "churn_labels")
    calendar = Calendar(period, start, end, keep_partial_period)
    return listening.cohort_trend(*inputs, validate_metric(metric), calendar)


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for the 53 numeric features."""
    return features.feature_boxplot_stats(full_feature_table(spark, data_dir))


def feature_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each of the 11 categorical features with the churn label."""
    return features.feature_crosstabs(full_feature_table(spark, data_dir))


def tenure_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class densities of paid tenure and time to first payment."""
    return features.tenure_densities(full_feature_table(spark, data_dir))


def feature_correlations(
    spark: SparkSession, data_dir: str, threshold: float = features.HIGH_CORRELATION
) -> DataFrame:
    """Find highly correlated numeric features, which make model coefficients unstable.

    Each correlation uses only the users for whom both values are non-null.
    """
    return features.correlated_features(full_feature_table(spark, data_dir), threshold)
