"""Jobs that profile the raw input tables, including duplicates, outliers and invalid values."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analysis import listening, overview, payments
from lapsewise.execution import checkpoint
from lapsewise.operators import profiling
from lapsewise.operators.joins import count_rows_per_user
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.schemas import COUNTERS, PLAY_BANDS
from lapsewise.sources.tables import read_named_tables, read_table, read_tables

CORE_TABLES = ("members", "payments", "user_logs")
USER_TABLES = (
    "members",
    "churn_labels",
    "payments",
    "payments_v2",
    "user_logs",
    "user_logs_v2",
)


def _load_user_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.user_presence(read_named_tables(spark, data_dir, *USER_TABLES))


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for every numeric input column, to guide data cleaning.

    Returns null counts, min, max, mean and exact quartiles. Dates are profiled as their stored
    integer values. The report lists each column's type.
    """
    tables = read_named_tables(spark, data_dir, *CORE_TABLES)
    column_types = {name: dict(df.dtypes) for name, df in tables.items()}
    JobOutput(spark, output_dir, "column_profile").report(column_types=column_types)
    return overview.column_profiles(tables)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the inputs for nulls, invalid dates and ages, overpayments and timer overflows.

    Returns one row per rule, even with no violations, so that runs can be compared.
    """
    return overview.quality_counts(read_named_tables(spark, data_dir, *CORE_TABLES))


def extreme_counter_totals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List all users whose counter totals overflow, and those closest to overflowing.

    Other jobs return overflowed totals as null. The ``count`` largest in-range totals are included.
    """
    return listening.counter_extremes(read_table(spark, data_dir, "user_logs"), count)


def key_coverage_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each table's join key coverage against the members and labels tables.

    The churn rate indicates whether a table's labelled users are representative. Users
    without a member record are written to ``orphans``.
    """
    presence = checkpoint(_load_user_presence(spark, data_dir))
    output = JobOutput(spark, output_dir, "key_coverage_audit")
    output.table(profiling.orphan_users(presence, "members"), "orphans")
    return profiling.key_coverage(presence, "members")


def orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's users with no member record, with the row counts a join would drop."""
    return profiling.orphan_users(_load_user_presence(spark, data_dir), "members")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for city, channel, plan, price and other categorical columns.

    Strings are not normalised, so misspellings stay visible. Nulls are reported as ``unknown``, or
    ``NA`` for gender.
    """
    inputs = read_tables(spark, data_dir, "members", "payments", "churn_labels")
    return overview.category_frequencies(*inputs)


def date_histograms(
    spark: SparkSession,
    data_dir: str,
    registration_bin_days: int = 1,
    expiry_bin_days: int = 5,
) -> DataFrame:
    """Build histograms of registration and plan expiry dates on a continuous time axis.

    All valid dates are included, even outliers, so mistyped years appear as isolated bins.
    """
    members_df, payments_df = read_tables(spark, data_dir, "members", "payments")
    return overview.date_histogram(
        members_df, "registration_init_time", "registration", registration_bin_days
    ).union(
        overview.date_histogram(
            payments_df, "membership_expire_date", "expiry", expiry_bin_days
        )
    )


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event type by day, weekday and month to show trends and seasonality.

    Invalid dates are excluded. Monthly counts use whole years so that no month is overrepresented.
    """
    return overview.calendar_counts(*read_tables(spark, data_dir, *CORE_TABLES))


def payment_mix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate payments by method, plan length, auto-renewal and cancellation status."""
    return payments.payment_mix(read_table(spark, data_dir, "payments"))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all payments into one row with their date range and deviation from list price.

    The net discount is negative if overpayments exceed discounts.
    """
    return payments.payment_totals(read_table(spark, data_dir, "payments"))


def most_active_users(
    spark: SparkSession, data_dir: str, count: int = listening.TOP_USERS
) -> DataFrame:
    """Rank the top users by log row count, to help identify shared and automated accounts.

    Ties are broken by user ID. Users without a member record are kept, with null attributes.
    """
    logs, members = read_tables(spark, data_dir, "user_logs", "members")
    return listening.most_active(count_rows_per_user(logs, "log_rows"), members, count)


def extreme_listening_times(
    spark: SparkSession, data_dir: str, count: int = listening.TOP_EXTREMES
) -> DataFrame:
    """Count timer overflows (listening times beyond 1e10) and list the most extreme values."""
    return listening.extreme_seconds(read_table(spark, data_dir, "user_logs"), count)


def play_count_histograms(
    spark: SparkSession, data_dir: str, bin_width: float = listening.PLAYS_BIN_WIDTH
) -> DataFrame:
    """Build histograms of daily play counts per completion band and of daily distinct songs.

    Counts span orders of magnitude, so bins use a log10 scale and zeros are excluded.
    """
    counters = read_table(spark, data_dir, "user_logs").select(*COUNTERS)
    return listening.play_histograms(profiling.value_counts(counters), bin_width)


def play_band_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-scale density of daily plays per band, to compare skips with full plays."""
    bands = read_table(spark, data_dir, "user_logs").select(*PLAY_BANDS)
    return listening.play_band_densities(profiling.value_counts(bands))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly rows and active users to detect missing logs, without shuffling user IDs.

    User counts are estimates with about 1% error. The ``all`` row counts distinct users overall.
    """
    return listening.approx_active_users(read_table(spark, data_dir, "user_logs"))
