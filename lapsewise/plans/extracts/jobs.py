"""Jobs that extract subsets of the raw tables for analysts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features.labels import expiring_cohort
from lapsewise.features.listening import established_listener_features
from lapsewise.functions.columns import recode
from lapsewise.operators.joins import attach_labels, restrict_to_users
from lapsewise.operators.reshape import filter_valid_dates
from lapsewise.periods import AS_OF, TARGET_MONTH, Month, date_code
from lapsewise.sources.csv_files import preview_csv, write_csv
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import query_tables, read_table, read_tables

ESTABLISHED_BEFORE = date(2016, 1, 1)
EXTRACT_START = date(2017, 1, 1)
PREVIEW_ROWS = 20

_LOGS_IN_RANGE = (
    "SELECT * FROM {user_logs} WHERE log_date >= :first AND log_date <= :last"
)


def logs_in_range(
    spark: SparkSession, data_dir: str, start: date = EXTRACT_START, end: date = AS_OF
) -> DataFrame:
    """Filter the listening logs to a date range and parse ``log_date`` as a date.

    Both bounds are inclusive, and files outside the range are skipped.
    """
    bounds = {"first": date_code(start), "last": date_code(end)}
    return filter_valid_dates(
        query_tables(spark, data_dir, _LOGS_IN_RANGE, bounds), "log_date"
    )


def established_cohort_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = ESTABLISHED_BEFORE,
    start: date = EXTRACT_START,
    end: date = AS_OF,
) -> DataFrame:
    """Export the cohort of members with listening activity before ``cutoff``.

    Writes their member records, labels and logs from ``start`` to ``end`` as CSV.
    Returns the log count and mean listening metrics in that range for each labelled member.
    """
    members, labels, logs = read_tables(
        spark, data_dir, "members", "churn_labels", "user_logs"
    )
    listening_features = established_listener_features(logs, cutoff, start, end)
    cohort = checkpoint(members.join(listening_features, "msno"))
    labelled_df = labels.join(cohort, "msno")
    cohort_logs = restrict_to_users(logs_in_range(spark, data_dir, start, end), cohort)

    output = JobOutput(spark, output_dir, "established_cohort_extract")
    run_concurrently(
        spark,
        [
            lambda: output.csv(cohort.select(members.columns), "members"),
            lambda: output.csv(
                labelled_df.drop(*listening_features.columns[1:]), "labels"
            ),
            lambda: output.csv(cohort_logs, "user_logs"),
        ],
    )
    status = recode("is_churn", {0: "Retained"}, otherwise="Churned")
    return labelled_df.select(
        "msno", status.alias("status"), *listening_features.columns[1:]
    )


def labelled_log_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join churn labels to the latest log release for day-level analysis.

    Rows for unlabelled users are dropped, and no cleaning is applied. The report contains the
    extract's date range and a preview of its first rows.
    """
    logs, labels = read_tables(spark, data_dir, "user_logs_v2", "churn_labels")
    output = JobOutput(spark, output_dir, "labelled_log_extract")
    labelled_df = attach_labels(logs, labels).select(
        "msno", "is_churn", *logs.columns[1:]
    )
    extract = output.table(labelled_df, "labelled_logs")
    (min_date, max_date), preview = run_concurrently(
        spark,
        [
            extract.agg(F.min("log_date"), F.max("log_date")).first,
            extract.orderBy("msno", asc_nulls_last("log_date"))
            .limit(PREVIEW_ROWS)
            .collect,
        ],
    )
    output.report(
        first_log_date=min_date,
        last_log_date=max_date,
        preview=[row.asDict() for row in preview],
    )
    return extract


def capped_member_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Export the members table as CSV and read it back with schema inference.

    At most ``max_rows`` rows are read back. The report lists the inferred column types.
    """
    members = read_table(spark, data_dir, "members")
    output = JobOutput(spark, output_dir, "capped_member_scan")
    write_csv(members, output.path("members"))
    preview_df = preview_csv(
        spark, output.path("members"), max_rows, text=["msno", "gender"]
    )
    output.report(inferred_types=dict(preview_df.dtypes))
    # Cast back to the source types because all-null columns are inferred as strings.
    return preview_df.select(
        [col(name).cast(data_type) for name, data_type in members.dtypes]
    )


def expiring_cohort_payments(
    spark: SparkSession, data_dir: str, target_month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the full payment history of users due for renewal in the target month."""
    return expiring_cohort(read_table(spark, data_dir, "payments"), target_month)
