"""Jobs that derive churn labels from payments; see ``features.labels`` for the definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.features import labels
from lapsewise.features.labels import RENEWAL_DAYS
from lapsewise.functions.payments import is_complete
from lapsewise.operators.reshape import union_by_name
from lapsewise.periods import TARGET_MONTH, Month
from lapsewise.sources.csv_files import read_csv, write_csv
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_payment_releases, read_table, read_tables
from lapsewise.sources.versions import VersionStore

BACKFILL_MONTHS = Month(2015, 2).through(TARGET_MONTH)

_LABEL_SET_SCHEMA = "msno string, anchor_expiry date, is_churn int, target_month date"
_LABEL_SET_COLUMNS = ["target_month", "msno", "anchor_expiry", "is_churn"]


def label_by_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
    grace_month: Month | None = None,
) -> DataFrame:
    """Derive the production churn label from whether a plan was extended into the grace month.

    Labels all users with an expiry in the target month. The grace month defaults to the next month.
    Cancellations and incomplete payments are not renewals; the report counts incomplete payments.
    """
    payments = read_table(spark, data_dir, "payments")
    output = JobOutput(spark, output_dir, "label_by_window")
    output.report(rows_with_nulls=payments.filter(~is_complete()).count())
    return labels.labels_by_window(payments, target_month, grace_month)


def label_by_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
    renewal_days: int = RENEWAL_DAYS,
) -> DataFrame:
    """Derive the gap-based churn label from whether a plan was renewed within 30 days of expiry.

    Labels all users whose plan at the start of the target month expires in that month, using both
    payment releases. The labels are exported as ``labels_<yyyy-MM>``.
    """
    payments = read_payment_releases(spark, data_dir)
    output = JobOutput(spark, output_dir, "label_by_gap")
    labels_df = labels.labels_by_gap(payments, [target_month], renewal_days).drop(
        "target_month"
    )
    labels_df = output.table(labels_df, f"anchors_{target_month}")
    output.csv(labels_df.select("msno", "is_churn"), f"labels_{target_month}")
    return labels_df


def _read_label_sets(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, _LABEL_SET_SCHEMA).select(_LABEL_SET_COLUMNS)


def monthly_churn_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[Month] = BACKFILL_MONTHS,
    renewal_days: int = RENEWAL_DAYS,
) -> DataFrame:
    """Backfill monthly gap-based labels for churn trend analysis and additional training data.

    All months are labelled in one pass and written as CSV, partitioned by month. A later run with
    the same output directory atomically replaces only the months it covers. Returns the latest
    labels for every month in the directory.
    """
    payments = read_payment_releases(spark, data_dir)
    output = JobOutput(spark, output_dir, "monthly_churn_backfill")
    versions = VersionStore(spark, output.path("labels"))

    def write_label_sets(path: str) -> dict[str, list[str]]:
        labels_df = labels.labels_by_gap(payments, months, renewal_days).select(
            _LABEL_SET_COLUMNS
        )
        # Without rebalancing, every task would write one small file for every month.
        write_csv(
            labels_df.hint("rebalance", "target_month"),
            path,
            partition_by=["target_month"],
        )
        return {"months": [month.first_day.isoformat() for month in months]}

    versions.publish(f"{min(months)} to {max(months)}", write_label_sets)

    latest_dfs, seen_months = [], set()
    for version in versions.newest_first():
        if unseen_months := set(version.details["months"]) - seen_months:
            label_sets = _read_label_sets(spark, version.path)
            latest_dfs.append(
                label_sets.filter(label_sets.target_month.isin(sorted(unseen_months)))
            )
            seen_months |= unseen_months
    return union_by_name(latest_dfs)


def renewal_payments(
    spark: SparkSession,
    data_dir: str,
    target_month: Month = TARGET_MONTH,
    renewal_days: int = RENEWAL_DAYS,
) -> DataFrame:
    """Return the payments that qualify a user as retained under the 30-day rule."""
    return labels.find_renewals(
        read_payment_releases(spark, data_dir), target_month, renewal_days
    )


def label_agreement(
    spark: SparkSession, data_dir: str, target_month: Month = TARGET_MONTH
) -> DataFrame:
    """Compare user coverage and agreement across the window, gap and supplied labels.

    Users missing from a label source are reported as ``none`` for that source.
    """
    supplied_labels, payments = read_tables(spark, data_dir, "churn_labels", "payments")
    return labels.label_agreement(
        supplied=supplied_labels,
        by_window=labels.labels_by_window(payments, target_month),
        by_gap=labels.labels_by_gap(
            read_payment_releases(spark, data_dir), [target_month]
        ),
    )
