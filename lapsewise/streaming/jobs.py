"""Streaming jobs.

Each run processes the files that have arrived since the last run with the same ``output_dir``, then
returns the current table. There is no watermark: payments and logs can arrive months late and are
still included, so results never depend on arrival order, batch sizes or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, isnull

from lapsewise.features.labels import dated_labels_by_gap
from lapsewise.features.listening import weekly_activity
from lapsewise.features.payments import at_risk_payments, payment_summary
from lapsewise.functions.dates import is_real_date
from lapsewise.functions.payments import is_complete
from lapsewise.periods import TARGET_MONTH, Month
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_new_files, read_table, stream_table
from lapsewise.streaming.runner import (
    AppendSink,
    TotalsSink,
    UpsertSink,
    run_available_now,
)

FILES_PER_BATCH = 1000


def stream_payment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``payment_summary`` from payment files added since the last run.

    Payments with a missing value are written to ``quarantine`` and counted in the report.
    """
    output = JobOutput(spark, output_dir, "stream_payment_summary")
    payments = stream_table(spark, data_dir, "payments", files_per_batch)
    summary_sink = UpsertSink(payment_summary(payments), output, "summary", ["msno"])
    quarantine_sink = AppendSink(payments.filter(~is_complete()), output, "quarantine")
    run_available_now(spark, summary_sink, quarantine_sink)
    output.report(invalid_rows=quarantine_sink.read().count())
    return summary_sink.read()


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``weekly_activity`` from log files added since the last run.

    Late-arriving logs are added to the week of their log date. Logs with a null or invalid date
    are excluded, and their date value and source file are recorded in ``bad_dates``.
    """
    output = JobOutput(spark, output_dir, "stream_weekly_activity")
    logs = stream_table(spark, data_dir, "user_logs", files_per_batch)
    invalid_logs = logs.filter(isnull("log_date") | ~is_real_date("log_date"))
    weekly_sink = TotalsSink(
        logs, output, "weeks", ["msno", "week_start"], weekly_activity
    )
    bad_dates_sink = AppendSink(
        invalid_logs.select("log_date", input_file_name().alias("file_name")),
        output,
        "bad_dates",
    )
    run_available_now(spark, weekly_sink, bad_dates_sink)
    output.report(rows_without_real_date=bad_dates_sink.read().count())
    return weekly_sink.read()


def stream_churn_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update churn labels and renewal dates using the gap rule.

    Payments may arrive out of order: a late payment can flip a user's label in either direction.
    """
    output = JobOutput(spark, output_dir, "stream_churn_labels")
    payments = stream_table(spark, data_dir, "payments", files_per_batch)
    labels = dated_labels_by_gap(payments, target_month)
    labels_sink = UpsertSink(labels, output, f"labels_{target_month}", ["msno"])
    run_available_now(spark, labels_sink)
    return labels_sink.read()


def stream_at_risk_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_month: Month = TARGET_MONTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Output plans that expire in the target month unless renewed, for a retention campaign.

    Each matching payment is appended once, enriched with the member's city and channel if known.
    """
    output = JobOutput(spark, output_dir, "stream_at_risk_payments")
    payments = stream_table(spark, data_dir, "payments", files_per_batch)
    members = read_table(spark, data_dir, "members")
    name = f"at_risk_{target_month}"
    # Hot key detection scans only files newer than the previous run's high-water mark.
    high_water_mark = output.last_report().get("newest_file_micros", {}).get(name, 0)
    new_payments = read_new_files(spark, data_dir, "payments", high_water_mark)
    (max_file_time,) = new_payments.select(F.max("file_time")).first()
    at_risk_sink = AppendSink(
        at_risk_payments(payments, members, target_month, new_payments), output, name
    )
    run_available_now(spark, at_risk_sink)
    output.report(newest_file_micros={name: max_file_time or high_water_mark})
    return at_risk_sink.read()
