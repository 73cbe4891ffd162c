"""Jobs that parse delivered CSV lines and merge new releases into stored tables.

The ingest jobs read the ``upload_lines`` table, or the files in ``csv_dir`` if provided. They write
valid lines to a typed table and invalid lines to ``quarantine``, and report rejection counts by
reason. Values are validated for format only, not for plausibility.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from lapsewise.execution import checkpoint, run_concurrently, create_local_df
from lapsewise.features.listening import (
    activity_state,
    activity_totals,
    has_overflowed,
    merge_activity,
)
from lapsewise.features.members import upsert_members, tenure
from lapsewise.features.payments import payment_history
from lapsewise.functions.columns import ColumnOrName, flag, alias_columns
from lapsewise.operators.reshape import union_by_name, parse_date_columns
from lapsewise.periods import FIRST_LOG_CUTOFF, TARGET_MONTH
from lapsewise.sources import feeds
from lapsewise.sources.conversion import conform_to_schema
from lapsewise.sources.deliveries import fingerprint, read_feed_lines
from lapsewise.sources.feeds import (
    accepted_rows,
    count_rejections,
    parse_lines,
    rejected_lines,
)
from lapsewise.sources.outputs import JobOutput, write_table
from lapsewise.sources.schemas import TABLES
from lapsewise.sources.tables import (
    LOG_RELEASES,
    read_payment_releases,
    read_release,
    read_table,
    list_release_files,
)
from lapsewise.sources.versions import VersionStore

# Target table overrides. By default, a feed loads into the input table with the same name.
_FEED_TO_TABLE = {"labels": "churn_labels"}
_PER_USER_TABLES = ("members", "churn_labels")


def _store_and_quarantine(
    parsed_df: DataFrame,
    write_accepted: Callable[[DataFrame], DataFrame],
    quarantine_path: str,
) -> tuple[DataFrame, dict[str, int]]:
    """Write accepted rows, and quarantine and count rejected lines, parsing the input only once."""
    rejected_raw_line = when(col("outcome") != feeds.ACCEPTED, col("raw_line"))
    parsed_df = checkpoint(parsed_df.withColumn("raw_line", rejected_raw_line))
    return run_concurrently(
        parsed_df.sparkSession,
        [
            lambda: write_accepted(accepted_rows(parsed_df)),
            lambda: count_rejections(
                write_table(rejected_lines(parsed_df), quarantine_path)
            ),
        ],
    )


def _ingest(
    lines: DataFrame,
    feed: feeds.Feed,
    columns: Sequence[ColumnOrName],
    output: JobOutput,
) -> DataFrame:
    output_df, rejection_counts = _store_and_quarantine(
        parse_lines(lines, feed),
        lambda accepted_df: output.table(accepted_df.select(*columns), feed.name),
        output.path("quarantine"),
    )
    output.report(**rejection_counts)
    return output_df


def ingest_payment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest payment files into a typed table and derive the discount columns.

    All nine fields are required. Invalid lines go to ``quarantine`` with their location and reason.
    """
    feed = feeds.PAYMENT_FEED
    discount = col("plan_list_price") - col("actual_amount_paid")
    derived_cols = alias_columns(
        {"discount_amount": discount, "is_discount": flag(discount > 0)}
    )
    output = JobOutput(spark, output_dir, "ingest_payment_files")
    lines = read_feed_lines(spark, data_dir, feed, csv_dir)
    return _ingest(lines, feed, ["line_id", *feed.fields, *derived_cols], output)


def ingest_member_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    as_of: date = TARGET_MONTH.first_day,
) -> DataFrame:
    """Ingest member files into a typed table and derive each member's tenure on ``as_of``.

    Only gender is optional. Invalid lines go to ``quarantine`` with their location and reason.
    """
    feed = feeds.MEMBER_FEED
    columns = ["line_id", *feed.fields, tenure(as_of).alias("registration_length")]
    output = JobOutput(spark, output_dir, "ingest_member_files")
    return _ingest(
        read_feed_lines(spark, data_dir, feed, csv_dir), feed, columns, output
    )


def ingest_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest listening log files into a typed table.

    Empty metrics become null. Invalid lines go to ``quarantine`` with their location and reason.
    """
    feed = feeds.LOG_FEED
    output = JobOutput(spark, output_dir, "ingest_log_files")
    lines = read_feed_lines(spark, data_dir, feed, csv_dir)
    return _ingest(lines, feed, ["line_id", *feed.fields], output)


def ingest_label_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest headerless label files into a typed table.

    Users are not deduplicated; the file name distinguishes their rows. Invalid lines go to
    ``quarantine`` with their location and reason.
    """
    feed = feeds.LABEL_FEED
    output = JobOutput(spark, output_dir, "ingest_label_files")
    lines = read_feed_lines(spark, data_dir, feed, csv_dir)
    return _ingest(lines, feed, ["line_id", "file_name", *feed.fields], output)


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load all four feeds into input tables for downstream jobs.

    ``csv_dir`` has the subdirectories ``payments``, ``user_logs``, ``members`` and ``labels``. The
    output directory can be used as ``data_dir``. Members and labels are deduplicated to the last
    line per user. Returns the row count and quarantined line count for each table.
    """
    output = JobOutput(spark, output_dir, "load_deliveries")

    def load_feed(feed: feeds.Feed) -> tuple[str, int, int]:
        name = _FEED_TO_TABLE.get(feed.name, feed.name)

        def write_accepted(df: DataFrame) -> DataFrame:
            if name in _PER_USER_TABLES:
                latest_record = max_by(struct(*feed.fields), "line_id").alias("last")
                df = df.groupBy("msno").agg(latest_record).select("last.*")
            return output.table(
                conform_to_schema(df, TABLES[name], name), f"{name}.parquet"
            )

        lines = read_feed_lines(
            spark, data_dir, feed, csv_dir and f"{csv_dir}/{feed.name}"
        )
        quarantine_path = output.path(f"quarantine/{feed.name}")
        output_df, rejection_counts = _store_and_quarantine(
            parse_lines(lines, feed), write_accepted, quarantine_path
        )
        return name, output_df.count(), rejection_counts["rejected_lines"]

    load_stats = run_concurrently(
        spark, [partial(load_feed, feed) for feed in feeds.FEEDS]
    )
    return create_local_df(
        spark, "table_name string, row_count bigint, rejected_lines bigint", load_stats
    )


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse outcomes per file to identify corrupt files that need to be redelivered.

    Each non-header line has exactly one outcome: blank, wrong field count, malformed or accepted.
    """
    lines = read_table(spark, data_dir, "upload_lines")
    return union_by_name(
        feeds.count_outcomes_per_file(lines, feed) for feed in feeds.FEEDS
    )


def append_payment_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both payment releases and export them as a CSV history, ordered within each user.

    No rows are cleaned or dropped. ``release_no`` identifies the source release, and ``txn_no``
    numbers each user's rows by date.
    """
    history = payment_history(read_payment_releases(spark, data_dir))
    return JobOutput(spark, output_dir, "append_payment_releases").csv(
        history, "payment_history"
    )


def upsert_member_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    release_id: str | None = None,
) -> DataFrame:
    """Upsert a member release into the stored members table, recording each user's outcome.

    The first run loads the ``members`` table. Each release is then published atomically as a new
    version. A release is identified by ``release_id``, or else by its directory, file names and
    contents. Previously merged releases are skipped. Returns the latest version of the table.
    """
    output = JobOutput(spark, output_dir, "upsert_member_release")
    versions = VersionStore(spark, output.path("members"))
    lines = read_feed_lines(spark, data_dir, feeds.MEMBER_FEED, csv_dir)

    def write_initial_snapshot(path: str) -> None:
        members = read_table(spark, data_dir, "members")
        parse_date_columns(members, "registration_init_time").write.parquet(
            f"{path}/table"
        )

    def merge_release(path: str) -> dict[str, int]:
        existing_df = spark.read.parquet(f"{versions.latest().path}/table")
        _, rejection_counts = _store_and_quarantine(
            parse_lines(lines, feeds.MEMBER_FEED),
            lambda accepted_df: write_table(
                upsert_members(existing_df, accepted_df), f"{path}/table"
            ),
            f"{path}/quarantine",
        )
        return rejection_counts

    versions.publish_once("initial load", write_initial_snapshot)
    release_key = (
        release_id or f"{(csv_dir or 'upload').rstrip('/')} of {fingerprint(lines)}"
    )
    merged = versions.publish_once(f"release {release_key}", merge_release)
    latest = versions.latest()
    output.report(version=latest.path, **merged.details)
    latest_df = spark.read.parquet(f"{latest.path}/table")
    return (
        latest_df
        if merged == latest
        else latest_df.withColumn("outcome", lit("unchanged"))
    )


def refresh_activity_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    releases: Sequence[str] = LOG_RELEASES,
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
) -> DataFrame:
    """Incrementally merge log releases into the stored per-user listening totals.

    Each file is processed exactly once, including late-arriving files in an applied release. A
    release whose files were replaced is rejected, and catalog releases are tracked by name only.
    Returns users whose first log is on or before ``first_log_cutoff``. The report counts users
    with a total that is null due to overflow.
    """
    output = JobOutput(spark, output_dir, "refresh_activity_totals")
    versions = VersionStore(spark, output.path("activity_totals"))

    def merge_logs(
        logs: DataFrame, files: list[str], path: str
    ) -> dict[str, list[str]]:
        state = activity_state(logs)
        if versions.exists():
            previous_state = spark.read.schema(state.schema).parquet(
                versions.latest().path
            )
            state = merge_activity(previous_state.union(state))
        state.write.parquet(path)
        return {"files": files}

    for release in releases:
        applied_versions = [
            version for version in versions.newest_first() if version.label == release
        ]
        processed_files = {
            file for version in applied_versions for file in version.details["files"]
        }
        current_files = set(
            list_release_files(spark, data_dir, release, like="user_logs")
        )
        new_files = sorted(current_files - processed_files)
        if applied_versions and not new_files:
            continue
        if not processed_files <= current_files:
            raise ValueError(
                f"{release} was rewritten after it was applied; it would count twice"
            )
        logs = read_release(
            spark,
            data_dir,
            release,
            "user_logs",
            new_files if applied_versions else None,
        )
        versions.publish(release, partial(merge_logs, logs, new_files))

    state = spark.read.parquet(versions.latest().path)
    output.report(overflowed_users=state.filter(has_overflowed()).count())
    return activity_totals(state, first_log_cutoff)
