"""Jobs that turn logs and payments into fixed-length sequences per user."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features import sequences
from lapsewise.features.listening import recent_history
from lapsewise.functions.columns import alias_columns
from lapsewise.operators.reshape import sequence_columns
from lapsewise.periods import AS_OF, LISTENING_START, PAYMENTS_START, Calendar
from lapsewise.plans.datasets import ALL_SOURCES, load_network_inputs
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.schemas import validate_metric
from lapsewise.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def _build_weekly_calendar(start: date, end: date, keep_partial_week: bool) -> Calendar:
    calendar = Calendar("week", start, end, keep_partial_week)
    logger.info("whole weeks cover %s to %s", calendar.origin, calendar.last_day)
    return calendar


def daily_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LISTENING_START,
    end: date = AS_OF,
) -> DataFrame:
    """Write a fixed-length daily listening sequence per member as input for a sequence model.

    Each time step contains the day's seven unscaled metrics, with null and negative values set to
    0. Inactive days are zero-filled, and every member with at least one dated log gets a sequence.
    """
    inputs = read_tables(spark, data_dir, "user_logs", "members")
    sequences_df = sequences.daily_sequences(*inputs, Calendar("day", start, end))
    return JobOutput(spark, output_dir, "daily_sequences").table(
        sequences_df, "daily_sequences"
    )


def weekly_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LISTENING_START,
    end: date = AS_OF,
    keep_partial_week: bool = False,
) -> DataFrame:
    """Write a weekly listening sequence per member, scaled to [0, 1] for a sequence model.

    Each time step contains the week's seven log-normalised sums; inactive weeks are zero-filled.
    Sequences begin with the full week containing ``start``. A final week extending past ``end``
    would leak future data, so it is dropped unless ``keep_partial_week`` is set.
    """
    inputs = read_tables(spark, data_dir, "user_logs", "members")
    sequences_df = sequences.weekly_sequences(
        *inputs, _build_weekly_calendar(start, end, keep_partial_week)
    )
    return JobOutput(spark, output_dir, "weekly_sequences").table(
        sequences_df, "weekly_sequences"
    )


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``monthly_sequences`` aggregates, one row per member and month with payments."""
    return sequences.monthly_payments(
        *read_tables(spark, data_dir, "payments", "members")
    )


def monthly_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PAYMENTS_START,
    end: date = AS_OF,
    keep_partial_month: bool = True,
) -> DataFrame:
    """Write a monthly payment sequence per member, scaled to [0, 1] for a sequence model.

    Each time step contains flags for any auto-renewal or cancellation, and the mean log-normalised
    plan length and amount. The underlying normalised payments are also exported.

    Sequences begin with the full month containing ``start``. If ``end`` falls mid-month, the last
    step covers payments up to ``end``, or is dropped if ``keep_partial_month`` is false.
    """
    inputs = read_tables(spark, data_dir, "payments", "members")
    sequences_df = sequences.monthly_sequences(
        *inputs, Calendar("month", start, end, keep_partial_month)
    )
    output = JobOutput(spark, output_dir, "monthly_sequences")
    saved_df, _ = run_concurrently(
        spark,
        [
            lambda: output.table(sequences_df, "monthly_sequences"),
            lambda: output.csv(
                sequences.normalised_payments(*inputs), "normalised_payments"
            ),
        ],
    )
    return saved_df


def sequence_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join all inputs of the multi-source network into one row per labelled user.

    Only users who have a member vector, weekly listening and monthly payments are kept. The report
    counts the labelled users missing from each input.
    """
    joined_df, inputs = load_network_inputs(spark, data_dir, ALL_SOURCES)
    joined_df = checkpoint(joined_df)
    null_counts = {source.column: count_if(isnull(source.column)) for source in inputs}
    output = JobOutput(spark, output_dir, "sequence_training_set")
    output.report(
        labelled_users_missing=joined_df.agg(*alias_columns(null_counts))
        .first()
        .asDict()
    )
    return joined_df.dropna()


def padded_listening_history(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return each user's distinct song counts for their last ``length`` active days.

    Inactive days are skipped, and shorter histories are left-padded with zeros to ``length``.
    """
    return recent_history(read_table(spark, data_dir, "user_logs"), "num_unq", length)


def user_week_matrix(
    spark: SparkSession,
    data_dir: str,
    metric: str = "num_unq",
    start: date = LISTENING_START,
    end: date = AS_OF,
    keep_partial_week: bool = False,
) -> DataFrame:
    """Return a listening heat map matrix with one row per member and one column per week.

    Weeks and values match ``weekly_sequences`` for the given ``metric``. The label is null for
    unlabelled members.
    """
    logs, members, labels = read_tables(
        spark, data_dir, "user_logs", "members", "churn_labels"
    )
    calendar = _build_weekly_calendar(start, end, keep_partial_week)
    sequences_df = sequences.weekly_sequences(
        logs, members, calendar, [validate_metric(metric)]
    )
    week_columns = [f"week_{week:02d}" for week in range(1, calendar.length + 1)]
    matrix = sequence_columns(sequences_df, 0, week_columns).join(
        labels, "msno", "left"
    )
    return matrix.select("msno", "is_churn", *week_columns)
