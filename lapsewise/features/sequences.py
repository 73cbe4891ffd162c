"""Fixed-length activity sequences per member, in chronological order, for the neural networks.

Scaling parameters are fitted on all observed rows, before date filtering and padding.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, ln, when

from lapsewise.execution import checkpoint
from lapsewise.features.listening import floored_sums, weekly_activity
from lapsewise.functions import aggregates
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import all_of, flag, alias_columns
from lapsewise.functions.dates import date_code_between, is_real_date, period_start
from lapsewise.operators.joins import join_users, restrict_to_users
from lapsewise.operators.reshape import (
    cast_columns,
    collect_periods,
    filter_valid_dates,
    pad_periods,
    to_sequences,
    parse_date_columns,
)
from lapsewise.operators.scaling import capped_min_max, fit_moments, log_normalize
from lapsewise.operators.tallies import tally
from lapsewise.periods import LISTENING_DAYS, LISTENING_WEEKS, PAYMENT_MONTHS, Calendar
from lapsewise.sources.schemas import METRICS

# Added before the log transform to avoid log(0).
LISTENING_OFFSET = 0.0001
PAYMENT_OFFSET = 0.001

_PAYMENT_FLAGS = ("is_auto_renew", "is_cancel")
_PAYMENT_AMOUNTS = {
    f"{name}_norm": name for name in ("payment_plan_days", "actual_amount_paid")
}
PAYMENT_CHANNELS = (*_PAYMENT_FLAGS, *_PAYMENT_AMOUNTS)


def _cast_to_double(logs: DataFrame) -> DataFrame:
    """Cast metrics to double, the sequence element type, so summing extreme values cannot overflow."""
    return cast_columns(logs, METRICS, "double")


def daily_sequences(
    logs: DataFrame, members: DataFrame, calendar: Calendar = LISTENING_DAYS
) -> DataFrame:
    """Build daily ``steps`` of the seven floored, unscaled metrics for each member with logs."""
    # Out-of-range rows are only needed to retain the user, so group them under a null day.
    day = when(
        date_code_between("log_date", calendar.origin, calendar.last_day),
        col("log_date"),
    )
    valid_logs = _cast_to_double(logs).filter(is_real_date("log_date"))
    daily_totals = valid_logs.groupBy("msno", day.alias("day")).agg(*floored_sums())
    return to_sequences(
        parse_date_columns(daily_totals, "day"), "day", calendar, METRICS, users=members
    )


def weekly_sequences(
    logs: DataFrame,
    members: DataFrame,
    calendar: Calendar = LISTENING_WEEKS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Build weekly ``steps`` of metric sums, log-normalised to [0, 1], for each member with logs."""
    weekly_totals = weekly_activity(_cast_to_double(logs))
    log_transformed = [ln(col(name) + LISTENING_OFFSET) for name in metrics]
    users = checkpoint(
        collect_periods(weekly_totals, "week_start", calendar, log_transformed, members)
    )

    all_weeks = users.select(explode("entries.channels").alias("week"))
    metric_cols = {name: col("week")[index] for index, name in enumerate(metrics)}
    moments = fit_moments(all_weeks.select(*alias_columns(metric_cols)), metrics)

    def rescale(week: Column) -> Column:
        return array(
            [capped_min_max(week[i], moments[name]) for i, name in enumerate(metrics)]
        )

    return pad_periods(users, calendar, len(metrics), rescale)


def _filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a valid transaction date and non-negative plan days and amount.

    Null or negative values cannot be log-transformed.
    """
    non_negative = payments.filter(
        all_of(col(name) >= 0 for name in _PAYMENT_AMOUNTS.values())
    )
    return filter_valid_dates(non_negative, "transaction_date")


def normalised_payments(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Log-normalise the plan days and amount of members' valid payments into ``_norm`` columns."""
    member_payments = restrict_to_users(_filter_valid_payments(payments), members)
    return log_normalize(checkpoint(member_payments), _PAYMENT_AMOUNTS, PAYMENT_OFFSET)


def monthly_payments(
    payments: DataFrame, members: DataFrame, end: date = date.max
) -> DataFrame:
    """Aggregate ``normalised_payments`` per member and month: max of each flag, mean of each amount.

    Payments after ``end`` contribute to the scaling parameters but are grouped under a null month.
    """
    transaction_date = col("transaction_date")
    month = when(
        transaction_date <= end, period_start(transaction_date, "month")
    ).alias("month_start")
    plan_cols = [*_PAYMENT_FLAGS, *_PAYMENT_AMOUNTS.values()]
    plan_counts = tally(_filter_valid_payments(payments), "msno", month, *plan_cols)
    plan_counts = checkpoint(plan_counts.join(members.select("msno"), "msno"))
    normalised = log_normalize(
        plan_counts, _PAYMENT_AMOUNTS, PAYMENT_OFFSET, FREQUENCY_COLUMN
    )
    return normalised.groupBy("msno", "month_start").agg(
        *[F.max(flag(col(name) == 1)).alias(name) for name in _PAYMENT_FLAGS],
        *[aggregates.mean(col(name)).alias(name) for name in _PAYMENT_AMOUNTS],
    )


def monthly_sequences(
    payments: DataFrame, members: DataFrame, calendar: Calendar = PAYMENT_MONTHS
) -> DataFrame:
    """Build monthly ``steps`` of ``PAYMENT_CHANNELS`` per paying member, up to ``calendar.end``."""
    monthly_stats = monthly_payments(payments, members, calendar.end)
    return to_sequences(monthly_stats, "month_start", calendar, PAYMENT_CHANNELS)


def align_inputs(
    labels: DataFrame, inputs: Mapping[str, DataFrame], complete: bool = False
) -> DataFrame:
    """Join each input to the labels as one column, which is null for users missing from that input.

    Each input has ``msno`` and one other column, which is renamed after the input. ``complete``
    uses inner joins to keep only users present in all inputs. This is far cheaper than filtering
    out nulls afterwards, which makes Spark recompute each sequence once per step.
    """
    renamed_inputs = [df.toDF("msno", name) for name, df in inputs.items()]
    return join_users(labels, *renamed_inputs, how="inner" if complete else "left")
