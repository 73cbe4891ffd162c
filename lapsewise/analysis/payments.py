"""Analysis of payment behaviour and its relationship to churn and listening activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from lapsewise.analysis.members import filter_comparable_members
from lapsewise.execution import checkpoint
from lapsewise.features.payments import payment_attribute_modes
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.dates import is_real_date
from lapsewise.functions.numbers import below_limit_or_null, or_zero
from lapsewise.functions.payments import discount
from lapsewise.operators.joins import join_lookup, join_users
from lapsewise.operators.quantiles import box_stats, exact_quantiles
from lapsewise.operators.ranking import build_value_index
from lapsewise.operators.reshape import to_long, parse_date_columns
from lapsewise.operators.statistics import churn_counts, with_churn_rate
from lapsewise.operators.tallies import tally

PAYMENT_TERMS = ("payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel")
# Exclude yearly plans, which would dominate the box-plot scale.
BOX_PLOT_PLAN_DAYS_LIMIT = 300


def payment_mix(payments: DataFrame) -> DataFrame:
    """Count payments per combination of method, plan length, auto-renewal and cancellation."""
    return tally(payments, *PAYMENT_TERMS).withColumnRenamed(
        FREQUENCY_COLUMN, "row_count"
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, net discount and counts by discount sign."""
    valid_date = when(is_real_date("transaction_date"), col("transaction_date"))
    discount_amount = discount()
    totals = payments.agg(
        count("*").alias("row_count"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        or_zero(F.sum(discount_amount)).alias("net_discount"),
        count_if(discount_amount == 0).alias("same_rows"),
        count_if(discount_amount > 0).alias("discounted_rows"),
        count_if(discount_amount < 0).alias("overpaid_rows"),
    )
    return parse_date_columns(totals, "first_date", "last_date")


def churn_by_habit(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute churn rates and confidence intervals by per-user modes of the ``PAYMENT_TERMS``."""
    user_modes = payment_attribute_modes(payments, PAYMENT_TERMS).join(labels, "msno")
    return with_churn_rate(
        user_modes.groupBy("attribute", "habit").agg(*churn_counts())
    )


def spending_boxplot_stats(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute box-plot statistics for per-user total paid and mean plan length by churn label."""
    spending = payments.groupBy("msno").agg(
        F.sum("actual_amount_paid").alias("total_paid"),
        below_limit_or_null(avg("payment_plan_days"), BOX_PLOT_PLAN_DAYS_LIMIT).alias(
            "mean_plan_days"
        ),
    )
    values = to_long(
        spending.join(labels, "msno"), ["is_churn"], spending.columns[1:], "measure"
    )
    return box_stats(values, ["measure", "is_churn"], "value", "users")


def activity_by_method(
    members: DataFrame, payments: DataFrame, log_counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute quartiles of user activity level by channel, payment method and auto-renewal.

    A user's level is the dense rank of their ``log_rows``, which limits the effect of outliers.
    Each payment counts once. ``log_counts`` is scanned twice.
    """
    activity_levels = checkpoint(build_value_index(log_counts, "log_rows", "level"))
    payment_columns = ["payment_method_id", "is_auto_renew"]
    payers = join_users(
        join_lookup(log_counts, activity_levels, ["log_rows"]),
        filter_comparable_members(members),
        labels,
        tally(payments.dropna(subset=payment_columns), "msno", *payment_columns),
    )
    quartiles = {"q1": 0.25, "median_level": 0.5, "q3": 0.75}
    summary = exact_quantiles(
        payers,
        ["registered_via", *payment_columns],
        "level",
        quartiles,
        FREQUENCY_COLUMN,
    )
    return summary.withColumnRenamed("value_count", "payment_rows")
