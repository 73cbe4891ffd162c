"""Wide per-user transaction features, computed from raw or repaired payments.

Features fall into three groups: categorical plan attributes, amounts and payment timing. Each
group is computed from pre-aggregated rows partitioned by user.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp, when

from lapsewise.features.payments import (
    DATES,
    GAPS,
    PLAN_DETAILS,
    distinct_date_pairs,
    drop_unrepairable,
    repair_plans,
)
from lapsewise.functions import aggregates as tallied
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import flag, alias_columns
from lapsewise.functions.dates import all_valid_dates, days_between
from lapsewise.functions.numbers import as_double, floored, or_zero
from lapsewise.functions.payments import (
    amount_per_day,
    discount,
    is_at_risk,
    is_complete,
    is_free,
)
from lapsewise.operators.joins import join_users
from lapsewise.operators.tallies import modes_per_user, tally
from lapsewise.periods import TARGET_MONTH, Month

Layout = Mapping[str, Sequence[str]]

# Statistics to compute for each payment column. Features are named <column>_<statistic>.
PAYMENT_LAYOUT: Layout = {
    "payment_method_id": ("nunique", "most_common"),
    "payment_plan_days": ("nunique", "most_common"),
    "plan_list_price": ("nunique", "most_common", "mean", "std"),
    "actual_amount_paid": ("nunique", "most_common", "mean", "std"),
    "is_auto_renew": ("pcet_of_zero", "change_or_not", "most_common"),
    "is_cancel": ("mean", "change_or_not"),
    "discount_amount": ("find_positive_pct", "mean", "sum"),
    "discount_positive": ("binary_has",),
    "free": ("mean", "binary_has"),
    "length": ("mean", "sum", "std"),
    "amtperday": ("mean", "std"),
    "transaction_date": ("first",),
    "d_transaction": ("mean", "std"),
    "d_expire_date": ("mean", "std"),
    "potential_churn": ("binary_has",),
}
REPAIRED_LAYOUT: Layout = {
    **PAYMENT_LAYOUT,
    "plan_list_price": ("nunique", "most_common", "mean", "max_min_diff"),
    "actual_amount_paid": ("nunique", "most_common", "mean", "max_min_diff"),
    "discount_amount": ("find_positive_pct", "mean", "sum", "has_discount"),
    "discount_positive": (),
    "free": ("mean", "has_discount"),
    "amtperday": ("mean",),
    "potential_churn": ("has_discount",),
}

# Despite their names, the last two only indicate whether a value ever changed.
_AMOUNT_STATISTICS = {
    "mean": lambda value: or_zero(tallied.mean(value)),
    "sum": tallied.total,
    "max_min_diff": tallied.value_range,
    "pcet_of_zero": tallied.zero_share,
    "find_positive_pct": tallied.positive_share,
    "binary_has": tallied.varies,
    "has_discount": tallied.varies,
}
# For a single payment, the standard deviation is null for these columns and 0 for all others.
_PRICES = ("plan_list_price", "actual_amount_paid")


def feature_names(layout: Layout) -> list[str]:
    """Return the layout's feature column names in output order."""
    names = [f"{column}_{stat}" for column, stats in layout.items() for stat in stats]
    return [*names, "membership_days"]


def _categorical_plan_features(plans: DataFrame) -> DataFrame:
    """Compute each plan column's distinct count, mode and distinct count minus one per user."""
    changes = {
        f"{name}_change_or_not": col(f"{name}_nunique") - 1 for name in PLAN_DETAILS
    }
    return modes_per_user(plans, PLAN_DETAILS).withColumns(changes)


def _amount_features(plans: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate prices, discounts and flags per user, as specified by ``layout``."""
    values = {name: col(name) for name in (*PLAN_DETAILS, "potential_churn")} | {
        "discount_amount": discount(),
        "discount_positive": floored(discount()),
        "free": flag(is_free()),
        "amtperday": amount_per_day(),
    }
    features, user_means = {}, {}
    for name, value in values.items():
        for stat in layout[name]:
            if stat in _AMOUNT_STATISTICS:
                features[f"{name}_{stat}"] = _AMOUNT_STATISTICS[stat](value)
        if "std" in layout[name]:
            user_means[f"{name}_centre"] = tallied.mean(
                value, Window.partitionBy("msno")
            )
            stddev = tallied.sample_std(value, col(f"{name}_centre"))
            features[f"{name}_std"] = stddev if name in _PRICES else or_zero(stddev)
    return plans.withColumns(user_means).groupBy("msno").agg(*alias_columns(features))


def _per_payment_moments(name: str, weight: Column) -> dict[str, Column]:
    """Build per-payment mean and standard deviation aggregates for a day-count column.

    The value applies to ``weight`` payments of each date pair; the rest count as 0 days.
    """
    days = as_double(name)
    num_payments = F.sum(FREQUENCY_COLUMN)
    total = F.sum(weight * days)
    sum_squares = F.sum(weight * days * days)
    return {
        f"{name}_mean": or_zero(total / num_payments),
        f"{name}_std": or_zero(tallied.std_from_sums(num_payments, total, sum_squares)),
    }


def _timing_features(payments: DataFrame, floor_gaps: bool) -> DataFrame:
    """Aggregate plan lengths, gaps between payments and total membership days per user."""
    length = col("length")
    days_added = when(col("is_first"), length).otherwise(col("d_expire_date"))
    features = {
        **_per_payment_moments("length", col(FREQUENCY_COLUMN)),
        "length_sum": tallied.total(length),
        "transaction_date_first": F.min("transaction_date"),
        "membership_days": F.sum(days_added),
    }
    for gap in GAPS:
        if floor_gaps:
            features |= _per_payment_moments(gap, lit(1))
        else:
            features[f"{gap}_mean"] = or_zero(avg(gap))
            features[f"{gap}_std"] = or_zero(stddev_samp(gap))
    date_pairs = distinct_date_pairs(payments).withColumn(
        "length", days_between(*DATES)
    )
    return date_pairs.groupBy("msno").agg(*alias_columns(features))


def _build_transaction_features(
    payments: DataFrame, layout: Layout, target: Month, floor_gaps: bool
) -> DataFrame:
    at_risk = flag(is_at_risk(target)).alias("potential_churn")
    valid_payments = payments.filter(all_valid_dates(DATES))
    plans = tally(valid_payments, "msno", *PLAN_DETAILS, at_risk).repartition("msno")
    return join_users(
        _categorical_plan_features(plans),
        _amount_features(plans, layout),
        _timing_features(payments, floor_gaps),
    ).select("msno", *feature_names(layout))


def transaction_features(
    payments: DataFrame, target: Month = TARGET_MONTH
) -> DataFrame:
    """Compute the 35 ``PAYMENT_LAYOUT`` features per user from complete rows with valid dates."""
    return _build_transaction_features(
        payments.filter(is_complete()), PAYMENT_LAYOUT, target, floor_gaps=False
    )


def repaired_transaction_features(
    payments: DataFrame,
    target: Month = TARGET_MONTH,
    drop_unrepaired: bool = False,
    floor_gaps: bool = False,
) -> DataFrame:
    """Compute the 34 ``REPAIRED_LAYOUT`` features per user after imputing missing plan details."""
    repaired = repair_plans(payments.filter(is_complete()))
    if drop_unrepaired:
        repaired = drop_unrepairable(repaired)
    return _build_transaction_features(repaired, REPAIRED_LAYOUT, target, floor_gaps)
