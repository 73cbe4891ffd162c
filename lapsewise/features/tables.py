"""Feature tables for modelling. Each source is aggregated to one row per user before joining.

The compact table feeds the production model and derives its own label. The full table and its two
reduced variants are used in the model studies and take the supplied labels.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, getbit, inline, lit, struct

from lapsewise.features.labels import window_label_aggregates
from lapsewise.features.listening import (
    LOG_FEATURES,
    activity_state,
    filter_by_first_log_date,
    log_features,
    merge_activity,
)
from lapsewise.features.members import MEMBER_FEATURES, member_features
from lapsewise.features.payments import summary_aggregates
from lapsewise.features.transactions import (
    PAYMENT_LAYOUT,
    feature_names,
    repaired_transaction_features,
    transaction_features,
)
from lapsewise.functions.columns import all_not_null, first_match, alias_columns
from lapsewise.functions.dates import days_between, is_real_date
from lapsewise.functions.numbers import capped_ratio, positive_or_null, integer_divide
from lapsewise.functions.payments import PAYMENT_METHODS, expires_in, is_complete
from lapsewise.operators.joins import join_users
from lapsewise.operators.reshape import parse_date_columns
from lapsewise.periods import (
    FIRST_LOG_CUTOFF,
    ONE_DAY,
    TARGET_MONTH,
    Month,
    StudyConfig,
    date_code,
)

_COMPACT_COUNTERS = ("num_25", "num_50", "num_75", "num_985", "num_unq")
COMPACT_LISTENING = tuple(
    f"{stat}_{name}" for stat in ("avg", "sum") for name in _COMPACT_COUNTERS
)
METHOD_FLAGS = {f"payment_method_id_{method}": method for method in PAYMENT_METHODS}
COMPACT_FEATURES = (
    "city",
    "bd",
    "registration_length",
    "feature_autorenew",
    "feature_discount_mean",
    *COMPACT_LISTENING,
    *METHOD_FLAGS,
)

_DATE_COLUMNS = ("registration_init_time", "date_first", "transaction_date_first")

LOG_DEPENDENT_FEATURES = (*LOG_FEATURES, "listen_member_pct")
FULL_FEATURES = (
    *MEMBER_FEATURES,
    *LOG_FEATURES,
    *[name for name in feature_names(PAYMENT_LAYOUT) if name not in _DATE_COLUMNS],
    "listen_member_pct",
    "register_member_sub",
    "member_register_pct",
)
CATEGORICAL_FEATURES = (
    "city",
    "gender",
    "registered_via",
    "payment_method_id_most_common",
    "payment_plan_days_most_common",
    "is_auto_renew_change_or_not",
    "is_auto_renew_most_common",
    "is_cancel_change_or_not",
    "discount_positive_binary_has",
    "free_binary_has",
    "potential_churn_binary_has",
)
NUMERIC_FEATURES = tuple(
    name for name in FULL_FEATURES if name not in CATEGORICAL_FEATURES
)


def is_valid_member() -> Column:
    """True for a raw member row with a valid registration date and no null attribute except gender."""
    required_cols = ["city", "bd", "registered_via", "registration_init_time"]
    return all_not_null(required_cols) & is_real_date("registration_init_time")


def _compact_columns(target_start: Column) -> list[Column]:
    columns = {
        "city": "city",
        "bd": "bd",
        "registration_length": days_between("registration_init_time", target_start),
        "feature_autorenew": "always_auto_renew",
        "feature_discount_mean": "discount_mean",
        "is_churn": "is_churn",
    }
    for name in _COMPACT_COUNTERS:
        columns[f"avg_{name}"] = integer_divide(
            f"sum_{name}", positive_or_null(f"count_{name}")
        )
    for name in _COMPACT_COUNTERS:
        columns[f"sum_{name}"] = f"sum_{name}"
    for name, method in METHOD_FLAGS.items():
        columns[name] = getbit("methods_used", lit(method)).cast("int")
    return alias_columns(columns)


def _filter_valid_members(members: DataFrame) -> DataFrame:
    return parse_date_columns(
        members.filter(is_valid_member()), "registration_init_time"
    )


def compact_features(
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Build the window-based label and 60 features for the users in a study.

    Users must also have a valid member row and a complete payment. Listening means are truncated
    to integers.
    """
    is_eligible = is_complete()
    if study.feature_cutoff is not None:
        is_eligible &= col("transaction_date") <= date_code(study.feature_cutoff)
        logs = logs.filter(col("log_date") <= date_code(study.feature_cutoff))

    label_aggs = window_label_aggregates(study.target, study.grace)
    payment_stats = (
        payments.withColumn("counts", is_eligible)
        .groupBy("msno")
        .agg(*label_aggs, *summary_aggregates(col("counts")))
        .filter(col("is_expiring") & (col("valid_rows") > 0))
    )
    listening_stats = filter_by_first_log_date(
        activity_state(logs), study.first_log_cutoff
    )
    users = join_users(payment_stats, listening_stats, _filter_valid_members(members))
    return users.select("msno", *_compact_columns(lit(study.target.first_day)))


def monthly_snapshots(
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    months: Collection[Month],
    first_log_cutoff: date = FIRST_LOG_CUTOFF,
) -> DataFrame:
    """Build point-in-time ``compact_features`` as of the start of each ``target_month``.

    Only the label uses later payments. Each table is read once, regardless of the number of months.
    """
    months = sorted(set(months))

    def is_before_month(date_col: str, month: Month) -> Column:
        return col(date_col) < date_code(month.first_day)

    def build_payment_snapshot(month: Month) -> Column:
        is_prior_payment = is_before_month("transaction_date", month)
        _, is_churn = window_label_aggregates(month)
        return struct(
            lit(month.first_day).alias("target_month"),
            bool_or(is_prior_payment & expires_in(month)).alias("is_expiring"),
            is_churn,
            *summary_aggregates(is_prior_payment & is_complete()),
        )

    payment_stats = (
        payments.groupBy("msno")
        .agg(array(*map(build_payment_snapshot, months)).alias("months"))
        .select("msno", inline("months"))
        .filter(col("is_expiring") & (col("valid_rows") > 0))
    )
    # Aggregate each log row once, under the first target month that starts after it.
    known_from = first_match(
        (is_before_month("log_date", month), month.first_day) for month in months
    )
    tagged_logs = logs.filter(is_before_month("log_date", months[-1])).withColumn(
        "known_from", known_from
    )
    snapshots = join_users(
        payment_stats, activity_state(tagged_logs, ["msno", "known_from"])
    )
    snapshots = merge_activity(
        snapshots.filter(col("known_from") <= col("target_month")),
        payment_stats.columns,
    )
    users = join_users(
        filter_by_first_log_date(snapshots, first_log_cutoff),
        _filter_valid_members(members),
    )
    return users.select("target_month", "msno", *_compact_columns(col("target_month")))


def _with_membership_interactions(users: DataFrame) -> DataFrame:
    """Add days to first payment and the membership-to-tenure ratio, then drop the date columns."""
    interactions = {
        "register_member_sub": days_between(
            "registration_init_time", "transaction_date_first"
        ),
        "member_register_pct": capped_ratio("membership_days", "register_days"),
    }
    return users.withColumns(interactions).drop(*_DATE_COLUMNS)


def full_features(
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    labels: DataFrame,
    target: Month = TARGET_MONTH,
) -> DataFrame:
    """Return the supplied label and the 64 ``FULL_FEATURES`` for members with payments and logs."""
    users = join_users(
        member_features(members, labels, target.first_day - ONE_DAY),
        log_features(logs),
        transaction_features(payments, target),
    )
    listening_ratio = capped_ratio("date_count", "membership_days")
    return _with_membership_interactions(
        users.withColumn("listen_member_pct", listening_ratio)
    )


def no_log_features(
    members: DataFrame,
    payments: DataFrame,
    labels: DataFrame,
    target: Month = TARGET_MONTH,
) -> DataFrame:
    """Build member features, repaired payment features and their interactions without reading logs."""
    users = join_users(
        member_features(members, labels, target.first_day - ONE_DAY),
        repaired_transaction_features(payments, target),
    )
    return _with_membership_interactions(users)


def log_only_features(
    members: DataFrame, logs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the supplied label and the 22 ``LOG_FEATURES`` for members with logs."""
    return join_users(labels, members.select("msno"), log_features(logs)).drop(
        *_DATE_COLUMNS
    )
