"""Window-based and gap-based churn labels.

Window-based: a user whose plan expires in the target month churns unless a payment made in that
month or the grace month extends their membership into the grace month.

Gap-based: a user's anchor is their latest purchase made before the target month and expiring in it.
They churn unless another purchase is made on or after the anchor date and less than 30 days after
the anchor expiry, and expires later. A purchase is a non-cancellation payment with two valid dates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.functions.columns import flag, alias_columns, recode
from lapsewise.functions.dates import (
    date_code_between,
    days_between,
    month_number,
    month_start,
)
from lapsewise.functions.numbers import bit_at, floored, has_bit
from lapsewise.functions.payments import expires_in, is_complete
from lapsewise.operators.joins import join_lookup, restrict_to_users
from lapsewise.operators.reshape import filter_valid_dates, union_by_name
from lapsewise.periods import ONE_DAY, Month, Span, date_code, month_after

RENEWAL_DAYS = 30
STATUS_NAMES = {0: "retained", 1: "churned"}

_MAX_DAYS_IN_MONTH = 31


def _expires_on_or_after_start(span: Span) -> Column:
    return col("membership_expire_date") >= date_code(span.first_day)


def renews_into(target: Span, grace: Span) -> Column:
    """True for a complete raw payment made from ``target`` through ``grace`` that renews into ``grace``."""
    in_renewal_window = date_code_between(
        "transaction_date", target.first_day, grace.last_day
    )
    return (
        (col("is_cancel") == 0)
        & in_renewal_window
        & _expires_on_or_after_start(grace)
        & is_complete()
    )


def window_label_aggregates(target: Span, grace: Span | None = None) -> list[Column]:
    """Return the per-user ``is_expiring`` and ``is_churn`` aggregates over raw payments."""
    grace = grace or month_after(target)
    if grace.first_day <= target.last_day:
        raise ValueError("the grace month must come after the target month")
    return [
        bool_or(expires_in(target)).alias("is_expiring"),
        (1 - F.max(flag(renews_into(target, grace)))).alias("is_churn"),
    ]


def labels_by_window(
    payments: DataFrame, target: Span, grace: Span | None = None
) -> DataFrame:
    """Compute ``is_churn`` for users expiring in ``target``; ``grace`` defaults to the next month."""
    return (
        payments.filter(_expires_on_or_after_start(target))
        .groupBy("msno")
        .agg(*window_label_aggregates(target, grace))
        .filter("is_expiring")
        .drop("is_expiring")
    )


def expiring_cohort(payments: DataFrame, target: Month) -> DataFrame:
    """Return all payments of users with any expiry in ``target``, including on a cancellation."""
    expiring_users = payments.filter(expires_in(target)).select("msno").distinct()
    return restrict_to_users(payments, checkpoint(expiring_users))


def filter_candidate_purchases(
    payments: DataFrame, first_month: Month, last_month: Month, renewal_days: int
) -> DataFrame:
    """Keep the purchases that can anchor or renew a plan expiring in the given month range."""
    if renewal_days < 1:
        raise ValueError("renewal_days must be at least 1")
    is_before_cutoff = col("transaction_date") < date_code(
        last_month.last_day + timedelta(renewal_days)
    )
    candidates = payments.filter(
        (col("is_cancel") == 0)
        & _expires_on_or_after_start(first_month)
        & is_before_cutoff
    )
    return filter_valid_dates(candidates, "transaction_date", "membership_expire_date")


def _purchases_per_month(
    payments: DataFrame, months: Sequence[Month], renewal_days: int
) -> DataFrame:
    """Explode each purchase into one row per target month in which it could anchor or renew a plan.

    ``made`` and ``expires`` are day offsets from the first day of that month.
    """
    first_month, last_month = min(months), max(months)
    month, from_month, expiry_month = map(col, ["month", "from_month", "expiry_month"])
    earliest_renewable_month = month_number(
        date_sub("transaction_date", renewal_days - 1)
    )
    candidate_months = sequence(from_month, least(expiry_month, lit(last_month.number)))
    return (
        filter_candidate_purchases(payments, first_month, last_month, renewal_days)
        .withColumn(
            "from_month", greatest(earliest_renewable_month, lit(first_month.number))
        )
        .withColumn("expiry_month", month_number("membership_expire_date"))
        # Avoid a filter here: predicate pushdown would duplicate all of the date arithmetic.
        .withColumn(
            "month", explode(when(from_month <= expiry_month, candidate_months))
        )
        .filter(month.isin([target.number for target in months]))
        .withColumn("target_month", month_start(month))
        .select(
            "target_month",
            "msno",
            (expiry_month > month).alias("outlasts_month"),
            days_between("target_month", "transaction_date").alias("made"),
            days_between("target_month", "membership_expire_date").alias("expires"),
        )
    )


def _renewal_aggregates(renewal_days: int) -> list[Column]:
    """Return the aggregates over ``_purchases_per_month`` that determine a user's monthly label.

    ``anchor`` packs the anchor's two day offsets into one integer, preserving their sort order.
    ``renewed_early`` is the offset of the latest purchase before the month that expires after it.
    ``renewed_days`` is a bitmask of the days of the month on which an expiry would be renewed by a
    purchase made in the month or later.
    """
    purchase_offset, expiry_offset, expires_after_month = map(
        col, ["made", "expires", "outlasts_month"]
    )
    is_before_month = purchase_offset < 0
    before_expiry_mask = bit_at(least(expiry_offset, lit(_MAX_DAYS_IN_MONTH))) - 1
    outside_window_mask = bit_at(floored(purchase_offset - (renewal_days - 1))) - 1
    renewed_mask = before_expiry_mask.bitwiseAND(bitwise_not(outside_window_mask))
    return [
        F.max(
            when(
                is_before_month & ~expires_after_month,
                purchase_offset * _MAX_DAYS_IN_MONTH + expiry_offset,
            )
        ).alias("anchor"),
        F.max(when(is_before_month & expires_after_month, purchase_offset)).alias(
            "renewed_early"
        ),
        bit_or(when(~is_before_month, renewed_mask)).alias("renewed_days"),
    ]


def labels_by_gap(
    payments: DataFrame, months: Sequence[Month], renewal_days: int = RENEWAL_DAYS
) -> DataFrame:
    """Compute ``anchor_date``, ``anchor_expiry`` and ``is_churn`` per ``target_month`` and ``msno``.

    Uses a single aggregation with fixed-size state per user and month. The equivalent self-join
    would cause a row explosion on shared accounts.
    """
    purchase_offset = floor(col("anchor") / _MAX_DAYS_IN_MONTH).cast("int")
    expiry_offset = pmod("anchor", lit(_MAX_DAYS_IN_MONTH))
    is_renewed = (col("renewed_early") >= purchase_offset) | has_bit(
        "renewed_days", expiry_offset
    )
    return (
        _purchases_per_month(payments, months, renewal_days)
        .groupBy("target_month", "msno")
        .agg(*_renewal_aggregates(renewal_days))
        .filter(isnotnull("anchor"))
        .select(
            "target_month",
            "msno",
            date_add("target_month", purchase_offset).alias("anchor_date"),
            date_add("target_month", expiry_offset).alias("anchor_expiry"),
            (1 - flag(is_renewed)).alias("is_churn"),
        )
    )


def _renews_anchor(
    purchase_date: Column, expiry_date: Column, renewal_days: int
) -> Column:
    renewal_deadline = date_add("anchor_expiry", renewal_days - 1)
    return purchase_date.between(col("anchor_date"), renewal_deadline) & (
        expiry_date > col("anchor_expiry")
    )


def find_renewals(
    payments: DataFrame, month: Month, renewal_days: int = RENEWAL_DAYS
) -> DataFrame:
    """Return the purchases that renew an anchor of ``month``, with their ``days_after_expiry``."""
    retained = labels_by_gap(payments, [month], renewal_days).filter(
        col("is_churn") == 0
    )
    anchors = checkpoint(retained.select("msno", "anchor_date", "anchor_expiry"))
    purchase_date = col("transaction_date")
    expiry_date = col("membership_expire_date")
    return (
        join_lookup(
            filter_candidate_purchases(payments, month, month, renewal_days), anchors
        )
        .filter(_renews_anchor(purchase_date, expiry_date, renewal_days))
        .select(*anchors.columns, purchase_date, expiry_date)
        .withColumn("days_after_expiry", days_between("anchor_expiry", purchase_date))
    )


def dated_labels_by_gap(
    payments: DataFrame, month: Month, renewal_days: int = RENEWAL_DAYS
) -> DataFrame:
    """Compute one month's gap labels with each user's ``renewed_on`` date. Supports streaming.

    Late-arriving rows can change the anchor, and therefore the first renewal, so the state holds
    each user's distinct date pairs. Expiries after the month are clamped to a single date, which
    bounds a user's state at 32 pairs per calendar day regardless of payment volume.
    """
    start, end = month.first_day, month.last_day
    clamped_expiry = least("membership_expire_date", lit(end + ONE_DAY))
    date_pair = struct(
        col("transaction_date").alias("made"), clamped_expiry.alias("expires")
    )
    anchor_candidates = F.filter(
        "pairs", lambda p: (p.made < start) & (p.expires <= end)
    )
    anchor = col("anchor")
    renewals = F.filter(
        "pairs", lambda p: _renews_anchor(p.made, p.expires, renewal_days)
    )
    return (
        filter_candidate_purchases(payments, month, month, renewal_days)
        .groupBy("msno")
        .agg(collect_set(date_pair).alias("pairs"))
        .withColumn("anchor", array_max(anchor_candidates))
        .filter(anchor.isNotNull())
        .withColumns({"anchor_date": anchor.made, "anchor_expiry": anchor.expires})
        .select("msno", "anchor_expiry", array_min(renewals).made.alias("renewed_on"))
        .withColumn("is_churn", flag(isnull("renewed_on")))
    )


def label_agreement(**sources: DataFrame) -> DataFrame:
    """Return the user count and percentage per status combination across the named label tables."""
    source_labels = [
        labels.select("msno", labels.is_churn.alias(name))
        for name, labels in sources.items()
    ]
    statuses = {
        name: recode(F.max(name), STATUS_NAMES, otherwise="none") for name in sources
    }
    return (
        union_by_name(source_labels)
        .groupBy("msno")
        .agg(*alias_columns(statuses))
        .groupBy(*sources)
        .agg(count("*").alias("users"))
        .withColumn(
            "pct", 100.0 * col("users") / F.sum("users").over(Window.partitionBy())
        )
    )
