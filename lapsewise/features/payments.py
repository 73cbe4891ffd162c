"""Payment transformations: plan repair, chronological ordering, summaries and attribute modes.

Operations that need a user's rows in one partition run on frequency tables of the user's distinct
plans or date pairs. Their cardinality is bounded by the price list and the calendar, so a shared
account cannot overload a task regardless of its payment volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.dates import all_valid_dates, days_between
from lapsewise.functions.numbers import floored, has_bit, positive_or_null
from lapsewise.functions.payments import (
    PAYMENT_METHODS,
    discount,
    is_at_risk,
    is_complete,
    is_overpaid,
    method_bit,
    plan_days_for,
)
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.ranking import add_fact_row_numbers
from lapsewise.operators.reshape import to_long, parse_date_columns
from lapsewise.operators.tallies import expand_copies, tally
from lapsewise.periods import Month
from lapsewise.sources.schemas import PAYMENTS

DATES = ("transaction_date", "membership_expire_date")
GAPS = {"d_transaction": "transaction_date", "d_expire_date": "membership_expire_date"}
PLAN_DETAILS = tuple(name for name in PAYMENTS.names if name not in ("msno", *DATES))

_DATE_CODE_UPPER_BOUND = 2**31


def repair_plans(payments: DataFrame) -> DataFrame:
    """Impute plan details where the amount paid exceeds the list price; flag them as ``repaired``.

    These rows are missing their list price and duration. The plan is inferred from the overpayment.
    """
    overpaid = is_overpaid()
    list_price = when(overpaid, col("actual_amount_paid")).otherwise(
        col("plan_list_price")
    )
    plan_days = coalesce(
        when(overpaid, plan_days_for(-discount())), "payment_plan_days"
    )
    repaired_cols = {
        "payment_plan_days": plan_days,
        "plan_list_price": list_price,
        "repaired": overpaid,
    }
    return payments.withColumns(repaired_cols).select(
        *payments.columns, discount().alias("discount_amount"), "repaired"
    )


def _is_unrepairable() -> Column:
    return col("repaired") & col("payment_plan_days").eqNullSafe(0)


def drop_unrepairable(repaired: DataFrame) -> DataFrame:
    """Drop overpaid rows that still have zero plan days after ``repair_plans``."""
    return repaired.filter(~_is_unrepairable())


def count_repairs(repaired: DataFrame) -> dict[str, int]:
    """Count the repaired and unrepairable rows in the output of ``repair_plans``."""
    counts = repaired.agg(
        count_if(col("repaired") & ~_is_unrepairable()).alias("repaired_rows"),
        count_if(_is_unrepairable()).alias("dropped_rows"),
    )
    return counts.first().asDict()


def payment_history(releases: DataFrame) -> DataFrame:
    """Number each user's payments by date as ``txn_no``, sorted by user and that number."""
    sort_keys = [asc_nulls_last(name) for name in (*DATES, "release_no", *PLAN_DETAILS)]
    numbered = add_fact_row_numbers(releases, "msno", sort_keys, "txn_no")
    return numbered.select("msno", "txn_no", "release_no", *PAYMENTS.names[1:])


def distinct_date_pairs(payments: DataFrame) -> DataFrame:
    """Return each user's distinct valid date pairs, with their frequency as ``copies``.

    Adds the number of ``earlier_rows``, an ``is_first`` flag, and the two ``GAPS`` since the
    previous pair, which are null unless positive.
    """
    user_window = Window.partitionBy("msno").orderBy(*DATES)
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gaps = {
        gap: days_between(lag(date_col).over(user_window), date_col)
        for gap, date_col in GAPS.items()
    }
    pair_counts = tally(payments.filter(all_valid_dates(DATES)), "msno", *DATES)
    return (
        parse_date_columns(pair_counts, *DATES)
        .withColumns(
            {
                **gaps,
                "earlier_rows": F.sum(FREQUENCY_COLUMN).over(cumulative_window)
                - col(FREQUENCY_COLUMN),
            }
        )
        .withColumn("is_first", isnull("d_transaction"))
        .withColumns({gap: positive_or_null(gap) for gap in GAPS})
    )


def transaction_gaps(payments: DataFrame) -> DataFrame:
    """Compute days since the user's previous payment and expiry for each payment with valid dates.

    Missing or non-positive gaps are null, and 0 in the corresponding ``_floored`` column.
    """
    txn_no = (col("earlier_rows") + col("copy_no")).alias("txn_no")
    gaps = {gap: when(col("copy_no") == 1, col(gap)) for gap in GAPS}
    floored_gaps = {f"{gap}_floored": floored(value) for gap, value in gaps.items()}
    return expand_copies(distinct_date_pairs(payments)).select(
        "msno", txn_no, *DATES, *alias_columns(gaps | floored_gaps)
    )


def summary_aggregates(condition: Column) -> list[Column]:
    """Return fixed-size per-user aggregates over the payment rows matching ``condition``."""
    return [
        count_if(condition).alias("valid_rows"),
        F.min(when(condition, col("is_auto_renew"))).alias("always_auto_renew"),
        avg(when(condition, discount())).alias("discount_mean"),
        bit_or(when(condition, method_bit())).alias("methods_used"),
    ]


def payment_summary(payments: DataFrame) -> DataFrame:
    """Summarise auto-renewal, mean discount and payment methods over each user's complete rows.

    Supports streaming.
    """
    methods = sequence(lit(PAYMENT_METHODS[0]), lit(PAYMENT_METHODS[-1]))
    return (
        payments.filter(is_complete())
        .groupBy("msno")
        .agg(*summary_aggregates(lit(True)))
        .withColumn(
            "payment_methods", F.filter(methods, lambda m: has_bit("methods_used", m))
        )
        .drop("methods_used")
    )


def at_risk_payments(
    payments: DataFrame, members: DataFrame, target: Month, stored_payments: DataFrame
) -> DataFrame:
    """Return payments expiring in ``target`` without auto-renewal, enriched with member details.

    ``payments`` may be a stream. ``stored_payments`` is only used to detect skewed join keys.
    """
    at_risk = is_at_risk(target)
    flagged = payments.filter(at_risk).select(
        "msno", *DATES, "payment_method_id", "is_cancel"
    )
    member_details = members.select("msno", "city", "registered_via")
    key_counts = tally(stored_payments.filter(at_risk), "msno")
    return parse_date_columns(
        join_lookup(flagged, member_details, how="left", key_counts=key_counts), *DATES
    )


def payment_attribute_modes(
    payments: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the mode of each attribute per user, as ``msno``, ``attribute``, ``habit``.

    Ties are broken by earliest occurrence. Null dates sort last.
    """
    # Pack both dates into one number, which unlike a struct avoids a sort-based aggregation.
    transaction_date, expiry_date = (
        ifnull(date_col, lit(_DATE_CODE_UPPER_BOUND)) for date_col in DATES
    )
    sort_key = (
        transaction_date.cast("decimal(10, 0)") * (4 * _DATE_CODE_UPPER_BOUND)
        + expiry_date
    )
    plan_counts = payments.groupBy("msno", *attributes).agg(
        count("*").alias(FREQUENCY_COLUMN), F.min(sort_key).alias("first_seen")
    )
    return (
        to_long(
            plan_counts.repartition("msno"),
            ["msno", FREQUENCY_COLUMN, "first_seen"],
            attributes,
            "attribute",
        )
        .filter(isnotnull("value"))
        .groupBy("msno", "attribute", "value")
        .agg(
            F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN),
            F.min("first_seen").alias("first_seen"),
        )
        .groupBy("msno", "attribute")
        .agg(
            min_by(
                "value", struct(-col(FREQUENCY_COLUMN), "first_seen", "value")
            ).alias("habit")
        )
    )
