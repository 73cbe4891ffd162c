"""Row-level expressions for raw payment records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lapsewise.functions.columns import all_not_null, recode
from lapsewise.functions.dates import date_code_between
from lapsewise.functions.numbers import bit_at
from lapsewise.periods import Month, Span
from lapsewise.sources.schemas import PAYMENTS

PAYMENT_METHODS = range(1, 46)

# Known prices by plan length in days.
PLAN_PRICES = {
    7: (35,),
    30: (100, 119, 129, 131, 134, 149, 150),
    60: (300,),
    80: (400,),
    90: (447, 450, 480),
    180: (536, 799, 894, 930),
    365: (1788,),
}


def is_complete() -> Column:
    """Return true if all payment columns are non-null."""
    return all_not_null(PAYMENTS.names)


def discount() -> Column:
    """Return the list price minus the amount paid; negative for overpayments."""
    return col("plan_list_price").cast("long") - col("actual_amount_paid")


def is_overpaid() -> Column:
    """Return whether the amount paid exceeds the list price; false if either is null."""
    return coalesce(col("actual_amount_paid") > col("plan_list_price"), lit(False))


def is_free() -> Column:
    """Return true if the amount paid is 0, e.g. for a free trial."""
    return col("actual_amount_paid") == 0


def amount_per_day() -> Column:
    """Return the amount paid per plan day. Zero-day plans yield 0, or null if nothing was paid."""
    paid = col("actual_amount_paid")
    days = col("payment_plan_days")
    return when((days == 0) & (paid != 0), 0.0).otherwise(try_divide(paid, days))


def expires_in(span: Span) -> Column:
    """Return true if the expiry date, compared as a raw integer, falls within ``span``."""
    return date_code_between("membership_expire_date", span.first_day, span.last_day)


def is_at_risk(month: Month) -> Column:
    """Return true if the plan expires in ``month`` and auto-renew is off."""
    return (col("is_auto_renew") == 0) & expires_in(month)


def plan_days_for(price: Column) -> Column:
    """The length of the plan that was sold at this price; null for an unknown price."""
    return recode(
        price, {p: days for days, prices in PLAN_PRICES.items() for p in prices}
    )


def method_bit() -> Column:
    """Return the bitmask for the payment method, or 0 if the method is unknown."""
    method = col("payment_method_id")
    is_known = method.between(PAYMENT_METHODS[0], PAYMENT_METHODS[-1])
    return when(is_known, bit_at(method)).otherwise(0)
