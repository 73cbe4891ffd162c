"""Tests for column expressions and calendars."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import lit

from lapsewise.functions.arrays import (
    arg_max,
    to_double_array,
    dot,
    one_hot,
    pad_left,
    standardize,
)
from lapsewise.functions.columns import recode
from lapsewise.functions.dates import (
    calendar_spine,
    calendar_period_index,
    is_real_date,
    to_date,
)
from lapsewise.functions.intervals import exact_interval, lower_bound
from lapsewise.functions.numbers import capped_ratio, clip, floored, sigmoid
from lapsewise.functions.payments import amount_per_day
from lapsewise.periods import (
    LISTENING_DAYS,
    LISTENING_WEEKS,
    PAYMENT_MONTHS,
    Calendar,
    Month,
)


def evaluate_columns(spark, *columns: Column) -> list:
    return list(spark.range(1).select(*columns).first())


def make_int_literals(*values: int | None) -> list[Column]:
    return [lit(value).cast("int") for value in values]


def parse_date_code(code: int) -> date | None:
    try:
        return (
            date(code // 10000, code // 100 % 100, code % 100)
            if code >= 10**7
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    "year", [-2016, 0, 999, 1000, 1582, 1900, 2000, 2016, 2017, 9999, 10000]
)
def test_date_parsing_matches_python_for_every_code_in_year(spark, year):
    codes = spark.range(year * 10000, (year + 1) * 10000).selectExpr("int(id) AS code")
    parsed_df = codes.select("*", to_date("code"), is_real_date("code"))
    for code, day, is_valid in parsed_df.collect():
        assert day == parse_date_code(code)
        assert is_valid is (day is not None)


def test_date_functions_propagate_null(spark):
    (null_code,) = make_int_literals(None)
    assert evaluate_columns(spark, is_real_date(null_code), to_date(null_code)) == [
        None,
        None,
    ]


def test_capped_ratio_applies_upper_bound_only(spark):
    pairs = [(5, 2), (5, 0), (0, 0), (-1, 0), (-1, 2), (None, 2)]
    ratios = evaluate_columns(
        spark, *[capped_ratio(*make_int_literals(*pair)) for pair in pairs]
    )
    assert ratios == [1, 1, None, None, -0.5, None]


@pytest.mark.parametrize(
    "paid, days, expected", [(150, 30, 5), (149, 0, 0), (0, 0, None)]
)
def test_amount_per_day(spark, paid, days, expected):
    df = spark.range(1).selectExpr(
        f"{paid} AS actual_amount_paid", f"{days} AS payment_plan_days"
    )
    assert df.select(amount_per_day()).first()[0] == expected


def test_clip_preserves_null_and_floored_maps_null_to_zero(spark):
    values = make_int_literals(-3, 2, 9, None)
    assert evaluate_columns(spark, *[clip(value, 0, 5) for value in values]) == [
        0,
        2,
        5,
        None,
    ]
    assert evaluate_columns(spark, *map(floored, values)) == [0, 2, 9, 0]


def test_sigmoid_handles_extreme_margins(spark):
    assert evaluate_columns(
        spark, *[sigmoid(lit(x)) for x in (-1e300, 0.0, 1e300)]
    ) == [0, 0.5, 1]


def test_recode_uses_default_for_unmapped_values(spark):
    mapping = {"male": "M", "female": "F"}
    recoded = [recode(lit(value), mapping, "U") for value in ["female", "Male", None]]
    assert evaluate_columns(spark, *recoded) == ["F", "U", "U"]


def test_arrays_are_left_padded_and_left_truncated(spark):
    padded = evaluate_columns(
        spark, pad_left(lit([1, 2]), 3), pad_left(lit([1, 2, 3, 4]), 3)
    )
    assert padded == [[0, 1, 2], [2, 3, 4]]


def test_one_hot_encodes_known_categories_only(spark):
    encoded = [one_hot(value, [4, 13]) for value in make_int_literals(13, 5, None)] + [
        one_hot(lit(4), [])
    ]
    assert evaluate_columns(spark, *encoded) == [[0, 1], [0, 0], [0, 0], []]


def test_elementwise_standardization_and_dot_product(spark):
    scaled = standardize(
        to_double_array(make_int_literals(5, None, 7)),
        centres=[1, 1, 1],
        spreads=[2, 2, 0],
    )
    products = [dot(scaled, [1, 2, 3]), dot(to_double_array([]), [])]
    assert evaluate_columns(spark, scaled, *products) == [[2, -0.5, 0], 1, 0]


def test_arg_max_returns_first_index_on_ties(spark):
    assert evaluate_columns(spark, arg_max(lit([1, 5, 5]))) == [1]


def test_default_calendars_have_documented_lengths():
    assert [c.length for c in (LISTENING_DAYS, LISTENING_WEEKS, PAYMENT_MONTHS)] == [
        215,
        31,
        13,
    ]
    assert LISTENING_WEEKS.origin == date(2016, 6, 27)
    assert (
        Calendar("week", date(2016, 7, 1), date(2017, 1, 31), keep_partial=True).length
        == 32
    )


@pytest.mark.parametrize("calendar", [LISTENING_DAYS, LISTENING_WEEKS, PAYMENT_MONTHS])
def test_calendar_period_index_and_spine_match_python(spark, calendar):
    days = spark.range(500).selectExpr("date_add(DATE'2015-12-01', int(id)) AS day")
    for day, period_index in days.select(
        "day", calendar_period_index("day", calendar)
    ).collect():
        in_range = calendar.origin <= day <= calendar.last_day
        assert period_index == (calendar.step_of(day) if in_range else None)
    period_starts = [
        calendar.period_start(period_index) for period_index in range(calendar.length)
    ]
    assert evaluate_columns(spark, calendar_spine(calendar)) == [period_starts]


def test_month_arithmetic_crosses_year_boundaries():
    assert Month.parse("2016-12") + 2 == Month(2017, 2)
    assert Month(2016, 2).last_day == date(2016, 2, 29)
    assert list(map(str, Month(2016, 12).through(Month(2017, 1)))) == [
        "2016-12",
        "2017-01",
    ]


def test_rejects_invalid_periods():
    with pytest.raises(ValueError, match="no month 13"):
        Month(2017, 13)
    with pytest.raises(ValueError, match="no whole week"):
        Calendar("week", date(2017, 1, 2), date(2017, 1, 4))


def test_exact_intervals_match_published_values(spark):
    counts = spark.sql(
        "SELECT * FROM VALUES (0L, 10L), (5L, 10L), (10L, 10L) AS t(hits, trials)"
    )
    bounds = [
        tuple(row[0])
        for row in counts.select(exact_interval("hits", "trials")).collect()
    ]
    assert np.allclose(bounds, [(0, 0.3085), (0.1871, 0.8129), (0.6915, 1)], atol=5e-5)
    assert bounds[0][0] == 0 and bounds[2][1] == 1


@settings(deadline=None, max_examples=50)
@given(st.integers(1, 300), st.integers(0, 300))
def test_lower_bound_gives_requested_binomial_tail_probability(hits, misses):
    trials = hits + misses
    (rate,) = lower_bound(np.array([hits]), np.array([trials]), 0.025)
    pmf = [
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    ]
    assert sum(pmf[hits:]) == pytest.approx(0.025, rel=1e-8)


def test_lower_bound_matches_normal_approximation_for_large_samples():
    (rate,) = lower_bound(np.array([10**9]), np.array([10**10]), 0.025)
    assert 0.1 - rate == pytest.approx(1.959964 * math.sqrt(0.09 / 10**10), rel=1e-3)
