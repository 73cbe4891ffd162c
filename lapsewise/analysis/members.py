"""Analysis of member demographics and churn by demographic group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from lapsewise.features.labels import STATUS_NAMES
from lapsewise.features.members import KNOWN_GENDERS
from lapsewise.operators.density import kernel_density
from lapsewise.operators.quantiles import box_stats, exact_quantiles
from lapsewise.operators.ranking import add_row_numbers
from lapsewise.operators.reshape import count_crosstab, to_categories
from lapsewise.operators.statistics import (
    churn_counts,
    ecdf,
    rank_categories,
    rank_sum_test,
    with_churn_rate,
    with_rate_interval,
)

# Ages are self-reported: 0 means missing, and extreme values are data entry errors.
REPORTED_AGE_RANGE = range(1, 100)
PLAUSIBLE_AGE_RANGE = range(11, 100)
AGE_BANDWIDTH = 1.0

# This channel has too few members to be broken down further.
RARE_CHANNEL = 13

DEMOGRAPHICS = ("gender", "city", "registered_via")
_CITY_AND_CHANNEL = ["city", "registered_via"]


def filter_by_age(members: DataFrame, age_range: range) -> DataFrame:
    """Return members whose age is in ``age_range``."""
    return members.filter(col("bd").between(age_range[0], age_range[-1]))


def filter_comparable_members(members: DataFrame) -> DataFrame:
    """Return members with a plausible age who registered through a common channel."""
    return filter_by_age(members, PLAUSIBLE_AGE_RANGE).filter(
        col("registered_via") != RARE_CHANNEL
    )


def _labelled_ages(members: DataFrame, labels: DataFrame) -> DataFrame:
    return filter_by_age(members, REPORTED_AGE_RANGE).join(labels, "msno")


def churn_by_demographic(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank churn rates, with confidence intervals, by gender, city and registration channel."""
    counts = (
        to_categories(
            members.join(labels, "msno"), ["is_churn"], DEMOGRAPHICS, "attribute"
        )
        .filter(col("category") != "")
        .groupBy("attribute", "category")
        .agg(*churn_counts())
    )
    ranked = rank_categories(counts, col("churners") / col("users"), "churn_rank")
    rates = with_churn_rate(ranked)
    return rates.select(
        *counts.columns, "churn_pct", "lower_pct", "upper_pct", "churn_rank"
    )


def gender_by_label(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Count retained and churned users by gender, using ``NA`` for a missing gender or member."""
    genders = labels.join(members, "msno", "left").fillna({"gender": "NA"})
    return count_crosstab(genders, ["gender"], "is_churn", STATUS_NAMES)


def male_share(members: DataFrame) -> DataFrame:
    """Compute the male percentage and its confidence interval by city and registration channel."""
    valid_members = filter_comparable_members(members).filter(
        isnotnull("city") & col("gender").isin(*KNOWN_GENDERS)
    )
    pivot_columns = {"male": "males", "female": "females"}
    males, females = map(col, pivot_columns.values())
    counts = count_crosstab(valid_members, _CITY_AND_CHANNEL, "gender", pivot_columns)
    return with_rate_interval(counts, males, males + females, "male_pct")


def median_age(members: DataFrame) -> DataFrame:
    """Compute the exact median age by city and registration channel."""
    valid_members = filter_by_age(members, PLAUSIBLE_AGE_RANGE).dropna(
        subset=_CITY_AND_CHANNEL
    )
    medians = exact_quantiles(
        valid_members, _CITY_AND_CHANNEL, "bd", {"median_age": 0.5}
    )
    return medians.withColumnRenamed("value_count", "users")


def age_boxes_by_city(members: DataFrame) -> DataFrame:
    """Compute box-plot statistics for age by city; ``age_rank`` 1 has the highest median."""
    age_stats = box_stats(
        filter_by_age(members, PLAUSIBLE_AGE_RANGE).dropna(subset="city"),
        ["city"],
        "bd",
        "users",
    )
    return add_row_numbers(age_stats, [], [desc("median_value"), "city"], "age_rank")


def age_ecdf(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the empirical CDF of age by churn label."""
    return ecdf(_labelled_ages(members, labels), ["is_churn"], "bd", "users")


def churners_are_younger(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Run a one-sided rank-sum test of whether churned users are younger than retained users."""
    return rank_sum_test(_labelled_ages(members, labels), "bd", alternative="less")


def age_density_by_label(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of age by churn label."""
    densities = kernel_density(
        _labelled_ages(members, labels), ["is_churn"], "bd", AGE_BANDWIDTH
    )
    return densities.withColumnRenamed("point", "age")


def age_density_by_channel(members: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of age by registration channel."""
    valid_members = filter_by_age(members, PLAUSIBLE_AGE_RANGE).dropna(
        subset="registered_via"
    )
    return kernel_density(valid_members, ["registered_via"], "bd").withColumnRenamed(
        "point", "age"
    )
