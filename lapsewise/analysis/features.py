"""Distributions by churn label and pairwise correlations for the full feature table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.features.labels import STATUS_NAMES
from lapsewise.features.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewise.operators.correlation import correlations
from lapsewise.operators.density import kernel_density
from lapsewise.operators.quantiles import box_stats
from lapsewise.operators.reshape import count_crosstab, union_with_source, to_categories

HIGH_CORRELATION = 0.8


def feature_boxplot_stats(users: DataFrame) -> DataFrame:
    """Compute box-plot statistics for each numeric feature by churn label."""
    feature_values = users.unpivot("is_churn", NUMERIC_FEATURES, "feature", "value")
    return box_stats(feature_values, ["feature", "is_churn"], "value", "users")


def feature_crosstabs(users: DataFrame) -> DataFrame:
    """Count retained and churned users per category of each categorical feature."""
    categories = to_categories(users, ["is_churn"], CATEGORICAL_FEATURES, "feature")
    return count_crosstab(categories, ["feature", "category"], "is_churn", STATUS_NAMES)


def tenure_densities(users: DataFrame) -> DataFrame:
    """Estimate the densities of membership days and days to first payment by churn label."""
    features = ("membership_days", "register_member_sub")
    tenures = checkpoint(users.select("is_churn", *features))
    densities = run_concurrently(
        users.sparkSession,
        [partial(kernel_density, tenures, ["is_churn"], name) for name in features],
    )
    return union_with_source(
        dict(zip(features, densities)), "feature"
    ).withColumnRenamed("point", "days")


def correlated_features(
    users: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Correlate all numeric feature pairs, setting ``is_high`` for those above ``threshold``."""
    pairs = correlations(users, NUMERIC_FEATURES, "users")
    return pairs.withColumn("is_high", coalesce(col("r") > threshold, lit(False)))
