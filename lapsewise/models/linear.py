"""Batch scoring with a pretrained linear model loaded from a weights table."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lapsewise.execution import collect_bounded
from lapsewise.functions.arrays import to_double_array, dot, standardize
from lapsewise.functions.columns import ColumnOrName, flag
from lapsewise.functions.numbers import sigmoid

MAX_TERMS = 10_000
NON_FEATURE_COLUMNS = ("msno", "is_churn", "split")


@dataclass(frozen=True)
class LinearModel:
    """A log-odds column expression and the names of the weights that matched no feature."""

    margin: Column
    unmatched: list[str]

    def score(self, users: DataFrame) -> DataFrame:
        """Return ``msno``, ``margin``, ``probability`` and ``prediction`` for every row."""
        output_columns = {
            "probability": sigmoid("margin"),
            "prediction": flag(col("margin") > 0),
        }
        return users.select("msno", self.margin.alias("margin")).withColumns(
            output_columns
        )


def _feature_value(name: str, features: Collection[str]) -> ColumnOrName | None:
    if name == "intercept":
        return lit(1)
    if city_match := re.fullmatch(r"city_(0|-?[1-9][0-9]{0,17})", name):
        return flag(col("city") == int(city_match[1]))
    return name if name in features else None


def load_linear_model(
    weights_df: DataFrame, columns: Collection[str], max_terms: int = MAX_TERMS
) -> LinearModel:
    """Match weights to a table's columns. Each term adds ``weight * (x - center) / spread``.

    A weight refers to a column, ``intercept``, or the indicator ``city_N`` for city N. Null values
    are treated as 0, and a term with a ``spread`` of 0 contributes nothing. Raises an error if
    there are more than ``max_terms`` weights.
    """
    features = set(columns).difference(NON_FEATURE_COLUMNS)
    terms_df = weights_df.select("feature", "center", "spread", "weight")
    terms, values, unmatched = [], [], []
    for term in sorted(collect_bounded(terms_df, max_terms, "weights")):
        value = _feature_value(term.feature, features)
        if value is None:
            unmatched.append(term.feature)
        else:
            terms.append(term)
            values.append(value)
    scaled = standardize(
        to_double_array(values), [t.center for t in terms], [t.spread for t in terms]
    )
    return LinearModel(dot(scaled, [term.weight for term in terms]), unmatched)
