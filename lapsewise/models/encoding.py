"""Encoding of feature columns into a classifier's feature vector."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, ifnull, lit

from lapsewise.execution import run_concurrently
from lapsewise.features.listening import LOG_FEATURES
from lapsewise.features.tables import (
    CATEGORICAL_FEATURES,
    COMPACT_LISTENING,
    METHOD_FLAGS,
    NUMERIC_FEATURES,
)
from lapsewise.functions.arrays import to_double_array, one_hot, standardize
from lapsewise.operators.scaling import MAX_CATEGORIES, fit_categories, fit_moments

FEATURES = "features"


def _fill_nulls(column: str, is_string: bool = False) -> Column:
    return ifnull(column, lit("0" if is_string else 0))


class FeatureEncoding(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted feature encoder, saved and loaded with its classifier as a pipeline stage.

    Nulls are imputed with 0. The ``features`` vector holds the one-hot indicators, then the
    z-scores, then the unscaled columns. Categories unseen in training are encoded as all zeros.
    """

    categories = Param(
        Params._dummy(), "categories", "per column, the values with an indicator"
    )
    scales = Param(
        Params._dummy(), "scales", "per numeric column, its centre and spread"
    )

    def columns(self) -> list[str]:
        """Return the input column names."""
        return [*self.getOrDefault(self.categories), *self.getOrDefault(self.scales)]

    def names(self) -> list[str]:
        """Return the output feature names; one-hot indicators are named ``<column>_<value>``."""
        categories = self.getOrDefault(self.categories)
        indicators = [
            f"{column}_{value}"
            for column, values in categories.items()
            for value in values
        ]
        return [*indicators, *self.getOrDefault(self.scales)]

    def as_array(self) -> Column:
        """Return the encoded features as an ``array<double>`` column."""
        indicators = [
            one_hot(_fill_nulls(column, isinstance(values[0], str)), values)
            for column, values in self.getOrDefault(self.categories).items()
            if values
        ]
        scales = self.getOrDefault(self.scales)
        means, stddevs = [[scale[i] for scale in scales.values()] for i in (0, 1)]
        return concat(*indicators, standardize(to_double_array(scales), means, stddevs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if missing := sorted(set(self.columns()).difference(dataset.columns)):
            raise ValueError(
                f"the table lacks the model's features {', '.join(missing)}"
            )
        vector = array_to_vector(self.as_array())
        metadata = {"ml_attr": {"num_attrs": len(self.names())}}
        return dataset.select("*", vector.alias(FEATURES, metadata=metadata))


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns and how each is encoded."""

    categorical: tuple[str, ...] = ()
    scaled: tuple[str, ...] = ()
    unscaled: tuple[str, ...] = ()
    drop_first: bool = True
    max_categories: int = MAX_CATEGORIES

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categorical, *self.scaled, *self.unscaled)

    def only(self, columns: Collection[str]) -> FeatureSet:
        """Return a copy restricted to the given columns."""
        filtered_groups = [
            tuple(name for name in group if name in columns)
            for group in (self.categorical, self.scaled, self.unscaled)
        ]
        return FeatureSet(*filtered_groups, self.drop_first, self.max_categories)

    def without_scaling(self) -> FeatureSet:
        """Return a copy without numeric scaling, which tree-based models do not need."""
        return replace(self, scaled=(), unscaled=(*self.scaled, *self.unscaled))

    def fit(self, train: DataFrame, weight_col: str | None = None) -> FeatureEncoding:
        """Fit categories and scaling statistics, weighting the statistics by ``weight_col``."""
        imputed = train.fillna(0, self.categorical + self.scaled).fillna(
            "0", self.categorical
        )
        categories, moments = run_concurrently(
            train.sparkSession,
            [
                lambda: fit_categories(imputed, self.categorical, self.max_categories),
                lambda: fit_moments(imputed, self.scaled, weight_col),
            ],
        )
        n_dropped = int(self.drop_first)
        encoded_categories = {
            name: values[n_dropped:] for name, values in categories.items()
        }
        scales = {
            name: (stats.mean, stats.deviation) for name, stats in moments.items()
        }
        encoding = FeatureEncoding()
        encoding.set(encoding.categories, encoded_categories)
        encoding.set(encoding.scales, scales | dict.fromkeys(self.unscaled, (0.0, 1.0)))
        return encoding


FULL_SET = FeatureSet(categorical=CATEGORICAL_FEATURES, scaled=NUMERIC_FEATURES)
LOG_ONLY_SET = FULL_SET.only(LOG_FEATURES)
COMPACT_SET = FeatureSet(
    categorical=("city",),
    scaled=("bd", "registration_length", "feature_discount_mean", *COMPACT_LISTENING),
    unscaled=("feature_autorenew", *METHOD_FLAGS),
    drop_first=False,
)
