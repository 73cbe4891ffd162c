"""Merge-on-read tables with one current row per key, updated by a streaming query.

Each micro-batch writes only its own rows as a new layer of plain Parquet, so write cost scales with
the changes rather than the table size. Layers are merged on read, and the writer compacts them when
there are too many.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    lit,
    row_number,
    try_sum,
    when,
)

from lapsewise.operators.reshape import union_by_name
from lapsewise.sources.versions import VersionStore

MAX_LAYERS = 16


class _Layer(NamedTuple):
    folder: str
    batches: int


class LayeredTable(ABC):
    """A table stored as layers under one directory. Subclasses define how rows merge by key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_layers: int = MAX_LAYERS,
    ) -> None:
        self._spark = spark
        self._root = root
        self._versions = VersionStore(spark, root)
        self._keys = list(keys)
        self._max_layers = max_layers

    @abstractmethod
    def _combine(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, ordered newest first, into one row per key."""

    def _layers(self) -> list[_Layer]:
        return [_Layer(*layer) for layer in self._versions.latest().details["layers"]]

    def _merged(self, layers: Sequence[_Layer]) -> DataFrame:
        layer_dfs = [
            self._spark.read.parquet(f"{self._root}/{layer.folder}") for layer in layers
        ]
        return layer_dfs[0] if len(layer_dfs) == 1 else self._combine(layer_dfs)

    def _publish(
        self,
        label: str,
        df: DataFrame,
        batch_count: int,
        older_layers: Sequence[_Layer],
    ) -> None:
        def write_layer(path: str) -> dict[str, list[_Layer]]:
            df.write.parquet(path)
            return {
                "layers": [_Layer(path.rpartition("/")[2], batch_count), *older_layers]
            }

        self._versions.publish(label, write_layer)

    def _add_layer(self, label: str, df: DataFrame) -> None:
        self._publish(label, df, 1, self._layers() if self.exists() else [])
        layers = self._layers()
        if len(layers) <= self._max_layers:
            return
        # Compact the two newest layers, plus each older one no larger than all newer ones combined.
        sizes = [layer.batches for layer in layers]
        cutoff = 2
        while cutoff < len(layers) and sizes[cutoff] <= sum(sizes[:cutoff]):
            cutoff += 1
        self._publish(
            label, self._merged(layers[:cutoff]), sum(sizes[:cutoff]), layers[cutoff:]
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._versions.exists()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._layers())


class UpsertTable(LayeredTable):
    """A layered table that keeps the latest row for each key."""

    def _combine(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        dfs_with_age = [
            df.withColumn("_age", lit(age)) for age, df in enumerate(layer_dfs)
        ]
        recency_rank = row_number().over(Window.partitionBy(self._keys).orderBy("_age"))
        ranked_df = union_by_name(dfs_with_age).withColumn("_recency", recency_rank)
        return ranked_df.filter(col("_recency") == 1).drop("_age", "_recency")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df`` (at most one row per key). Replaying a batch is idempotent."""
        self._add_layer(f"batch {batch_id}", updates_df)


class TotalsTable(LayeredTable):
    """A layered table that sums all non-key columns. A sum that overflows is permanently null."""

    def _combine(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        sums = [
            when(bool_and(isnotnull(name)), try_sum(name)).alias(name)
            for name in layer_dfs[0].columns
            if name not in self._keys
        ]
        return union_by_name(layer_dfs).groupBy(self._keys).agg(*sums)

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Add a batch's totals (at most one row per key). A replayed batch is skipped."""
        label = f"batch {batch_id}"
        if not self.exists() or self._versions.latest().label != label:
            self._add_layer(label, totals_df)
