"""Run streaming queries until all available input files have been processed."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewise.sources.outputs import JobOutput
from lapsewise.streaming.tables import UpsertTable, LayeredTable, TotalsTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Sink(ABC):
    """Base class for writing a stream to the table ``name`` and checkpointing its progress."""

    def __init__(self, rows: DataFrame, output: JobOutput, name: str) -> None:
        self._rows = rows
        self._path = output.path(name)
        self._progress_path = output.path(f"progress/{name}")

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for the target table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current table, which is empty if no file has arrived yet."""

    def start(self) -> StreamingQuery:
        """Start a query that resumes from the checkpoint and stops after the available files."""
        writer = self._writer().option("checkpointLocation", self._progress_path)
        return writer.trigger(availableNow=True).start()


def _read_or_empty(table: LayeredTable, like: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else like.sparkSession.createDataFrame([], like.schema)
    )


class AppendSink(Sink):
    """Appends a stream's rows to a Parquet directory with exactly-once semantics."""

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )


class UpsertSink(Sink):
    """Upserts the latest results of a stateful aggregation into an ``UpsertTable``."""

    def __init__(
        self, rows: DataFrame, output: JobOutput, name: str, keys: Sequence[str]
    ) -> None:
        super().__init__(rows, output, name)
        self._table = UpsertTable(rows.sparkSession, self._path, keys)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )

    def read(self) -> DataFrame:
        return _read_or_empty(self._table, like=self._rows)


class TotalsSink(Sink):
    """Aggregates each micro-batch with ``aggregate_fn`` and adds the sums to a ``TotalsTable``.

    The query is stateless, which matters when key cardinality is close to the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        output: JobOutput,
        name: str,
        keys: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(rows, output, name)
        self._table = TotalsTable(rows.sparkSession, self._path, keys)
        self._summarise = aggregate_fn

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.add(
                self._summarise(batch_df), batch_id
            )
        )

    def read(self) -> DataFrame:
        return _read_or_empty(self._table, like=self._summarise(self._rows))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already configures a provider.

    These queries have no watermark, so their state is never evicted and must be able to grow
    beyond the JVM heap.
    """
    if spark.conf.get(_STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def run_available_now(spark: SparkSession, *sinks: Sink) -> None:
    """Run each sink's query from its checkpoint, blocking until available files are processed."""
    queries = []
    try:
        with _use_rocksdb_state_store(spark):
            for sink in sinks:
                queries.append(sink.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
