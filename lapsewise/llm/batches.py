"""Apply vectorized functions to Arrow batches of text in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.execution import get_shared_dir
from lapsewise.sources.files import write_bytes

Columns = Mapping[str, Any]

CHUNK_SIZE = 1 << 20

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid4().hex[:12]}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a ListArray with one list per pair of consecutive offsets into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(column: pa.Array, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Return row slices of about ``chunk_size`` bytes or list elements. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    chunk_ids = (
        lengths_to_offsets(length_func(column).fill_null(0).to_numpy())[:-1]
        // chunk_size
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
    return list(map(slice, boundaries, boundaries[1:]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text", chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield chunks sized by the ``by`` column, as Spark's batches can far exceed ``chunk_size``."""
    for batch in batches:
        for row_slice in chunk_slices(batch[by], chunk_size):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Its output must match ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Arrow's default allocator retains freed memory, which prevents NumPy from reusing it.
        pa.set_memory_pool(pa.system_memory_pool())
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. Its output must match ``schema``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, by, chunk_size)), schema
    )
