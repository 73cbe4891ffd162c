"""Binary storage for token ids with random access by document.

A store is a directory containing:

- ``shards/*.bin``: one Zstandard frame per document, in ascending ``doc_id`` order across the
  sorted file names. A frame holds the ids as little-endian unsigned integers.
- ``dictionary.zstd``: trained on token id arrays and shared by all frames, so that short documents
  compress well although each is compressed separately.
- ``index``: a Parquet table with each document's shard, byte offset, byte length, token count and
  global token offset.
- ``manifest.json``: the token id dtype and the dictionary's SHA-256. It is written last.

Each task attempt writes to a unique shard name, and only shards referenced by the index are read,
so executor loss and speculative execution are safe. Shards are opened with PyArrow, which supports
shared mounts, HDFS, S3 and GCS.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from lapsewise.execution import checkpoint, get_shuffle_partitions
from lapsewise.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    lengths_to_offsets,
)
from lapsewise.llm.corpus import with_surrogate_key
from lapsewise.llm.tokenizing import ENCODING_CHUNK_SIZE, TextEncoder
from lapsewise.operators.ranking import running_totals
from lapsewise.sources.files import (
    qualify_path,
    list_names,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)

_IDS_PER_READ = 1 << 20
_MIN_DICTIONARY_SAMPLES = 16


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression level and dictionary settings.

    The dictionary is trained on up to ``sample_documents`` random documents, using at most
    ``sample_bytes`` from each. The sample only affects the compression ratio, never the stored ids.
    """

    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_documents: int = 2000
    sample_bytes: int = 8 << 10


@dataclass(frozen=True)
class _Serializer:
    encoder: Broadcast
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids = self.encoder.value.encode(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(self.id_type), offsets[1:], self.end_id
        )
        bounds = pairwise(offsets + np.arange(len(offsets)))
        return [terminated_ids[start:end].tobytes() for start, end in bounds]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri.removeprefix("file:")))


def _as_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _train_dictionary(
    docs: DataFrame, serialize: _Serializer, compression: CompressionConfig
) -> bytes:
    def serialize_samples(chunk: pa.RecordBatch) -> Columns:
        return {
            "ids": [ids[: compression.sample_bytes] for ids in serialize(chunk["text"])]
        }

    sampled_keys = (
        docs.select("key").orderBy(xxhash64("key")).limit(compression.sample_documents)
    )
    texts = docs.join(broadcast(sampled_keys), "key", "left_semi").select("text")
    samples = [
        bytes(row.ids)
        for row in map_chunks(texts, serialize_samples, "ids binary").collect()
    ]
    samples.sort(key=lambda ids: sha256(ids).digest())
    if (
        len(samples) < _MIN_DICTIONARY_SAMPLES
        or sum(map(len, samples)) <= compression.dictionary_bytes
    ):
        # With too little training data, the raw samples make the best dictionary.
        return b"".join(samples)[: compression.dictionary_bytes]
    return zstandard.train_dictionary(
        compression.dictionary_bytes, samples, k=256, d=8, level=compression.level
    ).as_bytes()


def _write_shard(
    folder: str,
    serialize: _Serializer,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a sorted partition to one shard file and yield its index entries."""
    chunks = iter_chunks(batches, chunk_size=ENCODING_CHUNK_SIZE)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, _as_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    bytes_per_id = np.dtype(serialize.id_type).itemsize
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}.bin"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{shard_name}") as shard:
        for chunk in chain([first_chunk], chunks):
            payloads = serialize(chunk["text"])
            frames = [compressor.compress(ids) for ids in payloads]
            lengths = [len(frame) for frame in frames]
            offsets = shard.tell() + lengths_to_offsets(lengths)[:-1]
            shard.write(b"".join(frames))
            yield {
                "key": chunk["key"],
                "doc_id": chunk["doc_id"],
                "n_tokens": [len(ids) // bytes_per_id for ids in payloads],
                "shard": [shard_name] * len(frames),
                "offset": offsets,
                "length": lengths,
            }


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
    wordwise: bool = True,
) -> None:
    """Tokenize each text, append ``end_id`` and write a new store to an empty ``folder``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; see ``TextEncoder`` for ``wordwise``. A null
    or empty text is stored as ``end_id`` alone. Duplicate rows are preserved, rows with a null id
    are ordered last, and an empty DataFrame produces a store with no shards.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, wordwise)
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    serialize = _Serializer(spark.sparkContext.broadcast(encoder), end_id, id_type)

    keyed_docs = with_surrogate_key(docs).drop("row")
    dictionary = _train_dictionary(keyed_docs, serialize, compression)
    write_bytes(spark, f"{folder}/dictionary.zstd", dictionary)

    shards_path = qualify_path(spark, f"{folder}/shards")
    entries = map_batches(
        keyed_docs.orderBy("key"),
        partial(_write_shard, shards_path, serialize, dictionary, compression.level),
        "key long, doc_id long, n_tokens long, shard string, offset long, length long",
    )
    with_totals = running_totals(checkpoint(entries), [], ["key"], {"ids": "n_tokens"})
    start = (col("ids_up_to") - col("n_tokens")).alias("start")
    index = with_totals.select("doc_id", start, "n_tokens", "shard", "offset", "length")
    index.write.parquet(f"{folder}/index")

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(tokenizer_json.encode()).hexdigest(),
    }
    write_json(spark, f"{folder}/manifest.json", manifest)


def _adjacent_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries whose frames are contiguous in one shard and fit in a single read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    group_keys = zip(
        entries["shard"].to_pylist(),
        (offsets - lengths_to_offsets(lengths)[:-1]).tolist(),
        (entries["start"].to_numpy() // _IDS_PER_READ).tolist(),
    )
    counts = [len(list(run)) for _, run in groupby(group_keys)]
    return (
        entries[start:end]
        for start, end in pairwise(lengths_to_offsets(counts).tolist())
    )


def _read_frames(
    folder: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(_as_dictionary(dictionary))
    file_system, path = _resolve_filesystem(folder)
    for run in chain.from_iterable(map(_adjacent_runs, batches)):
        bounds = lengths_to_offsets(run["length"].to_numpy()).tolist()
        with file_system.open_input_file(f"{path}/{run['shard'][0]}") as shard:
            frames = shard.read_at(bounds[-1], run["offset"][0].as_py())
        arrays = [
            np.frombuffer(decompressor.decompress(frames[start:end]), id_type).astype(
                "<i4"
            )
            for start, end in pairwise(bounds)
        ]
        ids = [array.tobytes() for array in arrays] if packed else arrays
        yield {"doc_id": run["doc_id"], "start": run["start"], "token_ids": ids}


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and ``token_ids``.

    The ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers.
    ``where`` is a predicate on ``doc_id``, ``start`` or ``n_tokens``. It is pushed down to the
    index, so only matching frames are read. Raises ``ValueError`` if the dictionary's checksum does
    not match the manifest.
    """
    manifest = read_json(spark, f"{folder}/manifest.json")
    dictionary = read_bytes(spark, f"{folder}/dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one its shards were written with"
        )
    index = spark.read.parquet(f"{folder}/index").filter(
        lit(True) if where is None else where
    )
    shards_path = qualify_path(spark, f"{folder}/shards")
    # Set the partition count explicitly: the index is tiny and does not reflect the frame volume.
    return map_batches(
        index.repartitionByRange(
            get_shuffle_partitions(spark), "start"
        ).sortWithinPartitions("start"),
        partial(_read_frames, shards_path, dictionary, manifest["id_type"], packed),
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )
