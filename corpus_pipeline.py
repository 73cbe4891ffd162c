"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables, and processes
the full output of the previous stage. All but the last preserve the input schema, regardless of
column names. Null text is treated as empty and a null source is treated as a separate source.
Rows with null or duplicate ids are processed normally, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lapsewise.llm.byte_bpe import ByteBpe, encode_documents
from lapsewise.llm.corpus import read_documents, read_quality_labels
from lapsewise.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from lapsewise.llm.mixing import mix_sources
from lapsewise.llm.near_dedup import drop_near_duplicates
from lapsewise.llm.quality import filter_quality_documents
from lapsewise.llm.queries import BYTE_BPE_RANKS, TRAINING_MIX
from lapsewise.llm.tokenizing import tokenizer_file
from lapsewise.sources.outputs import JobOutput


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents towards those labelled high quality. Keep all if there are no labels."""
    return filter_quality_documents(docs, read_quality_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id."""
    index = DigestIndex(spark, JobOutput(spark, None, "digest_index").folder)
    return drop_exact_duplicates(docs, index)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and ``lossless`` round-trip flag."""
    bpe = ByteBpe.from_file(tokenizer_file(BYTE_BPE_RANKS))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    encoded = encode_documents(docs, bpe, round_trip=True)
    return encoded.select("doc_id", "token_ids", n_tokens, "lossless")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next to read."""
    output = JobOutput(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(stage(spark, docs, sf_dir), name)
    return docs
