"""Queries that run each operator on the full ``documents`` table.

Large outputs such as token ids and cleaned texts are reduced to counts and digests, so results are
easy to compare.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from lapsewise.llm.byte_bpe import ByteBpe, encode_documents
from lapsewise.llm.corpus import read_documents, read_quality_labels
from lapsewise.llm.exact_dedup import DigestIndex, find_exact_duplicates
from lapsewise.llm.fingerprints import fingerprint_documents
from lapsewise.llm.license_scan import scan_licenses
from lapsewise.llm.mixing import MixConfig, Source, plan_mix
from lapsewise.llm.near_dedup import find_near_duplicates
from lapsewise.llm.quality import score_quality
from lapsewise.llm.secret_scan import DETECTORS, scan_secrets
from lapsewise.llm.substring_dedup import remove_duplicate_substrings
from lapsewise.llm.token_store import read_token_store, write_token_store
from lapsewise.llm.tokenizing import tokenizer_file
from lapsewise.sources.outputs import JobOutput

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2


def _cyclic_source_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


TRAINING_MIX = MixConfig(_cyclic_source_weights, budget=1.5, max_copies=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for cyclic source weights 5, 2, 1 and a 150% budget."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus the spans of all findings."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_findings(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if not detector.weak
        ],
        sha2(format_spans(F.filter("findings", lambda f: ~f["linked"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target and whether it is kept."""
    return score_quality(
        read_documents(spark, data_dir), read_quality_labels(spark, data_dir)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document fingerprints, which can be stored and compared without rereading the texts."""
    return fingerprint_documents(read_documents(spark, data_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    bpe = ByteBpe.from_file(tokenizer_file(BYTE_BPE_RANKS, tokenizer_dir))
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_documents(
        read_documents(spark, data_dir), bpe, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_contents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read it back and return their offsets and checksums."""
    store_dir = JobOutput(spark, output_dir, "token_store").folder
    tokenizer_path = tokenizer_file(WORD_BPE, tokenizer_dir)
    write_token_store(
        read_documents(spark, data_dir), store_dir, tokenizer_path, END_ID
    )
    return read_token_store(spark, store_dir, packed=True).select(
        "doc_id",
        "start",
        floor(length("token_ids") / 4).alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license family mentions and license notices found in each document."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.position").alias("first_word"),
        array_max("mentions.position").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all later occurrences of 100-byte substrings."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        (length("kept") + removed_bytes).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Map each document to the canonical document with identical text.

    Texts are looked up in the digest index at ``index_dir`` and added to it. By default a new index
    is created.
    """
    index = DigestIndex(spark, JobOutput(spark, index_dir, "digest_index").folder)
    dedup_results = find_exact_duplicates(
        read_documents(spark, data_dir), index, instalments
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
