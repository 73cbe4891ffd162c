"""Skew-tolerant joins for data where one account holds a large share of the rows.

Jobs that reduce facts to one row per user aggregate first and do not need skew handling.
Use ``join_lookup`` for joins that must preserve individual fact rows.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from lapsewise.execution import checkpoint, get_shuffle_partitions
from lapsewise.functions.numbers import bit_at, has_bit, or_zero

# Any key outside the top 1000 holds under 0.1% of the rows. Hot key detection only affects
# partitioning, never the join result, so an estimate is sufficient.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000
HOT_SAMPLE_FRACTION = 0.01

# Salts are hash-partitioned, so several per task are needed to balance the load. Each salt
# replicates the lookup row, which is negligible compared with the fact rows it matches.
SALTS_PER_TASK = 8
MIN_ROWS_PER_SALT = 500

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_FILTERING_JOIN_TYPES = ("inner", "left_semi")
_SALT = "_salt"
_BITMAP_ROW_BYTES = 24
# A denser bitmap has too many false positives to be worth broadcasting.
_KEYS_PER_WORD = 16


def _broadcast_limit(frame: DataFrame) -> int:
    setting = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan ``frame`` and return whether its estimated size is within the broadcast threshold."""
    limit = _broadcast_limit(frame)
    if limit < 0:
        return False
    row_bytes = lit(8 * (len(frame.columns) + 1))
    for name, data_type in frame.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += or_zero(octet_length(col(name).cast("string")))
    (total_bytes,) = frame.select(or_zero(F.sum(row_bytes))).first()
    return total_bytes <= limit


@dataclass(frozen=True)
class ProfiledLookup:
    """A lookup table with one row per key, plus the metadata used to choose a join strategy."""

    rows: DataFrame
    keys: Sequence[str]
    is_broadcast: bool = False
    bitmap: DataFrame | None = None
    words: int = 0
    hot: Mapping[int, int] | None = None


def _word_and_bit(keys: Sequence[str], words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    return pmod(shiftright(key_hash, 6), words), pmod(key_hash, 64).cast("int")


def _profile_lookup(
    lookup: DataFrame, keys: Sequence[str], sift: bool
) -> ProfiledLookup:
    """Check if ``lookup`` can be broadcast; if not, build a prefilter bitmap when ``sift`` is set.

    The bitmap of join keys must fit within the session's broadcast threshold, so it is skipped
    if there are too many keys.
    """
    if fits_broadcast(lookup):
        return ProfiledLookup(lookup, keys, is_broadcast=True)
    words = _broadcast_limit(lookup) // _BITMAP_ROW_BYTES
    if not sift or words < 1 or lookup.count() > words * _KEYS_PER_WORD:
        return ProfiledLookup(lookup, keys)
    word, bit = _word_and_bit(keys, words)
    bitmap = lookup.groupBy(word.alias("_word")).agg(bit_or(bit_at(bit)).alias("_bits"))
    return ProfiledLookup(lookup, keys, bitmap=bitmap, words=words)


def _prefilter_by_bitmap(facts: DataFrame, lookup: ProfiledLookup) -> DataFrame:
    """Filter facts to the keys in ``lookup`` without a shuffle, allowing false positives.

    If the lookup has no bitmap, all rows are kept.
    """
    if lookup.bitmap is None:
        return facts
    # Equal values of different types hash differently.
    if facts.select(*lookup.keys).dtypes != lookup.rows.select(*lookup.keys).dtypes:
        return facts
    word, bit = _word_and_bit(lookup.keys, lookup.words)
    is_in_bitmap = (word == col("_word")) & has_bit("_bits", bit)
    return facts.join(broadcast(lookup.bitmap), is_in_bitmap, "left_semi")


def _estimate_key_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sampled = facts.select(*keys).sample(HOT_SAMPLE_FRACTION, seed=0)
    return sampled.groupBy(*keys).agg(count("*") / HOT_SAMPLE_FRACTION)


def _salts_by_key_hash(key_counts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, in descending order of row count."""
    hot = key_counts.toDF(*keys, "_rows").filter(col("_rows") >= HOT_KEY_ROWS)
    top_keys = (
        hot.select(xxhash64(*keys), "_rows").orderBy(desc("_rows")).take(MAX_HOT_KEYS)
    )
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(key_counts.sparkSession)
    return {
        key_hash: min(int(n) // MIN_ROWS_PER_SALT, max_salts)
        for key_hash, n in top_keys
    }


def has_hot_key(facts: DataFrame, keys: Sequence[str] = ("msno",)) -> Column:
    """Return a non-null predicate matching the estimated hot keys. Scans the key columns."""
    hot = _salts_by_key_hash(_estimate_key_counts(facts, keys), keys)
    return xxhash64(*keys).isin(list(hot))


def prepare_shared_lookup(
    lookup: DataFrame, key_counts: DataFrame, keys: Sequence[str] = ("msno",)
) -> ProfiledLookup:
    """Profile ``lookup`` and detect hot keys once, for reuse across ``join_lookup`` calls.

    ``key_counts`` holds each key and its maximum row count across the fact tables to be joined.
    """
    profiled = _profile_lookup(lookup, keys, sift=True)
    if profiled.is_broadcast:
        return profiled
    bitmap = None if profiled.bitmap is None else checkpoint(profiled.bitmap)
    return replace(profiled, bitmap=bitmap, hot=_salts_by_key_hash(key_counts, keys))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows.

    The salt is derived from the row and its input partition, so it is stable across task retries
    and also spreads large numbers of duplicate rows. Hot keys are detected automatically unless
    ``hot`` maps their hashes to salt counts.
    """
    if hot is None:
        counts = _estimate_key_counts(facts, keys) if key_counts is None else key_counts
        hot = _salts_by_key_hash(counts, keys)
    if not hot:
        return facts.join(lookup, list(keys), how)

    key_hash = xxhash64(*keys)
    hot_key_salts = map_from_arrays(lit(list(hot)), lit(list(hot.values())))[key_hash]
    salts = when(key_hash.isin(list(hot)), hot_key_salts).otherwise(1)
    salted = facts.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *facts.columns), salts)
    )
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), salts - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | ProfiledLookup,
    keys: Sequence[str] = ("msno",),
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup with unique keys, broadcasting it if it fits and salting otherwise.

    The facts are never sorted, and most rows the join drops are filtered out before the shuffle.

    ``lookup`` is read several times, so it should be a stored table or a checkpoint. Hot keys are
    detected by sampling the facts unless ``key_counts`` provides per-key row counts, which saves a
    scan and is required for streaming facts. A lookup from ``prepare_shared_lookup`` uses the
    ``keys`` and ``key_counts`` it was prepared with and is not profiled again.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    can_prefilter = how in _FILTERING_JOIN_TYPES
    if not isinstance(lookup, ProfiledLookup):
        lookup = _profile_lookup(lookup, keys, can_prefilter)
    if lookup.is_broadcast:
        return facts.join(broadcast(lookup.rows), list(lookup.keys), how)
    if can_prefilter:
        facts = _prefilter_by_bitmap(facts, lookup)
    hinted_lookup = lookup.rows.hint("shuffle_hash")
    return salted_join(facts, hinted_lookup, lookup.keys, how, key_counts, lookup.hot)


def attach_labels(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_churn`` to the fact rows, dropping unlabelled users."""
    return join_lookup(facts, labels.select("msno", "is_churn"))


def restrict_to_users(
    facts: DataFrame, users: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the fact rows whose user is in ``users``."""
    return join_lookup(
        facts, users.select("msno"), how="left_semi", key_counts=key_counts
    )


def exclude_users(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the fact rows whose user is not in ``users``."""
    return join_lookup(facts, users.select("msno"), how="left_anti")


def join_users(*tables: DataFrame, how: str = "inner") -> DataFrame:
    """Join tables with one row per user on ``msno``, regardless of row order."""
    return reduce(lambda left, right: left.join(right, "msno", how), tables)


def count_rows_per_user(facts: DataFrame, output_col: str) -> DataFrame:
    """Return each user's fact row count in ``output_col``."""
    return facts.groupBy("msno").agg(count("*").alias(output_col))
