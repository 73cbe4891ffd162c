"""Deterministic splits and exact-size samples.

Every row gets a random key: a hash of its key columns and the seed. A sample of k rows takes the k
smallest random keys, so it is independent of row order and partitioning, and a retried task selects
the same rows. Only the k-th smallest key is searched for; the rows are neither sorted nor shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    exists,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lapsewise.execution import checkpoint, run_concurrently
from lapsewise.functions.aggregates import FREQUENCY_COLUMN
from lapsewise.functions.columns import ColumnOrName, first_match
from lapsewise.functions.numbers import bit_at, has_bit
from lapsewise.operators.ranking import add_row_numbers
from lapsewise.operators.tallies import expand_copies, tally

DEFAULT_SEED = 1
TRAIN = "train"
VAL = "val"
TEST = "test"
UNUSED = "unused"
SPLIT_WEIGHTS = {TRAIN: 0.6, VAL: 0.2, TEST: 0.2}

SORTABLE_TICKETS = 100_000
_BITS_PER_PASS = 10
_BITMAP_WORDS = 1 << 22
_HOT_DUPLICATE_THRESHOLD = 1000


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _hash(salt: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """Hash the keys. The salt keeps samples independent when they share a seed and users."""
    return xxhash64(lit(salt), _long(seed), *keys)


def _hash_to_uniform(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5


def _pack_random_key(high: Column, low: Column) -> Column:
    return struct(high.alias("high"), low.alias("low"))


def _random_key(
    salt: str, seed: int, keys: Sequence[ColumnOrName] = ("msno",)
) -> Column:
    """Build a 128-bit random key, wide enough to avoid collisions among trillions of rows."""
    return _pack_random_key(_hash(salt, seed, keys), _hash(f"{salt} tie", seed, keys))


def _to_fraction(value: float) -> Fraction:
    """Convert a float to a fraction to avoid rounding error, so 0.2 of 15 is exactly 3."""
    return Fraction(value).limit_denominator(10**9)


def _is_among_lowest(
    rows: DataFrame, ticket: Column, wanted: int, total: int
) -> Column:
    """Return a predicate matching exactly the ``wanted`` smallest random keys of ``total`` rows.

    ``ticket`` is the random key. Each radix-select pass buckets the keys by their next ten bits and
    keeps the bucket containing the cutoff key, until few enough remain to sort.
    """
    if wanted <= 0 or wanted >= total:
        return lit(wanted > 0)
    random_keys = rows.select(ticket.alias("ticket")).select("ticket.*")
    shift = 64
    while total > SORTABLE_TICKETS and shift >= _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        bucket = shiftright("high", shift)
        for bucket_id, bucket_size in sorted(
            random_keys.groupBy(bucket).count().collect()
        ):
            if wanted <= bucket_size:
                random_keys = random_keys.filter(bucket == bucket_id)
                total = bucket_size
                break
            wanted -= bucket_size
    cutoff = random_keys.orderBy("high", "low").offset(wanted - 1).first()
    return ticket <= _pack_random_key(_long(cutoff.high), _long(cutoff.low))


def _assign_groups(
    rows: DataFrame, ticket: Column, sizes: Mapping[str | int, int]
) -> Column:
    """Return each row's group name. The group sizes must sum to the row count."""
    *bounds, total = accumulate(sizes.values())
    *names, last_name = sizes
    searches = [
        partial(_is_among_lowest, rows, ticket, bound, total) for bound in bounds
    ]
    return first_match(
        zip(run_concurrently(rows.sparkSession, searches), names), last_name
    )


def _has_label(label: int) -> Column:
    return col("is_churn") == label


def class_sizes(users: DataFrame) -> tuple[int, int]:
    """Return the retained and churned user counts, indexed by ``is_churn``."""
    return tuple(users.select(count_if(_has_label(0)), count_if(_has_label(1))).first())


def filter_splits(users: DataFrame, *splits: str) -> DataFrame:
    """Return the users in the given splits."""
    return users.filter(col("split").isin(*splits))


def split_by_weight(
    users: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, assigned per user with probability proportional to ``weights``.

    Sizes are approximate, but a user's split is stable when other users are added or removed.
    """
    uniform = _hash_to_uniform(_hash("weighted split", seed, ["msno"]))
    *bounds, total = accumulate(weights.values())
    *names, last_name = weights
    conditions = [uniform < bound / total for bound in bounds]
    return users.withColumn("split", first_match(zip(conditions, names), last_name))


def split_exact(
    users: DataFrame, test: float = 0.2, val: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: a fraction of all users for test and of the rest for val, both rounded up.

    ``users`` is read several times, so it should be a stored table or a checkpoint.
    """
    if not (0 <= test <= 1 and 0 <= val <= 1):
        raise ValueError("the test and val shares must lie between 0 and 1")
    total = users.count()
    test_size = math.ceil(total * _to_fraction(test))
    val_size = math.ceil((total - test_size) * _to_fraction(val))
    sizes = {TEST: test_size, VAL: val_size, TRAIN: total - test_size - val_size}
    return users.withColumn(
        "split", _assign_groups(users, _random_key("split", seed), sizes)
    )


def stratified_folds(
    users: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Within each class, fold sizes differ by at most one user."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    by_class = []
    for label, size in enumerate(class_sizes(users)):
        sizes = {
            fold: (size + num_folds - fold) // num_folds
            for fold in range(1, num_folds + 1)
        }
        in_class = _has_label(label)
        by_class.append(
            (
                in_class,
                _assign_groups(
                    users.filter(in_class), _random_key("folds", seed), sizes
                ),
            )
        )
    return users.withColumn("fold", first_match(by_class))


def _downsample_condition(
    users: DataFrame,
    sizes: Sequence[int],
    preserved_label: int,
    ratio: float,
    seed: int,
) -> Column:
    if ratio <= 0:
        raise ValueError("the class ratio must be positive")
    is_preserved = _has_label(preserved_label)
    candidates = users.filter(~is_preserved)
    sample_size = math.floor(sizes[preserved_label] / _to_fraction(ratio))
    is_sampled = _is_among_lowest(
        candidates,
        _random_key("undersample", seed),
        sample_size,
        sizes[1 - preserved_label],
    )
    return is_preserved | is_sampled


def undersample(
    users: DataFrame, ratio: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``kept``: true for the minority class and ``minority size / ratio`` majority users."""
    sizes = class_sizes(users)
    minority_label = sizes.index(min(sizes))
    return users.withColumn(
        "kept", _downsample_condition(users, sizes, minority_label, ratio, seed)
    )


def balanced_split(
    users: DataFrame, ratio: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split 64/16/20, then downsample retained users in train to a churned-to-retained ``ratio``.

    Excluded users get the split ``unused``. Val and test keep the true class balance.
    """
    users = split_exact(users, seed=seed)
    train = filter_splits(users, TRAIN)
    split = col("split")
    is_sampled = _downsample_condition(train, class_sizes(train), 1, ratio, seed)
    return users.withColumn(
        "split", when((split == TRAIN) & ~is_sampled, UNUSED).otherwise(split)
    )


def oversample(
    users: DataFrame, ratio: float = 1 / 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``copies``: 1 for retained users, and the number of times sampled for churners.

    Churners are assigned row numbers, which are sampled with replacement. The sample size is
    ``ratio`` times the retained user count.
    """
    if ratio <= 0:
        raise ValueError("the class ratio must be positive")
    retained_count, churned_count = class_sizes(users)
    retained = users.filter(_has_label(0)).withColumn(FREQUENCY_COLUMN, _long(1))
    if not churned_count:
        return retained
    draws = users.sparkSession.range(round(retained_count * _to_fraction(ratio)))
    sampled_index = pmod(_hash("oversample", seed, ["id"]), lit(churned_count)) + 1
    churners = users.filter(_has_label(1))
    indexed = add_row_numbers(churners.select("msno"), [], ["msno"], "seat")
    sample_counts = indexed.join(
        tally(draws, sampled_index.alias("seat")), "seat"
    ).drop("seat")
    return retained.unionByName(
        churners.join(sample_counts, "msno", "left").fillna({FREQUENCY_COLUMN: 0})
    )


def sample_users(users: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a random sample of ``count`` users, or all users if there are fewer."""
    return users.filter(
        _is_among_lowest(users, _random_key("at most", seed), count, users.count())
    )


def _prefilter_candidates(
    rows: DataFrame, row_hash: Column, is_candidate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return all copies of rows where any copy passes ``is_candidate``, plus a few false positives.

    The first copy is tested map-side. Duplicates are counted by shuffling only ``row_hash``, and
    rows with a later copy that passes are marked in a fixed-size bitmap.
    """
    hash_col = col("_hash")
    copies = col(FREQUENCY_COLUMN)
    later_copies = sequence(_long(2), least(copies, _long(_HOT_DUPLICATE_THRESHOLD)))
    may_have_candidate = (copies >= _HOT_DUPLICATE_THRESHOLD) | exists(
        later_copies, lambda n: is_candidate(hash_col, n)
    )
    word_index = pmod(shiftright(hash_col, 6), _BITMAP_WORDS)
    bit_index = pmod(hash_col, 64).cast("int")
    bitmap = (
        tally(rows, row_hash.alias("_hash"))
        .filter((copies > 1) & may_have_candidate)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_at(bit_index)).alias("_bits"))
    )
    return (
        rows.withColumn("_hash", row_hash)
        .join(broadcast(bitmap), word_index == col("_word"), "left")
        .filter(is_candidate(hash_col, _long(1)) | has_bit("_bits", bit_index))
        .select(rows.columns)
    )


def sample_rows(
    rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounded to the nearest row.

    No unique key is required: each duplicate gets its own random key. Only candidate rows are
    shuffled and checkpointed to find the exact cutoff (after Meng, 2013).
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    total = rows.count()
    sample_size = round(total * _to_fraction(fraction))
    if sample_size == 0:
        return rows.limit(0)

    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = _hash("sample", seed, [*rows.columns, *map(isnull, rows.columns)])
    tie_break = _hash("sample tie", seed, [*rows.columns, "copy_no"])
    random_key = _pack_random_key(xxhash64(row_hash, "copy_no"), tie_break)

    # A margin of eight standard deviations makes a retry extremely unlikely.
    threshold = (sample_size + 8 * math.sqrt(sample_size) + 32) / total

    def is_candidate(hash_value: Column, copy_no: ColumnOrName) -> Column:
        return _hash_to_uniform(xxhash64(hash_value, copy_no)) <= threshold

    while True:
        prefiltered = checkpoint(
            tally(_prefilter_candidates(rows, row_hash, is_candidate), *rows.columns)
        )
        candidates = expand_copies(prefiltered).filter(
            is_candidate(row_hash, "copy_no")
        )
        candidate_count = candidates.count()
        if candidate_count >= sample_size:
            is_sampled = _is_among_lowest(
                candidates, random_key, sample_size, candidate_count
            )
            return candidates.filter(is_sampled).drop("copy_no")
        threshold *= 2
