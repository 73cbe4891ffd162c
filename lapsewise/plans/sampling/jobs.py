"""Resampling and splitting jobs. Results are deterministic per seed, regardless of row order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest

from lapsewise.execution import checkpoint, run_concurrently, unsorted_writes
from lapsewise.operators.joins import (
    join_lookup,
    restrict_to_users,
    prepare_shared_lookup,
)
from lapsewise.operators.profiling import audit_split, user_presence, verify_split
from lapsewise.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_WEIGHTS,
    oversample,
    sample_rows,
    split_exact,
    undersample,
)
from lapsewise.operators.tallies import expand_copies
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import (
    read_named_tables,
    read_payment_releases,
    read_table,
    read_tables,
)

EXPLORATION_SEED = 4321


def undersample_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export a class-balanced dataset by undersampling the majority class.

    The minority class is kept in full, and ``ratio`` is the target minority-to-majority ratio.
    The sampled users' labels, member rows and payments are written as CSV. Returns all labelled
    users with a ``kept`` flag.
    """
    labels, members = read_tables(spark, data_dir, "churn_labels", "members")
    payments = read_payment_releases(spark, data_dir).drop("release_no")
    tables = {"labels": labels, "members": members, "payments": payments}
    presence = checkpoint(user_presence(tables))
    users = undersample(presence.filter(col("labels") > 0), ratio, seed)
    sampled_users = users.filter("kept")
    sampled_payments = restrict_to_users(
        payments, sampled_users, presence.select("msno", "payments")
    )

    output = JobOutput(spark, output_dir, "undersample_users")
    run_concurrently(
        spark,
        [
            lambda: output.csv(sampled_users.select(labels.columns), "labels"),
            lambda: output.csv(
                members.join(sampled_users, "msno", "left_semi"), "members"
            ),
            lambda: output.csv(sampled_payments, "payments"),
        ],
    )
    has_member = (col("members") > 0).alias("has_member")
    payment_rows = col("payments").alias("payment_rows")
    return users.select("msno", "is_churn", "kept", has_member, payment_rows)


def split_users_and_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split all four tables by user into disjoint train, val and test sets and export them.

    Labelled members are split 64/16/20; other users' rows are dropped. The report lists each
    table's user count before and after alignment, and its row count, user count and churn rate per
    split. The job fails if the exported splits overlap or are inconsistent.
    """
    table_names = ("churn_labels", "members", "payments", "user_logs")
    tables = read_named_tables(spark, data_dir, *table_names)
    presence = checkpoint(user_presence(tables))
    labelled_members = presence.filter((col("churn_labels") > 0) & (col("members") > 0))
    users = checkpoint(split_exact(labelled_members, seed=seed))
    max_row_counts = presence.select("msno", greatest(*table_names))
    split_lookup = prepare_shared_lookup(users.select("msno", "split"), max_row_counts)
    output = JobOutput(spark, output_dir, "split_users_and_facts")

    def export_table(name: str) -> DataFrame:
        split_df = join_lookup(tables[name], split_lookup)
        return output.csv(
            split_df, name, header=name != "churn_labels", partition_by=["split"]
        )

    def count_users_per_table(presence_df: DataFrame) -> dict[str, int]:
        count_exprs = [count_if(col(name) > 0).alias(name) for name in table_names]
        return presence_df.agg(*count_exprs).first().asDict()

    with unsorted_writes(spark, folders=len(SPLIT_WEIGHTS)):
        labels, members, _, _, counts_before, split_stats = run_concurrently(
            spark,
            [
                *[partial(export_table, name) for name in table_names],
                partial(count_users_per_table, presence),
                audit_split(users, table_names).collect,
            ],
        )
    verify_split(labels, members)
    counts_after = {
        name: sum(row.users for row in split_stats if row.table_name == name)
        for name in table_names
    }
    output.report(
        users_before_aligning=counts_before,
        users_after_aligning=counts_after,
        splits=[row.asDict() for row in sorted(split_stats, key=lambda row: row[:2])],
    )
    count_aliases = {"user_logs": "log_rows", "payments": "payment_rows"}
    return users.select("msno", "is_churn", "split", *count_aliases).withColumnsRenamed(
        count_aliases
    )


def oversample_churners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: float = 1 / 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly oversample churners, keeping all retained users.

    Churners are sampled with replacement until the churner-to-retained ratio reaches ``ratio``.
    Returns each user's ``copies``; the ``resampled`` table has one row per copy.
    """
    users = checkpoint(
        oversample(read_table(spark, data_dir, "churn_labels"), ratio, seed)
    )
    JobOutput(spark, output_dir, "oversample_churners").table(
        expand_copies(users), "resampled"
    )
    return users


def sample_log_rows(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = EXPLORATION_SEED,
) -> DataFrame:
    """Return a reproducible sample containing ``fraction`` of the log rows.

    Sampling is uniform over all rows, including invalid rows and duplicates.
    """
    return sample_rows(read_table(spark, data_dir, "user_logs"), fraction, seed)
