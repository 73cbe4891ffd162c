"""Tests for split and sample sizes, uniformity, and independence from row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from lapsewise.operators import sampling
from lapsewise.plans.sampling import jobs
from tests.helpers import (
    collect_by_user,
    read_csv_export,
    label,
    log,
    member,
    collect_records,
    run_sql,
    read_parquet_records,
    write_tables,
)


def create_labelled_users(spark, num_retained: int, num_churned: int):
    users = spark.range(num_retained + num_churned)
    return users.selectExpr(
        "concat('user', id) AS msno", f"int(id < {num_churned}) AS is_churn"
    )


def count_by_group(df, *columns: str) -> dict:
    counts = df.groupBy(*columns).count().collect()
    return {row[0] if len(columns) == 1 else row[:-1]: row[-1] for row in counts}


@pytest.mark.parametrize(
    "total, train, val, test",
    [(100, 64, 16, 20), (15, 9, 3, 3), (1, 0, 0, 1), (0, 0, 0, 0)],
)
def test_exact_split_rounds_holdout_sizes_up(spark, total, train, val, test):
    counts = count_by_group(
        sampling.split_exact(create_labelled_users(spark, total, 0)), "split"
    )
    assert Counter(counts) == Counter(train=train, val=val, test=test)


def test_iterative_cutoff_search_matches_full_sort(spark, monkeypatch):
    users = create_labelled_users(spark, 20_000, 0)
    expected = collect_by_user(sampling.split_exact(users), "split")
    monkeypatch.setattr(sampling, "SORTABLE_TICKETS", 3)
    assert collect_by_user(sampling.split_exact(users), "split") == expected


@pytest.mark.parametrize(
    "draw",
    [
        sampling.split_by_weight,
        sampling.split_exact,
        sampling.balanced_split,
        sampling.undersample,
        sampling.oversample,
    ],
)
def test_sampling_depends_on_seed_not_row_order(spark, draw):
    users = create_labelled_users(spark, 270, 30)
    baseline = collect_by_user(draw(users, seed=5))
    assert (
        collect_by_user(
            draw(users.repartition(3).sortWithinPartitions(desc("msno")), seed=5)
        )
        == baseline
    )
    assert collect_by_user(draw(users, seed=6)) != baseline


def test_weighted_split_matches_weights_and_is_stable_per_user(spark):
    large_df = sampling.split_by_weight(create_labelled_users(spark, 50_000, 0))
    expected = {"train": 30_000, "val": 10_000, "test": 10_000}
    assert count_by_group(large_df, "split") == pytest.approx(expected, abs=400)
    small_df = sampling.split_by_weight(create_labelled_users(spark, 100, 0))
    assert small_df.exceptAll(large_df).count() == 0


@pytest.mark.parametrize(
    "retained, churned, ratio, kept",
    [
        (90, 10, 1.0, {0: 10, 1: 10}),
        (10, 90, 1.0, {0: 10, 1: 10}),
        (90, 10, 1 / 3, {0: 30, 1: 10}),
        (15, 10, 0.5, {0: 15, 1: 10}),
        (90, 0, 1.0, {}),
    ],
)
def test_undersampling_keeps_entire_minority_class(
    spark, retained, churned, ratio, kept
):
    users = sampling.undersample(create_labelled_users(spark, retained, churned), ratio)
    assert count_by_group(users.filter("kept"), "is_churn") == kept


@pytest.mark.parametrize(
    "retained, churned, draws", [(90, 10, 30), (5, 40, 2), (90, 0, 0)]
)
def test_oversampling_draws_one_churner_per_three_retained_users(
    spark, retained, churned, draws
):
    users = collect_records(
        sampling.oversample(create_labelled_users(spark, retained, churned))
    )
    assert [row["copies"] for row in users if not row["is_churn"]] == [1] * retained
    copies = [row["copies"] for row in users if row["is_churn"]]
    assert (len(copies), sum(copies)) == (churned, draws)


def test_oversampling_draws_churners_independently(spark):
    churners = sampling.oversample(create_labelled_users(spark, 30_000, 10_000)).filter(
        "is_churn = 1"
    )
    counts = count_by_group(churners, "copies")
    for copies in range(4):
        expected = 10_000 / math.e / math.factorial(copies)
        assert counts[copies] == pytest.approx(expected, abs=4 * math.sqrt(expected))


def test_balanced_split_undersamples_only_retained_training_users(spark):
    counts = count_by_group(
        sampling.balanced_split(create_labelled_users(spark, 900, 100)),
        "split",
        "is_churn",
    )
    assert counts["train", 0] == 2 * counts["train", 1]
    assert ("unused", 1) not in counts
    assert [counts[split, 0] + counts[split, 1] for split in ("val", "test")] == [
        160,
        200,
    ]


def test_stratified_folds_are_balanced_within_each_class(spark):
    counts = count_by_group(
        sampling.stratified_folds(create_labelled_users(spark, 100, 11), 3),
        "is_churn",
        "fold",
    )
    assert counts == {
        (0, 1): 34,
        (0, 2): 33,
        (0, 3): 33,
        (1, 1): 4,
        (1, 2): 4,
        (1, 3): 3,
    }


@pytest.mark.parametrize(
    "total, wanted", [(9, 0), (10, 0), (30, 2), (50, 2), (1000, 50)]
)
def test_sample_size_rounds_half_to_even(spark, total, wanted):
    sample = sampling.sample_rows(spark.range(total), 0.05)
    assert sample.count() == sample.distinct().count() == wanted


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id) AS x")
    sample = sampling.sample_rows(df, 0.05)
    row_count, null_count = sample.selectExpr("count(*)", "count_if(x IS NULL)").first()
    assert (row_count, null_count) == (15_000, pytest.approx(5000, abs=300))


def test_log_sample_is_subset_independent_of_row_order(spark, awkward_dir):
    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(tuple(row.values()) for row in rows)

    logs = spark.read.parquet(f"{awkward_dir}/user_logs.parquet")
    sample = to_multiset(collect_records(jobs.sample_log_rows(spark, awkward_dir)))
    assert sample.total() == round(logs.count() / 20)
    assert sample <= to_multiset(collect_records(logs))
    repartitioned_sample = sampling.sample_rows(
        logs.repartition(7), 0.05, jobs.EXPLORATION_SEED
    )
    assert to_multiset(collect_records(repartitioned_sample)) == sample


def count_rows_by_user(data_dir: str, *table_names: str) -> Counter:
    return Counter(
        row["msno"] for name in table_names for row in run_sql(data_dir, f"FROM {name}")
    )


def test_undersampling_exports_exactly_the_sampled_users(spark, awkward_dir, out):
    users = collect_by_user(jobs.undersample_users(spark, awkward_dir, str(out)))
    member_counts = count_rows_by_user(awkward_dir, "members")
    payment_counts = count_rows_by_user(awkward_dir, "payments", "payments_v2")
    assert set(users) == set(count_rows_by_user(awkward_dir, "churn_labels"))
    for user, row in users.items():
        assert (row["has_member"], row["payment_rows"]) == (
            user in member_counts,
            payment_counts[user],
        )

    sampled = Counter(user for user, row in users.items() if row["kept"])
    assert len(sampled) == 2 * sum(row["is_churn"] for row in users.values())
    for name, counts in {
        "labels": sampled,
        "members": member_counts,
        "payments": payment_counts,
    }.items():
        exported = read_csv_export(out / name)
        assert Counter(row["msno"] for row in exported) == Counter(
            {u: counts[u] for u in sampled}
        )
        assert ("is_churn" in exported[0]) is (name == "labels")


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_exported_once_partitioned_by_user_split(
    spark, awkward_dir, out, report
):
    users = collect_by_user(jobs.split_users_and_facts(spark, awkward_dir, str(out)))
    table_names = ("churn_labels", "members", "payments", "user_logs")
    row_counts = {name: count_rows_by_user(awkward_dir, name) for name in table_names}
    assert set(users) == set(row_counts["churn_labels"]) & set(row_counts["members"])
    for user, row in users.items():
        assert row["log_rows"] == row_counts["user_logs"][user]
        assert row["payment_rows"] == row_counts["payments"][user]

    metrics = report()
    assert len(metrics["splits"]) == 12
    for audit in metrics["splits"]:
        name, split = audit["table_name"], audit["split"]
        columns = ["msno", "is_churn"] if name == "churn_labels" else None
        exported = Counter(
            row["msno"]
            for row in read_csv_export(out / name / f"split={split}", columns)
        )
        assert exported == Counter(
            {u: row_counts[name][u] for u in users if users[u]["split"] == split}
        )
        assert (audit["row_count"], audit["users"]) == (exported.total(), len(exported))
        num_churned = sum(users[user]["is_churn"] for user in exported)
        assert audit["churn_share"] == pytest.approx(num_churned / len(exported))
    for name, counts in row_counts.items():
        assert metrics["users_before_aligning"][name] == len(counts)
        assert metrics["users_after_aligning"][name] == len(set(counts) & set(users))


def test_null_ids_are_counted_before_alignment_but_not_exported(
    spark, tmp_path, out, report
):
    data_dir = write_tables(
        tmp_path,
        churn_labels=[label("a", 1)],
        members=[member("a"), member("b")],
        payments=[],
        user_logs=[log(None, 20170101), log("a", None), log("a", None)],
    )
    users = jobs.split_users_and_facts(spark, data_dir, str(out))
    assert [tuple(row) for row in users.collect()] == [("a", 1, "test", 2, 0)]
    assert [row["msno"] for row in read_csv_export(out / "user_logs")] == ["a", "a"]
    aligned_counts = {"churn_labels": 1, "members": 1, "payments": 0, "user_logs": 1}
    assert report()["users_after_aligning"] == aligned_counts
    assert report()["users_before_aligning"] == aligned_counts | {
        "members": 2,
        "user_logs": 2,
    }


def test_split_rejects_user_with_multiple_labels(spark, tmp_path):
    labels = [label("a", 1), label("a", 0)]
    members = [member("a")]
    data_dir = write_tables(
        tmp_path, churn_labels=labels, members=members, payments=[], user_logs=[]
    )
    with pytest.raises(ValueError, match="1 users are in several splits"):
        jobs.split_users_and_facts(spark, data_dir)


def test_resampled_table_has_one_row_per_copy(spark, awkward_dir, out):
    copies = collect_by_user(
        jobs.oversample_churners(spark, awkward_dir, str(out), ratio=1.0), "copies"
    )
    assert max(copies.values()) > 1
    assert Counter(
        row["msno"] for row in read_parquet_records(spark, out / "resampled")
    ) == Counter(copies)
