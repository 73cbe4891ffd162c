"""Scalability tests for scan pruning, shuffle counts, and data skew handling."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lapsewise.analysis import listening as trends
from lapsewise.features import (
    labels,
    listening,
    payments,
    sequences,
    tables,
    transactions,
)
from lapsewise.operators import joins, sampling
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.ranking import add_row_numbers
from lapsewise.operators.tallies import expand_copies
from lapsewise.periods import LISTENING_DAYS, TARGET_MONTH
from lapsewise.plans.extracts.jobs import logs_in_range
from lapsewise.plans.labels.jobs import BACKFILL_MONTHS
from lapsewise.plans.sampling.jobs import split_users_and_facts
from lapsewise.sources import outputs
from lapsewise.sources.deliveries import read_folder_lines
from lapsewise.sources.feeds import LABEL_FEED
from lapsewise.sources.schemas import PAYMENTS
from lapsewise.sources.tables import read_payment_releases, read_table, read_tables
from tests.helpers import (
    capture_checkpoint_plans,
    create_input_df,
    log,
    get_physical_plan,
    settings,
)

UNSCALABLE_PLAN_PATTERN = r"Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast"


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange in a physical plan."""
    return re.findall(r"\(\d+\) Exchange\nInput .*?: (.*)", plan)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows are duplicates of a single hot key."""
    return spark.range(0, 200_000, 1, 64).selectExpr(
        "string(IF(id % 2 = 0, 0, id)) AS msno"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "build, inputs, shuffles",
    [
        (tables.compact_features, ["members", "payments", "user_logs"], 3),
        (lambda df: labels.labels_by_gap(df, BACKFILL_MONTHS), ["payments"], 1),
        (lambda df: labels.labels_by_window(df, TARGET_MONTH), ["payments"], 1),
        (listening.log_features, ["user_logs"], 1),
        (transactions.transaction_features, ["payments"], 6),
        (tables.full_features, ["members", "payments", "user_logs", "churn_labels"], 9),
        (sequences.daily_sequences, ["user_logs", "members"], 3),
    ],
)
def test_feature_plans_avoid_unscalable_operators_and_extra_shuffles(
    spark, small_dir, capsys, build, inputs, shuffles
):
    plan = get_physical_plan(build(*read_tables(spark, small_dir, *inputs)), capsys)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= shuffles


def test_feature_table_scans_logs_once_with_column_pruning(spark, small_dir, capsys):
    inputs = read_tables(spark, small_dir, "members", "payments", "user_logs")
    plan = get_physical_plan(tables.compact_features(*inputs), capsys)
    (read_schema,) = re.findall(r"ReadSchema: .*log_date.*", plan)
    assert "total_secs" not in read_schema and "num_100" not in read_schema


def test_date_filters_are_pushed_down_to_parquet(spark, small_dir, capsys):
    gap_labels = labels.labels_by_gap(
        read_table(spark, small_dir, "payments"), [TARGET_MONTH]
    )
    assert "GreaterThanOrEqual(membership_expire_date,20170201)" in get_physical_plan(
        gap_labels, capsys
    )
    january_logs = logs_in_range(spark, small_dir)
    assert "LessThanOrEqual(log_date,20170131)" in get_physical_plan(
        january_logs, capsys
    )


def test_partitions_outside_date_range_are_pruned(spark, tmp_path):
    table_dir = tmp_path / "user_logs.parquet"
    daily_logs = create_input_df(spark, "user_logs", [log("a", None)]).drop("log_date")
    daily_logs.write.parquet(str(table_dir / "log_date=2017-01-31"))
    # This file is deliberately corrupt, so the job fails if its partition is read.
    (table_dir / "log_date=2017-02-01").mkdir()
    (table_dir / "log_date=2017-02-01" / "part-0.parquet").write_text("not a table")
    log_dates = [
        row.log_date.isoformat()
        for row in logs_in_range(spark, str(tmp_path)).collect()
    ]
    assert log_dates == ["2017-01-31"]


@pytest.mark.parametrize("threshold, is_broadcast", [("1m", True), ("1k", False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, skewed, capsys, threshold, is_broadcast
):
    users = spark.range(1000).selectExpr("string(id) AS msno")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Broadcast" in get_physical_plan(join_lookup(skewed, users), capsys)
        ) is is_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    users = spark.range(200_000).selectExpr("string(id) AS msno")
    assert largest_task_share(skewed.join(users, "msno")) > 0.5
    assert largest_task_share(join_lookup(skewed, users)) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            add_row_numbers(skewed, ["msno"], ["msno"], "n").filter("n > 0")
        )
        < 0.2
    )


def test_payment_history_spreads_hot_key_across_partitions(spark, skewed):
    payment_columns = [f"1 AS {name}" for name in ("release_no", *PAYMENTS.names[1:])]
    history = payments.payment_history(skewed.selectExpr("msno", *payment_columns))
    assert largest_task_share(history.filter("txn_no > 0")) < 0.2


def test_listening_histories_are_shuffled_and_sorted_once(spark, small_dir, capsys):
    logs = read_table(spark, small_dir, "user_logs")
    plan = get_physical_plan(listening.recent_history(logs, "num_unq", 10), capsys)
    assert (
        len(get_shuffled_columns(plan)) == len(re.findall(r"\(\d+\) Sort\n", plan)) == 1
    )


def test_listening_history_partitions_are_not_coalesced(spark, small_dir):
    histories = listening.recent_history(
        read_table(spark, small_dir, "user_logs"), "num_unq", 10
    )
    assert largest_task_share(histories) < 0.2


def test_only_hot_keys_are_preaggregated_before_shuffle(skewed, monkeypatch):
    logs = skewed.selectExpr("msno", "20170101 AS log_date", "1L AS num_unq")
    row_counts = []
    original_union = type(logs).unionByName

    def spy_union(regular_df, hot_key_df):
        row_counts.extend([regular_df.count(), hot_key_df.count()])
        return original_union(regular_df, hot_key_df)

    monkeypatch.setattr(type(logs), "unionByName", spy_union)
    histories = listening.recent_history(logs, "num_unq", 2)
    assert row_counts == [100_000, 1]
    assert histories.filter("msno = '0'").collect() == [("0", 1, [0, 100_000])]


@pytest.mark.usefixtures("as_if_large")
def test_large_copy_count_is_expanded_across_partitions(spark):
    single_row_df = spark.range(1).selectExpr("id", "200000L AS copies")
    assert largest_task_share(expand_copies(single_row_df, chunk=1000)) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_weekly_sequences_are_scaled_without_a_shuffle(
    spark, small_dir, monkeypatch, capsys
):
    plans = capture_checkpoint_plans(sequences, monkeypatch, capsys)
    weekly_df = sequences.weekly_sequences(
        *read_tables(spark, small_dir, "user_logs", "members")
    )
    assert [len(get_shuffled_columns(plan)) for plan in plans] == [3]
    assert get_shuffled_columns(get_physical_plan(weekly_df, capsys)) == []


@pytest.mark.usefixtures("as_if_large")
def test_monthly_payments_read_six_columns_and_preaggregate(
    spark, small_dir, monkeypatch, capsys
):
    plans = capture_checkpoint_plans(sequences, monkeypatch, capsys)
    sequences.monthly_payments(*read_tables(spark, small_dir, "payments", "members"))
    (read_schema,) = re.findall(r"ReadSchema: .*is_cancel.*", plans[0])
    assert len(read_schema.split(",")) == 6 and "partial_count" in plans[0]


@pytest.mark.usefixtures("as_if_large")
def test_listening_trend_scans_logs_once(spark, small_dir, monkeypatch, capsys):
    plans = capture_checkpoint_plans(trends, monkeypatch, capsys)
    inputs = read_tables(spark, small_dir, "user_logs", "members", "churn_labels")
    plans.append(
        get_physical_plan(
            trends.cohort_trend(*inputs, "num_unq", LISTENING_DAYS), capsys
        )
    )
    assert len(re.findall(r"ReadSchema: .*num_unq", "".join(plans))) == 1


@pytest.mark.usefixtures("as_if_large")
def test_sampling_prefilters_before_shuffling_full_rows(spark, small_dir, monkeypatch):
    logs = read_table(spark, small_dir, "user_logs")
    row_counts = []
    original_tally = sampling.tally

    def spy_tally(df, *columns):
        if len(columns) == len(logs.columns):
            row_counts.append(df.count())
        return original_tally(df, *columns)

    monkeypatch.setattr(sampling, "tally", spy_tally)
    sampling.sample_rows(logs, 0.05)
    assert 0.05 < sum(row_counts) / logs.count() < 0.07


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_avoids_shuffling_payload_columns(
    spark, small_dir, tmp_path, capsys
):
    history = payments.payment_history(read_payment_releases(spark, small_dir))
    assert "is_cancel" not in str(
        get_shuffled_columns(get_physical_plan(history, capsys))
    )
    (tmp_path / "labels.csv").write_text("a,1\n")
    lines = read_folder_lines(spark, str(tmp_path), LABEL_FEED)
    assert "raw_line" not in str(get_shuffled_columns(get_physical_plan(lines, capsys)))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "1"])
def test_large_lookup_uses_hash_join_and_prefilters_facts(
    spark, skewed, capsys, how, hot_key
):
    facts = skewed.replace("0", hot_key)
    users = spark.range(0, 30_000, 3).selectExpr("string(id) AS msno")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined = join_lookup(facts, users, how=how)
        plan = get_physical_plan(joined, capsys)
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert ("BroadcastHashJoin LeftSemi" in plan) is (how in ("inner", "left_semi"))
        checksum = count("*"), F.sum(F.hash("msno"))
        assert (
            joined.agg(*checksum).first()
            == facts.join(users, "msno", how).agg(*checksum).first()
        )


def test_split_export_uses_concurrent_writers_to_avoid_sort(
    spark, awkward_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_csv = outputs.write_csv
    limits = []

    def spy_write_csv(*args):
        limits.append(spark.conf.get(conf_key))
        write_csv(*args)

    monkeypatch.setattr(outputs, "write_csv", spy_write_csv)
    split_users_and_facts(spark, awkward_dir)
    assert (limits, spark.conf.get(conf_key)) == (["4"] * 4, "0")


def test_split_lookup_is_computed_and_sized_once_for_all_exports(
    spark, small_dir, monkeypatch, capsys
):
    spies = [Mock(wraps=joins.fits_broadcast), Mock(wraps=joins._salts_by_key_hash)]
    monkeypatch.setattr(joins, "fits_broadcast", spies[0])
    monkeypatch.setattr(joins, "_salts_by_key_hash", spies[1])
    monkeypatch.setattr(outputs, "write_csv", Mock(wraps=outputs.write_csv))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        split_users_and_facts(spark, small_dir)
    assert [spy.call_count for spy in spies] == [1, 1]
    plans = [
        get_physical_plan(call.args[0], capsys)
        for call in outputs.write_csv.call_args_list
    ]
    assert len(plans) == 4
    for plan in plans:
        assert "_bits" in plan and "bit_or" not in plan and "split tie" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_shared_lookup_spreads_hot_key_across_partitions(spark, skewed):
    users = spark.range(200_000).selectExpr("string(id) AS msno")
    lookup = joins.prepare_shared_lookup(
        users, joins.count_rows_per_user(skewed, "row_count")
    )
    assert largest_task_share(join_lookup(skewed, lookup)) < 0.3


@pytest.mark.parametrize("threshold", ["1m", "1k", "-1"])
def test_shared_lookup_matches_plain_join_for_null_and_duplicate_keys(spark, threshold):
    facts = spark.range(900).selectExpr("string(nullif(id % 300, 0)) AS msno")
    users = spark.range(150).selectExpr("string(nullif(id % 100, 0)) AS msno")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup = joins.prepare_shared_lookup(
            users, joins.count_rows_per_user(facts, "row_count")
        )
        for how in ("inner", "left_anti"):
            expected = Counter(facts.join(users, "msno", how).collect())
            assert Counter(join_lookup(facts, lookup, how=how).collect()) == expected
