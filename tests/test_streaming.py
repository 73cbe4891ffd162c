"""Tests that streaming results are independent of arrival order, batch size, and restarts."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from lapsewise.streaming import jobs
from lapsewise.streaming.tables import UpsertTable, TotalsTable
from tests.helpers import collect_by_user, log, member, payment, write_tables

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_payment_summary, "payments"),
        (jobs.stream_churn_labels, "payments"),
        (jobs.stream_at_risk_payments, "payments"),
        (jobs.stream_weekly_activity, "user_logs"),
    ],
)


@pytest.mark.usefixtures("as_if_large")
def test_at_risk_stream_does_not_rescan_processed_files(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, payments=[payment("old", 20170110, 20170210)], members=[]
    )
    processed_file = tmp_path / "payments.parquet/part-000.parquet"
    os.utime(processed_file, (10**9, 10**9))
    jobs.stream_at_risk_payments(spark, data_dir, str(out))

    # Deliberately corrupt the file so that reading it again would fail.
    processed_file.write_bytes(b"no longer Parquet")
    os.utime(processed_file, (10**9, 10**9))
    write_tables(tmp_path, payments=[payment("new", 20170110, 20170210)])
    assert set(
        collect_by_user(jobs.stream_at_risk_payments(spark, data_dir, str(out)))
    ) == {"old", "new"}


def test_upsert_is_idempotent_when_failed_batch_is_replayed(
    spark, tmp_path, out, monkeypatch
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError

    for txn_date in (20170101, 20170201, 20170301):
        data_dir = write_tables(
            tmp_path, payments=[payment("a", txn_date, txn_date + 100)]
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        jobs.stream_payment_summary(spark, data_dir, str(out), files_per_batch=1)
    summary = jobs.stream_payment_summary(spark, data_dir, str(out), files_per_batch=1)
    assert collect_by_user(summary, "valid_rows") == {"a": 3}


def test_replayed_batch_is_not_double_counted(spark, tmp_path, out, monkeypatch):
    original_add = TotalsTable.add

    def add_then_fail(table, totals, batch_id):
        original_add(table, totals, batch_id)
        if batch_id == 1:
            raise InterruptedError

    for log_date in (20170102, 20170103, 20170104):
        data_dir = write_tables(tmp_path, user_logs=[log("a", log_date)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TotalsTable, "add", add_then_fail)
        jobs.stream_weekly_activity(spark, data_dir, str(out), files_per_batch=1)
    weekly_activity = jobs.stream_weekly_activity(
        spark, data_dir, str(out), files_per_batch=1
    )
    assert collect_by_user(weekly_activity, "log_rows") == {"a": 3}


def test_late_payments_update_churn_label_in_both_directions(spark, tmp_path, out):
    def ingest_and_get_labels(txn_date: int, expire_date: int) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, payments=[payment("a", txn_date, expire_date)]
        )
        labels = jobs.stream_churn_labels(spark, data_dir, str(out))
        return list(map(tuple, labels.select("renewed_on", "is_churn").collect()))

    assert ingest_and_get_labels(20170115, 20170315) == []
    assert ingest_and_get_labels(20170110, 20170210) == [(date(2017, 1, 15), 0)]
    assert ingest_and_get_labels(20170120, 20170220) == [(None, 1)]
    assert ingest_and_get_labels(20170321, 20170421) == [(date(2017, 3, 21), 0)]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, out, report):
    data_dir = write_tables(
        tmp_path, user_logs=[log("a", 20170102), log("a", 20170229)]
    )
    jobs.stream_weekly_activity(spark, data_dir, str(out))
    write_tables(tmp_path, user_logs=[log("a", 20170108), log("a", None)])
    os.utime(tmp_path / "user_logs.parquet/part-001.parquet", (10**9, 10**9))
    assert collect_by_user(
        jobs.stream_weekly_activity(spark, data_dir, str(out)), "log_rows"
    ) == {"a": 2}
    assert report()["rows_without_real_date"] == 2


@pytest.mark.usefixtures("as_if_large")
def test_at_risk_stream_spreads_hot_key_across_partitions(spark, tmp_path):
    rows = [
        payment("shared", 20170110, 20170210, payment_method_id=n)
        for n in range(20_000)
    ]
    data_dir = write_tables(tmp_path, payments=rows, members=[member("shared", city=4)])
    flagged = jobs.stream_at_risk_payments(spark, data_dir)
    counts_by_file = flagged.groupBy("city", input_file_name()).count().collect()
    assert {row.city for row in counts_by_file} == {4}
    assert sum(row["count"] for row in counts_by_file) == 20_000
    assert max(row["count"] for row in counts_by_file) < 10_000


def test_incomplete_payments_are_quarantined_once(spark, tmp_path, out, report):
    data_dir = write_tables(tmp_path, payments=[payment("a", None, 20170201)])
    for _ in range(2):
        assert jobs.stream_payment_summary(spark, data_dir, str(out)).count() == 0
    assert report()["invalid_rows"] == 1
    assert list(collect_by_user(spark.read.parquet(str(out / "quarantine")))) == ["a"]


@pytest.mark.parametrize(
    "job", [jobs.stream_payment_summary, jobs.stream_at_risk_payments]
)
def test_stream_starts_with_empty_source_dir(spark, tmp_path, job):
    (tmp_path / "payments.parquet").mkdir()
    assert job(spark, write_tables(tmp_path, members=[])).count() == 0


def test_snapshots_limit_upsert_table_layer_count(spark, out):
    table = UpsertTable(spark, str(out), ["id"], max_layers=2)
    for batch_id in range(6):
        table.upsert(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS x"
            ),
            batch_id,
        )
        assert len(table.read().inputFiles()) <= 2
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}


def test_compacting_recent_layers_does_not_rewrite_large_base_layer(spark, out):
    table = TotalsTable(spark, str(out), ["id"], max_layers=3)
    files_by_batch = []
    for batch_id in range(7):
        table.add(spark.range(0, 2, 1, 1).selectExpr("id", "id + 1 AS x"), batch_id)
        files_by_batch.append(set(table.read().inputFiles()))
    assert list(map(len, files_by_batch)) == [1, 2, 3, 1, 2, 3, 2]
    assert files_by_batch[3] < files_by_batch[6]
    assert dict(table.read().collect()) == {0: 7, 1: 14}
