"""Tests for file parsing and release merging. All malformed lines are synthetic."""

from datetime import date

import pytest

from lapsewise.plans.features.jobs import churn_feature_table
from lapsewise.plans.ingest import jobs
from lapsewise.plans.labels.jobs import label_by_gap
from lapsewise.sources import versions
from lapsewise.sources.deliveries import read_folder_lines
from lapsewise.sources.feeds import LABEL_FEED
from lapsewise.sources.versions import VersionStore
from tests.helpers import (
    assert_same_rows,
    collect_by_user,
    run_sql_definition,
    read_csv_export,
    make_upload_lines,
    log,
    member,
    collect_records,
    settings,
    read_parquet_records,
    write_tables,
)

VALID_PAYMENT_LINES = [
    "a,41,30,149,129,1,20170401,20170501,0",
    " b , 41,30,149.0,149.50,1,2017-04-01,2017-05-01,0\r",
]
INVALID_PAYMENT_LINES = {
    " \r": ("blank", None),
    "c;41;30": ("wrong_field_count", None),
    "c,41,30,149,149,1,20170401,20170501,0,": ("wrong_field_count", None),
    "c,41,30,abc,149,1,20170401,20170501,0": ("bad_value", "plan_list_price"),
    "c,４１,30,149,149,1,20170401,20170501,0": ("bad_value", "payment_method_id"),
    "c,41,30,149,149,1,20170229,20170501,0": ("bad_value", "transaction_date"),
    ",41,30,149,149,1,20170401,20170501,0": ("bad_value", "msno"),
}


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Interrupt the run once, after the given version is written but before it is published."""

    def inject_failure(version_number: int) -> None:
        original_write_json = versions.write_json

        def fail_once(spark, path, document) -> None:
            if path.endswith(f"0{version_number}.json"):
                monkeypatch.undo()
                raise InterruptedError
            original_write_json(spark, path, document)

        monkeypatch.setattr(versions, "write_json", fail_once)

    return inject_failure


@pytest.mark.parametrize("from_files", [False, True])
def test_quarantines_bad_lines_with_location_and_reason(
    spark, tmp_path, out, report, from_files
):
    lines = ["\ufeffmsno,and so on", *VALID_PAYMENT_LINES, *INVALID_PAYMENT_LINES]
    data_dir = write_tables(
        tmp_path,
        upload_lines=[] if from_files else make_upload_lines("payments", *lines),
    )
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "payments_1.csv").write_bytes("\n".join(lines).encode())

    csv_dir = str(input_dir) if from_files else None
    accepted = collect_by_user(
        jobs.ingest_payment_files(spark, data_dir, str(out), csv_dir)
    )
    assert {user: row["discount_amount"] for user, row in accepted.items()} == {
        "a": 20,
        "b": -0.5,
    }
    assert accepted["b"]["transaction_date"] == date(2017, 4, 1)
    assert len(read_parquet_records(spark, out / "payments")) == 2

    quarantine = read_parquet_records(spark, out / "quarantine")
    assert {
        r["raw_line"]: (r["reason"], r["bad_field"]) for r in quarantine
    } == INVALID_PAYMENT_LINES
    for row in quarantine:
        assert (row["file_name"], lines[row["line_no"] - 1]) == (
            "payments_1.csv",
            row["raw_line"],
        )
    assert (report()["rejected_lines"], report()["bad_value"]) == (7, 4)


@pytest.mark.usefixtures("as_if_large")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 501))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = collect_records(read_folder_lines(spark, str(tmp_path), LABEL_FEED))
    assert len(rows) == 1000
    for row in rows:
        assert row["raw_line"] == f"{row['file_name']} {row['line_no']}"
        assert row["line_id"] == row["line_no"] + 500 * (row["file_name"] == "b.csv")


def test_label_files_have_no_header(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("a,1\nmsno,is_churn\nb,0\nc,01\n")
    labels_df = jobs.ingest_label_files(spark, "unused", csv_dir=str(tmp_path))
    assert collect_by_user(labels_df, "is_churn") == {"a": 1, "b": 0}


@pytest.mark.usefixtures("as_if_large")
def test_payment_history_export_is_sorted(spark, awkward_dir, out):
    history_df = jobs.append_payment_releases(spark, awkward_dir, str(out))
    sort_keys = [
        (row["msno"], int(row["txn_no"]))
        for row in read_csv_export(out / "payment_history")
    ]
    assert len(list((out / "payment_history").glob("*.csv"))) > 1
    assert len(sort_keys) == history_df.count()
    assert sort_keys == sorted(sort_keys)


def test_member_upsert_recovers_from_interruption(
    spark, awkward_dir, out, stop_before_publishing
):
    store = VersionStore(spark, str(out / "members"))
    stop_before_publishing(2)
    with pytest.raises(InterruptedError):
        jobs.upsert_member_release(spark, awkward_dir, str(out))
    previous_rows = read_parquet_records(spark, f"{store.latest().path}/table")
    assert len(previous_rows) == len(run_sql_definition(awkward_dir, "dated_members"))

    for _ in range(2):
        merged_df = jobs.upsert_member_release(spark, awkward_dir, str(out))
        assert_same_rows(
            merged_df, run_sql_definition(awkward_dir, "upsert_member_release")
        )
    assert len(list(store.newest_first())) == 2
    assert read_parquet_records(spark, f"{store.latest().path}/quarantine")


def test_member_releases_are_applied_incrementally(spark, tmp_path, out):
    def apply_release(name: str, *lines: str) -> dict:
        upload_lines = make_upload_lines("members", "header", *lines)
        data_dir = write_tables(
            tmp_path / name, members=[member("a")], upload_lines=upload_lines
        )
        merged = collect_by_user(jobs.upsert_member_release(spark, data_dir, str(out)))
        return {user: (row["gender"], row["outcome"]) for user, row in merged.items()}

    first = apply_release(
        "first", "a,1,30,male,7,20150101", "b,1,9,x,7,20160101", "b,1,9,y,7,20160101"
    )
    assert first == {"a": ("male", "unchanged"), "b": ("y", "inserted")}
    second = apply_release("second", "a,1,30,,7,20150101")
    assert second == {"a": (None, "updated"), "b": ("y", "unchanged")}


def test_log_refresh_is_idempotent_after_failure(
    spark, awkward_dir, out, stop_before_publishing
):
    stop_before_publishing(2)
    with pytest.raises(InterruptedError):
        jobs.refresh_activity_totals(spark, awkward_dir, str(out))
    for _ in range(2):
        totals_df = jobs.refresh_activity_totals(spark, awkward_dir, str(out))
        assert_same_rows(
            totals_df, run_sql_definition(awkward_dir, "refresh_activity_totals")
        )


def test_late_log_qualifies_user_without_rereading_old_logs(spark, tmp_path, out):
    old_dir = write_tables(tmp_path / "old", user_logs=[log("a", 20170101, num_25=4)])
    assert (
        jobs.refresh_activity_totals(spark, old_dir, str(out), ["user_logs"]).count()
        == 0
    )

    new_dir = write_tables(tmp_path / "new", user_logs_v2=[log("a", 20160101)])
    totals = jobs.refresh_activity_totals(spark, new_dir, str(out)).first()
    assert (totals.user_log_entries, totals.sum_num_25, totals.avg_num_25) == (
        2,
        5,
        2.5,
    )


def write_csv_files(base_dir, **files: list[str]) -> str:
    """Write each list of lines to a single CSV file in its own subdirectory."""
    for name, lines in files.items():
        (base_dir / name).mkdir(parents=True)
        (base_dir / name / "delivery.csv").write_text("\n".join(lines))
    return str(base_dir)


def test_release_restoring_previous_values_is_treated_as_new(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, members=[])
    city_1_line, city_5_line = (f"a,{city},30,male,7,20150101" for city in (1, 5))
    csv_dir = write_csv_files(
        tmp_path / "csv",
        first=["header", city_1_line],
        second=["header", city_5_line, "b,2,30,male,7,20150101"],
        third=["header", city_1_line],
    )

    def apply_release(name: str, **options) -> dict:
        release_dir = f"{csv_dir}/{name}"
        merged_df = jobs.upsert_member_release(
            spark, data_dir, str(out), release_dir, **options
        )
        return {
            user: (row["city"], row["outcome"])
            for user, row in collect_by_user(merged_df).items()
        }

    apply_release("first")
    apply_release("second", release_id="march")
    assert apply_release("third") == {"a": (1, "updated"), "b": (2, "unchanged")}
    assert apply_release("second", release_id="march") == {
        "a": (1, "unchanged"),
        "b": (2, "unchanged"),
    }
    current = read_parquet_records(
        spark, VersionStore(spark, str(out / "members")).latest().path + "/table"
    )
    assert sorted(row["city"] for row in current) == [1, 2]


def test_counts_late_file_once_and_rejects_rewritten_release(spark, tmp_path, out):
    def refresh_entry_counts() -> dict:
        totals_df = jobs.refresh_activity_totals(
            spark, str(tmp_path), str(out), ["user_logs"]
        )
        return collect_by_user(totals_df, "user_log_entries")

    for expected in (1, 2):
        write_tables(tmp_path, user_logs=[log("a", 20160101)])
        assert refresh_entry_counts() == refresh_entry_counts() == {"a": expected}

    first_file = tmp_path / "user_logs.parquet/part-000.parquet"
    first_file.rename(first_file.with_name("compacted.parquet"))
    with pytest.raises(ValueError, match="user_logs was rewritten"):
        refresh_entry_counts()


@pytest.mark.parametrize("in_one_job", [True, False])
def test_builds_labels_and_features_from_ingested_files(
    spark, tmp_path, out, in_one_job
):
    csv_dir = write_csv_files(
        tmp_path / "csv",
        members=[
            "header",
            "stays,1,30,,7,2017-01-22",
            "leaves,5,40,male,7,20170131",
            "junk",
        ],
        payments=[
            "header",
            "stays,41,30,149.0,129.0,1,2017-01-10,2017-02-10,0",
            "stays,41,30,149,149,1,20170211,20170311,0",
            "leaves,7,30,149,149,0,20170115,20170215,0",
        ],
        user_logs=[
            "header",
            *["stays,20160101,1,1,1,1,1,4,9"] * 2,
            "leaves,2016-03-01,,,,,,3,",
        ],
        labels=["stays,1", "stays,0"],
    )
    if in_one_job:
        summary_df = jobs.load_deliveries(spark, "unused", str(out), csv_dir)
        assert sorted(map(tuple, summary_df.collect())) == [
            ("churn_labels", 1, 0),
            ("members", 2, 1),
            ("payments", 3, 0),
            ("user_logs", 3, 0),
        ]
        assert read_parquet_records(spark, out / "churn_labels.parquet") == [
            {"msno": "stays", "is_churn": 0}
        ]
    else:
        for name, job in [
            ("members", jobs.ingest_member_files),
            ("payments", jobs.ingest_payment_files),
            ("user_logs", jobs.ingest_log_files),
        ]:
            job(spark, "unused", csv_dir=f"{csv_dir}/{name}").write.parquet(
                f"{out}/{name}.parquet"
            )

    assert collect_by_user(label_by_gap(spark, str(out)), "is_churn") == {
        "stays": 0,
        "leaves": 1,
    }
    columns = [
        "msno",
        "is_churn",
        "registration_length",
        "feature_discount_mean",
        "sum_num_unq",
    ]
    features = churn_feature_table(spark, str(out)).select(columns).collect()
    assert sorted(map(tuple, features)) == [
        ("leaves", 1, 1, 0.0, 3),
        ("stays", 0, 10, 10.0, 8),
    ]


def test_payment_numbering_is_consistent_across_arrow_batches(spark, awkward_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        history_df = jobs.append_payment_releases(spark, awkward_dir)
    assert_same_rows(
        history_df, run_sql_definition(awkward_dir, "append_payment_releases")
    )
