"""Tests for the exports and reports that extract jobs write alongside their results."""

from datetime import date

from lapsewise.plans.extracts import jobs
from tests.helpers import (
    collect_by_user,
    run_sql_definition,
    read_csv_export,
    label,
    log,
    member,
    write_tables,
)


def test_established_cohort_is_exported_with_labels_and_logs(spark, tmp_path, out):
    log_dates = {
        "labelled": [20150630, 20160610, 20160701],
        "unlabelled": [20150101],
        "new": [20150701],
    }
    data_dir = write_tables(
        tmp_path,
        members=map(member, log_dates),
        churn_labels=[label("labelled", 1), label("new", 0)],
        user_logs=[log(user, day) for user in log_dates for day in log_dates[user]],
    )
    summary = jobs.established_cohort_extract(
        spark, data_dir, str(out), date(2015, 7, 1), date(2016, 6, 1), date(2016, 6, 30)
    )
    assert collect_by_user(summary, "log_count") == {"labelled": 1}
    assert {row["msno"] for row in read_csv_export(out / "members")} == {
        "labelled",
        "unlabelled",
    }
    (label_row,) = read_csv_export(out / "labels")
    assert (label_row["is_churn"], label_row["gender"]) == ("1", "male")
    assert [row["log_date"] for row in read_csv_export(out / "user_logs")] == [
        "2016-06-10"
    ]


def test_labelled_log_extract_reports_date_range_and_preview(
    spark, awkward_dir, out, report
):
    jobs.labelled_log_extract(spark, awkward_dir, str(out))
    rows = run_sql_definition(awkward_dir, "labelled_log_extract")
    dates = [row["log_date"] for row in rows if row["log_date"] is not None]
    assert (report()["first_log_date"], report()["last_log_date"]) == (
        min(dates),
        max(dates),
    )

    def sort_key(row: dict) -> tuple:
        return row["msno"], row["log_date"] is None, row["log_date"]

    assert list(map(sort_key, report()["preview"])) == sorted(map(sort_key, rows))[:20]


def test_member_scan_respects_max_rows(spark, awkward_dir, out, report):
    scanned = collect_by_user(
        jobs.capped_member_scan(spark, awkward_dir, str(out), max_rows=25)
    )
    all_members = run_sql_definition(awkward_dir, "capped_member_scan")
    assert len(scanned) == 25 and all(row in all_members for row in scanned.values())
    assert report()["inferred_types"]["bd"] == "int"
