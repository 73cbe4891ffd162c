"""Boundary tests for the gap and window churn labelling rules."""

import random
from datetime import date, timedelta

import pytest

from lapsewise.features.labels import (
    dated_labels_by_gap,
    labels_by_gap,
    labels_by_window,
)
from lapsewise.periods import TARGET_MONTH, Month, date_code
from lapsewise.plans.labels import jobs
from tests.helpers import (
    collect_by_user,
    read_csv_export,
    create_input_df,
    payment,
    collect_records,
    write_tables,
)

# Additional payments and expected label, given an anchor paid on 10 January expiring 10 February.
POST_ANCHOR_CASES = {
    "nothing": ([], 1),
    "renews on day 29": ([(20170311, 20170411, 0)], 0),
    "renews on day 30": ([(20170312, 20170412, 0)], 1),
    "renews early, then cancels": (
        [(20170201, 20170310, 0), (20170202, 20170202, 1)],
        0,
    ),
    "pays without extending": ([(20170205, 20170210, 0)], 1),
    "extends by one day": ([(20170205, 20170211, 0)], 0),
    "extends on the day of the anchor": ([(20170110, 20170310, 0)], 0),
    "had a longer plan before": ([(20170109, 20170310, 0)], 1),
    "is extended by a cancellation": ([(20170211, 20170311, 1)], 1),
    "renews on an impossible day": ([(20170229, 20170329, 0)], 1),
}


def test_gap_rule_boundary_cases(spark):
    rows = [
        payment(user, txn_date, expiry_date, is_cancel=is_cancel)
        for user, (extra_payments, _) in POST_ANCHOR_CASES.items()
        for txn_date, expiry_date, is_cancel in [
            *extra_payments,
            (20170110, 20170210, 0),
        ]
    ]
    payments_df = create_input_df(
        spark, "payments", [*rows, payment("joins in the month", 20170201, 20170208)]
    )
    expected = {user: is_churn for user, (_, is_churn) in POST_ANCHOR_CASES.items()}
    assert (
        collect_by_user(labels_by_gap(payments_df, [TARGET_MONTH]), "is_churn")
        == expected
    )
    assert (
        collect_by_user(dated_labels_by_gap(payments_df, TARGET_MONTH), "is_churn")
        == expected
    )


@pytest.mark.parametrize("renewal_days", [1, 30, 100])
def test_gap_rule_matches_brute_force(spark, renewal_days):
    rng = random.Random(renewal_days)
    months = [Month(2015, 12), Month(2016, 2), Month(2016, 3)]
    histories = {}
    for user in map(str, range(400)):
        days = [date(2015, 10, 1) + timedelta(rng.randrange(280)) for _ in range(5)]
        histories[user] = [
            (day, day + timedelta(rng.randrange(-40, 70))) for day in days
        ]

    expected = set()
    for user, history in histories.items():
        for month in months:
            anchors = [
                p for p in history if p[0] < month.first_day and Month.of(p[1]) == month
            ]
            if anchors:
                start, end = max(anchors)
                deadline = end + timedelta(renewal_days)
                renewed = any(
                    start <= txn_date < deadline and expiry > end
                    for txn_date, expiry in history
                )
                expected.add((month.first_day, user, start, end, int(not renewed)))

    rows = [
        payment(user, *map(date_code, pair))
        for user in histories
        for pair in histories[user]
    ]
    labels_df = labels_by_gap(
        create_input_df(spark, "payments", rows), months, renewal_days
    )
    assert sorted(map(tuple, labels_df.collect())) == sorted(expected)


def test_grace_month_is_configurable(spark):
    rows = [payment("a", 20170101, 20170201), payment("a", 20170402, 20170502)]
    payments_df = create_input_df(spark, "payments", rows)
    assert labels_by_window(payments_df, TARGET_MONTH).first().is_churn == 1
    assert (
        labels_by_window(payments_df, TARGET_MONTH, Month(2017, 4)).first().is_churn
        == 0
    )
    with pytest.raises(ValueError, match="grace month"):
        labels_by_window(payments_df, TARGET_MONTH, TARGET_MONTH)


def test_payment_with_nulls_is_reported_but_not_a_renewal(spark, tmp_path, out, report):
    rows = [
        payment("a", None, 20170201),
        payment("a", 20170202, 20170302, plan_list_price=None),
    ]
    labels_df = jobs.label_by_window(
        spark, write_tables(tmp_path, payments=rows), str(out)
    )
    assert collect_by_user(labels_df, "is_churn") == {"a": 1}
    assert report()["rows_with_nulls"] == 2


def test_gap_label_export_path_includes_month(spark, awkward_dir, out):
    labels = collect_by_user(
        jobs.label_by_gap(spark, awkward_dir, str(out), Month(2017, 1)), "is_churn"
    )
    assert labels
    assert {
        row["msno"]: int(row["is_churn"])
        for row in read_csv_export(out / "labels_2017-01")
    } == labels


def test_backfill_rerun_overwrites_only_requested_month(spark, tmp_path, out):
    january, february = Month(2017, 1), Month(2017, 2)
    expiring_payments = [
        payment("a", 20161210, 20170110),
        payment("b", 20170110, 20170210),
    ]
    data_dir = write_tables(tmp_path, payments=expiring_payments, payments_v2=[])

    def run_backfill(*months: Month) -> dict[str, int]:
        return collect_by_user(
            jobs.monthly_churn_backfill(spark, data_dir, str(out), months), "is_churn"
        )

    assert run_backfill(january, february) == {"a": 1, "b": 1}
    late_renewals = [payment("a", 20170111, 20170711), payment("b", 20170211, 20170811)]
    write_tables(tmp_path, payments_v2=late_renewals)
    assert run_backfill(february) == {"a": 1, "b": 0}
    assert run_backfill(january) == {"a": 0, "b": 0}


def test_backfill_without_anchor_payments_returns_no_labels(spark, awkward_dir):
    assert (
        collect_records(
            jobs.monthly_churn_backfill(spark, awkward_dir, months=[Month(1990, 1)])
        )
        == []
    )
