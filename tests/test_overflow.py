"""Tests that 64-bit overflow in counter sums does not fail jobs or affect other users."""

import pytest

from lapsewise.plans.features import jobs as features
from lapsewise.plans.ingest.jobs import refresh_activity_totals
from lapsewise.plans.profiling.jobs import extreme_counter_totals
from lapsewise.streaming.jobs import stream_weekly_activity
from tests.helpers import collect_by_user, log, member, payment, write_tables

MAX_18_DIGIT_INT = 10**18 - 1


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write data where one user's sum overflows within a file and another's only across two."""
    base_dir = tmp_path_factory.mktemp("overflow")
    users = ["fine", "at once", "gradually"]
    normal_logs = [log(user, 20160104) for user in users]
    half_overflow_logs = [log("gradually", 20160104, num_25=MAX_18_DIGIT_INT)] * 5
    write_tables(
        base_dir,
        user_logs=[log("at once", 20160104, num_25=MAX_18_DIGIT_INT)] * 10
        + half_overflow_logs,
    )
    return write_tables(
        base_dir,
        user_logs=normal_logs + half_overflow_logs,
        user_logs_v2=normal_logs[1:],
        members=map(member, users),
        payments=[payment(user, 20170110, 20170210) for user in users],
    )


@pytest.mark.parametrize(
    "job, options, column",
    [
        (features.churn_feature_table, {}, "sum_num_25"),
        (features.log_features, {}, "num_25_sum"),
        (features.weekly_activity, {}, "num_25"),
        (refresh_activity_totals, {}, "sum_num_25"),
        (stream_weekly_activity, {"files_per_batch": 1}, "num_25"),
    ],
)
def test_only_overflowed_sums_are_null(spark, data_dir, job, options, column):
    users = collect_by_user(job(spark, data_dir, **options))
    actual = {
        user: (row[column], row[column.replace("25", "50")])
        for user, row in users.items()
    }
    reads_v2 = job is refresh_activity_totals
    assert actual == {
        "fine": (1, 1),
        "at once": (None, 11 + reads_v2),
        "gradually": (None, 11 + reads_v2),
    }


def test_users_with_overflow_are_reported(spark, data_dir, out, report):
    refresh_activity_totals(spark, data_dir, str(out))
    assert report()["overflowed_users"] == 2
    outliers = collect_by_user(
        extreme_counter_totals(spark, data_dir, count=0), "counter"
    )
    assert outliers == {"at once": "num_25", "gradually": "num_25"}
