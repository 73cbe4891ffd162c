"""Hand-computed expected results for each rule's edge cases. Malformed lines are synthetic."""

import math
from datetime import date

import pytest

from lapsewise.plans.cohorts import jobs as cohorts
from lapsewise.plans.evaluation import jobs as evaluation
from lapsewise.plans.features.jobs import transaction_gaps
from lapsewise.plans.ingest import jobs as ingest
from lapsewise.plans.labels.jobs import label_agreement
from lapsewise.plans.profiling import jobs as profiling
from tests.helpers import label, make_upload_lines, log, member, payment, write_tables

BOX_PLOT_COLUMNS = (
    "users",
    "low_whisker",
    "q1",
    "median_value",
    "q3",
    "high_whisker",
    "outliers",
)


def collect_row_set(df, *columns: str) -> set[tuple]:
    rows = list(map(tuple, (df.select(*columns) if columns else df).collect()))
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture(scope="module")
def served_dir(tmp_path_factory) -> str:
    predictions = [
        (1, "churner", 1.0),
        (1, "churner", 0.5),
        (1, "stayer", 1.0),
        (2, "churner", 0.0),
        (2, "stayer", 0.5),
        (2, "stayer", 0.0),
        (2, "stayer", 0.0),
        (3, "churner", None),
        (3, "CHURNER", 0.9),
    ]
    cols = ("prediction_id", "model_version", "batch_id", "msno", "probability")
    return write_tables(
        tmp_path_factory.mktemp("served"),
        churn_labels=[label("churner", 1), label("stayer", 0)],
        served_predictions=[
            dict(zip(cols, (n, "v1", *row))) for n, row in enumerate(predictions)
        ],
    )


def test_log_loss_clips_extreme_probabilities(spark, served_dir):
    (result,) = evaluation.log_loss(spark, served_dir).collect()
    assert result.scored_rows == 7
    assert result.log_loss == pytest.approx(
        (2 * 15 * math.log(10) + 2 * math.log(2)) / 7
    )


def test_mean_f1_counts_batch_without_true_positives_as_zero(spark, served_dir):
    (result,) = evaluation.smoothed_batch_f1(spark, served_dir).collect()
    ratio = 1 / (2 + 1e-7)
    assert result.batches == 2
    assert result.mean_f1 == pytest.approx(
        ratio * ratio / (2 * ratio + 1e-7), rel=1e-12
    )


def test_roc_auc_gives_half_credit_for_ties(spark, served_dir):
    roc_df = evaluation.roc_curve(spark, served_dir)
    assert collect_row_set(roc_df, "threshold", "tp", "fp", "tpr", "fpr") == {
        (1.0, 1, 1, 1 / 3, 0.25),
        (0.5, 2, 2, 2 / 3, 0.5),
        (0.0, 3, 4, 1.0, 1.0),
    }
    assert roc_df.first().auc == pytest.approx((3.5 + 2.5 + 1) / 12)


def test_value_on_whisker_boundary_is_not_an_outlier(spark, tmp_path):
    # The quartiles are 10 and 14, so the whiskers may reach 4 and 20.
    values = {
        f"user {n}": value for n, value in enumerate([3, 4, 10, 11, 12, 13, 14, 20, 21])
    }
    data_dir = write_tables(
        tmp_path,
        churn_labels=[label(user, 1) for user in [*values, "at the limit"]],
        user_logs_v2=[
            *[log(user, None, num_unq=n) for user, n in values.items()],
            log("at the limit", None, num_unq=100),
        ],
        payments=[
            payment(user, 0, 0, actual_amount_paid=n - 1) for user, n in values.items()
        ],
        payments_v2=[
            *[payment(user, 0, 0, actual_amount_paid=1) for user in values],
            payment(
                "at the limit", 0, 0, actual_amount_paid=None, payment_plan_days=300
            ),
        ],
    )
    expected = (9, 4, 10, 12, 14, 20, 2)
    listening_stats = collect_row_set(
        cohorts.listening_box_stats(spark, data_dir), "measure", *BOX_PLOT_COLUMNS
    )
    assert {("num_unq", *expected), ("num_100", 10, 1, 1, 1, 1, 1, 0)} < listening_stats
    payment_stats = collect_row_set(
        cohorts.payment_box_stats(spark, data_dir), "measure", *BOX_PLOT_COLUMNS
    )
    assert payment_stats == {
        ("total_paid", *expected),
        ("mean_plan_days", 9, 30, 30, 30, 30, 30, 0),
    }


def test_cohorts_include_older_members_and_long_memberships(spark, tmp_path):
    expiries = {"new": 20150131, "loyal": 20180415}
    data_dir = write_tables(
        tmp_path,
        members=[member("new"), member("loyal", bd=70)],
        churn_labels=[label(user, 0) for user in expiries],
        user_logs=[log(user, 20160101) for user in expiries],
        payments=[payment(user, 20150101, expiry) for user, expiry in expiries.items()],
    )
    age_stats_df = cohorts.age_box_stats_by_city(spark, data_dir)
    assert collect_row_set(age_stats_df, "users", "high_whisker") == {(2, 70)}
    density_df = cohorts.tenure_density_by_label(spark, data_dir).filter(
        "feature = 'membership_days'"
    )
    assert max(row.days for row in density_df.collect()) == pytest.approx(1200)


def test_gaps_are_null_unless_date_increases(spark, tmp_path):
    dates = [(20160228, 20160331)] * 2 + [
        (20160301, 20160310),
        (20160301, 20160430),
        (20160230, 0),
    ]
    rows = [*[payment("a", *pair) for pair in dates], payment("A", 20170101, 20170201)]
    gaps_df = transaction_gaps(spark, write_tables(tmp_path, payments=rows))
    assert collect_row_set(
        gaps_df.drop("transaction_date", "membership_expire_date")
    ) == {
        ("a", 1, None, None, 0, 0),
        ("a", 2, None, None, 0, 0),
        ("a", 3, 2, None, 2, 0),
        ("a", 4, None, 51, 0, 51),
        ("A", 1, None, None, 0, 0),
    }


def test_monthly_counts_only_include_dates_within_bounds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        members=[
            member(str(day), registration_init_time=day)
            for day in (20041231, 20050101, 0)
        ],
        payments=[payment("a", 20161231, 20150101), payment("a", 20170101, 20150102)],
        user_logs=[log("a", 20160229)] * 2 + [log("a", 20170229)],
    )
    counts = collect_row_set(profiling.calendar_counts(spark, data_dir))
    assert {row for row in counts if row[1] == "month" or row[0] == "log"} == {
        ("registration", "month", "Jan", 1),
        ("transaction", "month", "Dec", 1),
        ("expiry", "month", "Jan", 1),
        ("log", "month", "Feb", 2),
        ("log", "weekday", "Mon", 2),
        ("log", "day", "2016-02-29", 2),
    }


def test_dates_fall_in_the_bin_with_the_nearest_centre(spark, tmp_path):
    expiries = [19691229, 19691230, 19700103, 19700109, 19700109, 19700230, None]
    data_dir = write_tables(
        tmp_path,
        members=[member("a", registration_init_time=0)],
        payments=[payment("a", None, expiry) for expiry in expiries],
    )
    assert collect_row_set(profiling.date_histograms(spark, data_dir)) == {
        ("expiry", date(1969, 12, 27), 5, 1),
        ("expiry", date(1970, 1, 1), 5, 2),
        ("expiry", date(1970, 1, 6), 5, 0),
        ("expiry", date(1970, 1, 11), 5, 2),
    }


def test_equally_frequent_categories_rank_by_code_point(spark, tmp_path):
    genders = ["male", "male", "Male", "", None]
    members = [member(str(n), gender=gender) for n, gender in enumerate(genders)]
    data_dir = write_tables(tmp_path, members=members, payments=[], churn_labels=[])
    frequencies_df = profiling.category_frequencies(spark, data_dir).filter(
        "attribute = 'gender'"
    )
    assert collect_row_set(
        frequencies_df, "category", "row_count", "pct", "frequency_rank"
    ) == {
        ("male", 2, 40, 1),
        ("", 1, 20, 2),
        ("Male", 1, 20, 3),
        ("NA", 1, 20, 4),
    }


def test_churn_definitions_disagree_on_day_30_renewal(spark, tmp_path):
    renewals = {"day 29": 20170302, "day 30": 20170303}
    rows = [payment(user, 20170101, 20170201) for user in [*renewals, "never"]]
    rows += [
        payment(user, renewal_date, 20170401) for user, renewal_date in renewals.items()
    ]
    supplied_labels = [label("never", 1), label("no payer", 0)]
    data_dir = write_tables(tmp_path, payments=rows, churn_labels=supplied_labels)
    assert collect_row_set(label_agreement(spark, data_dir)) == {
        ("none", "retained", "retained", 1, 25),
        ("none", "retained", "churned", 1, 25),
        ("churned", "churned", "churned", 1, 25),
        ("retained", "none", "none", 1, 25),
    }


def test_activity_level_is_dense_rank_of_log_count_across_all_listeners(
    spark, tmp_path
):
    log_counts = {"quiet": 1, "no member": 2, "child": 2, "busy": 9}
    data_dir = write_tables(
        tmp_path,
        members=[member("quiet", bd=11), member("child", bd=10), member("busy", bd=99)],
        churn_labels=[label(user, 0) for user in log_counts],
        user_logs=[
            log(user, None) for user, count in log_counts.items() for _ in range(count)
        ],
        payments=[payment(user, 0, 0) for user in [*log_counts, "busy"]],
    )
    activity_df = cohorts.log_activity_by_payment_method(spark, data_dir)
    assert collect_row_set(activity_df) == {(7, 41, 0, 3, 2.0, 3.0, 3.0)}


def test_ingest_handles_line_format_edge_cases(spark, tmp_path):
    member_lines = make_upload_lines(
        "members",
        "a,1,30,male,7,20150101",
        " Ünï ,1,-999999999,,7,2017-02-02\r",
        "b,1,1234567890,male,7,20150101",
        "c,,30,male,7,20150101",
        "d,1,30,male,7",
        None,
    )
    log_lines = make_upload_lines(
        "user_logs",
        "header",
        f"a,20160229,,-1,0,0,0,{'9' * 18},1.50",
        f"a,20160229,0,0,0,0,0,{'9' * 19},1",
        "a,20160229,1.0,0,0,0,0,0,1",
        "a,20160229,0,0,0,0,0,0,1e3",
        " \r",
        first_id=11,
    )
    data_dir = write_tables(tmp_path, upload_lines=member_lines + log_lines)
    assert collect_row_set(ingest.ingest_member_files(spark, data_dir)) == {
        (2, "Ünï", 1, -999999999, None, 7, date(2017, 2, 2), -1)
    }
    assert collect_row_set(ingest.ingest_log_files(spark, data_dir)) == {
        (12, "a", date(2016, 2, 29), None, -1, 0, 0, 0, 10**18 - 1, 1.5)
    }
    assert collect_row_set(
        ingest.ingest_reject_report(spark, data_dir).drop("file_name")
    ) == {
        ("members", 5, 1, 1, 2, 1),
        ("user_logs", 5, 1, 0, 3, 1),
    }
