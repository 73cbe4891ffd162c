"""Tests for feature tables, using users whose features can be computed by hand."""

import statistics
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from lapsewise.features import payments, transactions
from lapsewise.features.tables import (
    CATEGORICAL_FEATURES,
    FULL_FEATURES,
    METHOD_FLAGS,
    NUMERIC_FEATURES,
)
from lapsewise.models.encoding import FeatureEncoding
from lapsewise.periods import Month
from lapsewise.plans.features import jobs
from tests.helpers import (
    assert_same_rows,
    collect_by_user,
    run_sql_definition,
    read_csv_export,
    create_input_df,
    log,
    member,
    payment,
    collect_records,
    write_tables,
)

DISCOUNTED = {"is_auto_renew": 1, "plan_list_price": 200, "actual_amount_paid": 180}
PAYMENTS = [
    payment("lapses", 20170105, 20170204, payment_method_id=32),
    payment("returns", 20170201, 20170202),
    payment("returns", 20170329, 20170428, payment_method_id=36),
    payment("cancels", 20170107, 20170206),
    payment("cancels", 20170208, 20190412, is_cancel=1, payment_method_id=46),
    payment("falls short", 20170201, 20170208),
    payment("falls short", 20170208, 20170215),
    payment("has a long plan", 20170201, 20190201),
    payment("is new", 20170105, 20170204),
    payment("has no age", 20170105, 20170204),
    payment("saves", 20170110, 20170210, **DISCOUNTED),
    payment("saves", 20170210, 20170310, **DISCOUNTED),
    payment("saves", 20170310, None),
]
LISTENERS = sorted({row["msno"] for row in PAYMENTS} - {"is new"} | {"never pays"})
USER_LOGS = [
    *[log(user, 20160301) for user in LISTENERS],
    log("is new", 20160302),
    log("returns", 20170215, num_25=12, num_50=-4, num_75=None),
]


@pytest.fixture
def known_dir(tmp_path) -> str:
    members = [
        member(u, bd=None if u == "has no age" else 30) for u in [*LISTENERS, "is new"]
    ]
    return write_tables(
        tmp_path, members=members, payments=PAYMENTS, user_logs=USER_LOGS
    )


def get_payment_method_ids(row: dict) -> list[int]:
    return [
        method_id for method_id, name in enumerate(METHOD_FLAGS, start=1) if row[name]
    ]


def test_feature_table_matches_hand_computed_values(spark, known_dir, out, report):
    users = collect_by_user(jobs.churn_feature_table(spark, known_dir, str(out)))
    labels = {user: row["is_churn"] for user, row in users.items()}
    assert labels == {
        "lapses": 1,
        "returns": 0,
        "cancels": 1,
        "falls short": 1,
        "saves": 0,
    }

    renewed_user = users["returns"]
    discounted_user = users["saves"]
    assert renewed_user["registration_length"] == 762
    assert [renewed_user[f"sum_num_{band}"] for band in (25, 50, 75)] == [13, -3, 1]
    assert [renewed_user[f"avg_num_{band}"] for band in (25, 50, 75)] == [6, -1, 1]
    assert (
        get_payment_method_ids(renewed_user),
        get_payment_method_ids(users["cancels"]),
    ) == ([36, 41], [41])
    assert (
        discounted_user["feature_autorenew"],
        discounted_user["feature_discount_mean"],
    ) == (1, 20)
    assert (report()["rejected_payments"], report()["rejected_members"]) == (1, 1)


def test_feature_cutoff_applies_to_features_but_not_labels(spark, known_dir):
    users = collect_by_user(
        jobs.churn_feature_table(spark, known_dir, feature_cutoff=date(2017, 2, 1))
    )
    renewed_user = users["returns"]
    assert (
        renewed_user["is_churn"],
        get_payment_method_ids(renewed_user),
        renewed_user["sum_num_25"],
    ) == (0, [41], 1)


def test_feature_table_respects_target_month(spark, known_dir):
    users = jobs.churn_feature_table(spark, known_dir, target_month=Month(2017, 3))
    assert collect_by_user(users, "is_churn") == {"saves": 1}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_feature_table_matches_sql_and_is_partitioned_by_split(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_records(jobs.churn_feature_table(spark, data_dir, str(out)))
    split_counts = Counter(row.pop("split") for row in rows)
    for row in rows:
        row["method_flags"] = [row.pop(name) for name in METHOD_FLAGS]
    assert_same_rows(rows, run_sql_definition(data_dir, "churn_features_without_split"))
    for split in ("train", "val", "test"):
        assert (
            spark.read.parquet(f"{out}/features/split={split}").count()
            == split_counts[split]
        )


def test_single_payment_has_null_price_stddev_and_zero_gaps(spark):
    rows = [payment("a", 20170101, 20170131), payment("b", 20170301, 20170331)]
    features = collect_by_user(
        transactions.transaction_features(create_input_df(spark, "payments", rows))
    )["b"]
    assert features["plan_list_price_std"] is features["actual_amount_paid_std"] is None
    assert features["length_std"] == features["amtperday_std"] == 0
    assert features["d_transaction_mean"] == features["d_expire_date_mean"] == 0
    assert features["membership_days"] == 30


def test_stddev_is_numerically_stable_for_many_identical_payments(spark):
    base_df = create_input_df(spark, "payments", [payment("a", 20170101, 20170131)])
    replicated_df = base_df.selectExpr("*", "explode(sequence(1, 200000))").drop("col")
    outlier_df = create_input_df(
        spark, "payments", [payment("a", 20170101, 20170201, plan_list_price=150)]
    )
    features = transactions.transaction_features(
        replicated_df.union(outlier_df)
    ).first()
    assert features.actual_amount_paid_std == 0
    assert features.amtperday_std == pytest.approx(0, abs=1e-12)
    for stddev in (features.length_std, features.plan_list_price_std):
        assert stddev == pytest.approx(200_001**-0.5, rel=1e-9)


def test_floored_gaps_include_every_payment(spark):
    dates = [
        (20170101, 20170301),
        (20170111, 20170210),
        (20170111, 20170210),
        (20170131, 20170302),
    ]
    payments_df = create_input_df(
        spark, "payments", [payment("a", *pair) for pair in dates]
    )
    features = transactions.repaired_transaction_features(
        payments_df, floor_gaps=True
    ).first()
    for gap, days in {
        "d_transaction": [0, 10, 0, 20],
        "d_expire_date": [0, 0, 0, 20],
    }.items():
        assert features[f"{gap}_mean"] == statistics.mean(days)
        assert features[f"{gap}_std"] == pytest.approx(statistics.stdev(days))


def test_missing_plans_are_repaired_or_dropped(spark, tmp_path, out, report):
    missing_plan = {"plan_list_price": 0, "payment_plan_days": 0}
    rows = [
        payment(
            "known price", 20170101, 20170131, **missing_plan, actual_amount_paid=149
        ),
        payment(
            "unknown price", 20170101, 20170131, **missing_plan, actual_amount_paid=500
        ),
        payment("trial", 20170101, 20170131, **missing_plan, actual_amount_paid=0),
    ]
    data_dir = write_tables(tmp_path, payments=rows)
    repaired = jobs.repair_plans(spark, data_dir, str(out))
    assert collect_by_user(repaired, "payment_plan_days") == {
        "known price": 30,
        "trial": 0,
    }
    assert (report()["repaired_rows"], report()["dropped_rows"]) == (1, 1)
    features = jobs.transaction_features_repaired(spark, data_dir, drop_unrepaired=True)
    assert collect_by_user(features, "plan_list_price_mean") == {
        "known price": 149,
        "trial": 0,
    }


def test_mode_breaks_ties_by_earliest_occurrence(spark):
    history = [
        (None, 0),
        (None, 0),
        (20170103, 1),
        (20170104, 1),
        (20170101, 3),
        (20170105, 3),
    ]
    rows = [
        payment("a", transaction_date, 20170201, payment_method_id=method)
        for transaction_date, method in history
    ]
    modes = payments.payment_attribute_modes(
        create_input_df(spark, "payments", rows), ["payment_method_id"]
    )
    assert modes.first().habit == 3


def test_member_matrix_export_has_named_one_hot_columns(spark, tmp_path, out):
    members = [
        member("a", city=1),
        member("b", city=13, gender=None),
        member("c", city=4),
    ]
    jobs.member_matrix(spark, write_tables(tmp_path, members=members), str(out))
    row = {row.pop("msno"): row for row in read_csv_export(out / "member_matrix")}["b"]
    assert {name: float(value) for name, value in row.items()} == {
        "bd_scaled": 0,
        "gender_male": 0,
        "gender_unknown": 1,
        "reg_days_scaled": 0,
        "city_4": 0,
        "city_13": 1,
    }


def test_full_feature_table_columns_are_in_declared_order(spark, small_dir):
    assert jobs.full_feature_table(spark, small_dir).columns == [
        "msno",
        "is_churn",
        *FULL_FEATURES,
    ]
    assert (len(CATEGORICAL_FEATURES), len(NUMERIC_FEATURES)) == (11, 53)


@pytest.mark.parametrize("scale", [True, False])
def test_design_matrix_encoding_is_fitted_on_train_split_only(
    spark, awkward_dir, out, report, scale
):
    matrix = collect_by_user(jobs.design_matrix(spark, awkward_dir, str(out), scale))
    features = (
        pd.DataFrame(run_sql_definition(awkward_dir, "full_feature_table"))
        .set_index("msno")
        .fillna(0)
    )
    train = features.loc[
        [user for user, row in matrix.items() if row["split"] == "train"]
    ]

    expected_columns = [
        features[name] == value
        for name in CATEGORICAL_FEATURES
        for value in sorted(set(train[name]))[1:]
    ]
    for name in NUMERIC_FEATURES:
        z_scores = (features[name] - train[name].mean()) / (
            train[name].std(ddof=0) or np.inf
        )
        expected_columns.append(z_scores if scale else features[name])
    actual = [matrix[user]["features"] for user in features.index]
    assert np.allclose(
        actual, np.column_stack(expected_columns).astype(float), rtol=1e-7, atol=1e-9
    )

    feature_names = report()["feature_names"]
    assert len(feature_names) == len(expected_columns)
    assert FeatureEncoding.load(str(out / "encoding")).names() == feature_names
