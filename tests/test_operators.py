"""Tests comparing the generic operators with brute-force results on skewed data."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from lapsewise.execution import collect_bounded, create_local_df
from lapsewise.operators import metrics
from lapsewise.operators.correlation import correlations
from lapsewise.operators.density import kernel_density
from lapsewise.operators.joins import join_lookup, salted_join
from lapsewise.operators.profiling import profile, verify_split
from lapsewise.operators.quantiles import exact_quantiles, user_medians
from lapsewise.operators.ranking import add_row_numbers, running_totals
from lapsewise.operators.scaling import fit_moments, log_normalize, min_max, z_score
from lapsewise.operators.sketches import approx_quantiles
from lapsewise.operators.statistics import histogram, rank_sum_test
from lapsewise.operators.tallies import expand_copies, modes_per_user, tally
from tests.helpers import assert_same_rows, collect_by_user, collect_records

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    rng = random.Random(3)
    users = rng.choices(["shared", "a", "b", "c"], [20, 3, 2, 1], k=3000)
    values = [rng.choice([None, 0.0, round(rng.gauss(0, 50), 1)]) for _ in users]
    return [*zip(users, values), ("single", 4.0), ("silent", None)]


@pytest.fixture(scope="module")
def values_of(pairs) -> dict[str, list[float]]:
    values_by_user = {user: [] for user, _ in pairs}
    for user, value in pairs:
        if value is not None:
            values_by_user[user].append(value)
    return values_by_user


@pytest.fixture
def rows(spark, pairs):
    return create_local_df(spark, "msno string, x double", pairs).repartition(5)


def test_running_totals_accumulate_across_partitions(spark):
    # Null keys form their own group.
    df = spark.range(2000).selectExpr(
        "nullif(least(id % 7, 2), 2) AS g", "id", "id % 5 AS w"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(w) OVER (PARTITION BY g ORDER BY id DESC) AS w_up_to",
        "sum(w) OVER (PARTITION BY g) AS w_total",
    )
    assert_same_rows(
        running_totals(df, ["g"], [desc("id")], {"w": "w"}),
        collect_records(expected_df),
    )


def test_tied_rows_get_consecutive_row_numbers(spark):
    tied_df = spark.range(0, 1000, 1, 6).selectExpr("'shared' AS msno", "id * 0 AS day")
    numbered_df = add_row_numbers(tied_df, ["msno"], ["day"], "n")
    assert sorted(row["n"] for row in collect_records(numbered_df)) == list(
        range(1, 1001)
    )


def test_exact_quantiles_interpolate_like_numpy(rows, values_of):
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    actual = collect_by_user(exact_quantiles(rows, ["msno"], "x", quantiles))
    assert set(actual) == set(values_of) - {"silent"}
    for user, row in actual.items():
        expected = np.quantile(values_of[user], list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(expected)


@pytest.mark.parametrize("max_buffered_rows", [0, 500, 10_000])
def test_buffered_and_distributed_medians_match(
    spark, rows, values_of, max_buffered_rows
):
    user_ids = ["shared", "a", "single", "silent", "absent"]
    users_df = create_local_df(spark, "msno string", zip(user_ids))
    actual = collect_by_user(
        user_medians(rows, users_df, {"median": "x"}, max_buffered_rows), "median"
    )
    assert actual == {user: np.median(values_of[user]) for user in user_ids[:3]} | {
        "silent": None
    }


def test_approx_quantiles_stay_within_rank_error_on_large_input(spark):
    size = 600_000
    df = spark.range(0, size, 1, 12).selectExpr(
        "1 AS g", "id * 7 AS x", "int(NULL) AS nothing"
    )
    (actual,) = collect_records(
        approx_quantiles(df, ["g"], ["x", "nothing"], [0.25, 0.5, 0.75])
    )
    assert (actual["column_name"], actual["value_count"]) == ("x", size)
    assert all(value % 7 == 0 for value in actual["quantiles"])
    assert np.array(actual["quantiles"]) / 7 / size == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )


def test_approx_auc_is_accurate_for_tightly_clustered_probabilities(spark):
    scored_df = spark.range(200_000).selectExpr(
        "'m' AS model",
        "int(id % 10 = 0) AS is_churn",
        "0.5D + (pmod(xxhash64(id), 1000) + IF(id % 10 = 0, 300, 0)) * 1e-12 AS probability",
    )
    exact = metrics.roc_auc(scored_df).first().auc
    assert 0.7 < exact < 0.8
    assert metrics.approx_roc_auc(scored_df, ["model"]).first().auc == pytest.approx(
        exact, abs=0.002
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [3, 99])
def test_salted_join_matches_unsalted_join(spark, how, hot_key):
    facts_df = spark.range(60_000).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 50) AS k", "id"
    )
    lookup_df = spark.range(30).selectExpr("id AS k", "id * 2 AS detail")

    def checksum(df):
        return df.selectExpr("count(*)", "sum(hash(*))").first()

    assert checksum(salted_join(facts_df, lookup_df, ["k"], how)) == checksum(
        facts_df.join(lookup_df, "k", how)
    )


def test_rejects_join_type_incompatible_with_salting(rows):
    with pytest.raises(ValueError, match="how must be"):
        join_lookup(rows, rows, how="full")


def test_expand_copies_inverts_tally(rows, pairs):
    expanded = collect_records(expand_copies(tally(rows, "msno", "x"), chunk=100))
    assert Counter((row["msno"], row["x"]) for row in expanded) == Counter(pairs)
    assert len({tuple(row.values()) for row in expanded}) == len(pairs)


def test_mode_breaks_ties_by_smallest_value(spark):
    weighted_rows = [
        ("a", 3, 7, 2),
        ("a", 1, 7, 1),
        ("a", 1, None, 1),
        ("a", 0, None, 1),
    ]
    df = create_local_df(
        spark, "msno string, x int, y int, copies bigint", weighted_rows
    )
    assert collect_records(modes_per_user(df, ["x", "y"])) == [
        {
            "msno": "a",
            "x_nunique": 3,
            "x_most_common": 1,
            "y_nunique": 1,
            "y_most_common": 7,
        }
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=["a", "b", "c"])
    pdf["b"] += pdf["a"] + 1e9
    pdf["constant"] = 0.1
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    data = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    df = create_local_df(spark, "a double, b double, c double, constant double", data)

    actual = collect_records(correlations(df.repartition(4), list(pdf)))
    assert len(actual) == 6
    for pair in actual:
        pair_pdf = pdf[[pair["feature_a"], pair["feature_b"]]].dropna()
        r = (
            None
            if "constant" in pair_pdf
            else pytest.approx(np.corrcoef(pair_pdf.T)[0, 1], abs=1e-7)
        )
        assert (pair["rows"], pair["r"]) == (len(pair_pdf), r)


@pytest.mark.parametrize("bandwidth", [0.01, 3.0])
def test_kernel_density_matches_mean_of_gaussian_kernels(rows, values_of, bandwidth):
    curves = pd.DataFrame(
        collect_records(kernel_density(rows, ["msno"], "x", bandwidth, points=65))
    )
    assert set(curves.msno) == set(values_of) - {"silent"}
    for user, curve in curves.groupby("msno"):
        distances = (curve.point.to_numpy()[:, None] - values_of[user]) / bandwidth
        exact = (
            np.exp(-(distances**2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        assert len(curve) == 65
        assert np.allclose(curve.density, exact, atol=0.001 * exact.max() + 1e-12)


def test_kernel_density_skips_single_value_groups_when_estimating_bandwidth(rows):
    curves = collect_records(kernel_density(rows, ["msno"], "x", points=2))
    assert {row["msno"] for row in curves} == {"shared", "a", "b", "c"}


def test_linear_bins_are_centred_on_multiples_of_bin_width(spark):
    df = create_local_df(spark, "x double", zip([-6.0, -4.0, 4.0, 5.0, None]))
    bins = {
        row["bin_no"]: row["share"]
        for row in collect_records(histogram(df, [], "x", 10.0))
    }
    assert bins == {-1: 0.25, 0: 0.5, 1: 0.25}


@pytest.mark.parametrize(
    "alternative, p_value",
    [("less", 0.040428), ("greater", 0.985452), ("different", 0.080856)],
)
def test_rank_sum_on_perfectly_separated_classes(spark, alternative, p_value):
    users_df = spark.range(6).selectExpr("id AS age", "int(id < 3) AS is_churn")
    result = rank_sum_test(users_df, "age", alternative).first()
    assert (result.w, result.p_value) == (0, pytest.approx(p_value, abs=1e-6))


@pytest.mark.parametrize("age, is_churn", [("30", "int(id < 3)"), ("id", "0")])
def test_rank_sum_p_value_is_null_for_single_class_or_value(spark, age, is_churn):
    users_df = spark.range(6).selectExpr(f"{age} AS age", f"{is_churn} AS is_churn")
    result = rank_sum_test(users_df, "age").first()
    assert (result.z, result.p_value) == (None, None)


def test_weighted_moments_match_repeated_rows(spark):
    df = create_local_df(
        spark, "x double, copies bigint", [(1.0, 3), (5.0, 1), (None, 9)]
    )
    moments = fit_moments(df, ["x"], "copies")["x"]
    assert (moments.mean, moments.deviation) == pytest.approx((2, np.std([1, 1, 1, 5])))


def test_constant_column_scales_to_zero(spark):
    df = spark.range(7).selectExpr("0.1D AS x")
    scaled_cols = [
        z_score("x", fit_moments(df, ["x"])["x"]),
        min_max("x", 0.1, 0.1),
        "normalised",
    ]
    normalised_df = log_normalize(df, {"normalised": "x"}, 0.001)
    assert set(normalised_df.select(*scaled_cols).collect()) == {(0, 0, 0)}


@pytest.mark.parametrize("size", [0, 3])
def test_profile_includes_empty_and_all_null_columns(spark, size):
    (row,) = collect_records(profile(spark.range(size).selectExpr("int(NULL) AS x")))
    assert (row["row_count"], row["null_count"]) == (size, size)
    assert {row[name] for name in ("min_value", "q1", "mean_value", "max_value")} == {
        None
    }


def test_user_in_two_splits_fails_verification(spark):
    labels_df = create_local_df(
        spark, "msno string, split string", [("a", "train"), ("b", "val")]
    )
    verify_split(labels_df, labels_df)
    with pytest.raises(ValueError, match="1 users"):
        verify_split(labels_df, labels_df.withColumn("split", lit("train")))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
