"""Tests for analyses that are only partly defined in SQL or approximate an exact SQL result."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lapsewise.periods import AS_OF, LISTENING_START, Calendar
from lapsewise.plans.cohorts import jobs as cohorts
from lapsewise.plans.cohorts.report import exploratory_report
from lapsewise.plans.definitions import has_sql_definition
from lapsewise.plans.evaluation.jobs import approx_roc_auc
from lapsewise.plans.profiling import jobs as profiling
from lapsewise.sources.schemas import METRICS, PLAY_BANDS, TABLES
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    collect_records,
    run_sql,
    read_parquet_records,
    write_tables,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def binomial_upper_tail(successes: int, trials: int, rate: float) -> float:
    log_p, log_q = math.log(rate), math.log1p(-rate)
    return sum(
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(successes, trials + 1)
    )


def assert_exact_interval(
    successes: int, trials: int, lower_pct: float, upper_pct: float
) -> None:
    if trials == 0:
        assert lower_pct is upper_pct is None
        return
    for count, rate in [
        (successes, lower_pct / 100),
        (trials - successes, 1 - upper_pct / 100),
    ]:
        if count == 0:
            assert rate == 0
        else:
            assert binomial_upper_tail(count, trials, rate) == pytest.approx(
                0.025, rel=1e-8
            )


def assert_matches_exact_density(
    curve: pd.DataFrame, x_col: str, values: pd.Series
) -> None:
    (bandwidth,) = set(curve.bandwidth)
    distances = (
        curve[x_col].to_numpy()[:, None] - values.dropna().to_numpy(float)
    ) / bandwidth
    expected = (
        np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    )
    assert sorted(curve.point_no) == list(range(512))
    assert np.allclose(curve.density, expected, rtol=0, atol=0.001 * expected.max())


@pytest.mark.parametrize(
    "job, counts",
    [
        (cohorts.churn_rate_by_demographic, "churn_counts_by_demographic"),
        (cohorts.churn_rate_by_payment_habit, "churn_counts_by_payment_habit"),
        (cohorts.churn_rate_by_log_count, "churn_counts_by_log_count"),
    ],
)
def test_churn_rates_have_exact_confidence_intervals(spark, data_dir, job, counts):
    rows = collect_records(job(spark, data_dir))
    for row in rows:
        bounds = row.pop("lower_pct"), row.pop("upper_pct")
        assert_exact_interval(row["churners"], row["users"], *bounds)
    assert_same_rows(rows, run_sql_definition(data_dir, counts))


def test_male_shares_have_exact_confidence_intervals(spark, data_dir):
    rows = collect_records(cohorts.male_share_by_city_channel(spark, data_dir))
    for row in rows:
        bounds = row.pop("lower_pct"), row.pop("upper_pct")
        assert_exact_interval(row["males"], row["males"] + row["females"], *bounds)
    assert_same_rows(rows, run_sql_definition(data_dir, "male_counts_by_city_channel"))


def test_age_rank_sum_matches_sql(spark, data_dir):
    (row,) = collect_records(cohorts.age_rank_sum_test(spark, data_dir))
    assert row.pop("p_value") == pytest.approx(NormalDist().cdf(row["z"]))
    assert_same_rows([row], run_sql_definition(data_dir, "age_rank_sum"))


def test_listening_density_approximates_exact_kde(spark, data_dir):
    actual, expected = [
        pd.DataFrame(rows).set_index(["is_churn", "point_no"]).sort_index()
        for rows in (
            collect_records(cohorts.listening_density_by_label(spark, data_dir)),
            run_sql_definition(data_dir, "exact_listening_density"),
        )
    ]
    assert len(actual) == 1024 and actual.index.equals(expected.index)
    assert np.allclose(
        actual[["log_secs", "bandwidth"]], expected[["log_secs", "bandwidth"]], 1e-9
    )
    assert np.allclose(
        actual.density, expected.density, rtol=0, atol=0.001 * expected.density.max()
    )


def test_listening_density_accepts_column_bandwidth_and_scale(spark, small_dir):
    curves = cohorts.listening_density_by_label(
        spark, small_dir, "med_unq", 2.0, log_scale=False
    )
    churn_curve = pd.DataFrame(collect_records(curves)).query(
        "is_churn == 1 and bandwidth == 2"
    )
    medians = pd.DataFrame(
        run_sql_definition(small_dir, "user_listening_medians")
    ).query("is_churn == 1")
    assert_matches_exact_density(churn_curve, "unq", medians.med_unq)


def test_age_densities(spark, awkward_dir):
    curves = pd.DataFrame(
        collect_records(cohorts.age_density_by_label(spark, awkward_dir))
    )
    valid_age_query = (
        "FROM members JOIN churn_labels USING (msno) WHERE bd BETWEEN 1 AND 99"
    )
    for is_churn, users in pd.DataFrame(run_sql(awkward_dir, valid_age_query)).groupby(
        "is_churn"
    ):
        assert_matches_exact_density(
            curves[curves.is_churn == is_churn], "age", users.bd
        )


def test_play_band_densities(spark, awkward_dir):
    curves = pd.DataFrame(
        collect_records(profiling.play_band_density(spark, awkward_dir))
    )
    logs = pd.DataFrame(run_sql(awkward_dir, "FROM user_logs"))
    for band in PLAY_BANDS:
        plays = logs[band][logs[band] > 0]
        assert_matches_exact_density(
            curves[curves.band == band], "log_plays", np.log10(plays)
        )


def test_tenure_densities(spark, small_dir):
    curves = pd.DataFrame(
        collect_records(cohorts.tenure_density_by_label(spark, small_dir))
    )
    users = pd.DataFrame(run_sql_definition(small_dir, "full_feature_table"))
    assert len(curves) == 4 * 512
    for (feature, is_churn), curve in curves.groupby(["feature", "is_churn"]):
        assert_matches_exact_density(
            curve, "days", users[feature][users.is_churn == is_churn]
        )


@pytest.mark.parametrize("period, name", [("day", "unq"), ("week", "25")])
def test_listening_trend_averages_zero_padded_user_series(
    spark, awkward_dir, period, name
):
    metric = f"num_{name}"
    calendar = Calendar(period, LISTENING_START, AS_OF, keep_partial=True)
    cohort = run_sql(awkward_dir, "FROM members JOIN churn_labels USING (msno)")
    series_by_user = {}
    for row in run_sql_definition(awkward_dir, "dated_logs"):
        if day := row["played_on"]:
            series = series_by_user.setdefault(row["msno"], np.zeros(calendar.length))
            if calendar.origin <= day <= calendar.last_day:
                series[calendar.step_of(day)] += max(row[metric] or 0, 0)

    rows = collect_records(
        cohorts.cohort_listening_trend(spark, awkward_dir, metric, period)
    )
    trend = pd.DataFrame(rows)
    for is_churn in (0, 1):
        users = {row["msno"] for row in cohort if row["is_churn"] == is_churn} & set(
            series_by_user
        )
        means = np.mean([series_by_user[user] for user in users], axis=0)
        actual = trend[trend.is_churn == is_churn].sort_values("log_date")
        assert list(actual.log_date) == list(
            map(calendar.period_start, range(calendar.length))
        )
        assert set(actual.users) == {len(users)}
        assert np.allclose(actual[f"mean_{name}"], means)
        assert np.allclose(actual[f"centered_{name}"], means - means.mean())


def test_rejects_unknown_metric(spark, awkward_dir):
    with pytest.raises(ValueError, match="metric must be one of"):
        cohorts.cohort_listening_trend(spark, awkward_dir, metric="num_skips")


def test_approx_active_users_within_five_percent(spark, data_dir):
    rows = collect_records(profiling.approx_active_users(spark, data_dir))
    assert {row["log_month"]: row for row in rows} == {
        row["log_month"]: {
            **row,
            "active_users": pytest.approx(row["active_users"], rel=0.05),
        }
        for row in run_sql_definition(data_dir, "exact_active_users")
    }


def test_approx_roc_auc_within_tolerance(spark, data_dir):
    actual = {
        row["model_version"]: row
        for row in collect_records(approx_roc_auc(spark, data_dir))
    }
    assert actual == {
        row["model_version"]: {**row, "auc": pytest.approx(row["auc"], abs=0.002)}
        for row in run_sql_definition(data_dir, "exact_roc_auc")
    }


def test_approx_quartiles_within_rank_tolerance(spark, data_dir):
    logs = pd.DataFrame(
        run_sql(data_dir, "FROM user_logs JOIN churn_labels USING (msno)")
    )
    rows = collect_records(cohorts.approx_listening_quartiles(spark, data_dir))
    assert len(rows) == 2 * len(METRICS)
    for row in rows:
        values = np.sort(logs[row["metric"]][logs.is_churn == row["is_churn"]].dropna())
        assert row["value_count"] == len(values)
        for name, quantile in {"q1": 0.25, "median_value": 0.5, "q3": 0.75}.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


@pytest.mark.parametrize(
    "job, size, count",
    [
        (profiling.column_profile, 20, "row_count"),
        (profiling.quality_counts, 32, "total_rows"),
        (profiling.key_coverage_audit, 6, "row_count"),
        (profiling.approx_active_users, 1, "active_users"),
        (cohorts.feature_correlations, 1378, "users"),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_input(
    spark, tmp_path, job, size, count
):
    rows = collect_records(
        job(spark, write_tables(tmp_path, **dict.fromkeys(TABLES, ())))
    )
    assert [row[count] for row in rows] == [0] * size


def test_key_coverage_audit_writes_orphan_users(spark, awkward_dir, out):
    profiling.key_coverage_audit(spark, awkward_dir, str(out))
    assert_same_rows(
        read_parquet_records(spark, out / "orphans"),
        run_sql_definition(awkward_dir, "orphan_users"),
    )


def test_column_profile_reports_column_types(spark, awkward_dir, out, report):
    profiling.column_profile(spark, awkward_dir, str(out))
    assert report()["column_types"]["user_logs"]["total_secs"] == "double"


def test_exploratory_report_writes_all_listed_tables(spark, small_dir, out, report):
    manifest = collect_records(exploratory_report(spark, small_dir, str(out)))
    paths = report()["tables"]
    assert len(manifest) == len(paths) >= 25
    for entry in manifest:
        name = entry["table_name"]
        rows = read_parquet_records(spark, paths[name])
        assert (len(rows), ", ".join(rows[0])) == (
            entry["row_count"],
            entry["column_names"],
        )
        if has_sql_definition(name):
            assert_same_rows(rows, run_sql_definition(small_dir, name))
