"""Build all tables for the exploratory report's charts in a single run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analysis import listening, overview
from lapsewise.analysis import members as demographics
from lapsewise.analysis import payments as spending
from lapsewise.execution import checkpoint, run_concurrently, create_local_df
from lapsewise.operators.joins import count_rows_per_user
from lapsewise.operators.profiling import value_counts
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import read_tables

ReportSections = dict[str, dict[str, Callable[[], DataFrame]]]


def _build_sections(
    members: DataFrame, payments: DataFrame, logs: DataFrame, labels: DataFrame
) -> ReportSections:
    """Return the table builders by section. Shared log aggregates are computed once."""
    log_counts = checkpoint(count_rows_per_user(logs, "log_rows"))
    log_value_counts, medians = run_concurrently(
        logs.sparkSession,
        [
            lambda: checkpoint(value_counts(logs)),
            lambda: checkpoint(
                listening.daily_medians(logs, labels, log_counts=log_counts)
            ),
        ],
    )
    tables = {"members": members, "payments": payments, "user_logs": logs}
    return {
        "overview": {
            "column_profile": partial(
                overview.column_profiles, tables, user_logs=log_value_counts
            ),
            "quality_counts": partial(overview.quality_counts, tables),
            "category_frequencies": partial(
                overview.category_frequencies, members, payments, labels
            ),
            "calendar_counts": partial(
                overview.calendar_counts, members, payments, logs
            ),
        },
        "listening": {
            "listening_time_density": partial(
                listening.daily_seconds_density, log_value_counts
            ),
            "play_band_density": partial(
                listening.play_band_densities, log_value_counts
            ),
            "play_count_histograms": partial(
                listening.play_histograms, log_value_counts
            ),
            "extreme_listening_times": partial(listening.extreme_seconds, logs),
            "most_active_users": partial(listening.most_active, log_counts, members),
        },
        "members": {
            "age_density_by_channel": partial(
                demographics.age_density_by_channel, members
            ),
            "age_box_stats_by_city": partial(demographics.age_boxes_by_city, members),
            "median_age_by_city_channel": partial(demographics.median_age, members),
            "male_share_by_city_channel": partial(demographics.male_share, members),
        },
        "payments": {
            "payment_totals": partial(spending.payment_totals, payments),
            "payment_mix_counts": partial(spending.payment_mix, payments),
            "log_activity_by_payment_method": partial(
                spending.activity_by_method, members, payments, log_counts, labels
            ),
        },
        "churn": {
            "listening_density_by_label": partial(
                listening.median_density, medians, "med_secs"
            ),
            "median_plays_density_by_label": partial(
                listening.median_play_densities, medians
            ),
            "age_density_by_label": partial(
                demographics.age_density_by_label, members, labels
            ),
            "age_ecdf_by_label": partial(demographics.age_ecdf, members, labels),
            "age_rank_sum_test": partial(
                demographics.churners_are_younger, members, labels
            ),
            "churn_rate_by_demographic": partial(
                demographics.churn_by_demographic, members, labels
            ),
            "churn_rate_by_payment_habit": partial(
                spending.churn_by_habit, payments, labels
            ),
            "churn_rate_by_log_count": partial(
                listening.churn_by_log_count, log_counts, labels
            ),
            "gender_by_label": partial(demographics.gender_by_label, members, labels),
        },
    }


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all tables for the report on members, payments, listening and churn.

    Each is stored as ``<chapter>/<table>``. Returns a manifest with row counts and column names.
    """
    output = JobOutput(spark, output_dir, "exploratory_report")
    inputs = read_tables(
        spark, data_dir, "members", "payments", "user_logs", "churn_labels"
    )

    def write_table(section: str, name: str, build: Callable[[], DataFrame]) -> tuple:
        table = output.table(build(), f"{section}/{name}")
        return section, name, table.count(), ", ".join(table.columns)

    manifest = run_concurrently(
        spark,
        [
            partial(write_table, section, name, build)
            for section, builders in _build_sections(*inputs).items()
            for name, build in builders.items()
        ],
    )
    output.report(
        tables={
            name: output.path(f"{section}/{name}") for section, name, *_ in manifest
        }
    )
    schema = "chapter string, table_name string, row_count bigint, column_names string"
    return create_local_df(spark, schema, manifest)
