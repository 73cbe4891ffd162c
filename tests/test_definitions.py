"""Tests that every job with a SQL definition returns the same result as that query."""

import pyarrow as pa
import pytest

from lapsewise.jobs import all_jobs
from lapsewise.plans.definitions import load_sql_definition, has_sql_definition
from tests.helpers import assert_same_rows, database, run_sql_definition

JOBS = {name: job for name, job in all_jobs().items() if has_sql_definition(name)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_typical_tables(spark, small_dir, name):
    expected = run_sql_definition(small_dir, name)
    assert expected
    assert_same_rows(JOBS[name](spark, small_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_date_histograms_match_sql_on_extreme_date_range(spark, awkward_dir):
    """Compare results as Arrow tables because a 9,000-year range produces millions of bins."""
    sort_keys = [("series", "ascending"), ("bin_center", "ascending")]
    actual = JOBS["date_histograms"](spark, awkward_dir).toArrow().sort_by(sort_keys)
    with database(awkward_dir) as connection:
        expected = pa.table(connection.sql(load_sql_definition("date_histograms")))
    assert actual.equals(expected.cast(actual.schema).sort_by(sort_keys))


@pytest.mark.parametrize("name", [name for name in JOBS if name != "date_histograms"])
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_sql_definition(awkward_dir, name)
    assert expected
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)
