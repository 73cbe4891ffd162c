"""Tests that pooling network inputs per source yields the same features a saved model uses."""

import re

import pytest

from lapsewise.plans import datasets
from tests.helpers import assert_same_rows, capture_checkpoint_plans, collect_records


@pytest.mark.usefixtures("as_if_large")
def test_padded_sequences_are_neither_filtered_nor_joined(
    spark, awkward_dir, monkeypatch, capsys
):
    plans = capture_checkpoint_plans(datasets, monkeypatch, capsys)
    users_df, pooling, features = datasets.load_pooled_dataset(
        spark, awkward_dir, datasets.ALL_SOURCES, 1
    )
    (plan,) = plans
    assert not re.search(r"Condition : .*flatten", plan)
    assert not re.search(r"\) (Sort|Exchange).*\nInput .*steps#", plan)

    inputs_df, _ = datasets.load_network_inputs(
        spark, awkward_dir, datasets.ALL_SOURCES
    )
    expected_df = pooling.transform(inputs_df.dropna()).select(
        "msno", "is_churn", *features.columns
    )
    assert_same_rows(users_df.select(expected_df.columns), collect_records(expected_df))
