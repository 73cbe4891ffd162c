"""Tests that daily sequences, the largest neural network input, are built only where needed."""

from lapsewise.features.sequences import daily_sequences
from lapsewise.plans import datasets
from lapsewise.sources.tables import read_tables
from tests.helpers import collect_by_user, label, log, member, write_tables


def test_daily_sequences_are_padded_for_labelled_members_only(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        members=[member("labelled"), member("unlabelled")],
        churn_labels=[label("labelled", 1), label("stranger", 0)],
        user_logs=[
            log(user, 20170105) for user in ("labelled", "unlabelled", "stranger")
        ],
    )
    all_sequences = collect_by_user(
        daily_sequences(*read_tables(spark, data_dir, "user_logs", "members"))
    )
    sequences_df, _ = datasets._load_network_input(spark, data_dir, "daily")
    assert collect_by_user(sequences_df) == {"labelled": all_sequences["labelled"]}
