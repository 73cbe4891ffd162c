"""Tests for exact deduplication and its persistent digest index."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from lapsewise.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    table,
)


@pytest.fixture
def index(spark, out) -> DigestIndex:
    return DigestIndex(spark, str(out), buckets=4)


@pytest.mark.parametrize("instalments", [1, 3])
def test_dedup_collapses_whitespace_before_hashing(spark, index, instalments):
    texts = [
        "a b",
        "a\t\n b",
        " a b",
        "A b",
        "a\u00a0b",
        None,
        "",
        " ",
        "\r\x0b\x0c",
        "a\nb",
    ]
    actual = collect_by_doc_id(
        find_exact_duplicates(create_documents_df(spark, texts), index, instalments)
    )
    assert [actual[n]["keep_id"] for n in range(10)] == [0, 0, 2, 3, 4, 5, 5, 7, 7, 0]
    assert [actual[n]["group_size"] for n in range(10)] == [
        3,
        3,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
    ]
    for doc_id, text in enumerate(texts):
        normalized = re.sub("[ \t-\r]+", " ", text or "")
        assert actual[doc_id]["digest"] == sha256(normalized.encode()).digest()
        assert actual[doc_id]["kept"] == (actual[doc_id]["keep_id"] == doc_id)


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark, index, out):
    find_exact_duplicates(table(spark, [(10, "old", "a"), (11, "other", "a")]), index)
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    batch_df = table(spark, [(1, "old", "a"), (20, "new", "a"), (21, "new", "a")])
    for _ in range(2):
        reopened_index = DigestIndex(spark, str(out), buckets=99)
        decisions_df = find_exact_duplicates(batch_df, reopened_index).select(
            "doc_id", "keep_id", "kept"
        )
        assert to_sorted_tuples(decisions_df) == [
            (1, 10, False),
            (20, 20, True),
            (21, 20, False),
        ]
        assert to_sorted_tuples(reopened_index.entries().select("keep_id")) == [
            (10,),
            (11,),
            (20,),
        ]


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, index, out, capsys):
    decisions_df = find_exact_duplicates(
        create_documents_df(spark, map(str, range(200))), index
    )
    files = list((out / "digests").glob("*.parquet"))
    assert len(files) == 4
    for file in files:
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)

    plan = get_physical_plan(index.join(decisions_df.checkpoint(), "left_anti"), capsys)
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_compaction_preserves_entries_and_writes_one_sorted_file_per_bucket(
    spark, index, tmp_path
):
    for end in (100, 200):
        index.add(
            spark.range(end).selectExpr(
                "unhex(sha(string(id))) AS digest", "id AS doc_id"
            )
        )
    entries = to_sorted_tuples(index.entries())
    assert len(entries) == 200 and len(index.entries().inputFiles()) == 8

    for name, buckets in [("same", None), ("same", None), ("wider", 6)]:
        assert (
            to_sorted_tuples(
                index.compact_into(str(tmp_path / name), buckets).entries()
            )
            == entries
        )
        parts = map(pq.read_table, (tmp_path / name / "digests").glob("*.parquet"))
        digests_per_file = [part["digest"].to_pylist() for part in parts if len(part)]
        assert len(digests_per_file) == (buckets or 4) and all(
            digests == sorted(digests) for digests in digests_per_file
        )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_edge_case_rows_and_preserves_columns(spark, index):
    docs = create_edge_case_df(spark)
    deduped_df = drop_exact_duplicates(docs, index)
    rows = make_edge_case_rows()
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "source", "key")
    ) == to_sorted_tuples(
        (*row, "mine") for i, row in enumerate(rows) if i not in (2, 5, 11)
    )


def test_empty_input_adds_no_index_entries(spark, index):
    assert find_exact_duplicates(table(spark, []), index, instalments=2).count() == 0
    assert index.entries().count() == 0
