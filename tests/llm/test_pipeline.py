"""Pipeline tests from raw documents to token IDs. Low-quality texts are deliberately corrupted."""

import corpus_pipeline
from lapsewise.execution import create_local_df
from tests.helpers import read_parquet_records
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    create_edge_case_df,
    generate_text,
    table,
)


def run_corpus_pipeline(spark, data_dir, docs, labels) -> dict[str, list[dict]]:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = create_local_df(spark, "doc_id long, quality int", labels)
    labels.write.parquet(str(data_dir / "labels.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))
    return {
        name: read_parquet_records(spark, data_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_expected_documents(spark, out):
    clean = [generate_text(100, seed) for seed in range(60)]
    corrupted = [
        generate_text(100, seed).upper().replace(" ", "!! ") for seed in range(60, 70)
    ]
    near_duplicates = [make_near_duplicate(text, 2, 1) for text in clean[5:10]]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 70, 2)]
    stages = run_corpus_pipeline(
        spark,
        out,
        create_documents_df(spark, clean + corrupted + clean[:5] + near_duplicates),
        labels,
    )

    ids = {name: sorted(row["doc_id"] for row in rows) for name, rows in stages.items()}
    assert ids["quality_classifier"] == [*range(60), *range(70, 80)]
    assert ids["exact_dedup"] == [*range(60), *range(75, 80)]
    assert ids["minhash_near_dedup"] == list(range(60))
    assert len(ids["mix_sources"]) == 90 and set(ids["mix_sources"]) == set(range(60))
    assert ids["byte_bpe"] == ids["mix_sources"]
    assert all(row["lossless"] and row["n_tokens"] > 100 for row in stages["byte_bpe"])


def test_preserves_edge_case_columns_until_tokenization(spark, out):
    docs = create_edge_case_df(spark)
    *stages, encoded = run_corpus_pipeline(
        spark, out, docs, [(None, 1), (4, None)]
    ).values()
    assert list(map(len, stages[:3])) == [13, 10, 9]
    assert all(list(row) == docs.columns for rows in stages for row in rows)
    assert len(encoded) == len(stages[3]) and all(row["lossless"] for row in encoded)


def test_empty_corpus_produces_empty_outputs(spark, out):
    assert not any(run_corpus_pipeline(spark, out, table(spark, []), []).values())
