"""Tests for detecting license mentions and notices."""

import pytest

from lapsewise.llm.license_notices import NOTICES, Notice
from lapsewise.llm.license_scan import LicenseRules, scan_licenses
from tests.llm.corpora import (
    to_sorted_tuples,
    collect_by_doc_id,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
    table,
)


def scan_license_scores(spark, texts, rules=LicenseRules()) -> list[dict]:
    findings = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts), rules)
    )
    return [
        {notice["label"]: notice["score"] for notice in findings[doc_id]["notices"]}
        for doc_id in range(len(texts))
    ]


def test_detects_every_embedded_notice_without_false_positives(spark):
    texts = [
        f"{generate_text(n, n)}\n{notice.text.upper()}\n{generate_text(9, n)}"
        for n, notice in enumerate(NOTICES)
    ]
    scores = scan_license_scores(
        spark, [*texts, generate_text(20_000, 1) + " ".join(texts)]
    )
    assert scores[:-1] == [{notice.label: 1.0} for notice in NOTICES]
    assert scores[-1] == {notice.label: 1.0 for notice in NOTICES}


def test_match_requires_aligned_words_and_intact_key_phrases(spark):
    notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = [
        notice.replace("modification,", "any further changes"),
        notice.replace("are permitted", "are not permitted"),
        notice.replace("with or", generate_text(50, 1)),
        "source and binary forms of cake, tea, jam are permitted",
    ]
    reworded_scores, *other_scores = scan_license_scores(spark, texts)
    assert 0.6 <= reworded_scores["bsd"] < 1 and other_scores == [{}, {}, {}]


def test_frequent_corpus_words_have_lower_weight(spark):
    rules = LicenseRules([Notice("own", "common rare terms apply", ("terms apply",))])
    texts = ["other rare terms apply", "common other terms apply", *["common"] * 50]
    missing_common, missing_rare, *_ = scan_license_scores(spark, texts, rules)
    assert missing_common["own"] > 0.9 > 0.7 > missing_rare["own"]


def test_mentions_match_consecutive_words_within_one_document(spark):
    rows = [
        (0, "See CC-BY, cc_by or the MIT\nLicense; mit", "web"),
        (1, "license émit license mit licenses cc", "web"),
        (2, "by", "web"),
    ]
    findings = collect_by_doc_id(scan_licenses(table(spark, rows).coalesce(1)))
    assert [findings[doc_id]["n_words"] for doc_id in range(3)] == [10, 6, 1]
    assert [tuple(mention.values()) for mention in findings[0]["mentions"]] == [
        ("cc-by", 1),
        ("cc-by", 3),
        ("mit", 7),
    ]
    assert findings[1]["mentions"] == findings[2]["mentions"] == []


def test_returns_one_result_per_edge_case_row(spark):
    findings_df = scan_licenses(create_edge_case_df(spark))
    assert to_sorted_tuples(findings_df) == to_sorted_tuples(
        (doc_id, len((text or "").split()), [], [])
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_rejects_notice_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            table(spark, []), LicenseRules([Notice("own", "some terms", ("others",))])
        )


def test_rejects_zero_slack():
    with pytest.raises(ValueError, match="slack"):
        LicenseRules(slack=0)
