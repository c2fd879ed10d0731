"""Test all five stages end to end on synthetic clean, low-quality, duplicate and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from stallwatch.cluster.workspace import materialize
from tests.llm import corpora


def make_documents_df(spark, rows):
    return corpora.documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tokenizer_dir):
    clean_rows = corpora.make_clean_documents(300)
    low_quality_rows = [
        (1000 + i, text.upper().replace(" ", "!! "), *rest)
        for i, text, *rest in clean_rows[:10]
    ]
    duplicate_rows = [
        (2000 + i, text.replace(" ", "  "), *rest)
        for i, text, *rest in clean_rows[10:30]
    ]
    docs_df = make_documents_df(
        spark,
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + corpora.make_edge_case_documents(),
    )
    expected_dtypes = docs_df.dtypes
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())

    raw, language_filtered, quality_filtered, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert (
        {9000, 9001, 9002, 9003}
        <= set(raw - language_filtered)
        <= set(range(9000, 9006))
    )
    assert set(language_filtered - quality_filtered) - {9004, 9005} == {
        row[0] for row in low_quality_rows
    }
    assert quality_filtered - deduplicated == Counter(
        [9007, None, *(row[0] for row in duplicate_rows)]
    )
    assert (
        max(count for doc_id, count in mixed.items() if deduplicated[doc_id] == 1) == 3
    )
    words_before_mix, words_after_mix = (
        sum(len(row.text.split()) for row in rows) for rows in results[3:5]
    )
    assert words_after_mix == pytest.approx(words_before_mix, abs=3)
    assert all(row.n_chars == len(row.text) for row in results[4])
    assert Counter(row.doc_id for row in results[5] if row.piece == 0) == mixed


def test_empty_corpus_passes_through_every_stage(spark, tokenizer_dir, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert packed_df.isEmpty()
