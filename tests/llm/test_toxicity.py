"""Test that the model learns synthetic insults from document labels and locates their spans."""

import math
from random import Random

import pytest
from pyspark.sql.functions import col, when

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.queries import is_held_out, read_table, toxicity_scores
from stallwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from stallwatch.llm.training import presample_by_label, collect_training_sample
from tests.llm import corpora

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    rows = corpora.make_edge_case_documents()
    labels = [(None, 1), (9007, None), (9000, 1)]
    for doc_id, text, *rest in corpora.make_clean_documents(400):
        words, is_toxic = text.split(" "), doc_id % 5 == 0
        for _ in range(is_toxic * rng.randint(1, 3)):
            insult = rng.choice(["grumpkin", "vexfo" + corpora.generate_text(rng, 1)])
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), *rest))
        labels += [(doc_id, int(is_toxic))] * 2
    labels = corpora.with_conflicting_columns(
        create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    return fit_toxicity_model(corpora.documents(spark, rows), labels)


def scores(spark, model, *texts):
    docs_df = corpora.documents(
        spark, [(i, text, None, None) for i, text in enumerate(texts)]
    )
    return score_toxicity(docs_df, model).orderBy("doc_id").collect()


def test_locates_toxic_sentences_at_end_of_long_text(spark, model):
    long_text = corpora.generate_text(Random(14), 30_000, "east")
    insults = ["İ é😀 you «GRUMPKIN»!", "A vexfounseen ending"]
    clean, toxic = scores(
        spark, model, long_text, f"{long_text}. {insults[0]} Fine.\n{insults[1]}"
    )
    assert clean.score < 0.3
    assert not clean.offending
    assert toxic.score > 0.95
    assert [
        toxic.text[span.start :][: span.length] for span in toxic.offending
    ] == insults


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["then ored.", "vexing shst?", "wable"]
    *sentence_rows, doc_row = scores(spark, model, *sentences, " ".join(sentences))
    assert doc_row.score == pytest.approx(
        1 - math.prod(1 - row.score for row in sentence_rows)
    )


def test_edge_cases_are_non_toxic_and_texts_without_words_score_zero(spark, model):
    rows = score_toxicity(
        corpora.documents(spark, corpora.make_edge_case_documents()), model
    ).collect()
    assert len(rows) == len(corpora.make_edge_case_documents())
    assert all(0 <= row.score < 0.7 for row in rows)
    assert {row.doc_id for row in rows if row.score == 0} == {9000, 9001, 9002}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, 1), (1, 1)]])
def test_handles_empty_or_single_class_labels(spark, labels):
    docs_df = corpora.documents(spark, corpora.make_clean_documents(3))
    model = fit_toxicity_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    any_toxic = any(label for _, label in labels)
    assert [row.score > 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        any_toxic
    ] * 3
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_root, tmp_path):
    sample_dir = sample_root / "sf0.1"
    labels_df = read_table(spark, str(sample_dir), "labels")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")

    predictions_df = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.02


def test_training_sample_respects_size_limits_and_balances_labels(spark):
    df = spark.range(20_000).selectExpr(
        "repeat(md5(string(id)), if(id % 50 = 0, 1, 4)) AS text",
        "int(id % 50 = 0) AS label",
        "xxhash64(id) AS lot",
    )
    sample = collect_training_sample(
        *presample_by_label(df, 400), max_rows=400, max_bytes=400 * 64
    )
    assert sample["label"].to_pylist() == [0] * 100 + [1] * 200
