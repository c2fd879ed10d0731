"""Queries that apply each corpus operator to a full table in a Parquet data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, length, sha2

from stallwatch.cluster import filesystem
from stallwatch.cluster.workspace import resolve_output_path
from stallwatch.llm.archive_reader import read_index, read_records, resolve_revisits
from stallwatch.llm.archive_writer import write_archives
from stallwatch.llm.embedding_dedup import group_similar_vectors
from stallwatch.llm.extraction import extract_main_text, fit_block_labeller
from stallwatch.llm.language import fit_language_model, identify_languages
from stallwatch.llm.mixing import mix_sources
from stallwatch.llm.packing import PackingSettings, pack_pieces
from stallwatch.llm.quality import evaluate_quality
from stallwatch.llm.simhash import group_near_duplicates
from stallwatch.llm.tokens import tokenize_pieces
from stallwatch.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Flag the third of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source by cycling through ``SOURCE_WEIGHTS`` in order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in its training sequence and a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksums_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, PackingSettings(capacity=SEQUENCE_TOKENS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, heuristically minimising their number."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), repeating_weights
    ).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and locate toxic text with a model trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages under ``output_dir``, read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = read_records(
        read_index(
            write_archives(pages, resolve_output_path(spark, output_dir, "archives"))
        )
    )
    digest_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    resolved_df = resolve_revisits(
        records.withColumns(digest_columns).drop("payload"), list(digest_columns)
    )
    return resolved_df.select("page_id", *digest_columns, "record_type", "refers_to")
