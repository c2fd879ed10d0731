"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written to Parquet before the next
starts. All but the last return the ``documents`` schema: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from stallwatch.cluster.workspace import new_scratch_path, scratch_scope
from stallwatch.llm.language import fit_language_model, filter_by_language
from stallwatch.llm.mixing import mix_sources
from stallwatch.llm.quality import filter_by_quality
from stallwatch.llm.queries import (
    is_held_out,
    packing_manifest,
    read_table,
    repeating_weights,
)
from stallwatch.llm.simhash import drop_near_duplicates


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have low language-ID confidence.

    The model is trained on the documents' own language labels, so unlabeled input gives an empty
    result. Retained rows are unchanged, including duplicates.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source.

    A null language or source is treated as a separate group. Retained rows are unchanged.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target weight, treating null as a separate source.

    A document appears once per epoch that samples it, so the same ID can occur up to three times.
    If a block boundary falls inside a document, its row contains only the sampled words.
    """
    sampled_df = mix_sources(docs, repeating_weights).documents()
    return sampled_df.withColumn("n_chars", char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences; one row per chunk."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. An empty table gives an empty result.

    Only the last stage's table is left in the shared folder, until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    result_path = new_scratch_path(spark, "packed")
    with scratch_scope(spark):
        paths = [
            *(new_scratch_path(spark, name) for name, _ in STAGES[:-1]),
            result_path,
        ]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with scratch_scope(spark):
                stage_df = stage(spark, docs, sf_dir)
                stage_df.write.parquet(path)
            docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
