"""Mix data sources to target weights, in blocks with a fixed number of tokens.

Tokens are words. Each source's documents are shuffled, concatenated and split into blocks. Every
output shard samples how many of its slots each source fills. Those samples are mapped through a
pseudorandom permutation of the source's block indices, and blocks are joined to slots by index.
Blocks are represented as document spans, so text is only shuffled between tasks when requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from stallwatch.cluster.sizing import get_shuffle_partitions
from stallwatch.cluster.workspace import materialize, create_local_dataframe
from stallwatch.functions import fields, literal, measures
from stallwatch.llm.batches import lengths_to_offsets
from stallwatch.llm.mix_schedule import SLOT_SCHEMA, MixSchedule, allocate_targets
from stallwatch.llm.tables import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    repartition_if_small,
    with_running_total,
)

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Keep trailing whitespace so that concatenating consecutive words reproduces the original text.
_WORDS_WITH_WHITESPACE_SQL = f"regexp_extract_all(document.text, {literal(f'{WORD_PATTERN}[{WHITESPACE_CHARS}]*')}, 0)"
# Avoid ``slice``: inside a lambda it would copy the document's entire word array for every span.
_SPAN_WORDS_SQL = (
    "transform(sequence(span.start, span.start + span.length - 1), at -> words[at])"
)


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a data mix.

    Attributes:
        share: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source, and thus of times a word is sampled.
        max_sources: Maximum number of sources, since one row per source is collected and
            broadcast. Exceeding it raises an error.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 512
    shard_blocks: int = 4096
    seed: int = 42
    max_sources: int = 100_000


@dataclass(frozen=True)
class Mix:
    """A data mix sampled from ``docs``.

    Attributes:
        ledger: One row per document, with its unique ``row`` ID, ``doc_id``, ``source`` and
            ``size``, plus its source's ``source_size`` and ``target``.
        spans: The sampled document spans. Each row places ``length`` words of a document, from
            word index ``start``, at ``offset`` within the block in ``slot`` of ``shard``.
    """

    docs: DataFrame
    ledger: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``ledger`` with ``taken``, each document's sampled word count including repeats."""
        sampled_counts_df = self.spans.groupBy("row").agg(
            *measures(taken="sum(length)")
        )
        return self.ledger.join(sampled_counts_df, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            *fields(taken="coalesce(taken, 0)"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with ``source``, ``tokens`` and ``doc_ids``."""
        doc_spans_df = self._with_documents(
            ["row"], "shard, slot, source, offset, start, length"
        )
        words_sql = f"regexp_extract_all(document.text, {literal(WORD_PATTERN)}, 0)"
        span_struct_sql = f"struct(span, {_SPAN_WORDS_SQL} AS tokens)"
        tokenized_spans_sql = f"transform(array({words_sql}), words -> transform(spans, span -> {span_struct_sql}))[0]"
        return (
            doc_spans_df.selectExpr("document.doc_id", f"inline({tokenized_spans_sql})")
            .groupBy("span.shard", "span.slot", "span.source")
            .agg(
                *measures(
                    parts="sort_array(collect_list(struct(span.offset, doc_id, tokens)))"
                )
            )
            .selectExpr(
                "shard",
                "slot",
                "source",
                *fields(tokens="flatten(parts.tokens)", doc_ids="parts.doc_id"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. For partially sampled documents, ``text`` contains
        the sampled spans in their original order.
        """
        doc_spans_df = self._with_documents(["row", "epoch", "size"], "start, length")
        sampled_text_sql = (
            f"array_join(flatten(transform(spans, span -> {_SPAN_WORDS_SQL})), '')"
        )
        text = when(col("taken") == col("size"), col("document.text")).otherwise(
            expr(
                f"transform(array({_WORDS_WITH_WHITESPACE_SQL}), words -> {sampled_text_sql})[0]"
            )
        )
        sampled_doc = col("document").withField("text", text)
        return doc_spans_df.select(sampled_doc.alias("drawn")).select("drawn.*")

    def _with_documents(
        self, group_columns: Sequence[str], span_fields_sql: str
    ) -> DataFrame:
        """Group spans by document and ``group_columns``, then join in the ``document`` struct."""
        grouped_spans_df = self.spans.groupBy("identity", *group_columns).agg(
            *measures(
                spans=f"sort_array(collect_list(struct({span_fields_sql})))",
                taken="sum(length)",
            )
        )
        keyed_docs_df = self.docs.select(
            _build_document_key(), struct("*").alias("document")
        )
        return grouped_spans_df.join(
            keyed_docs_df.dropDuplicates(["identity"]), "identity"
        )


def mix_sources(
    docs_df: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix of ``docs_df`` (``doc_id``, ``source``, ``text``) with per-source ``weights``.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    function that takes all sources (sorted by code point, nulls last) and returns their weights.
    Each source meets its target to the nearest word, because its last sampled block is truncated.
    The result is deterministic for a given input.

    A null source is treated as a regular source. Null or blank texts have size 0 and are never
    sampled. Rows with null or duplicate IDs are retained. If several rows share the same ID, source
    and text, the other column values of one row are used for all of them. Other columns are
    otherwise ignored, and empty input produces an empty mix.
    """
    spark = docs_df.sparkSession
    doc_sizes_df = materialize(
        repartition_if_small(docs_df.select("doc_id", "source", "text")).select(
            monotonically_increasing_id().alias("row"),
            _build_document_key(),
            "doc_id",
            col("source").cast("string").alias("source"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sources_df, schedule = _plan_sources(doc_sizes_df, weights, settings)
    doc_metadata_df = doc_sizes_df.join(
        broadcast(sources_df), expr("source <=> name")
    ).drop("name")
    joined_df = _pack_blocks(doc_metadata_df, settings).join(
        _sample_slots(spark, schedule), ["source_index", "block"]
    )
    spans_df = joined_df.filter("offset < room").selectExpr(
        *("shard", "slot", "source", "epoch", "block", "offset"),
        *("row", "identity", "doc_id", "size", "start"),
        *fields(length="least(length, room - offset)"),
    )
    return Mix(
        docs_df,
        doc_metadata_df.select(
            "row", "doc_id", "source", "size", "source_size", "target"
        ),
        spans_df,
    )


def _build_document_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or duplicated."""
    content_hash = xxhash64(isnull("source"), "source", "text")
    return concat_ws(" ", F.hex(content_hash), col("doc_id").cast("string")).alias(
        "identity"
    )


def _plan_sources(
    doc_sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[DataFrame, MixSchedule]:
    """Return a DataFrame of source sizes and targets, and the schedule that meets the targets."""
    size_by_source = dict(
        doc_sizes_df.groupBy("source")
        .sum("size")
        .limit(settings.max_sources + 1)
        .collect()
    )
    if len(size_by_source) > settings.max_sources:
        raise ValueError(
            f"More than {settings.max_sources} sources; raise max_sources."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(source_weights) != len(names) or not all(
        0 <= weight < np.inf for weight in source_weights
    ):
        raise ValueError("Each source needs one finite weight of 0 or more.")

    sizes = np.array([size_by_source[name] for name in names], np.int64)
    targets = allocate_targets(
        sizes, source_weights, settings.share * sizes.sum(), settings.max_epochs
    )
    sources_df = create_local_dataframe(
        doc_sizes_df.sparkSession,
        zip(
            names,
            range(len(names)),
            lengths_to_offsets(sizes)[:-1],
            sizes,
            targets,
            strict=True,
        ),
        "name string, source_index bigint, source_start bigint, source_size bigint, target double",
    )
    target_tokens = np.rint(targets).astype(np.int64)
    shard_layout = (settings.block_tokens, settings.shard_blocks)
    return sources_df, MixSchedule(sizes, target_tokens, *shard_layout, settings.seed)


def _pack_blocks(doc_metadata_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and block it overlaps. Large sources are split across tasks."""
    block_tokens = settings.block_tokens
    hashed_df = doc_metadata_df.filter("size > 0").withColumn(
        "lot", xxhash64("identity", lit(settings.seed))
    )
    offsets_df = with_running_total(
        hashed_df, "before", col("size"), ["source_index", "lot", "row"]
    )
    return (
        offsets_df.selectExpr(
            "*", *fields(first="before - source_start", after="first + size")
        )
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {block_tokens}, (after - 1) DIV {block_tokens})) AS block",
        )
        .selectExpr(
            "*",
            *fields(
                start=f"greatest(block * {block_tokens} - first, 0)",
                offset=f"first + start - block * {block_tokens}",
                length=f"least(size - start, {block_tokens} - offset)",
            ),
        )
    )


def _sample_slots(spark: SparkSession, schedule: MixSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    num_partitions = max(1, min(schedule.shards, get_shuffle_partitions(spark)))
    # Materialize, or Spark would estimate only one row per shard and broadcast the slots.
    return materialize(
        spark.range(schedule.shards, numPartitions=num_partitions).mapInArrow(
            generate_slots, SLOT_SCHEMA
        )
    )
