"""Near-duplicate detection using SimHash (Charikar, 2002) and a generalised pigeonhole search."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from xxhash import xxh64_intdigest

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields
from stallwatch.llm.components import with_component_id, with_root
from stallwatch.llm.pigeonhole import CODE_BITS, find_hamming_edges
from stallwatch.llm.tables import named, repartition_if_small

_SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance for a match, and hash seed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def compute_simhash(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Compute the unsigned 64-bit SimHash of UTF-8 ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half the space-joined shingles, including duplicates. Text
    shorter than the shingle size forms a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(settings.seed))
    bit_counts = np.zeros(CODE_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, CODE_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component id is the smallest id in the row's connected component; no matching pair is
    missed. Null and blank texts have fingerprint zero and are matched like any other text.
    Duplicate ids or rows each produce an output row. A component id is null only if all ids in the
    component are null. Other columns are ignored, and empty input gives an empty result.
    """
    components_df = _assign_component_roots(
        docs, settings, id_column, text_column
    ).withColumn("doc_id", col("identity.id"))
    return with_component_id(components_df.drop("identity"), "doc_id").selectExpr(
        "doc_id", *fields(fingerprint="lower(lpad(hex(node), 16, '0'))"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one full row per near-duplicate group.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by the hash of
    the text; among rows with the same id and text, an arbitrary one is kept.
    """
    components_df = _assign_component_roots(docs, settings, id_column, text_column)
    canonical_df = components_df.groupBy("root").agg(
        F.min("identity").alias("identity")
    )
    # Cast the key to a string so deduplication and the join share one shuffle of the texts.
    join_key = _build_document_key(id_column, text_column).cast("string").alias("key")
    keyed_df = docs.select(join_key, struct("*").alias("document")).dropDuplicates(
        ["key"]
    )
    deduplicated_df = keyed_df.join(
        canonical_df.selectExpr("string(identity) AS key"), "key", "semi"
    )
    return deduplicated_df.select("document.*")


def _build_document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts documents by id and identifies them despite null or duplicate ids."""
    return struct(
        named(id_column).isNull().alias("unnamed"),
        named(id_column).alias("id"),
        xxhash64(named(text_column)).alias("content"),
    ).alias("identity")


def _assign_component_roots(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``identity`` key, fingerprint (``node``) and component ``root``."""
    if settings.shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        codes = (compute_simhash(text.as_py() or b"", settings) for text in texts)
        return pa.array(np.fromiter(codes, np.uint64).view(np.int64))

    texts_df = repartition_if_small(docs.select(named(id_column), named(text_column)))
    fingerprint = simhash_udf(named(text_column).cast("binary")).alias("node")
    fingerprints_df = materialize(
        texts_df.select(_build_document_key(id_column, text_column), fingerprint)
    )
    return with_root(
        fingerprints_df, find_hamming_edges(fingerprints_df, settings.max_distance)
    )
