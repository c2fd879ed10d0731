"""Small test corpora. All text, including the noise, is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch.cluster.workspace import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": ("th", "en", "or", "ing", "sh", "wa", "ble", "ed", "st", "ly"),
    "south": ("ci", "ón", "ra", "lla", "ñu", "mo", "que", "za", "bi", "do"),
    "east": ("ка", "ро", "ли", "ны", "ст", "по", "ве", "да", "ще", "му"),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "lot",
        "node",
        "root",
        "size",
        "score",
        "label",
        "rank",
        "block",
        "offset",
        "digest",
    ),
    *(
        "identity",
        "document",
        "carried",
        "stratum",
        "kept",
        "n_words",
        "start",
        "_salt",
    ),
    "odd.`name",
)


def generate_text(rng: Random, num_words: int, lang: str = "north") -> str:
    """Generate text from random synthetic words, with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in separators
    )
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def make_clean_documents(count: int, seed: int = 0) -> list[tuple]:
    """Generate dissimilar documents in three languages, about half of them from one source."""
    rng, rows = Random(seed), []
    for doc_id in range(count):
        lang = rng.choice(list(SYLLABLES))
        source = rng.choice(["crawl", "crawl", "books", "Zines"])
        rows.append(
            (doc_id, generate_text(rng, rng.randint(30, 300), lang), lang, source)
        )
    return rows


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    rng = Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (9000, None, "north", "crawl"),
        (9001, "", None, "crawl"),
        (9002, " \t\n\x0b\x0c\r ", "north", None),
        (9003, "12 + 34 = 46", "north", "crawl"),
        (9004, "One", "north", "crawl"),
        (9005, "ÉTÉ\xa0İ a\x1fb 😀 é ́ <|endoftext|> it's \x00", None, None),
        (9006, generate_text(rng, 70_000), "north", "books"),
        (9007, duplicate_text, "north", "crawl"),
        (9007, duplicate_text, "north", "crawl"),
        (9007, generate_text(rng, 50), "north", "crawl"),
        (None, duplicate_text, "north", "books"),
        (None, generate_text(rng, 40), None, None),
        (-5, generate_text(rng, 45, "south"), "south", "é"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that collide with operator columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each conflicting name that is not already in ``df``."""
    return df.withColumns(
        {name: lit("?") for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[frozenset[int]]:
    """Return the connected component of each node, computed by checking every pair."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Sequence[int | None], component: frozenset[int]) -> int | None:
    """Return the smallest non-null ID in ``component``, or None if there is none."""
    return min((ids[node] for node in component if ids[node] is not None), default=None)
