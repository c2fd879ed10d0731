"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Each text is reduced to a few features, transformed to be approximately normal. A document is
rejected if its Mahalanobis distance from its stratum's minimum-covariance-determinant estimate is
too large, so the outlier criterion is learnt per source and is robust to its low-quality documents.
The implementation is pure Spark SQL and scans the texts once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stallwatch.cluster.workspace import materialize
from stallwatch.functions import fields, literal
from stallwatch.llm.robust_covariance import (
    ConcentrationSettings,
    chi_square_quantile,
    fit_robust_covariance,
)
from stallwatch.llm.tables import WORD_PATTERN, named, repartition_if_small
from stallwatch.operators.joins import skew_aware_lookup_join

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "distance")
REPEAT_WINDOW = 8

# Pairs of (feature expression, minimum standard deviation). Proportions use the arcsine square root
# transform to stabilise their variance.
_FEATURES = (
    ("ln(word_chars / n_words)", 0.10),
    ("log1p(n_distinct_words) / log1p(n_words)", 0.04),
    ("asin(sqrt(n_symbols / word_chars))", 0.04),
    ("asin(sqrt(n_capitals / word_chars))", 0.06),
    ("asin(sqrt(1 - n_letters / word_chars))", 0.08),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.20),
    ("asin(sqrt(n_repeat_words / n_words))", 0.20),
)


@dataclass(frozen=True)
class QualitySettings:
    """Fixed thresholds and outlier detection settings.

    Attributes:
        false_alarm_rate: Probability of rejecting a document from a normally distributed stratum.
        min_stratum: Minimum number of documents in a group that pass the fixed thresholds. Smaller
            groups fall back to their language across all sources, then to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarm_rate: float = 1e-6
    min_stratum: int = 50
    concentration: ConcentrationSettings = ConcentrationSettings()


def evaluate_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    passthrough_columns: Sequence[str] = ("doc_id",),
    group_columns: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``passthrough_columns``, text statistics and quality verdict.

    The statistics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    occurrences of ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that duplicate an earlier
    line; and ``n_repeat_words``, the words in any eight-word window that occurs at least twice.
    ``base_failed`` is true if a fixed threshold is violated. ``distance`` is the Mahalanobis
    distance, or null if ``base_failed``. ``kept`` is true if the row passes both checks.

    Null or blank text has no words and fails. Null is a regular value in ``group_columns``.
    Duplicate rows are each counted and get the same verdict, and empty input gives an empty result.
    Other columns are ignored; a passthrough column with the name of an output column is replaced.
    """
    retained_columns = [
        name
        for name in passthrough_columns
        if name.lower() not in (*COUNT_COLUMNS, *VERDICT_COLUMNS)
    ]
    verdicts_df = _compute_verdicts(
        docs, settings, passthrough_columns, group_columns, text_column
    )
    return verdicts_df.select(
        *(col("carried")[name].alias(name) for name in retained_columns),
        *COUNT_COLUMNS,
        *VERDICT_COLUMNS,
    )


def filter_by_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    group_columns: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return (
        _compute_verdicts(docs, settings, docs.columns, group_columns, text_column)
        .filter("kept")
        .select("carried.*")
    )


def _compute_verdicts(
    docs: DataFrame,
    settings: QualitySettings,
    passthrough_columns: Sequence[str],
    group_columns: Sequence[str],
    text_column: str,
) -> DataFrame:
    # Each document's strata, ordered from its most specific group to the whole corpus.
    keys = [
        expr for name in group_columns for expr in (named(name).isNull(), named(name))
    ]
    strata = [
        xxhash64(lit(depth), *keys[: 2 * depth])
        for depth in range(len(group_columns), -1, -1)
    ]
    texts_df = docs.select(
        struct(*map(named, passthrough_columns)).alias("carried"),
        array(*strata).alias("strata"),
        coalesce(named(text_column).cast("string"), lit("")).alias("text"),
    )
    features_df = materialize(
        _compute_text_features(repartition_if_small(texts_df), settings)
    )
    feature_columns = [f"x{i}" for i in range(len(_FEATURES))]

    passing_df = features_df.filter("NOT base_failed")
    stratum_lookup_df = _choose_strata(passing_df, settings.min_stratum)
    exploded_df = passing_df.select(
        explode("strata").alias("stratum"), *feature_columns
    )
    points = materialize(
        skew_aware_lookup_join(
            exploded_df,
            stratum_lookup_df.select("stratum").distinct(),
            "stratum",
            "semi",
        )
    )
    stddev_floors = [floor for _, floor in _FEATURES]
    estimates = fit_robust_covariance(points, stddev_floors, settings.concentration)

    cutoff = chi_square_quantile(1 - settings.false_alarm_rate, len(_FEATURES))
    assigned_df = skew_aware_lookup_join(
        features_df.withColumn("own", col("strata")[0]),
        stratum_lookup_df,
        "own",
        "left",
    )
    return estimates.with_distance(assigned_df, "left").selectExpr(
        "carried",
        *COUNT_COLUMNS,
        "base_failed",
        *fields(
            kept=f"NOT base_failed AND coalesce(squared_distance <= {literal(cutoff)}, true)",
            distance="sqrt(squared_distance)",
        ),
    )


def _compute_text_features(texts_df: DataFrame, settings: QualitySettings) -> DataFrame:
    """Replace ``text`` with its counts and, if it passes the fixed thresholds, its features."""

    def count_chars_sql(char_class: str) -> str:
        return f"bigint(char_length(regexp_replace(rest, {literal(f'[^{char_class}]+')}, '')))"

    tokenized_df = texts_df.selectExpr(
        "carried",
        "strata",
        *fields(
            words=f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)",
            lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
            joined="concat_ws('', words)",
            # Most characters are lowercase letters; strip them so the other counts scan less text.
            rest=f"regexp_replace(joined, {literal('[a-z]+')}, '')",
        ),
    )
    counts_df = tokenized_df.selectExpr(
        "carried",
        "strata",
        *fields(
            n_words="bigint(size(words))",
            n_distinct_words="size(array_distinct(words))",
            word_chars="bigint(char_length(joined))",
            n_symbols=count_chars_sql("#*$%&|<>"),
            n_capitals=count_chars_sql(r"\p{Lu}"),
            n_letters="word_chars - char_length(rest) + "
            + count_chars_sql(r"\p{L}\p{M}"),
            n_lines="size(lines)",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=_count_repeated_words_sql("words"),
        ),
    )
    too_repetitive = f"100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    feature_exprs = {
        f"x{i}": f"if(base_failed, NULL, {sql})" for i, (sql, _) in enumerate(_FEATURES)
    }
    return counts_df.selectExpr(
        "carried",
        "strata",
        *COUNT_COLUMNS,
        *fields(
            base_failed=f"n_words < {settings.min_words} OR {too_repetitive}",
            **feature_exprs,
        ),
    )


def _count_repeated_words_sql(words: str) -> str:
    """Build SQL that counts the ``words`` covered by repeated n-grams, in O(n log n).

    Comparing n-gram hashes rules out most texts. Only the rest have their n-grams sorted and
    compared exactly.
    """

    def bind_variable(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    ngram_size = REPEAT_WINDOW
    positions = f"sequence(0, size({words}) - {ngram_size})"
    # Index each word explicitly: inside a lambda, ``slice`` copies the whole array for each n-gram.
    ngram = ", ".join(f"{words}[at + {offset}]" for offset in range(ngram_size))
    distinct_count = (
        f"size(array_distinct(transform({positions}, at -> xxhash64({ngram}))))"
    )
    ngram_struct = f"struct(concat_ws(' ', {ngram}) AS run, at AS at)"
    sorted_ngrams = f"sort_array(transform({positions}, at -> {ngram_struct}))"
    is_duplicate = (
        "(w, i) -> w.run = get(ordered, i - 1).run OR w.run = get(ordered, i + 1).run"
    )
    duplicate_starts = bind_variable(
        "ordered",
        sorted_ngrams,
        f"sort_array(transform(filter(ordered, {is_duplicate}), w -> w.at))",
    )
    increments = (
        f"transform(starts, (at, i) -> least({ngram_size}, at - get(starts, i - 1)))"
    )
    covered_count = bind_variable(
        "starts",
        duplicate_starts,
        f"aggregate({increments}, 0L, (total, more) -> total + more)",
    )
    return (
        f"CASE WHEN size({words}) <= {ngram_size} THEN 0L"
        f" WHEN {distinct_count} = size({words}) - {ngram_size - 1} THEN 0L ELSE {covered_count} END"
    )


def _choose_strata(passing_df: DataFrame, min_stratum: int) -> DataFrame:
    """Map each group (``own``) to its most specific ``stratum`` that has enough documents."""
    group_counts_df = passing_df.groupBy("strata").count()
    hierarchy_df = materialize(
        group_counts_df.selectExpr(
            "count",
            *fields(own="strata[0]", depths="size(strata)"),
            "posexplode(strata) AS (up, stratum)",
        )
    )
    stratum_sizes_df = hierarchy_df.groupBy("stratum").agg(
        F.sum("count").alias("documents")
    )
    eligible_df = skew_aware_lookup_join(
        hierarchy_df, stratum_sizes_df, "stratum"
    ).filter(f"documents >= {min_stratum} OR up = depths - 1")
    return materialize(
        eligible_df.groupBy("own").agg(min_by("stratum", "up").alias("stratum"))
    )
