"""Test quality counts against pure Python and robust estimates against NumPy, on synthetic data."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm import robust_covariance
from stallwatch.llm.quality import evaluate_quality, filter_by_quality
from stallwatch.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.llm import corpora

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(2)
    passage = " ".join(f"w{i}" for i in range(15))
    texts = ["a " * count for count in (7, 8, 9, 20)]
    texts += [
        f"{passage} {' '.join(map(str, range(gap)))} {passage}" for gap in (69, 70)
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "a\n", "\n", "<é>\r\n"], [9, 3, 2, 1, 1], k=60)
        )
        for _ in range(80)
    ]
    rows = corpora.make_edge_case_documents() + [
        (i, text, "north", "crawl") for i, text in enumerate(texts)
    ]

    actual = evaluate_quality(corpora.documents(spark, rows)).collect()

    expected = Counter((row[0], *brute_force_counts(row[1] or "")) for row in rows)
    assert Counter(row[:7] for row in actual) == expected
    assert all(row.kept is False for row in actual if row.base_failed)


def test_drops_low_quality_documents_and_keeps_per_source_inliers(spark, no_broadcasts):
    rng = Random(3)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(word for word in text.split()[:12] for _ in range(6)),
        lambda text: re.sub("[a-m]", "7", text),
    ]
    clean_rows = corpora.make_clean_documents(500)
    clean_rows += [
        (600 + i, corpora.generate_text(rng, 80).upper(), "north", "telegrams")
        for i in range(60)
    ]
    clean_rows += [(700, corpora.generate_text(rng, 80), None, None)] * 2
    low_quality_rows = [
        (800 + i, corrupt(corpora.generate_text(rng, 100)), "north", source)
        for i, corrupt in enumerate(corruptions * 4)
        for source in ("crawl", f"only junk {i}")
    ]
    docs_df = corpora.documents(spark, clean_rows + low_quality_rows)

    filtered_df = filter_by_quality(docs_df)

    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(clean_rows)


def test_estimates_are_robust_to_one_third_outliers(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(robust_covariance, "_MAX_BROADCAST_ESTIMATES", 0)
    rng = np.random.default_rng(4)
    params_by_stratum = {
        1: ([0, 5], [[1, 0.8], [0.8, 1]]),
        2: ([-3, 0], [[4, -1], [-1, 0.5]]),
    }
    inliers = {
        stratum: rng.multivariate_normal(*params, 3000)
        for stratum, params in params_by_stratum.items()
    }
    outliers = rng.normal([6, 2], 0.5, (1500, 2))
    rows = [
        (stratum, *point)
        for stratum in params_by_stratum
        for point in np.vstack([inliers[stratum], outliers])
    ]
    points_df = create_local_dataframe(
        spark, rows, "stratum bigint, x0 double, x1 double"
    )

    estimates = fit_robust_covariance(points_df, floors=[1e-3, 1e-3])

    distances_pdf = estimates.with_distance(points_df).toPandas()
    for row in estimates.table.collect():
        cholesky_factor = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
        assert [row.m0, row.m1] == pytest.approx(
            inliers[row.stratum].mean(axis=0), abs=0.05
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            np.cov(inliers[row.stratum].T), rel=0.15
        )
        stratum_pdf = distances_pdf[distances_pdf["stratum"] == row.stratum]
        whitened = np.linalg.solve(
            cholesky_factor, (stratum_pdf[["x0", "x1"]] - [row.m0, row.m1]).T
        )
        assert stratum_pdf["squared_distance"].to_numpy() == pytest.approx(
            np.square(whitened).sum(axis=0)
        )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(-2 * np.log(1e-6))


@pytest.mark.parametrize("count", [0, 1])
def test_keeps_documents_when_too_few_for_outlier_detection(spark, count):
    quality_df = evaluate_quality(
        corpora.documents(spark, corpora.make_clean_documents(count))
    )
    assert [row.kept for row in quality_df.collect()] == [True] * count
