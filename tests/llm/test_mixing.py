"""Tests for source mixing: target allocation, sampling distributions and block contents."""

from collections import Counter

import numpy as np
import pytest

from stallwatch.llm.mix_schedule import MixSchedule, permute, allocate_targets
from stallwatch.llm.mixing import MixSettings, mix_sources
from stallwatch.llm.queries import repeating_weights
from tests.llm import corpora

SMALL_MIX_SETTINGS = MixSettings(block_tokens=64, shard_blocks=50)


def words(text):
    return (text or "").encode().split()


def test_redistributes_shortfall_from_capped_sources():
    assert allocate_targets([10, 100, 890], [5, 2, 1], 1000, 3).tolist() == [
        30,
        300,
        670,
    ]
    assert allocate_targets([0, 50, 50], [5, 3, 1], 100, 3).tolist() == [0, 75, 25]
    assert allocate_targets([10, 90], [1, 0], 100, 3).tolist() == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2**40)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    quotas = np.array([50_000, 20_000, 0, 10_037])
    schedule = MixSchedule(quotas, quotas, block_tokens=1, shard_blocks=80, seed=3)
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)), strict=True)
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert set(counts[:-1].sum(axis=1)) == {80}
    proportions = quotas / quotas.sum()
    assert counts[:-1].var(axis=0) == pytest.approx(
        80 * proportions * (1 - proportions), rel=0.15
    )


def test_mix_meets_targets_with_edge_case_rows_and_is_deterministic(
    spark, no_broadcasts
):
    rows = corpora.make_clean_documents(200) + corpora.make_edge_case_documents()
    docs_df = corpora.documents(spark, rows)
    mix = mix_sources(docs_df, repeating_weights, SMALL_MIX_SETTINGS)
    usage = mix.usage().collect()

    assert Counter((r.doc_id, r.size) for r in usage) == Counter(
        (r[0], len(words(r[1]))) for r in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    sources = ["Zines", "books", "crawl", "é", None]
    sizes = [
        sum(len(words(row[1])) for row in rows if row[3] == source)
        for source in sources
    ]
    targets = allocate_targets(sizes, [5, 2, 1, 5, 2], sum(sizes), 3)
    sampled = mix.documents()
    assert sampled.columns == docs_df.columns
    sampled = sampled.collect()
    for source, size, target in zip(sources, sizes, targets, strict=True):
        source_usage = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_usage} == {
            (size, target)
        }
        assert sum(row.taken for row in source_usage) == round(target)
        assert sum(
            len(words(row.text)) for row in sampled if row.source == source
        ) == round(target)

    rerun = mix_sources(
        corpora.documents(spark, rows[::-1]).repartition(3),
        repeating_weights,
        SMALL_MIX_SETTINGS,
    )
    assert Counter(rerun.usage().collect()) == Counter(usage)


def test_blocks_are_full_and_contain_each_token_once_per_epoch(spark):
    rows = [row for row in corpora.make_clean_documents(60) if row[3] != "Zines"]
    book_word_counts = Counter(
        word.decode() for row in rows if row[3] == "books" for word in words(row[1])
    )
    settings = MixSettings(share=10, max_epochs=2, block_tokens=64, shard_blocks=20)
    mix = mix_sources(corpora.documents(spark, rows), {"books": 1}, settings)

    blocks = sorted(mix.blocks().collect())

    assert [row[:2] for row in blocks] == [divmod(i, 20) for i in range(len(blocks))]
    assert (
        Counter(token for row in blocks for token in row.tokens)
        == book_word_counts + book_word_counts
    )
    assert sum(len(row.tokens) != 64 for row in blocks) <= 2
    expected_rows = [row for row in rows if row[3] == "books"] * 2
    assert sorted(row[:4] for row in mix.documents().collect()) == sorted(expected_rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_input_without_tokens_returns_empty_mix(spark, rows):
    mix = mix_sources(corpora.documents(spark, rows), repeating_weights)
    assert mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.documents().isEmpty()


def test_rejects_too_many_sources(spark):
    docs_df = corpora.documents(spark, corpora.make_clean_documents(20))
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs_df, repeating_weights, MixSettings(max_sources=2))
