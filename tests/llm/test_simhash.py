"""Test SimHash fingerprints, thresholds, edges and connected components against brute force."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.components import connected_components, with_root
from stallwatch.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    plan_search,
)
from stallwatch.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm import corpora


def brute_force_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(bool(words), len(words) - 2))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_nodes_df(spark, fingerprints):
    return create_local_dataframe(
        spark, np.array(fingerprints, np.uint64).view(np.int64)[:, None], "node bigint"
    )


def generate_clustered_fingerprints(count):
    """Generate random walks that flip 1-4 bits per step, leaving the low 24 bits mostly zero."""
    rng, fingerprints = Random(5), []
    for _ in range(count):
        extend_walk = fingerprints and rng.random() < 0.7
        base = rng.choice(fingerprints) if extend_walk else rng.getrandbits(40) << 24
        bit_positions = range(64) if rng.random() < 0.1 else range(24, 64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4)))
        )
    return fingerprints


@pytest.fixture(scope="module")
def corpus():
    rng = Random(6)
    rows = corpora.make_clean_documents(40) + corpora.make_edge_case_documents()
    words = corpora.generate_text(rng, 900).split()
    for doc_id in range(100, 160):
        words[rng.randrange(len(words))] = "Changed"
        rows.append((doc_id, "\t".join(words), None, None))
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    groups = corpora.brute_force_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert len(set(groups)) < len(set(fingerprints)) < len(rows)
    return rows, fingerprints, groups


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows, fingerprints, groups = corpus
    ids = [row[0] for row in rows]
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", corpora.min_non_null_id(ids, group))
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups, strict=True)
    )
    assert (
        Counter(group_near_duplicates(corpora.documents(spark, rows)).collect())
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = corpora.documents(spark, rows)
    ids = [row[0] for row in rows]
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        corpora.min_non_null_id(ids, g) for g in set(groups)
    )
    assert {row[:4] for row in deduplicated} <= set(rows)


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_tiling_skewed_buckets_preserves_components(spark, no_broadcasts, distance):
    fingerprints = generate_clustered_fingerprints(900)
    nodes_df = make_nodes_df(spark, fingerprints)
    root_by_node = dict(
        with_root(
            nodes_df, find_hamming_edges(nodes_df, distance, tile_codes=4)
        ).collect()
    )
    actual_roots = [root_by_node[node] for [node] in nodes_df.collect()]
    groups = corpora.brute_force_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )
    assert (
        len(set(actual_roots))
        == len(set(groups))
        == len(set(zip(actual_roots, groups, strict=True)))
    )


def test_search_plan_skips_skewed_bit_partition_and_widens_another_probe(spark):
    fingerprints = np.unique(
        np.random.default_rng(7).integers(2**42, size=5000, dtype=np.uint64) << 22
    )
    thresholds = plan_search(
        make_nodes_df(spark, fingerprints), len(fingerprints), 2
    ).thresholds(fingerprints)
    assert {tuple(sorted(allocation)) for allocation in thresholds.T.tolist()} == {
        (-1, 0, 1)
    }


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(8).random((3, 50, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for i, actual in enumerate(allocate_thresholds(list(costs)).T.tolist()):
        total_costs = [
            sum(costs[p, i, t] for p, t in enumerate(allocation) if t >= 0)
            for allocation in valid_allocations
        ]
        assert tuple(actual) == valid_allocations[np.argmin(total_costs)]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(9)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    groups = group_correlated_bits(bits.T.astype(float) @ bits / len(bits), 4)
    assert sorted(tuple(set(group % 4)) for group in groups) == [(0,), (1,), (2,), (3,)]


def test_components_converge_on_chains_and_stars_with_small_arrow_batches(
    spark, configure, no_broadcasts
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    chain = Random(10).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, 5000) for leaf in range(1000, 1300)),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, edges[0], (9, 9)], "node bigint, root bigint"
    )
    expected = [(node, -200) for node in range(-199, 200)]
    expected += [(node, 1000) for node in (*range(1001, 1300), 5000)]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(corpora.documents(spark, [])).isEmpty()
