"""Test similarity edges and connected components against all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.embedding_dedup import ProjectionSettings, group_similar_vectors
from tests.llm import corpora

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Return random vectors, a near-threshold cluster, a chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(11)
    centre = rng.normal(size=16)
    angles = np.arange(12)[:, None] * 0.15
    points = [
        *rng.normal(size=(200, 16)),
        *(centre + 0.035 * np.linalg.norm(centre) * rng.normal(size=(150, 16))),
        *(np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]),
        *[centre] * 150,
        1e30 * centre,
    ]
    valid_rows = [
        (i, point.astype("f4").tolist(), int(i % 7 == 0))
        for i, point in enumerate(points)
    ]
    duplicate = valid_rows[-2][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *duplicate[1:]],
        [np.nan, *duplicate[1:]],
        [np.inf, *duplicate[1:]],
    ]
    edge_case_rows = [
        (900 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ]
    edge_case_rows += [
        (950, duplicate, None),
        (951, duplicate, None),
        (952, duplicate[:3], 0),
        (953, duplicate[:3], 0),
    ]
    return [
        *valid_rows,
        *edge_case_rows,
        valid_rows[3],
        (None, duplicate, 0),
        (None, duplicate, 5),
        (4, duplicate, 6),
    ]


def brute_force_dedup(rows):
    def normalize(vector):
        point = np.array(vector or [0], float)
        return (
            point / np.linalg.norm(point)
            if np.isfinite(point).all() and point.any()
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]

    def has_edge(a, b):
        comparable = rows[a][2] is not None and rows[a][2] == rows[b][2] and a != b
        if not comparable or unit_vectors[a] is None or unit_vectors[b] is None:
            return False
        return len(unit_vectors[a]) == len(unit_vectors[b]) and bool(
            unit_vectors[a] @ unit_vectors[b] >= 0.98
        )

    for a, group in enumerate(corpora.brute_force_components(len(rows), has_edge)):
        component_id = corpora.min_non_null_id(ids, group)
        yield ids[a], sum(has_edge(a, b) for b in range(len(rows))), component_id, ids[
            a
        ] == component_id


@pytest.mark.parametrize(
    "settings", [ProjectionSettings(), ProjectionSettings(window=3, block_rows=32)]
)
def test_counts_each_edge_exactly_once(spark, rows, no_broadcasts, settings):
    vectors_df = corpora.with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA)
    )
    assert Counter(group_similar_vectors(vectors_df, settings).collect()) == Counter(
        brute_force_dedup(rows)
    )


def test_pass_count_meets_target_miss_rate_for_larger_tables():
    settings = ProjectionSettings()
    for run_bits in (4, 12, 28):
        collision_prob = (1 - np.arccos(0.98) / np.pi) ** run_bits
        assert (1 - collision_prob) ** settings.passes(run_bits) <= settings.miss_rate


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
