"""Distributed connected components, used to cluster near-duplicates.

Iterations alternate the large-star and small-star steps of Kiveris et al. ("Connected components in
MapReduce and beyond", 2014). The small-star step is extended to merge all edges in a batch rather
than those of a single node, so typical duplicate clusters converge in one or two iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from stallwatch.cluster.workspace import materialize, materialize_with_metrics
from stallwatch.functions import fields, measures
from stallwatch.operators.joins import skew_aware_lookup_join

EDGE_SCHEMA = "node bigint, root bigint"


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges ``left[i]``-``right[i]`` and the root of each.

    A node's root is the smallest node in its connected component.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one edge from each non-root node to its root, preserving connectivity."""
    nodes, roots = find_local_roots(left, right)
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` holds undirected edges in the 64-bit columns ``node`` and ``root``. Every iteration is
    materialized, so losing an executor costs at most one iteration.
    """
    star_edges = _run_small_star(edges)
    while True:
        symmetric_edges = star_edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        neighbour_stats = symmetric_edges.groupBy("node").agg(
            *measures(least="min(other)", degree="count(*)")
        )
        # At convergence the graph is a star forest: any node with a smaller neighbour has degree 1.
        unconverged_nodes, metrics = materialize_with_metrics(
            neighbour_stats.filter("least < node AND degree > 1").selectExpr(
                "node AS root", "least"
            ),
            nodes="count(*)",
        )
        if not metrics["nodes"]:
            return star_edges
        joined_edges = skew_aware_lookup_join(
            star_edges, unconverged_nodes, "root", "left"
        )
        star_edges = _run_small_star(
            joined_edges.selectExpr("node", *fields(root="coalesce(least, root)"))
        )


def with_root(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. Many rows may share the same node."""
    joined_df = skew_aware_lookup_join(df, connected_components(edges), "node", "left")
    return joined_df.withColumn("root", coalesce("root", "node"))


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id among the rows that share a ``root``."""
    materialized_df = materialize(df)
    component_ids = materialized_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return skew_aware_lookup_join(materialized_df, component_ids, "root")


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step. A map-side merge keeps high-degree nodes from causing skew."""
    combined_edges = edges.select("node", "root").mapInArrow(
        _merge_batches, EDGE_SCHEMA
    )
    partitioned_edges = combined_edges.repartition("node").sortWithinPartitions("node")
    return materialize(partitioned_edges.mapInArrow(_merge_batches, EDGE_SCHEMA))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges to stars.

    The last node's edge is carried over because the next batch may have more edges for that node.
    """
    carryover = []
    for batch in batches:
        endpoints = (
            np.concatenate([part[column] for part in (*carryover, batch)])
            for column in (0, 1)
        )
        merged = build_spanning_edges(*endpoints)
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover
