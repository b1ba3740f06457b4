"""Distributed connected components for graphs too large for a single machine.

Each iteration redirects every edge to the parent of its smaller endpoint (pointer jumping), which halves
long paths. Each task then contracts its local edges into stars. Iteration stops when the graph is a star forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.joins import salted_lookup_join
from pixelvet.runtime import pin

EDGE_SCHEMA = "node BIGINT, root BIGINT"
# Approximate maximum number of edges that a task contracts at a time.
LINKS_IN_MEMORY = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Roots have no row of their own.

    ``edges_df`` must have non-null ``node`` and ``root`` columns with ``node > root``. Duplicate edges are
    allowed. Each iteration is checkpointed to the shared directory.
    """
    while True:
        edges_df = pin(
            edges_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        joined_df = salted_lookup_join(edges_df, parents_df, ["root"], ["node"], "left")
        edges_df = joined_df.select("node", F.coalesce("parent", "root").alias("root"))


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer = [first_batch]
        num_edges = len(first_batch)
        while (
            num_edges < LINKS_IN_MEMORY and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            num_edges += len(batch)
        edges = pa.Table.from_batches(buffer)
        yield pa.record_batch(
            list(
                compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
            ),
            ["node", "root"],
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "points"
        )
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees_df.filter("points AND links > 1").count() == 0
