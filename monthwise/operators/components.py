"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.joins import lookup
from monthwise.runtime.folders import materialize


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, for indices below ``n_nodes``."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        edge_roots = root[left[unmerged]], root[right[unmerged]]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _label_local_components(edges: pa.Table) -> pa.Table:
    """Label each node with the lowest-hash node in its component, using only the given edges."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["a_draw"].to_numpy(), edges["b_draw"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    left, right = np.split(np.argsort(hash_order)[codes], 2)
    leaders = hash_order[_find_component_roots(len(hashes), left, right)]
    nodes = endpoints.dictionary
    return pa.table(
        {
            "node": nodes.take(hash_order),
            "leader": nodes.take(leaders),
            "draw": hashes[leaders],
        }
    )


def _label_components_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield from _label_local_components(
                pa.Table.from_batches(chunk)
            ).to_batches()
            chunk = []
    if chunk:
        yield from _label_local_components(pa.Table.from_batches(chunk)).to_batches()


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an ``a``-``b`` edge to another node.

    ``component`` is an arbitrary member of the component. In each iteration, every chunk of edges
    picks a leader for each of its local components. A node that appears in several chunks connects
    its leaders, and those edges form the next, smaller graph. Leaders are chosen by a hash that is
    reseeded every iteration, so chains shrink by a constant factor regardless of node order. A
    high-degree node produces one row per chunk, not per edge.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, draw bigint"
    leader_window = Window.partitionBy("node").orderBy("draw", "leader")
    remaining = materialize(
        edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    levels: list[DataFrame] = []
    while (n_edges := remaining.count()) or not levels:
        hash_cols = {
            f"{side}_draw": F.xxhash64(F.lit(len(levels)), side) for side in "ab"
        }
        leaders = materialize(
            # Size partitions by edge count. Spread over many partitions, the last few edges would
            # rarely be colocated and would need many more iterations.
            (remaining.distinct() if levels else remaining)
            .repartition(max(1, math.ceil(n_edges / chunk_edges)))
            .withColumns(hash_cols)
            .mapInArrow(
                partial(_label_components_in_chunks, chunk_edges=chunk_edges), schema
            )
            .select(
                "node",
                "leader",
                F.first("leader").over(leader_window).alias("component"),
                (F.row_number().over(leader_window) == 1).alias("is_first"),
            )
        )
        levels.append(leaders.filter("is_first").select("node", "component"))
        remaining = leaders.filter(F.col("leader") != F.col("component")).select(
            F.col("leader").alias("a"), F.col("component").alias("b")
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = lookup(
            level, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = materialize(
            merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels
