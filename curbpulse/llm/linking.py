"""Cluster near-duplicate pairs into connected components.

Most components are small and have many redundant edges, so each task first contracts its edges to
one per node, pointing to the minimum node of its local component. The global iterations, which
cost several shuffles each, then only need to merge components across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbpulse.graphs.components import connected_components
from curbpulse.llm.texts import ship_library
from curbpulse.storage import stored

_EDGE_BATCH_SIZE = 2_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the minimum node connected to it.

    ``edges`` has 64-bit integer columns ``source`` and ``target``. Edges are contracted within each
    partition, then merged by the same distributed algorithm regardless of input size.
    """
    ship_library(edges.sparkSession)
    return connected_components(stored(edges.mapInArrow(_contract_edges, edges.schema)))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each ``left``/``right`` pair in a union-find forest and return the updated roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
    roots = nodes[union_roots(np.arange(len(nodes)), *endpoints)]
    return pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)
