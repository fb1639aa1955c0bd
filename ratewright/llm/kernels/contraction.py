"""Local connected components over the edges within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ratewright.llm.kernels.ragged import splitmix64

LINKS_PER_BATCH = 1_000_000


def contract(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Contract edges (source, target, least) into star graphs (node, root, least).

    Edges are processed in chunks of bounded size. Each component's root is the node with the
    lowest hash under ``seed``, and its ``least`` is the minimum ``least`` over its edges.
    """
    buffered_batches, n_buffered_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= LINKS_PER_BATCH:
            yield _contract_to_stars(pa.Table.from_batches(buffered_batches), seed)
            buffered_batches, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield _contract_to_stars(pa.Table.from_batches(buffered_batches), seed)


def _contract_to_stars(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["source"], edges["target"]])
    hashes = splitmix64(splitmix64(endpoints) + np.uint64(seed))
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    pairs = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        pairs = roots[pairs]
    component_min = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(
        component_min, roots[node_indices[: len(edges)]], np.asarray(edges["least"])
    )
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "least": component_min[roots]}
    )
