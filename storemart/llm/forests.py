"""Connected components of a graph with integer node ids, given as edges from `high` to `low`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storemart.operators.components import as_stars
from storemart.session import materialize

EDGE_SCHEMA = "high long, low long"
EDGES_PER_TASK = 2**20


def find_local_components(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Find components in memory and return an edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(src))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return pa.table({"high": nodes[is_non_root], "low": nodes[root[is_non_root]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        table = pa.Table.from_batches(edge_batches)
        yield from find_local_components(
            table["high"].to_numpy(), table["low"].to_numpy()
        ).to_batches()


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return an edge from each node to the smallest node in its connected component.

    Edges are first contracted within each partition to reduce the number of shuffle rounds. Even small inputs are
    repartitioned across all cores, so components are merged the same way at every scale.
    """
    materialized_df = materialize(edges)
    n_partitions = max(
        materialized_df.count() // edges_per_task + 1,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    return as_stars(
        materialized_df.repartition(n_partitions).mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
    )
