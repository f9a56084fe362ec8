"""Tests for connected components, computed within a task and across tasks."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storemart.llm import forests
from storemart.llm.forests import (
    EDGE_SCHEMA,
    find_local_components,
    find_connected_components,
)
from storemart.operators.components import as_stars
from storemart.session import create_local_df
from tests.llm.corpora import deterministic_settings
from tests.support import rows_of


def _reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(-5, 30))))
def test_local_components_map_nodes_to_minimum_node(edges):
    components = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(
        zip(*components.to_pydict().values())
    ) == _reference_connected_components(edges)


def test_merges_chains_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(nodes[:40]), *pairwise(nodes[40:])]
    assert rows_of(
        find_connected_components(
            create_local_df(spark, edges, EDGE_SCHEMA), edges_per_task=20
        )
    ) == _reference_connected_components(edges)


def test_small_graph_is_partitioned_across_all_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def as_stars_spy(contracted_edges):
        partition_counts.append(
            contracted_edges.select(F.spark_partition_id()).distinct().count()
        )
        return as_stars(contracted_edges)

    monkeypatch.setattr(forests, "as_stars", as_stars_spy)
    edges = [(node, node - 1) for node in range(20 * num_cores) if node % 5]
    assert rows_of(
        find_connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    ) == _reference_connected_components(edges)
    assert partition_counts == [num_cores]
