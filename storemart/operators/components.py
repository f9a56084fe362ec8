"""Connected components of records that are transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each step is one min aggregation and one join and never increases the edge count. The
number of steps grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.combine import explode_records
from storemart.operators.joins import skew_aware_join
from storemart.session import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_records(
            [{"node": high, "neighbour": low}, {"node": low, "neighbour": high}]
        )
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    joined_df = skew_aware_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = skew_aware_join(edges, _min_neighbours(edges, "high"), "high")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("edges"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def as_stars(edges: DataFrame) -> DataFrame:
    """Convert (`high`, `low`) edges to star graphs, each rooted at the minimum node of its component."""
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def assign_connected_components(
    records: DataFrame, links: DataFrame, id_col: str, component_col: str
) -> DataFrame:
    """Add `component_col` to `records`, holding the minimum ID in each record's connected component.

    `links` contains `id_col` and one or more match columns. Records are linked when all match columns are
    equal and non-null. Records that share a value are connected only to the minimum ID among them, so a
    placeholder shared by millions of records produces one edge per record rather than all pairs.
    """
    match_cols = [name for name in links.columns if name != id_col]
    links = links.dropna()
    min_ids = (
        links.groupBy(*match_cols)
        .agg(F.min(id_col).alias("low"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_aware_join(links, min_ids, match_cols).select(
        F.col(id_col).alias("high"), "low"
    )
    components = as_stars(edges).select(
        F.col("high").alias(id_col), F.col("low").alias(component_col)
    )
    return records.join(components, id_col, "left").withColumn(
        component_col, F.coalesce(component_col, id_col)
    )
