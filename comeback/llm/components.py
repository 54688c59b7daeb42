"""Distributed connected components using star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import salted_join
from comeback.session import Staging

EDGE_SCHEMA = "child long, parent long"


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Map each node to the smallest node (root) of its component, given undirected (child, parent) edges.

    Roots have no row of their own. Each iteration replaces every edge's parent with its smallest grandparent, then
    contracts each partition's edges to stars. The edge count never increases, and each iteration is materialized.
    """
    oriented_edges = edges.select(
        F.greatest("child", "parent").alias("child"),
        F.least("child", "parent").alias("parent"),
    )
    forest = staging.stage(_contract_partitions(oriented_edges))
    while not _is_star_forest(forest):
        grandparents = forest.groupBy(F.col("child").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined_df = salted_join(forest, grandparents, ["parent"], ["child"], "left")
        new_parent = F.coalesce("grandparent", "parent").alias("parent")
        forest = staging.stage(
            _contract_partitions(joined_df.select("child", new_parent))
        )
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = forest.select(
        F.posexplode(F.array("child", "parent")).alias("side", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return node_degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).count() == 0


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition to stars.

    Partitioning by child avoids skew, since the centre of a large star is always the parent.
    """
    return edges.repartition("child").mapInArrow(_find_local_components, EDGE_SCHEMA)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_child = nodes[roots] != nodes
    yield pa.record_batch({"child": nodes[is_child], "parent": nodes[roots][is_child]})
