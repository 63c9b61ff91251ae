"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tillhouse.operators.frames import explode_variants
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    Large-star and small-star steps alternate (Kiveris et al. 2014). The edge count never grows, and
    a chain of n nodes takes about log n iterations. Each step is a min with map-side aggregation
    and a join that Spark can split on skew, so a node may have any number of neighbours.
    Every iteration is materialized. The minimum node of a component has no output row.
    """
    edges = scratch.save(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    return edges


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to its smallest reachable node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = explode_variants(
        [{"end": col("node"), "up": True}, {"end": col("root"), "up": False}]
    )
    violates_star = (bool_or("up") & (count("*") > 1)).alias("tangled")
    return (
        edges.select(endpoints)
        .groupBy("end")
        .agg(violates_star)
        .filter("tangled")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = lookup(edges, _find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()
