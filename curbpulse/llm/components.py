"""Connected components, computed in memory for small graphs and in Spark for large ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.workspace import materialize


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges ``(src, dst)``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    return materialize(oriented.filter(F.col("node") != F.col("root")).distinct())


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration shortcuts the edge from a node to its parent (its smallest neighbour) to point at the grandparent,
    and moves all other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows
    and long paths halve in length. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    edges = _orient_edges(input_edges)
    while True:
        endpoints = edges.withColumn("up", F.lit(1)).union(
            edges.select("root", "root", F.lit(0))
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("root").alias("least"),
                ((F.max("up") == 1) & (F.count("*") > 1)).alias("unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return edges
        src_parents = nodes.select("node", F.col("least").alias("own"))
        dst_parents = nodes.select(
            F.col("node").alias("root"), F.col("least").alias("onward")
        )
        new_src = F.when(F.col("root") == F.col("own"), F.col("node")).otherwise(
            F.col("own")
        )
        edges = _orient_edges(
            edges.join(src_parents, "node")
            .join(dst_parents, "root")
            .select(new_src.alias("near_end"), "onward")
        )
