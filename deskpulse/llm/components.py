"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from deskpulse.operators.joins import salted_join
from deskpulse.sources.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_SHARD = 500_000


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest: one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(
    edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map each non-root node to the smallest node in its component.

    Each iteration merges components within each edge shard, then applies pointer jumping, which halves
    long paths (based on Kiveris et al., 2014). Edges are sharded by their larger endpoint, so the root of
    a huge component doesn't become a hot key. Each iteration is materialized to survive executor loss.
    """

    def find_local_components(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(build_star_forest(shard["node"].to_numpy(), shard["root"].to_numpy())),
            ["node", "root"],
        )

    edges = materialize(edges)
    n_shards = max(1, math.ceil(edges.count() / links_per_shard))
    while True:
        sharded = edges.withColumn("shard", pmod(xxhash64("node"), lit(n_shards)))
        star_edges = materialize(
            sharded.groupBy("shard").applyInArrow(find_local_components, EDGE_SCHEMA)
        )
        if _has_converged(star_edges):
            return star_edges
        root_parents = star_edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = salted_join(star_edges, root_parents, ["root"], "left")
        edges = joined.select(
            "node", coalesce("above", "root").alias("root")
        ).distinct()


def _has_converged(star_edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a parent."""
    endpoints = star_edges.select(
        posexplode(array("root", "node")).alias("as_node", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("as_node").alias("as_node"), count("*").alias("count")
    )
    return node_stats.where("as_node = 1 AND count > 1").count() == 0
