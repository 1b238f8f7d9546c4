"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.lookups import lookup_join
from swipewatch.sources.workspace import materialise_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edges (``left``, ``right``) to ``root``, its component's smallest node.

    Large-star and small-star steps alternate until each component is a star around its smallest node
    (Kiveris et al., 2014), which converges quickly even for long chains. Neighbours are only aggregated to
    their minimum, so a high-degree node cannot overload a task. Each iteration is materialised to Parquet.
    """
    edges = input_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialise_to_parquet(edges.filter(F.col("node") > F.col("root")))
    while not _is_star_forest(edges):
        edges = materialise_to_parquet(
            _small_star(materialise_to_parquet(_large_star(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).unionAll(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("points").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise_to_parquet(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root", "node").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", "root", "inner")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a spanning forest that connects each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
