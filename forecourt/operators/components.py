"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

# A contracted graph with at most this many edges (16 bytes each) is solved in a single task.
SMALL_GRAPH_EDGES = 200_000


def build_star_edges(
    links: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) connecting each node to the smallest node with the same values for `keys`."""
    hubs = links.groupBy(*keys).agg(
        F.min(node_column).alias("a"), F.max(node_column).alias("last")
    )
    spokes = lookup(links, hubs.filter(col("a") < col("last")), keys, "inner")
    return spokes.select("a", col(node_column).alias("b"))


def connected_components(
    nodes: DataFrame, edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Label each `node` with its `component` (the smallest node id in it) and the component's `size`.

    `edges` has 64-bit node ids in `a` and `b`. Each iteration merges every node into its lowest-hashing neighbour,
    which shrinks the graph by a constant factor regardless of topology, so long chains need only O(log n) iterations.
    """
    contractions = []
    edges = _simplify_edges(edges)
    while not contractions or edges.count() > small_graph_edges:
        contractions.append(
            materialize(_merge_into_neighbours(edges, seed=len(contractions)))
        )
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )

    roots = _find_small_graph_roots(edges)
    for contraction in reversed(contractions):
        roots = _relabel_nodes(contraction, "target", roots)
    roots = materialize(roots)

    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return nodes.join(lookup(roots, components, ["target"]), "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") < col("b")).distinct())


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `target` with the lowest hash among itself and its neighbours."""
    min_hash_node = when(
        xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", xxhash64("target", lit(seed))).alias("target")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target in `mapping`, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("node").alias(column), col("target").alias("_target"))
    return (
        lookup(df, targets, [column])
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )


def _find_small_graph_roots(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        parent = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "target": nodes[parent]})

    return edges.coalesce(1).mapInArrow(find_roots, "node bigint, target bigint")
