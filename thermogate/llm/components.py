"""Connected components, computed in memory within a task and with Spark across the full graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup
from thermogate.llm.tasks import map_batches
from thermogate.sources.storage import PersistFn

EDGES_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})


def find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edge endpoints ``left`` and ``right`` index ``nodes``."""
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return unique_nodes[roots[ranks]]


def _contract_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Replace a partition's edges with star graphs that link each node directly to its local root."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, inverse = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = find_component_roots(nodes, *inverse.reshape(2, -1))
        yield nodes[nodes != roots], roots[nodes != roots]


def connected_components(edges: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge must satisfy ``parent <= node``. Every iteration contracts the edges within each partition
    and then applies pointer jumping, converging in a logarithmic number of iterations. Edges are
    partitioned by ``node`` so that the centre of a large star does not become a hot key.
    """
    edges = edges.select("node", "parent").filter("node != parent")
    while True:
        forest = persist(
            map_batches(edges.repartition("node"), _contract_edges, EDGES_SCHEMA)
        )
        ends = forest.selectExpr(
            "inline(array(struct(node, parent), struct(parent AS node, bigint(NULL) AS parent)))"
        )
        nodes = ends.groupBy("node").agg(
            F.min("parent").alias("root"),
            F.expr("min(parent) = max(parent) AND count(parent) = count(*)").alias(
                "settled"
            ),
        )
        nodes = persist(nodes.filter("root IS NOT NULL"))
        if nodes.filter("NOT settled").isEmpty():
            return nodes.select("node", "root")
        joined = lookup(
            forest,
            nodes.selectExpr("node AS parent", "root"),
            ["parent"],
            "left",
            spread_by=["node"],
        )
        edges = joined.selectExpr("node", "coalesce(root, parent) AS parent")
