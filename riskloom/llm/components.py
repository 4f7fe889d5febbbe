"""Connected components by star contraction (Kiveris et al. 2014).

An edge points from a ``node`` to a smaller ``parent``. Each iteration partitions the edges by node and replaces
the connected edges within each batch with stars; then every node jumps to its parent's smallest parent. The edge
count never grows, and edges are never partitioned by parent, so a giant component does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, lookup_join
from riskloom.functions.sql import explode_rows
from riskloom.llm.batches import rebatch_by_key
from riskloom.workspace import checkpoint

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Roots have no row of their own.

    `edges` must be the output of `to_star_edges`, for any number of batches.
    """
    endpoints_sql = explode_rows(
        [
            {"node": "node", "parent": "parent"},
            {"node": "parent", "parent": "bigint(NULL)"},
        ]
    )
    agg_exprs = {
        "smallest": "min(parent)",
        "unsettled": "bool_or(parent IS NULL) OR min(parent) < max(parent)",
    }
    while True:
        edges = checkpoint(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_stars, EDGE_SCHEMA)
        )
        nodes = aggregate(edges.selectExpr(endpoints_sql), ["node"], agg_exprs)
        updates = checkpoint(
            nodes.filter("unsettled AND smallest IS NOT NULL").selectExpr(
                "node AS parent", "smallest"
            )
        )
        if not updates.count():
            return edges.selectExpr("node", "parent AS root").distinct()
        edges = lookup_join(edges, updates, ["parent"], ["node"]).selectExpr(
            "node", "nvl(smallest, parent) AS parent"
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component. Runs on executors."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots < np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[roots[children]]})


def _merge_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        to_star_edges(nodes, parents) for nodes, parents in rebatch_by_key(batches, 1)
    )
