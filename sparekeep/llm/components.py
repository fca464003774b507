"""Connected components of a similarity graph, with local contraction before any global pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.components import connected_components
from sparekeep.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` of the integer edges `(left, right)` to a representative node, `component`.

    Each task contracts a block of edges into one star graph per local component. If there are
    multiple blocks, their stars are then merged by distributed contraction.
    """
    num_blocks = edges.count() // edges_per_task + 1
    star_edges = (
        edges.select(
            "left",
            "right",
            F.pmod(F.xxhash64("left", "right"), num_blocks).alias("block"),
        )
        .groupBy("block")
        .applyInArrow(_contract_to_stars, "left long, right long")
    )
    if num_blocks > 1:
        return connected_components(star_edges)
    return materialize(star_edges.toDF("node", "component"))


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Run union-find, linking each edge's larger root to its smaller root until convergence."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while True:
        min_roots, max_roots = np.sort(roots[endpoints].reshape(2, -1), axis=0)
        if np.array_equal(min_roots, max_roots):
            return pa.table({"left": nodes, "right": nodes[roots]})
        np.minimum.at(roots, max_roots, min_roots)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
