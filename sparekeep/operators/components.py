"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.frames import explode_records
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the `(left, right)` edges with its `component`, labelled by a member node.

    Each iteration merges every node into a nearby node with a low pseudo-random rank. This collapses
    a star in one step and shortens a chain by more than half, so the number of iterations is
    logarithmic and no task ever holds a whole component.
    """
    edges = materialize(edges.select("left", "right"))
    mappings: list[DataFrame] = []
    while True:
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            mapping, final_labels, "component", spread_by="node"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return materialize(labels) if mappings else labels


def with_component_totals(
    nodes: DataFrame, node_col: str, *aggregates: Column
) -> DataFrame:
    """Add per-`component` aggregates to each node, using a join that tolerates skewed components."""
    totals = nodes.groupBy("component").agg(*aggregates)
    return lookup_join(
        nodes, totals, "component", spread_by=node_col, how="inner"
    ).drop("component")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `(node, neighbour)`, keeping its other columns."""
    left, right = F.col("left"), F.col("right")
    endpoints = explode_records(
        {"node": left, "neighbour": right}, {"node": right, "neighbour": left}
    )
    return edges.select("*", endpoints).drop("left", "right")


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's own if it ranks lower."""

    def rank(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    min_neighbours = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min_by("neighbour", rank("neighbour")))
    )
    two_hops = lookup_join(
        min_neighbours.toDF("node", "near"),
        min_neighbours.toDF("near", "far"),
        "near",
        spread_by="node",
    )
    component = F.when(rank("far") < rank("near"), F.col("far")).otherwise(
        F.col("near")
    )
    return two_hops.select("node", component.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, dropping self-loops and duplicate edges."""
    edges = lookup_join(edges, mapping.toDF("left", "one"), "left", spread_by="right")
    edges = lookup_join(
        edges, mapping.toDF("right", "other"), "right", spread_by="left"
    )
    return (
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )
