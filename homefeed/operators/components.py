"""Connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbours; the edges between
merged nodes form the next, smaller graph. Randomizing the node order each time removes a constant
fraction of the nodes per iteration, so even a long chain converges in O(log n) iterations
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.operators.skew import LookupTable
from homefeed.storage.scratch import iteration_scratch_scope, stage_with_count


def _relabel(df: DataFrame, column: str, labels: LookupTable) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = labels.join(df.withColumn("_node", F.col(column)), "left")
    return labelled.withColumn(column, F.coalesce("_label", "_node")).drop(
        "_node", "_label"
    )


def _label_by_min_neighbour(edges: DataFrame, iteration: int) -> LookupTable:
    """Label each node with the minimum of itself and its neighbours, in this iteration's order."""
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (_node, neighbour)"
    )
    random_order = F.struct(F.xxhash64(F.lit(iteration), "neighbour"), "neighbour")
    # The first iteration orders by node ID, which immediately collapses a star centred on its minimum node.
    min_neighbour = (
        F.min_by("neighbour", random_order) if iteration else F.min("neighbour")
    )
    return LookupTable(
        adjacency.groupBy("_node").agg(min_neighbour.alias("_label")), ["_node"]
    )


def merge_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each node ID in a materialized table's ``column`` with its component ID.

    ``edges`` has two columns of node IDs. The component ID is the ID of one of its nodes. No task
    holds a node's full adjacency list, so even a hub with a third of all edges is not a bottleneck.
    """
    edges = edges.toDF("a", "b")
    label_maps: list[LookupTable] = []
    with iteration_scratch_scope(edges.sparkSession) as scratch:
        for iteration in count():
            canonical_edges = edges.where("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges, edge_count = stage_with_count(canonical_edges.distinct())
            if not edge_count:
                break
            with scratch.lasting():
                label_maps.append(_label_by_min_neighbour(edges, iteration))
            edges = _relabel(_relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])
            scratch.begin()
    if not label_maps:
        return df

    # Compose the label maps from the smallest graph to the largest, so the table is joined only once.
    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        composed = _relabel(
            previous_labels.table.toDF("node", "label"), "label", labels
        )
        labels = LookupTable(composed.toDF("_node", "_label"), ["_node"])
    return _relabel(df, column, labels)
