"""Connected components of a sparse matrix, by randomised graph contraction.

Each node is labelled with the node that has the smallest hash among itself and its neighbours. This removes a constant
fraction of the nodes per pass, even on long chains, and each pass runs on the contracted graph from the previous one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallygrid.operators.matrices import nonzero_cells
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint_counted

MAX_REMAINING_EDGES = 1_000_000


def connected_components(matrix: DataFrame) -> DataFrame:
    """Return each index ``i`` of a non-zero cell with its ``component`` (minimum reachable index) and ``n_members``."""
    edges, n_edges = checkpoint_counted(
        nonzero_cells(matrix).select("i", "j"), columnar=True
    )
    # The final step runs in a single task, so contract the graph to at most one task's share of the original edges.
    max_edges = min(
        MAX_REMAINING_EDGES,
        n_edges // max(2, compute_task_count(matrix.sparkSession, n_edges)),
    )
    levels: list[tuple[DataFrame, int]] = []
    while not levels or n_edges > max_edges:
        levels.append(checkpoint_counted(_choose_labels(edges, seed=len(levels))))
        edges, n_edges = checkpoint_counted(
            _contract_edges(edges, *levels[-1]), columnar=True
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, label bigint"
    )
    n_labels = 2 * n_edges
    for level_labels, n_level_labels in reversed(levels):
        relabelled = lookup_join(
            level_labels, labels.toDF("label", "merged"), ["label"], "left", n_labels
        )
        labels = relabelled.selectExpr("node", "coalesce(merged, label) AS label")
        n_labels = n_level_labels
    labels, n_labels = checkpoint_counted(labels)

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("n_members")
    )
    members = lookup_join(labels, components, ["label"], max_rows=n_labels)
    return members.selectExpr("node AS i", "component", "n_members")


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the node that has the smallest hash among itself and its neighbours."""
    neighbours = edges.selectExpr("stack(2, i, j, j, i) AS (node, other)")
    min_neighbour = f"min_by(other, xxhash64({seed}, other))"
    label = f"IF(xxhash64({seed}, {min_neighbour}) < xxhash64({seed}, node), {min_neighbour}, node) AS label"
    return neighbours.groupBy("node").agg(expr(label))


def _contract_edges(edges: DataFrame, labels: DataFrame, n_labels: int) -> DataFrame:
    """Replace edge endpoints with their labels, drop self-loops and deduplicate."""
    for endpoint in ("i", "j"):
        edges = lookup_join(
            edges,
            labels.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            max_rows=n_labels,
        )
    cross_edges = edges.where("new_i != new_j")
    return cross_edges.selectExpr(
        "least(new_i, new_j) AS i", "greatest(new_i, new_j) AS j"
    ).distinct()


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of the remaining edges in memory, using union-find with pointer jumping."""
    edges = [np.column_stack([batch["i"], batch["j"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
