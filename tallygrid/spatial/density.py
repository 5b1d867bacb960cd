"""Exact DBSCAN on integer points from ``filter_valid_points``, without materializing all pairs in dense regions.

Space is divided into a grid of boxes small enough that all points in a box are neighbours. If a box has enough
points, they are therefore all core points, and the core points of a box always belong to one cluster. The remaining
comparisons are between adjacent boxes, and each box has a bounded number of those, however many points they contain.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    sqrt,
    struct,
)

from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.tiles import tiled_join
from tallygrid.plans.workspace import checkpoint, checkpoint_counted
from tallygrid.solvers.components import connected_components
from tallygrid.spatial.cells import Cells
from tallygrid.spatial.kdtree import KdTree
from tallygrid.spatial.metric import squared_distances

BOXES_PER_CELL = 20_000

_LEAF_POINTS = 16
_QUERY_BATCH_SIZE = 256


def dbscan(
    points: DataFrame, dimensions: int, radius: int, min_points: int
) -> DataFrame:
    """Return each point's ``id``, ``role`` (core, border or noise) and ``cluster_id``, which is null for noise.

    A core point has at least ``min_points`` points, including itself, within ``radius``. Core points that are
    transitively connected within that distance form a cluster, identified by their smallest id. Any other point joins
    the cluster of its nearest core point within the radius, with ties broken by the smallest id.
    """
    if not 0 <= radius < 2**28:
        raise ValueError("radius must be from 0 to 2**28")
    sq_dist = expr(
        " + ".join(
            f"(coords[{k}] - other[{k}]) * (coords[{k}] - other[{k}])"
            for k in range(dimensions)
        )
    )
    within_radius = sq_dist <= radius**2
    members, boxes, n_boxes = _assign_boxes(
        points, math.isqrt(radius**2 // dimensions) + 1, sq_dist
    )
    adjacency = checkpoint(_find_adjacent_boxes(boxes, n_boxes, radius), columnar=True)

    def find_neighbours(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the ``candidates`` within the radius of each query point, whose id is in ``asker``.

        A box has few query points, but may have any number of candidates.
        """
        probes = lookup_join(
            adjacency,
            queries.selectExpr("box AS a", "id AS asker", "coords AS other"),
            ["a"],
        )
        probes = checkpoint(
            probes.selectExpr("b AS box", "asker", "other"), columnar=True
        )
        return lookup_join(candidates, probes, ["box"]).where(within_radius)

    counts = (
        find_neighbours(members.where(f"n < {min_points}"), members)
        .groupBy(col("asker").alias("id"))
        .count()
    )
    flagged = members.join(counts, "id", "left").withColumn(
        "is_core", coalesce("count", "n") >= min_points
    )
    flagged = checkpoint(
        flagged.select("id", "coords", "box", "is_core"), columnar=True
    )
    cores = flagged.where("is_core")
    non_cores = flagged.where("NOT is_core")
    cores = lookup_join(
        cores,
        _cluster_boxes(cores, adjacency, within_radius),
        ["box"],
        max_rows=n_boxes,
    )

    nearest_cluster = F.min(struct(sq_dist, "id", "cluster_id"))["cluster_id"].alias(
        "cluster_id"
    )
    borders = (
        find_neighbours(non_cores, cores)
        .groupBy("asker")
        .agg(nearest_cluster)
        .withColumnRenamed("asker", "id")
    )
    non_cores = non_cores.join(borders, "id", "left").withColumn(
        "role", expr("IF(cluster_id IS NULL, 'noise', 'border')")
    )
    return (
        cores.withColumn("role", lit("core"))
        .unionByName(non_cores)
        .select("id", "role", "cluster_id")
    )


def _assign_boxes(
    points: DataFrame, side_length: int, sq_dist: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Return the points with their ``box`` and its point count ``n``, the boxes, and the number of boxes.

    Each box is represented by its point with the smallest id and a bounding radius ``spread`` around that point.
    """
    gridded = points.selectExpr(
        "id",
        "coords",
        f"transform(coords, x -> x div {side_length} - int(x % {side_length} < 0)) AS corner",
    )
    box_stats = gridded.groupBy("corner").agg(
        F.min("id"), min_by("coords", "id"), count("*")
    )
    members = lookup_join(
        gridded,
        checkpoint(box_stats.toDF("corner", "box", "other", "n"), columnar=True),
        ["corner"],
    )
    members = checkpoint(
        members.select("id", "coords", "box", "n", sqrt(sq_dist).alias("spread")),
        columnar=True,
    )
    boxes = (
        members.groupBy("box")
        .agg(min_by("coords", "id"), ceil(F.max("spread")))
        .toDF("id", "coords", "spread")
    )
    return members.drop("spread"), *checkpoint_counted(boxes, columnar=True)


def _find_adjacent_boxes(boxes: DataFrame, n_boxes: int, radius: int) -> DataFrame:
    """Return all ordered pairs of boxes ``(a, b)`` that may contain neighbouring points, including self-pairs."""
    self_pairs = boxes.selectExpr("id AS a", "id AS b")
    if not n_boxes:
        return self_pairs
    cells = Cells.of(boxes, n_boxes, BOXES_PER_CELL)
    located = cells.locate(boxes).withColumnRenamed("cell", "home")
    replicas = cells.spread(
        located.selectExpr(
            "*", f"({radius} + 2 * spread) * ({radius} + 2 * spread) AS sq_reach"
        )
    )
    pairs = cells.gather(replicas).applyInArrow(
        lambda cell: _find_box_pairs_in_cell(cell, radius), "a bigint, b bigint"
    )
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)").union(self_pairs)


def _find_box_pairs_in_cell(cell: pa.Table, radius: int) -> pa.Table:
    """Pair each box with the nearby boxes located in this cell that have a smaller spread, breaking ties by id.

    Because only the larger box of a pair searches, twice its spread is an upper bound on their combined spread.
    """
    ids = cell["id"].to_numpy()
    coords = to_matrix(cell["coords"])
    spread = cell["spread"].to_numpy()
    local_rows = np.flatnonzero(cell["cell"].to_numpy() == cell["home"].to_numpy())
    tree = KdTree(coords[local_rows], _LEAF_POINTS)
    spread_rank = np.argsort(np.lexsort((ids, spread)))
    pairs = []
    leaf_members = local_rows[tree.member_table()]
    for queries in np.split(
        np.arange(len(ids)), range(_QUERY_BATCH_SIZE, len(ids), _QUERY_BATCH_SIZE)
    ):
        rows, leaves = tree.leaves_within(
            coords[queries], cell["sq_reach"].to_numpy()[queries].view(np.uint64)
        )
        match_idx, member_idx = np.nonzero(
            np.arange(leaf_members.shape[1]) < (tree.end - tree.start)[leaves, None]
        )
        a = queries[rows[match_idx]]
        b = leaf_members[leaves[match_idx], member_idx]
        in_range = squared_distances(coords[a], coords[b]) <= np.square(
            radius + spread[a] + spread[b]
        ).view(np.uint64)
        pairs.append(
            ids[np.array([a, b])[:, in_range & (spread_rank[b] < spread_rank[a])]]
        )
    return pa.table(list(np.hstack(pairs)), names=["a", "b"])


def _cluster_boxes(
    cores: DataFrame, adjacency: DataFrame, within_radius: Column
) -> DataFrame:
    """Return the ``cluster_id`` of every ``box`` that contains core points.

    Boxes are first linked using one representative core point each. All core points are compared only for adjacent
    boxes that are still in different components after that.
    """

    def join_endpoints(
        pairs: DataFrame, values: DataFrame, a_col: str, b_col: str
    ) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, values.toDF("a", a_col), ["a"]),
            values.toDF("b", b_col),
            ["b"],
        )

    def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
        components = connected_components(edges.toDF("i", "j").withColumn("a", lit(1)))
        joined = lookup_join(
            labels,
            checkpoint(components.selectExpr("i AS label", "component")),
            ["label"],
            "left",
        )
        return checkpoint(
            joined.selectExpr("box", "coalesce(component, label) AS label")
        )

    representatives = checkpoint(
        cores.groupBy("box").agg(F.min(struct("id", "coords")).alias("head"))
    )
    pairs = join_endpoints(
        adjacency.where("a < b"), representatives, "x", "y"
    ).selectExpr("x.*", "y.id AS to", "y.coords AS other")
    labels = merge_labels(
        representatives.selectExpr("box", "head.id AS label"),
        pairs.where(within_radius).select("id", "to"),
    )

    unmerged_pairs, n_unmerged = checkpoint_counted(
        join_endpoints(adjacency, labels, "x", "y").where("x < y")
    )
    if n_unmerged:
        queries = lookup_join(
            cores.selectExpr("box AS a", "coords AS other"),
            unmerged_pairs,
            ["a"],
            max_rows=n_unmerged,
        )
        queries = checkpoint(
            queries.selectExpr("b AS box", "other", "x", "y").distinct(), columnar=True
        )
        candidate_pairs = tiled_join(
            queries, cores.select("box", "coords").distinct(), ["box"]
        )
        labels = merge_labels(
            labels, candidate_pairs.where(within_radius).select("x", "y")
        )
    return labels.toDF("box", "cluster_id")
