"""Exact nearest-neighbour search for all integer points, with no maximum search radius.

Space is partitioned into cells with roughly equal point counts. Each point first finds its nearest neighbour in its
own cell, and is then replicated only to the other cells within that distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint_counted
from tallygrid.spatial.cells import POINTS_PER_CELL, Cells
from tallygrid.spatial.kdtree import KdTree
from tallygrid.spatial.metric import DISTANCE_OVERFLOW, squared_distances

_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 2_048
_LEAF_BATCH_SIZE = 512

_NEIGHBOUR_SCHEMA = "id bigint, sq_dist bigint, neighbour_id bigint"
_LOCAL_NEIGHBOUR_SCHEMA = (
    f"{_NEIGHBOUR_SCHEMA}, coords array<bigint>, home bigint, sq_reach bigint"
)


def nearest_neighbours(
    points: DataFrame, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Return the nearest ``neighbour_id`` and exact ``sq_dist`` for each point from ``filter_valid_points``.

    Ties are broken by the smallest id, and both columns are null if there is only one point. Points at the same
    position are matched with each other, so the search runs on deduplicated positions.
    """
    positions = points.groupBy("coords").agg(
        F.min("id").alias("id"), (count("*") > 1).alias("is_shared")
    )
    positions, n_positions = checkpoint_counted(positions)
    if n_positions > 1:
        neighbours = _search_neighbours(positions, n_positions, cell_points)
    else:
        neighbours = positions.where("NOT is_shared").selectExpr(
            "id", "bigint(NULL) neighbour_id", "bigint(NULL) sq_dist"
        )
    return neighbours.unionByName(
        _match_duplicate_points(points, positions.where("is_shared"))
    )


def _match_duplicate_points(
    points: DataFrame, shared_positions: DataFrame
) -> DataFrame:
    """Match each point at a shared position with the smallest other id at that position."""
    duplicates = lookup_join(
        points, shared_positions.selectExpr("coords", "id AS first_id"), ["coords"]
    ).where("id != first_id")
    candidate_pairs = duplicates.selectExpr(
        "stack(2, id, first_id, first_id, id) AS (id, twin)"
    )
    return candidate_pairs.groupBy("id").agg(
        F.min("twin").alias("neighbour_id"), lit(0).cast("bigint").alias("sq_dist")
    )


def _search_neighbours(
    positions: DataFrame, n_positions: int, cell_points: int
) -> DataFrame:
    cells = Cells.of(positions, n_positions, cell_points)
    local_neighbours = cells.gather(cells.locate(positions)).applyInArrow(
        _find_local_neighbours, _LOCAL_NEIGHBOUR_SCHEMA
    )
    candidates = cells.gather(cells.spread(local_neighbours)).applyInArrow(
        _refine_cross_cell_neighbours, _NEIGHBOUR_SCHEMA
    )
    nearest = candidates.groupBy("id").agg(
        expr("min(struct(sq_dist, neighbour_id)) FILTER (WHERE sq_dist > 0) AS best")
    )
    overflow_error = "raise_error(format_string('squared distance from point %s does not fit in 64 bits', id))"
    return nearest.selectExpr(
        "id",
        "best.neighbour_id",
        f"coalesce(best.sq_dist, {overflow_error}) AS sq_dist",
    )


def _find_local_neighbours(cell: pa.Table) -> pa.Table:
    """Return each point's nearest neighbour within its own cell and its squared radius for the cross-cell search.

    Shared positions get distance 0 and are not queried. Distances are serialised as signed integers, so
    ``DISTANCE_OVERFLOW`` becomes negative.
    """
    ids = cell["id"].to_numpy()
    coords = to_matrix(cell["coords"])
    search = _Search(
        coords,
        np.where(cell["is_shared"].to_numpy(), np.uint64(0), DISTANCE_OVERFLOW),
        ids,
    )
    search.run(ids, coords)
    neighbours = {
        "id": ids,
        "sq_dist": search.sq_dist.view(np.int64),
        "neighbour_id": search.neighbour_id,
    }
    sq_radii = search.radii().view(np.int64)
    return pa.table(
        {
            **neighbours,
            "coords": cell["coords"],
            "home": cell["cell"],
            "sq_reach": sq_radii,
        }
    )


def _refine_cross_cell_neighbours(cell: pa.Table) -> pa.Table:
    """Refine the neighbours of points replicated from other cells against this cell's points, whose results pass through."""
    ids = cell["id"].to_numpy()
    coords = to_matrix(cell["coords"])
    is_local = cell["cell"].to_numpy() == cell["home"].to_numpy()
    search = _Search(
        coords,
        cell["sq_dist"].to_numpy().view(np.uint64),
        cell["neighbour_id"].to_numpy(),
    )
    search.run(ids[is_local], coords[is_local], asking=~is_local)
    neighbours = pa.table(
        {
            "id": ids,
            "sq_dist": search.sq_dist.view(np.int64),
            "neighbour_id": search.neighbour_id,
        }
    )
    return neighbours.filter(search.sq_dist > 0)


class _Search:
    """Search state holding the nearest neighbour found so far for each query position."""

    def __init__(
        self, queries: np.ndarray, sq_dist: np.ndarray, neighbour_id: np.ndarray
    ):
        self.queries = queries
        self.sq_dist = sq_dist.copy()
        self.neighbour_id = neighbour_id.copy()

    def radii(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the squared search radius within which any better neighbour must lie."""
        return np.minimum(self.sq_dist[indices], DISTANCE_OVERFLOW - np.uint64(1))

    def run(
        self, ids: np.ndarray, coords: np.ndarray, asking: np.ndarray | bool = True
    ) -> None:
        """Search the given positions to update the neighbours of the queries selected by the ``asking`` mask.

        The leaf containing a query provides an initial distance bound, and only leaves within that bound are searched.
        """
        id_order = np.argsort(ids)
        tree = KdTree(coords[id_order], _LEAF_SIZE)
        members = id_order[tree.member_table()]
        leaf_ids = ids[members]
        leaf_coords = np.ascontiguousarray(coords[members].transpose(0, 2, 1))

        active_queries = np.flatnonzero(asking & (self.sq_dist > 0))
        initial_nodes = tree.descend(self.queries[active_queries], min_points=2)
        for batch in np.array_split(
            np.argsort(tree.start[initial_nodes]),
            len(initial_nodes) // _QUERY_BATCH_SIZE + 1,
        ):
            queries = active_queries[batch]
            batch_nodes = initial_nodes[batch]
            self._search_leaves(queries, batch_nodes, leaf_ids, leaf_coords)
            matched, leaves = tree.leaves_within(
                self.queries[queries], self.radii(queries)
            )
            is_unvisited = leaves != batch_nodes[matched]
            self._search_leaves(
                queries[matched[is_unvisited]],
                leaves[is_unvisited],
                leaf_ids,
                leaf_coords,
            )

    def _search_leaves(
        self,
        queries: np.ndarray,
        leaves: np.ndarray,
        ids: np.ndarray,
        coords: np.ndarray,
    ) -> None:
        """Update each query if its leaf has a better neighbour. Leaves are sorted by id, so ties go to the smallest id."""
        for start in range(0, len(leaves), _LEAF_BATCH_SIZE):
            query = queries[start : start + _LEAF_BATCH_SIZE]
            leaf = leaves[start : start + _LEAF_BATCH_SIZE]
            distances = squared_distances(
                coords.take(leaf, axis=0), self.queries[query, :, None]
            )
            distances[distances == 0] = DISTANCE_OVERFLOW
            self._offer(
                query, distances.min(axis=1), ids[leaf, distances.argmin(axis=1)]
            )

    def _offer(
        self, query: np.ndarray, distance: np.ndarray, candidate: np.ndarray
    ) -> None:
        current_distance = self.sq_dist[query]
        is_better = (distance < current_distance) | (
            (distance == current_distance) & (candidate < self.neighbour_id[query])
        )
        query = query[is_better]
        distance = distance[is_better]
        candidate = candidate[is_better]
        order = np.lexsort((candidate, distance, query))
        best_idx = order[np.diff(query[order], prepend=-1) > 0]
        self.sq_dist[query[best_idx]], self.neighbour_id[query[best_idx]] = (
            distance[best_idx],
            candidate[best_idx],
        )
