"""Two-pass pruning of packed points that provably cannot be an endpoint of their group's farthest pair.

Each point is assigned to the cell of the nearest corner in its group's outline. By the triangle inequality, the
distance between two points is at most the sum of their distances to any pivot, and the bound is tight if the pivot
lies between them. Each pair of cells uses two pivots: the midpoint of their corners, and the midpoint of the
outline's approximate farthest pair. The first pass computes each cell's maximum radius around these pivots. The
second keeps a point only if, for some cell, both bounds are at least the distance of the approximate farthest pair.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tallygrid.plans.arrow import to_list_array
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint
from tallygrid.spatial.metric import offsets, squared_distance_matrix
from tallygrid.spatial.points import map_packs

# Squared radii are padded by this fraction of the outline pair's squared distance, about 50 times their rounding error.
_ROUNDING_TOLERANCE = 1e-12


def find_candidate_endpoints(packs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the distinct ``(grp, coords)`` positions that may be a farthest-pair endpoint, each with its smallest ``id``."""
    group_stats = outlines.select("grp", "corners", "ends")
    max_radii = (
        map_packs(
            lookup_join(packs.drop("ids"), group_stats, ["grp"]),
            _max_radii_per_cell,
            "place bigint, reach double",
        )
        .groupBy("grp", "place")
        .agg(F.max("reach").alias("reach"))
        .groupBy("grp")
        .agg(
            sort_array(collect_list(struct("place", "reach")))["reach"].alias("reaches")
        )
    )
    group_stats = checkpoint(
        outlines.select("grp", "corners", "ends", "dist").join(max_radii, "grp")
    )
    candidates = map_packs(
        lookup_join(packs, group_stats, ["grp"]),
        _filter_by_distance_bound,
        "id bigint, coords array<bigint>",
    )
    return candidates.groupBy("grp", "coords").agg(F.min("id").alias("id"))


def _assign_cells_and_radii(
    coords: np.ndarray, corners: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and upper bounds on its distance to each pivot: one per cell, then the midpoint of ``ends``."""
    points, corners, end_offset = (
        offsets(positions, ends[0]) for positions in (coords, corners, ends[1])
    )
    cells = squared_distance_matrix(points, corners).argmin(axis=1)
    sq_pivot_dists = squared_distance_matrix(points - corners[cells] / 2, corners / 2)
    sq_radii = np.column_stack(
        [sq_pivot_dists, np.square(points - end_offset / 2).sum(axis=1)]
    )
    return cells, np.sqrt(sq_radii + _ROUNDING_TOLERANCE * (end_offset @ end_offset))


def _max_radii_per_cell(
    coords: np.ndarray, corners: np.ndarray, ends: np.ndarray
) -> dict:
    """Return the maximum radius for each cell and pivot, as a flattened matrix."""
    cells, radii = _assign_cells_and_radii(coords, corners, ends)
    max_radii = np.array(
        [
            radii[cells == cell].max(axis=0, initial=-np.inf)
            for cell in range(len(corners))
        ]
    )
    return {"place": np.arange(max_radii.size), "reach": max_radii.ravel()}


def _filter_by_distance_bound(
    ids: np.ndarray,
    coords: np.ndarray,
    corners: np.ndarray,
    ends: np.ndarray,
    dist: float,
    reaches: np.ndarray,
) -> dict:
    """Keep the points whose upper bound on the distance to some cell's points is at least ``dist``."""
    cells, radii = _assign_cells_and_radii(coords, corners, ends)
    reaches = reaches.reshape(len(corners), -1)
    corner_bounds = radii[:, :-1] + reaches[:, :-1].T[cells]
    midpoint_bounds = radii[:, -1:] + reaches[:, -1]
    is_candidate = np.minimum(corner_bounds, midpoint_bounds).max(axis=1) >= dist
    return {"id": ids[is_candidate], "coords": to_list_array(coords[is_candidate])}
