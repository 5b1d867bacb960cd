"""Per-group diameters of integer points, handling skewed group sizes from a single point to most of the table."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, isnotnull

from tallygrid.functions.exact import to_bigint
from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.joins import lookup_join
from tallygrid.plans.workspace import checkpoint, checkpoint_counted
from tallygrid.spatial.diameters import find_farthest_pair_per_group
from tallygrid.spatial.metric import (
    PREFILTER_MARGIN,
    abs_differences,
    offsets,
    squared_distances,
    to_signed,
)
from tallygrid.spatial.outline import compute_outlines
from tallygrid.spatial.points import pack_by_group, prepend_group_field

SMALL_SET_MAX_POINTS = 2_048

_DIAMETER_SCHEMA = (
    "n bigint, max_sq_euclid bigint, max_manhattan bigint, max_chebyshev bigint"
)


def compute_set_diameters(
    points: DataFrame, group_col: str, small_set_points: int = SMALL_SET_MAX_POINTS
) -> DataFrame:
    """Return each non-null group's size ``n`` and exact ``max_sq_euclid``, ``max_manhattan`` and ``max_chebyshev``.

    Group sizes are computed first. Each small group is aggregated into one row and processed in memory. Large groups
    stay distributed: the outline gives the Manhattan and Chebyshev diameters, and a farthest-pair search gives the
    Euclidean one.
    """
    points = points.where(isnotnull(group_col)).select(
        col(group_col).alias("grp"), "id", "coords"
    )
    sizes = points.groupBy("grp").agg(count("*").alias("n"))
    large_groups, n_large = checkpoint_counted(sizes.where(col("n") > small_set_points))
    if n_large == 0:
        return _compute_small_set_diameters(points).withColumnRenamed("grp", group_col)
    small_diameters = _compute_small_set_diameters(
        lookup_join(points, large_groups, ["grp"], "left_anti", n_large)
    )
    large_diameters = _compute_large_set_diameters(
        lookup_join(points, large_groups, ["grp"], "inner", n_large)
    ).join(large_groups, "grp")
    return small_diameters.unionByName(large_diameters).withColumnRenamed(
        "grp", group_col
    )


def _compute_large_set_diameters(points: DataFrame) -> DataFrame:
    packs = checkpoint(pack_by_group(points))
    outline = checkpoint(compute_outlines(packs))
    return outline.join(
        find_farthest_pair_per_group(packs, outline).select("grp", "sq_dist"), "grp"
    ).select(
        "grp",
        col("sq_dist").alias("max_sq_euclid"),
        to_bigint("manhattan", "distance").alias("max_manhattan"),
        to_bigint("chebyshev", "distance").alias("max_chebyshev"),
    )


def _compute_small_set_diameters(points: DataFrame) -> DataFrame:
    sets = points.groupBy("grp").agg(collect_list("coords").alias("members"))
    return sets.mapInArrow(
        _compute_batch_diameters, prepend_group_field(points, _DIAMETER_SCHEMA)
    )


def _compute_batch_diameters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the three diameters of each row's ``members``, vectorised across each batch."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        starts = sizes.cumsum() - sizes
        set_idx = np.arange(len(sizes)).repeat(sizes)
        coords = to_matrix(batch["members"].flatten())
        min_coords = np.minimum.reduceat(coords, starts)
        extent = abs_differences(np.maximum.reduceat(coords, starts), min_coords)
        centred_coords = offsets(coords, min_coords[set_idx]) - extent[set_idx] / 2
        sq_euclid = to_signed(
            _squared_diameters(
                coords, np.linalg.norm(centred_coords, axis=1), starts, set_idx
            )
        )

        # The squared diameters fit in 64 bits, so these sums are far too small to lose precision as doubles.
        diagonals = np.array(
            list(itertools.product((1.0, -1.0), repeat=coords.shape[1]))
        )
        projections = centred_coords @ diagonals[: len(diagonals) // 2].T
        manhattan = (
            np.maximum.reduceat(projections, starts)
            - np.minimum.reduceat(projections, starts)
        ).max(axis=1)
        yield pa.record_batch(
            {
                "grp": batch["grp"],
                "n": sizes,
                "max_sq_euclid": sq_euclid,
                "max_manhattan": manhattan.astype(np.int64),
                "max_chebyshev": to_signed(extent.max(axis=1)),
            }
        )


def _squared_diameters(
    coords: np.ndarray, radii: np.ndarray, starts: np.ndarray, set_idx: np.ndarray
) -> np.ndarray:
    """Return each set's squared diameter, scanning by descending radius and pruning pairs that cannot exceed the maximum."""
    order = np.lexsort((-radii, set_idx))
    coords = coords[order]
    radii = radii[order] * (1 + PREFILTER_MARGIN)
    max_sq_dist = np.zeros(len(starts), dtype=np.uint64)
    inner = np.arange(len(coords))
    outer = starts[set_idx]
    while len(inner):
        is_candidate = (outer < inner) & (
            np.square(radii[outer] + radii[inner]) > max_sq_dist[set_idx[inner]]
        )
        inner = inner[is_candidate]
        outer = outer[is_candidate]
        np.maximum.at(
            max_sq_dist, set_idx[inner], squared_distances(coords[inner], coords[outer])
        )
        outer += 1
    return max_sq_dist
