"""Single-pass extreme-point summaries (outlines) for groups of low-dimensional integer points.

A group's outline consists of its two extreme points along every direction whose components are -1, 0 or 1. Extremes
are computed per pack and merged with a standard aggregation. The widths along the axes and diagonals give the
group's exact Chebyshev and Manhattan diameters. Since every direction is close to one of these projection
directions, the outline also bounds the Euclidean diameter, to within 21% in six dimensions.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tallygrid.functions.exact import WIDE_DECIMAL, to_wide_decimal
from tallygrid.plans.arrow import to_list_array
from tallygrid.spatial.metric import PREFILTER_MARGIN, offsets
from tallygrid.spatial.points import map_packs

# There are 3**d / 2 directions in d dimensions.
MAX_DIMENSIONS = 8

_DIRECTION_BATCH_SIZE = 16


def compute_outlines(packs: DataFrame) -> DataFrame:
    """Return one outline row for each ``grp`` of packed points.

    Each row holds an approximate farthest pair: ``id_a`` <= ``id_b`` (equal only for a single-point group), their
    positions ``ends`` and their distance ``dist``. No pairwise distance exceeds ``upper_bound``. ``manhattan`` and
    ``chebyshev`` are the exact diameters, and ``corners`` lists the extreme positions along the axes and diagonals.
    """
    extremes = map_packs(
        packs,
        _find_extreme_points,
        f"direction bigint, axes bigint, height {WIDE_DECIMAL}, id bigint, at array<bigint>",
    )
    point = struct("height", "id", "at")
    extents = extremes.groupBy("grp", "direction", "axes").agg(
        F.min(point).alias("low"), F.max(point).alias("high")
    )

    width = col("high.height") - col("low.height")
    dimensions = size("low.at")
    is_axis = col("axes") == 1
    is_diagonal = col("axes") == dimensions
    endpoints = array("low.at", "high.at")
    pair = struct(
        _l2_norm(
            zip_with("low.at", "high.at", lambda a, b: to_wide_decimal(a) - b)
        ).alias("dist"),
        least("low.id", "high.id").alias("id_a"),
        greatest("low.id", "high.id").alias("id_b"),
        endpoints.alias("ends"),
    )
    summary = extents.groupBy("grp").agg(
        F.max(pair).alias("pair"),
        F.max(
            width
            / sqrt("axes")
            * _max_projection_distortion(dimensions)
            * (1 + PREFILTER_MARGIN)
        ).alias("upper_bound"),
        F.max(when(is_diagonal, width)).alias("manhattan"),
        F.max(when(is_axis, width)).alias("chebyshev"),
        array_distinct(
            flatten(collect_list(when(is_axis | is_diagonal, endpoints)))
        ).alias("corners"),
    )
    return summary.select(
        "grp", "pair.*", "upper_bound", "manhattan", "chebyshev", "corners"
    )


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _max_projection_distortion(dimensions: Column) -> Column:
    """Return the maximum ratio of a segment's length to its longest projection onto an outline direction.

    The worst-case segment has the components sqrt(k) - sqrt(k - 1), and none of its projections is longer than 1.
    """
    return _l2_norm(
        transform(sequence(lit(1), dimensions), lambda k: sqrt(k) - sqrt(k - 1))
    )


def _projection_directions(dimensions: int) -> np.ndarray:
    """Return the non-zero directions with components -1, 0 or 1, keeping one from each opposite pair."""
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"outlines are for at most {MAX_DIMENSIONS} dimensions, not {dimensions}"
        )
    return np.array(
        list(itertools.product((1, 0, -1), repeat=dimensions))[: 3**dimensions // 2]
    )


def _find_extreme_points(ids: np.ndarray, coords: np.ndarray) -> dict:
    """Return a pack's minimum and maximum point per direction, breaking ties by smallest and largest id respectively."""
    id_order = np.argsort(ids)
    directions = _projection_directions(coords.shape[1])
    relative_coords = offsets(coords[id_order], coords[0]).T
    min_indices, max_indices = [], []
    for start in range(0, len(directions), _DIRECTION_BATCH_SIZE):
        projections = (
            directions[start : start + _DIRECTION_BATCH_SIZE].astype(np.float64)
            @ relative_coords
        )
        min_indices.append(id_order[projections.argmin(axis=1)])
        max_indices.append(id_order[::-1][projections[:, ::-1].argmax(axis=1)])

    extreme_idx = np.concatenate(min_indices + max_indices)
    direction_idx = np.tile(np.arange(len(directions)), 2)
    exact_projections = (
        coords[extreme_idx].astype(object) * directions[direction_idx]
    ).sum(axis=1)
    return {
        "direction": direction_idx,
        "axes": np.count_nonzero(directions[direction_idx], axis=1),
        "height": pa.array(exact_projections.tolist(), pa.decimal128(38, 0)),
        "id": ids[extreme_idx],
        "at": to_list_array(coords[extreme_idx]),
    }
