"""Euclidean distances between points within a single task, exact for any 64-bit coordinates."""

from collections.abc import Iterator

import numpy as np

# Sentinel for any squared distance that does not fit in a signed 64-bit integer.
DISTANCE_OVERFLOW = np.uint64(2**63)

# Floating point only prefilters candidates. Those within this relative margin of the best are kept; the margin is
# far larger than the rounding error.
PREFILTER_MARGIN = 1e-9

_POINTS_PER_CHUNK = 512


def abs_differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the absolute differences of signed integers, as unsigned integers to avoid overflow."""
    return (np.maximum(a, b) - np.minimum(a, b)).view(np.uint64)


def offsets(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return ``points - origin`` as doubles, subtracting before the cast to preserve precision for large coordinates."""
    return np.where(points >= origin, 1.0, -1.0) * abs_differences(points, origin)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return exact squared distances of integer points (coordinates on axis 1), saturating at ``DISTANCE_OVERFLOW``."""
    diffs = abs_differences(a, b)
    sq_dists = np.einsum("ij...,ij...->i...", diffs, diffs)
    if int(diffs.max(initial=0)) ** 2 * diffs.shape[1] < int(DISTANCE_OVERFLOW):
        return sq_dists
    has_overflow = np.square(diffs, dtype=np.float64).sum(axis=1) > 1.5 * 2.0**63
    return np.where(
        has_overflow, DISTANCE_OVERFLOW, np.minimum(sq_dists, DISTANCE_OVERFLOW)
    )


def to_signed(distances: np.ndarray) -> np.ndarray:
    """Cast unsigned distances to ``int64``, raising ``OverflowError`` if any does not fit."""
    if np.any(distances >= DISTANCE_OVERFLOW):
        raise OverflowError("distance does not fit in 64 bits")
    return distances.astype(np.int64)


def squared_distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return approximate pairwise squared distances between the floating-point points in ``left`` and ``right``."""
    return (_left_factor(left) @ _right_factor(right)).clip(0)


# The product of the two factors is |a|^2 + |b|^2 - 2 a.b for all pairs.
def _left_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones(len(points))]
    )


def _right_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    ).T


def farthest_pair_candidates(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of candidate index pairs that include every farthest pair between two floating-point blocks.

    Chunks are processed by descending radius from the centre, until the sum of two radii falls below the best
    distance so far. Each pair of chunks is prefiltered in single precision, then recomputed in double precision
    if it passes.
    """
    centre = (left.mean(axis=0) + right.mean(axis=0)) / 2
    left_radii = np.linalg.norm(left - centre, axis=1)
    right_radii = np.linalg.norm(right - centre, axis=1)
    scale = max(left_radii.max(), right_radii.max()) or 1.0
    left, right = (left - centre) / scale, (right - centre) / scale
    prefilter_error = 4 * (left.shape[1] + 4) * float(np.finfo(np.float32).eps)

    right_chunks = [
        (columns, _right_factor(right[columns]).astype(np.float32))
        for columns in _chunk_by_descending_radius(right_radii)
    ]
    threshold = 0.0
    for rows in _chunk_by_descending_radius(left_radii):
        left_chunk = _left_factor(left[rows]).astype(np.float32)
        for columns, right_chunk in right_chunks:
            if (
                (left_radii[rows[0]] + right_radii[columns[0]]) / scale
            ) ** 2 < threshold:
                break
            if float((left_chunk @ right_chunk).max()) + prefilter_error >= threshold:
                sq_dists = squared_distance_matrix(left[rows], right[columns])
                threshold = max(threshold, sq_dists.max() * (1 - PREFILTER_MARGIN))
                a, b = np.nonzero(sq_dists >= threshold)
                if len(a):
                    yield rows[a], columns[b]


def _chunk_by_descending_radius(radii: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(-radii)
    return np.split(order, range(_POINTS_PER_CHUNK, len(order), _POINTS_PER_CHUNK))
