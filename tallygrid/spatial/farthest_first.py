"""Farthest-first traversal for selecting well-separated centres from the output of ``filter_valid_points``."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.plans.arrow import sum_over_batches, to_matrix
from tallygrid.spatial.metric import squared_distances, to_signed
from tallygrid.spatial.passes import TOP_K_POINTS, persist_points, collect_top_k

_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "id": pa.int64(),
        "sq_dist": pa.int64(),
        "n_assigned": pa.int64(),
    }
)


class _Centre(NamedTuple):
    id: int
    coords: list[int]
    sq_dist: int | None


def select_farthest_first_centres(
    points: DataFrame, count: int = 16, shortlist_points: int = TOP_K_POINTS
) -> DataFrame:
    """Select centres by starting at the smallest id and repeatedly adding the integer point farthest from those selected.

    Ties are broken by the smallest id, and selection stops early once every point coincides with a centre. Returns
    each centre's ``step``, ``id``, exact ``sq_dist`` at selection time, and final cluster size ``n_assigned``.
    """
    with persist_points(points) as cached:
        centres = [
            _Centre(row.id, row.coords, None) for row in cached.orderBy("id").take(1)
        ]
        while 0 < len(centres) < count:
            candidates = collect_top_k(
                cached,
                partial(_distance_to_nearest, centres),
                "bigint",
                shortlist_points,
            )
            new_centres = _select_guaranteed_centres(candidates, count - len(centres))
            if not new_centres:
                break
            centres += new_centres
        cluster_sizes = sum_over_batches(
            cached, partial(_count_points_per_centre, centres), (len(centres),)
        )
    rows = [
        {"step": k, "n_assigned": int(cluster_sizes[k]), **centre._asdict()}
        for k, centre in enumerate(centres)
    ]
    return points.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def _compute_distances(centres: Sequence[_Centre], batch: pa.RecordBatch) -> np.ndarray:
    coords = to_matrix(batch["coords"])
    return np.array(
        [squared_distances(coords, np.array(centre.coords)) for centre in centres]
    )


def _distance_to_nearest(
    centres: Sequence[_Centre], batch: pa.RecordBatch
) -> np.ndarray:
    return to_signed(_compute_distances(centres, batch).min(axis=0))


def _count_points_per_centre(
    centres: Sequence[_Centre], batch: pa.RecordBatch
) -> np.ndarray:
    return np.bincount(
        _compute_distances(centres, batch).argmin(axis=0), minlength=len(centres)
    )


def _select_guaranteed_centres(candidates: pa.Table, max_centres: int) -> list[_Centre]:
    """Select further centres for as long as the top-k candidates are guaranteed to contain the next one.

    Distances never increase as centres are added. A candidate that still ranks at least as high as the last
    candidate originally did therefore outranks every point outside the top k, and is selected without another pass.
    """
    ids = candidates["id"].to_numpy()
    coords = to_matrix(candidates["coords"])
    distances = candidates["score"].to_numpy()
    cutoff_rank = (-int(distances[-1]), int(ids[-1]))
    distances = distances.astype(np.uint64)
    selected = []
    while len(selected) < max_centres:
        farthest = np.flatnonzero(distances == distances.max())
        best = farthest[ids[farthest].argmin()]
        if (
            distances[best] == 0
            or (-int(distances[best]), int(ids[best])) > cutoff_rank
        ):
            break
        selected.append(
            _Centre(int(ids[best]), coords[best].tolist(), int(distances[best]))
        )
        distances = np.minimum(distances, squared_distances(coords, coords[best]))
    return selected
