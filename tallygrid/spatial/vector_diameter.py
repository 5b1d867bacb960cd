"""Exact maximum pairwise distance (diameter) of real vectors of any dimension.

Vectors are clustered into balls around farthest-first centres, and a few passes find a near-maximal distance to use as
a lower bound. Each vector is then replicated only to the balls that may hold a point at least that far away, and the
resulting tiles are searched with matrix multiplication. On unstructured data nothing is pruned, so the cost stays
quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tallygrid.plans.arrow import to_matrix
from tallygrid.plans.sizing import ceil_div
from tallygrid.plans.workspace import checkpoint, checkpoint_with_metrics
from tallygrid.spatial.diameters import split_tile, group_by_tile
from tallygrid.spatial.metric import farthest_pair_candidates, squared_distance_matrix
from tallygrid.spatial.passes import collect_top_k

BLOCK_BYTES = 64 << 20
BALLS_PER_BLOCK = 2
MAX_BALLS = 1024
FARTHEST_POINT_PASSES = 2

_SAMPLES_PER_BALL = 16

# Pruning bounds are relaxed by this fraction of the diameter, which far exceeds their rounding error.
_DISTANCE_TOLERANCE = 1e-6


def max_vector_distance(
    points: DataFrame, block_points: int | None = None
) -> DataFrame:
    """Return the count ``n`` and maximum Euclidean distance ``max_dist`` of points from ``filter_valid_points``."""
    vectors = points.groupBy("coords").count().withColumn("id", xxhash64("coords"))
    vectors, metrics = checkpoint_with_metrics(
        vectors, n=F.sum("count"), rows=count("*"), width=F.max(F.size("coords"))
    )
    block_points = block_points or BLOCK_BYTES // (8 * (metrics["width"] or 1))
    if metrics["rows"] > block_points:
        block_pairs, num_blocks = _build_candidate_block_pairs(
            vectors.drop("count"), metrics["rows"], block_points
        )
    else:
        num_blocks = math.isqrt(2 * points.sparkSession.sparkContext.defaultParallelism)
        partner_expr = f"explode(sequence(0L, {num_blocks - 1})) AS partner"
        block_pairs = vectors.selectExpr(
            "coords", f"pmod(id, {num_blocks}) AS block", partner_expr
        )
    tiles = group_by_tile(
        block_pairs.withColumn("grp", lit(0)), num_blocks * (num_blocks + 1) // 2
    )
    tile_maxima = tiles.applyInArrow(_max_distance_in_tile, "dist double")
    return tile_maxima.agg(
        lit(metrics["n"] or 0).cast("bigint").alias("n"),
        F.max("dist").alias("max_dist"),
    )


@dataclass(frozen=True)
class _BallCover:
    """Ball ``centres`` and ``radii``, the number of ``blocks`` per ball, and the diameter lower bound ``reached``."""

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray
    reached: float

    def pair(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each vector to every block of the balls that may hold its partner in the farthest pair."""
        offsets = np.cumsum(self.blocks) - self.blocks
        threshold = self.reached * (1 - _DISTANCE_TOLERANCE)
        for batch in batches:
            ball_ids = batch["ball"].to_numpy()
            block_ids = (
                offsets[ball_ids] + batch["id"].to_numpy() % self.blocks[ball_ids]
            )
            assigned = pa.record_batch({"coords": batch["coords"], "block": block_ids})
            for ball, is_candidate in enumerate(
                (_pairwise_distances(self.centres, batch) + self.radii >= threshold).T
            ):
                candidates = assigned.filter(is_candidate)
                for partner in (
                    range(offsets[ball], offsets[ball] + self.blocks[ball])
                    if len(candidates)
                    else ()
                ):
                    yield candidates.append_column(
                        "partner", pa.repeat(partner, len(candidates))
                    )


def _build_candidate_block_pairs(
    vectors: DataFrame, n: int, block_points: int
) -> tuple[DataFrame, int]:
    centres = _select_farthest_first_centres(
        vectors, n, min(MAX_BALLS, BALLS_PER_BLOCK * ceil_div(n, block_points))
    )

    def assign_to_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(centres, batch)
            yield batch.append_column("ball", distances.argmin(axis=1)).append_column(
                "radius", distances.min(axis=1)
            )

    assigned = checkpoint(
        vectors.mapInArrow(
            assign_to_balls, f"{vectors.schema.toDDL()}, ball bigint, radius double"
        )
    )
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for ball, size, radius in (
        assigned.groupBy("ball").agg(count("*"), F.max("radius")).collect()
    ):
        sizes[ball], radii[ball] = size, radius
    endpoints = centres
    for _ in range(FARTHEST_POINT_PASSES):
        farthest = collect_top_k(
            vectors, partial(_max_distances, endpoints), "double", len(centres)
        )
        endpoints = to_matrix(farthest["coords"]).astype(np.float64)
    cover = _BallCover(
        centres, radii, ceil_div(sizes, block_points), farthest["score"][0].as_py()
    )
    schema = f"{vectors.select('coords').schema.toDDL()}, block bigint, partner bigint"
    return assigned.mapInArrow(cover.pair, schema), int(cover.blocks.sum())


def _select_farthest_first_centres(
    vectors: DataFrame, n: int, max_centres: int
) -> np.ndarray:
    """Select centres by farthest-first traversal of a bounded sample."""
    sample = to_matrix(
        vectors.sample(min(1.0, _SAMPLES_PER_BALL * max_centres / n), seed=1).toArrow()[
            "coords"
        ]
    )
    sample, min_distances, centres = (
        sample.astype(np.float64),
        np.full(len(sample), np.inf),
        [],
    )
    while len(centres) < max_centres and min_distances.any():
        centres.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - centres[-1], axis=1)
        )
    return np.array(centres)


def _pairwise_distances(others: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return np.sqrt(
        squared_distance_matrix(
            to_matrix(batch["coords"]) - others[0], others - others[0]
        )
    )


def _max_distances(others: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return _pairwise_distances(others, batch).max(axis=1)


def _max_distance_in_tile(tile: pa.Table) -> pa.Table:
    coords = to_matrix(tile["coords"]).astype(np.float64)
    left, right = (coords[side] for side in split_tile(tile))
    max_dist = max(
        np.linalg.norm(left[a] - right[b], axis=1).max()
        for a, b in farthest_pair_candidates(left, right)
    )
    return pa.table({"dist": [max_dist]})
