"""k-means on the output of ``filter_valid_points``. Seeding and refinement scan all points without shuffling them."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.errors import ConvergenceError
from tallygrid.functions.draws import uniform
from tallygrid.plans.arrow import sum_over_batches, to_matrix
from tallygrid.spatial.passes import persist_points, collect_top_k

# Number of candidates sampled per centre in each seeding pass.
OVERSAMPLING_FACTOR = 4
SEEDING_PASSES = 4
SEEDING_RUNS = 12
MAX_ITERATIONS = 300

_TRIALS_PER_SEED = 4
_SCHEMA = pa.schema(
    {
        "cluster_no": pa.int32(),
        "centre": pa.list_(pa.float64()),
        "n": pa.int64(),
        "cost": pa.float64(),
    }
)


def fit_kmeans(
    points: DataFrame, count: int = 16, tolerance: float = 0.002, seed: int = 42
) -> DataFrame:
    """Fit ``count`` centres to minimise squared distance, or one per distinct position if there are fewer positions.

    Converges when moving each centre to its cluster mean would reduce the cost by a fraction of at most
    ``tolerance``. Returns each ``cluster_no`` with its ``centre``, point count ``n`` and ``cost``.
    """
    with persist_points(points) as cached:
        if cached.count():
            clusters = _refine_centres(
                cached, _seed_centres(cached, count, tolerance, seed), count, tolerance
            )
        else:
            clusters = _SCHEMA.empty_table()
    return points.sparkSession.createDataFrame(clusters)


def _refine_centres(
    points: DataFrame, centres: np.ndarray, count: int, tolerance: float
) -> pa.Table:
    """Run Lloyd's algorithm on all points, reseeding empty clusters with the points farthest from any centre."""
    for _ in range(MAX_ITERATIONS):
        sums = sum_over_batches(
            points,
            partial(_compute_batch_sums, centres),
            (len(centres), 2 + centres.shape[1]),
        )
        centres = centres[sums[:, 0] > 0]
        sums = sums[sums[:, 0] > 0]
        sizes = sums[:, 0].astype(np.int64)
        costs = sums[:, 1]
        means = centres + sums[:, 2:] / sums[:, :1]
        if len(centres) < count and costs.any():
            farthest = collect_top_k(
                points, partial(_compute_batch_costs, centres), "double", count
            )
            centres = _fill_missing_centres(
                centres, to_matrix(farthest["coords"]).astype(np.float64), count
            )
        elif sizes @ np.square(means - centres).sum(axis=1) > tolerance * costs.sum():
            centres = means
        else:
            return pa.table(
                [np.arange(len(centres)), centres.tolist(), sizes, costs],
                schema=_SCHEMA,
            )
    raise ConvergenceError(f"the centres still move after {MAX_ITERATIONS} iterations")


def _fill_missing_centres(
    centres: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Add the farthest candidates as centres until there are ``count`` centres or every candidate coincides with one."""
    while (
        len(centres) < count
        and (costs := _compute_squared_distances(candidates, centres).min(axis=0)).any()
    ):
        centres = np.vstack([centres, candidates[costs.argmax()]])
    return centres


def _compute_squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per centre and one column per point."""
    axes = zip(centres.T, np.ascontiguousarray(coords.T, dtype=np.float64), strict=True)
    return sum(
        np.square(centre_values[:, None] - point_values)
        for centre_values, point_values in axes
    )


def _compute_cluster_sums(
    coords: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per cluster with its total weight, weighted cost and weighted sum of offsets from the centre."""
    distances = _compute_squared_distances(coords, centres)
    nearest = distances.argmin(axis=0)
    terms = [1.0, distances.min(axis=0), *(coords - centres[nearest]).T]
    return np.column_stack(
        [np.bincount(nearest, weights * term, len(centres)) for term in terms]
    )


def _compute_batch_sums(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return _compute_cluster_sums(
        to_matrix(batch["coords"]), np.ones(batch.num_rows), centres
    )


def _compute_batch_costs(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return _compute_squared_distances(to_matrix(batch["coords"]), centres).min(axis=0)


def _compute_sampling_priority(
    centres: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return _compute_batch_costs(centres, batch) / batch["draw"].to_numpy()


def _seed_centres(
    points: DataFrame, count: int, tolerance: float, seed: int
) -> np.ndarray:
    """Seed with scalable k-means++ (Bahmani et al., 2012), taking the best of several runs on the weighted candidates.

    Each pass over the points samples more candidates, weighted by squared distance to the nearest existing candidate.
    """
    rng = np.random.default_rng(seed)
    sample_size = OVERSAMPLING_FACTOR * count
    initial_sample = collect_top_k(
        points.withColumn("draw", uniform(seed, "id")),
        lambda batch: batch["draw"],
        "double",
        sample_size,
    )
    coords = to_matrix(initial_sample["coords"]).astype(np.float64)
    for pass_idx in range(1, SEEDING_PASSES):
        with_random = points.withColumn("draw", uniform(seed + pass_idx, "id"))
        sampled = collect_top_k(
            with_random,
            partial(_compute_sampling_priority, coords),
            "double",
            sample_size,
        )
        coords = np.unique(np.vstack([coords, to_matrix(sampled["coords"])]), axis=0)
        if not sampled["score"][-1].as_py():
            break
    weights = sum_over_batches(
        points, partial(_compute_batch_sums, coords), (len(coords), 2 + coords.shape[1])
    )[:, 0]
    runs = [
        _refine_on_sample(
            coords, weights, _kmeans_plus_plus(coords, weights, count, rng), tolerance
        )
        for _ in range(SEEDING_RUNS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample a few points weighted by cost and keep the one that reduces it most."""
    selected = [rng.choice(len(coords), p=weights / weights.sum())]
    costs = weights * _compute_squared_distances(coords, coords[selected])[0]
    while len(selected) < count and costs.any():
        trials = rng.choice(len(coords), size=_TRIALS_PER_SEED, p=costs / costs.sum())
        trial_costs = np.minimum(
            costs, weights * _compute_squared_distances(coords, coords[trials])
        )
        best = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best])
        costs = trial_costs[best]
    return coords[selected]


def _refine_on_sample(
    coords: np.ndarray, weights: np.ndarray, centres: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the weighted sample and return the cost and the centres."""
    cost = np.inf
    while True:
        sums = _compute_cluster_sums(coords, weights, centres)
        if sums[:, 1].sum() >= (1 - tolerance) * cost:
            return cost, centres
        cost = sums[:, 1].sum()
        centres = centres + sums[:, 2:] / np.maximum(sums[:, :1], 1.0)
