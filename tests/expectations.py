"""Result checks for queries whose expected output cannot be expressed in SQL. Each check is named after its query."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import rows, run_sql


def _run_query(sql: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(sql, data_dir))


def _load_cells(data_dir: str) -> list[tuple]:
    return _run_query("SELECT i, j, a FROM matrix_cells", data_dir)


def _load_linear_system(
    data_dir: str, target: str, condition: str
) -> tuple[list[int], np.ndarray, np.ndarray]:
    targets = dict(
        _run_query(f"SELECT i, {target} FROM row_targets WHERE {condition}", data_dir)
    )
    return brute_force.build_linear_system(_load_cells(data_dir), targets)


def _load_points(data_dir: str) -> dict[int, list[int]]:
    valid_points_sql = "SELECT point_id, coords FROM points WHERE len(coords) = 6 AND list_count(coords) = 6"
    return dict(_run_query(valid_points_sql, data_dir))


def _load_sorted_groups(data_dir: str) -> dict[str | None, list[int]]:
    return dict(
        _run_query(
            "SELECT grp, list(val ORDER BY val) FROM numbers WHERE val IS NOT NULL GROUP BY grp",
            data_dir,
        )
    )


def _extract_vector(result: pa.Table, indices: list[int]) -> np.ndarray:
    """Assert that the first column equals ``indices`` and return the second column as an array."""
    assert [row[0] for row in rows(result)] == indices
    return np.array([row[1] for row in rows(result)])


def _assert_approx_counts(result: pa.Table, expected: list[tuple]) -> None:
    assert [row[:-1] for row in rows(result)] == [row[:-1] for row in expected]
    assert [row[-1] for row in rows(result)] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=2
    )


def bernoulli_sample(result: pa.Table, data_dir: str) -> None:
    records = _run_query("SELECT num_id, val FROM numbers", data_dir)
    expected_size = math.isqrt(len(records))
    assert Counter(rows(result)) <= Counter(records)
    assert abs(result.num_rows - expected_size) <= 6 * math.sqrt(expected_size)
    ids = [num_id for num_id, _ in records]
    sampled_ids = sorted(result["num_id"].to_pylist())
    for threshold in sampled_ids:
        cdf_values = bisect_left(sampled_ids, threshold) / len(
            sampled_ids
        ), bisect_left(ids, threshold) / len(ids)
        assert abs(cdf_values[0] - cdf_values[1]) <= 3 / math.sqrt(len(sampled_ids))


def sampled_mean(result: pa.Table, data_dir: str) -> None:
    groups = _load_sorted_groups(data_dir)
    assert [row[:2] for row in rows(result)] == [
        (grp, len(values)) for grp, values in groups.items()
    ]
    for grp, n, n_sampled, est_mean in rows(result):
        assert abs(n_sampled - n / 10) <= 3 + 2 * math.sqrt(n)
        if n_sampled:
            tolerance = 8 * np.std(groups[grp], dtype=float) / math.sqrt(n_sampled)
            assert est_mean == pytest.approx(
                sum(groups[grp]) / n, rel=1e-12, abs=tolerance
            )
        else:
            assert est_mean is None


def balanced_splitters(result: pa.Table, data_dir: str) -> None:
    values = [
        val
        for (val,) in _run_query(
            "SELECT val FROM numbers WHERE val IS NOT NULL", data_dir
        )
    ]
    num_buckets = math.isqrt(len(values))
    splitters = _extract_vector(result, list(range(1, num_buckets))).tolist()
    assert splitters == sorted(splitters) and set(splitters) <= set(values)
    for low, high in zip([-math.inf, *splitters], [*splitters, math.inf], strict=True):
        assert (
            bisect_left(values, high) - bisect_right(values, low)
        ) * num_buckets <= 3 * len(values)


def distinct_count_estimate(result: pa.Table, data_dir: str) -> None:
    exact_sql = "SELECT grp, count(val), count(DISTINCT val) FROM numbers GROUP BY grp"
    _assert_approx_counts(result, _run_query(exact_sql, data_dir))


def rolling_distinct_estimate(result: pa.Table, data_dir: str) -> None:
    exact_sql = """
    WITH seen AS (
        SELECT DISTINCT grp, make_timestamp(epoch_us(ts))::DATE AS day, val FROM numbers
        WHERE ts IS NOT NULL AND val IS NOT NULL)
    SELECT last.grp, last.day, count(DISTINCT val) FROM (SELECT DISTINCT grp, day FROM seen) AS last
    JOIN seen ON seen.grp IS NOT DISTINCT FROM last.grp AND last.day - seen.day BETWEEN 0 AND 6 GROUP BY ALL"""
    _assert_approx_counts(result, _run_query(exact_sql, data_dir))


def quantile_estimate(result: pa.Table, data_dir: str) -> None:
    groups = _load_sorted_groups(data_dir)
    expected = [
        (grp, pct, len(values))
        for grp, values in groups.items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in rows(result)] == expected
    for grp, pct, n, est_val in rows(result):
        min_rank = bisect_left(groups[grp], est_val)
        max_rank = bisect_right(groups[grp], est_val) - 1
        assert min_rank <= max_rank
        assert (
            min_rank - (n / 500 + 1) <= pct * (n - 1) / 100 <= max_rank + (n / 500 + 1)
        )


def stream_new_values(result: pa.Table, data_dir: str) -> None:
    records = set(
        _run_query(
            "SELECT val, num_id, grp FROM numbers WHERE val IS NOT NULL", data_dir
        )
    )
    assert set(rows(result)) <= records
    assert [row[0] for row in rows(result)] == sorted({val for val, _, _ in records})


def diameter_estimate(result: pa.Table, data_dir: str) -> None:
    points = _load_points(data_dir)
    assert result.num_rows == (len(points) > 1)
    for id_a, id_b, dist, upper_bound in rows(result):
        assert id_a < id_b
        assert dist == pytest.approx(
            math.sqrt(brute_force.squared_distance(points[id_a], points[id_b])),
            rel=1e-12,
        )
        assert (
            math.sqrt(brute_force.farthest_pair(points)[2])
            <= upper_bound
            <= 1.25 * dist
        )


def farthest_first_centres(result: pa.Table, data_dir: str) -> None:
    assert rows(result) == brute_force.farthest_first(_load_points(data_dir), 16)


def kmeans_points(result: pa.Table, data_dir: str) -> None:
    coords = np.array(list(_load_points(data_dir).values()), dtype=float).reshape(-1, 6)
    centres = _extract_vector(
        result, list(range(min(16, len(np.unique(coords, axis=0)))))
    )
    if len(centres):
        sq_dists = np.square(coords[:, None] - centres).sum(axis=2)
        labels = sq_dists.argmin(axis=1)
        assert [row[2] for row in rows(result)] == np.bincount(labels).tolist()
        assert [row[3] for row in rows(result)] == pytest.approx(
            np.bincount(labels, sq_dists.min(axis=1))
        )
        offsets = (coords[labels == k] - centre for k, centre in enumerate(centres))
        inertia_reduction = sum(
            len(offset) * np.square(offset.mean(axis=0)).sum() for offset in offsets
        )
        assert inertia_reduction <= 0.01 * sq_dists.min(axis=1).sum()


def power_iteration(result: pa.Table, data_dir: str) -> None:
    indices, a = brute_force.to_square_matrix(_load_cells(data_dir))
    z, norm = brute_force.power_iteration(a, 10)
    assert _extract_vector(result, indices) == pytest.approx(z, rel=1e-9, abs=1e-12)
    assert result["growth"].to_pylist() == pytest.approx(
        [norm] * len(indices), rel=1e-9
    )


def pagerank(result: pa.Table, data_dir: str) -> None:
    indices, a = brute_force.to_square_matrix(_load_cells(data_dir))
    assert _extract_vector(result, indices) == pytest.approx(
        brute_force.pagerank(a, 15), rel=1e-9
    )


def iterative_solve(result: pa.Table, data_dir: str) -> None:
    columns, a, b = _load_linear_system(data_dir, "b", "b IS NOT NULL")
    assert _extract_vector(result, columns) == pytest.approx(
        brute_force.simultaneous_solve(a, b, 10), rel=1e-9, abs=1e-9
    )


def matrix_components(result: pa.Table, data_dir: str) -> None:
    assert rows(result) == brute_force.components(_load_cells(data_dir))


def top_singular_values(result: pa.Table, data_dir: str) -> None:
    sigmas = brute_force.singular_values(
        brute_force.to_square_matrix(_load_cells(data_dir))[1], 5
    )
    assert _extract_vector(result, [1, 2, 3, 4, 5]) == pytest.approx(
        sigmas, rel=0.01, abs=1e-6 * sigmas[0]
    )


def ridge_fit(result: pa.Table, data_dir: str) -> None:
    columns, a, b = _load_linear_system(data_dir, "b", "b IS NOT NULL")
    assert brute_force.ridge_loss(
        a, b, 100, _extract_vector(result, columns)
    ) <= 1.01 * brute_force.ridge_loss(a, b, 100)


def logistic_fit(result: pa.Table, data_dir: str) -> None:
    columns, a, y = _load_linear_system(data_dir, "outcome", "outcome IN (0, 1)")
    assert brute_force.logistic_loss(
        a, y, 10, _extract_vector(result, columns)
    ) <= 1.01 * brute_force.logistic_loss(a, y, 10)


def low_rank_completion(result: pa.Table, data_dir: str) -> None:
    cells = [cell for cell in _load_cells(data_dir) if None not in cell]
    expected_keys = {("row", i) for i, _, _ in cells} | {
        ("column", j) for _, j, _ in cells
    }
    assert [row[:2] for row in rows(result)] == sorted(expected_keys)
    assert (
        np.isfinite(result["bias"].to_pylist()).all()
        and np.isfinite(result["factors"].to_pylist()).all()
    )


def low_rank_validation(result: pa.Table, data_dir: str) -> None:
    [(n, rmse, baseline_rmse, biases_rmse)] = rows(result)
    num_cells = len({cell[:2] for cell in _load_cells(data_dir) if None not in cell})
    assert abs(n - num_cells / 10) <= 3 + 2 * math.sqrt(num_cells)
    # Only the typical dataset has a matrix with learnable structure.
    if num_cells > 1000:
        assert rmse < 0.9 * baseline_rmse and rmse <= biases_rmse * (1 + 1e-9)


def density_clusters(result: pa.Table, data_dir: str) -> None:
    assert rows(result) == brute_force.density_clusters(
        _load_points(data_dir), 10_000, 5
    )


def similar_columns(result: pa.Table, data_dir: str) -> None:
    brute_force.assert_most_similar(rows(result), _load_cells(data_dir), 5)


def principal_components(result: pa.Table, data_dir: str) -> None:
    is_valid = "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    vectors = dict(
        _run_query(
            f"SELECT vec_id, embedding FROM embeddings WHERE {is_valid}", data_dir
        )
    )
    assert [row[:2] for row in rows(result)] == [
        (vec_id, k) for vec_id in vectors for k in range(1, 9)
    ]
    if vectors:
        centred = np.array(list(vectors.values())) - np.mean(
            list(vectors.values()), axis=0
        )
        _, sigmas, axes = np.linalg.svd(
            np.pad(centred, ((0, 8), (0, 0))), full_matrices=False
        )
        scores = (
            centred
            @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:8]]).T
        )
        assert [row[2] for row in rows(result)] == pytest.approx(
            scores.ravel(), abs=1e-9 * (1 + sigmas[0])
        )
        assert [row[3] for row in rows(result)[:8]] == pytest.approx(
            np.square(scores).mean(axis=0), abs=1e-9
        )
