"""Compare spatial operators with brute force, using hard-to-prune point sets and sizes that force multiple blocks."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallygrid.plans.workspace import checkpoint
from tallygrid.queries import distances
from tallygrid.session import override_settings
from tallygrid.spatial import (
    cells,
    diameters,
    metric,
    neighbours,
    pruning,
    sets,
    vector_diameter,
)
from tallygrid.spatial.density import dbscan
from tallygrid.spatial.farthest_first import select_farthest_first_centres
from tallygrid.spatial.kmeans import fit_kmeans
from tallygrid.spatial.neighbours import nearest_neighbours
from tallygrid.spatial.outline import compute_outlines
from tallygrid.spatial.points import pack_single_group
from tests import brute_force
from tests.helpers import INT64_MAX, INT64_MIN, rows, run_sql, table


def generate_sphere(n: int) -> np.ndarray:
    directions = np.random.default_rng(1).normal(size=(n, 6))
    return (
        10**6 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)


def generate_equidistant_clusters(n: int) -> np.ndarray:
    """Generate three equidistant clusters."""
    rng = np.random.default_rng(2)
    return (
        10**6 * np.eye(6)[rng.integers(3, size=n)] + rng.normal(0, 20_000, (n, 6))
    ).astype(np.int64)


def generate_distant_clusters(n: int) -> np.ndarray:
    """Generate two tight clusters whose squared distance is close to the int64 limit."""
    rng = np.random.default_rng(7)
    return 10**9 * rng.integers(2, size=(n, 1)) + rng.integers(30, size=(n, 6))


def generate_grid(n: int) -> np.ndarray:
    """Generate grid points near the int64 limit, with many duplicates and tied distances."""
    return INT64_MAX - np.random.default_rng(3).integers(3, size=(n, 6))


def generate_outliers(n: int) -> np.ndarray:
    return (100 * np.random.default_rng(4).standard_cauchy((n, 6))).astype(np.int64)


parametrize_shapes = pytest.mark.parametrize(
    "shape",
    [
        generate_sphere,
        generate_equidistant_clusters,
        generate_distant_clusters,
        generate_grid,
        generate_outliers,
    ],
)


@st.composite
def distinct_positions(draw) -> np.ndarray:
    """Draw up to a few hundred distinct points in one to six dimensions, near zero or either int64 limit."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    spreads = draw(
        st.lists(st.sampled_from([1, 2, 5, 1000, 10**9]), min_size=1, max_size=6)
    )
    origin = draw(st.sampled_from([0, INT64_MIN, INT64_MAX - 10**9]))
    offsets = np.vstack(
        [rng.integers(spreads, size=(draw(st.integers(1, 300)), len(spreads))), spreads]
    )
    return rng.permutation(np.unique(origin + offsets, axis=0))


@settings(max_examples=150, deadline=None, database=None)
@given(distinct_positions())
def test_task_local_searches_match_brute_force(coords):
    ids = np.arange(len(coords))
    sq_dists = np.square(coords[:, None] - coords).sum(axis=2)
    tile = pa.table(
        {"grp": ids * 0, "block": ids * 0, "id": ids, "coords": coords.tolist()}
    )
    assert rows(diameters._find_farthest_pair_in_tile(tile)) == [
        (0, *divmod(sq_dists.argmax(), len(ids)), sq_dists.max())
    ]

    np.fill_diagonal(sq_dists, INT64_MAX)
    search = neighbours._Search(
        coords, np.full(len(ids), metric.DISTANCE_OVERFLOW), ids
    )
    search.run(ids, coords)
    assert search.neighbour_id.tolist() == sq_dists.argmin(axis=1).tolist()
    assert search.sq_dist.tolist() == sq_dists.min(axis=1).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(distinct_positions())
def test_pruning_keeps_all_farthest_pair_endpoints_when_lower_bound_is_tight(coords):
    sq_dists = np.square(coords[:, None] - coords).sum(axis=2)
    endpoints = coords[list(divmod(sq_dists.argmax(), len(coords)))]
    corners = coords[::7]
    max_radii = pruning._max_radii_per_cell(coords, corners, endpoints)["reach"]
    candidates = pruning._filter_by_distance_bound(
        np.arange(len(coords)),
        coords,
        corners,
        endpoints,
        math.sqrt(sq_dists.max()),
        max_radii,
    )
    assert set(candidates["id"]) >= set(np.nonzero(sq_dists == sq_dists.max())[0])


def create_points_df(spark, coords, element_type: str = "bigint"):
    return table(
        spark,
        f"id bigint, coords array<{element_type}>",
        enumerate(np.asarray(coords).tolist()),
    )


@parametrize_shapes
def test_farthest_pair_and_diameter_estimate(spark, shape):
    coords = shape(400)
    expected = brute_force.farthest_pair(dict(enumerate(coords.tolist())))
    assert rows(
        diameters.find_farthest_pair(create_points_df(spark, coords), block_points=100)
    ) == [expected]
    [(_, _, dist, upper_bound)] = rows(
        diameters.estimate_diameter(create_points_df(spark, coords))
    )
    assert dist <= math.sqrt(expected[2]) <= upper_bound <= 1.21 * dist


@pytest.mark.parametrize(
    "shape", [generate_equidistant_clusters, generate_distant_clusters]
)
def test_pruning_leaves_few_candidates_for_clustered_points(spark, shape):
    packed_df = pack_single_group(create_points_df(spark, shape(30_000)))
    assert (
        pruning.find_candidate_endpoints(
            packed_df, checkpoint(compute_outlines(packed_df))
        ).count()
        < 100
    )


def test_duplicate_points_form_pair_at_distance_zero(spark):
    duplicates_df = create_points_df(spark, [[1] * 6] * 20)
    assert rows(diameters.find_farthest_pair(duplicates_df)) == [(0, 1, 0)]
    assert rows(diameters.estimate_diameter(duplicates_df)) == [(0, 19, 0.0, 0.0)]
    assert rows(nearest_neighbours(duplicates_df)) == [
        (0, 1, 0),
        *((k, 0, 0) for k in range(1, 20)),
    ]


def test_squared_distances_are_exact_within_int64_and_flag_overflow():
    limit = math.isqrt(INT64_MAX)
    a = np.array([[limit, 0], [limit + 1, 0], [2**32, 0], [INT64_MAX, INT64_MAX]])
    assert metric.squared_distances(a, np.zeros_like(a)).tolist() == [
        limit**2,
        *[metric.DISTANCE_OVERFLOW] * 3,
    ]


def test_operators_fail_only_when_result_overflows_int64(spark):
    extreme_coords = [
        [INT64_MIN] * 6,
        [INT64_MIN + 1] * 6,
        [INT64_MAX] * 6,
        [INT64_MAX - 2] * 6,
    ]
    assert rows(nearest_neighbours(create_points_df(spark, extreme_coords))) == [
        (0, 1, 6),
        (1, 0, 6),
        (2, 3, 24),
        (3, 2, 24),
    ]
    assert rows(diameters.estimate_diameter(create_points_df(spark, extreme_coords)))[
        0
    ][2] == pytest.approx(2**64 * math.sqrt(6))
    for operator in (
        diameters.find_farthest_pair,
        nearest_neighbours,
        select_farthest_first_centres,
    ):
        with pytest.raises(PySparkException, match="does not fit in 64 bits"):
            operator(create_points_df(spark, extreme_coords[1:])).collect()


@pytest.mark.parametrize("small_set_points", [1000, 20])
def test_set_diameters_of_small_and_large_sets(spark, small_set_points):
    point_sets = {
        "sphere": generate_sphere(90),
        "grid": generate_grid(90),
        "strays": generate_outliers(9),
        "one": generate_grid(1),
        "same": generate_grid(1)[[0] * 30],
    }
    records = [
        (name, coords)
        for name, points in point_sets.items()
        for coords in points.tolist()
    ]
    df = table(
        spark,
        "id bigint, name string, coords array<bigint>",
        ((k, *row) for k, row in enumerate(records)),
    )

    def compute_size_and_diameters(points: np.ndarray) -> tuple:
        abs_diffs = np.abs(points[:, None] - points)
        return (
            len(points),
            np.square(abs_diffs).sum(axis=2).max(),
            abs_diffs.sum(axis=2).max(),
            abs_diffs.max(),
        )

    expected = sorted(
        (name, *compute_size_and_diameters(points))
        for name, points in point_sets.items()
    )
    assert rows(sets.compute_set_diameters(df, "name", small_set_points)) == expected


@parametrize_shapes
def test_nearest_neighbours_across_many_cells(spark, shape):
    coords = shape(1500)
    sq_dists = np.square(coords[:, None] - coords).sum(axis=2)
    np.fill_diagonal(sq_dists, INT64_MAX)
    expected = list(
        zip(itertools.count(), sq_dists.argmin(axis=1), sq_dists.min(axis=1))
    )
    assert (
        rows(nearest_neighbours(create_points_df(spark, coords), cell_points=100))
        == expected
    )


def test_nearest_neighbours_without_adaptive_execution(spark, table_folders):
    tables_dir = table_folders["odd"]
    with override_settings(spark, {"spark.sql.adaptive.enabled": False}):
        actual = rows(distances.nearest_neighbour(spark, tables_dir))
    assert actual == rows(run_sql(distances.NEAREST_NEIGHBOUR_SQL, tables_dir))


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e36])
def test_max_vector_distance_is_exact_at_any_scale(spark, scale):
    vectors = (
        (scale * np.random.default_rng(5).normal(size=(2500, 16)))
        .astype(np.float32)
        .astype(np.float64)
    )
    expected = max(np.linalg.norm(vectors - vector, axis=1).max() for vector in vectors)
    result = vector_diameter.max_vector_distance(
        create_points_df(spark, vectors, "float"), block_points=600
    )
    assert rows(result) == [(2500, pytest.approx(expected, rel=1e-14))]


@pytest.mark.parametrize("clustered", [True, False])
def test_prunes_block_pairs_that_cannot_contain_farthest_pair(spark, clustered):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 32)) + clustered * 50 * rng.normal(
        size=(20, 32)
    ).repeat(100, axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = max(np.linalg.norm(vectors - vector, axis=1).max() for vector in vectors)
    points_df = create_points_df(spark, vectors, "double")
    assert rows(vector_diameter.max_vector_distance(points_df, 150)) == [
        (2000, pytest.approx(expected, rel=1e-14))
    ]
    if clustered:
        block_pairs_df, n_blocks = vector_diameter._build_candidate_block_pairs(
            points_df, 2000, 150
        )
        assert (
            block_pairs_df.select("block", "partner").distinct().count()
            < n_blocks**2 / 5
        )


def test_oversized_regions_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_SAMPLE_POINTS", 300)
    coords = np.random.default_rng(8).normal(0, 10**6, (3000, 3)).astype(np.int64)
    points_df = create_points_df(spark, coords)
    sizes = [
        size
        for _, size in rows(
            cells.Cells.of(points_df, 3000, 100)
            .locate(points_df)
            .groupBy("cell")
            .count()
        )
    ]
    assert sum(sizes) == 3000 and max(sizes) <= 150
    sq_dists = np.square(coords[:, None] - coords).sum(axis=2)
    np.fill_diagonal(sq_dists, INT64_MAX)
    expected = list(
        zip(itertools.count(), sq_dists.argmin(axis=1), sq_dists.min(axis=1))
    )
    assert rows(nearest_neighbours(points_df, cell_points=100)) == expected


def test_dbscan_with_dense_cluster_sparse_chains_and_outliers(spark):
    rng = np.random.default_rng(9)
    coords = [
        *rng.integers(-130, 130, (800, 2)).tolist(),
        *rng.integers(0, 12, (400, 2)).tolist(),
        [INT64_MAX, -INT64_MAX - 1],
    ]
    result = dbscan(
        create_points_df(spark, coords), dimensions=2, radius=10, min_points=5
    )
    assert rows(result) == brute_force.density_clusters(dict(enumerate(coords)), 10, 5)


def test_candidate_filter_keeps_pairs_indistinguishable_in_float32():
    angles = np.linspace(0, np.pi, 3000, endpoint=False)
    left = np.column_stack([np.cos(angles), np.sin(angles)])
    right = -left
    right[1234] *= 1 + 1e-8
    assert any(
        (1234, 1234) in zip(a, b, strict=True)
        for a, b in metric.farthest_pair_candidates(left, right)
    )


@pytest.mark.parametrize("shape", [generate_sphere, generate_grid])
def test_farthest_first_when_shortlist_is_exhausted(spark, shape):
    coords = shape(300)
    expected = brute_force.farthest_first(dict(enumerate(coords.tolist())), 8)
    assert (
        rows(
            select_farthest_first_centres(
                create_points_df(spark, coords), 8, shortlist_points=10
            )
        )
        == expected
    )


def test_kmeans_finds_small_distant_clusters_alongside_dominant_cluster(spark):
    rng = np.random.default_rng(6)
    sizes = [40_000, *[2] * 7]
    clusters = [
        (rng.integers(-(10**8), 10**8, 6) + rng.normal(0, 100, (size, 6))).astype(
            np.int64
        )
        for size in sizes
    ]
    ground_truth_cost = sum(
        np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters
    )
    result = rows(fit_kmeans(create_points_df(spark, np.vstack(clusters)), count=8))
    assert sorted(n for _, _, n, _ in result) == sorted(sizes)
    assert sum(cost for *_, cost in result) <= 1.01 * ground_truth_cost


def test_kmeans_cost_is_within_twice_optimal_for_imbalanced_clusters(spark):
    rng = np.random.default_rng(10)
    blobs = (
        rng.integers(-(10**6), 10**6, 6)
        + rng.normal(0, 200 * (k + 1), (3 * 2 ** (k % 13), 6))
        for k in range(16)
    )
    clusters = [blob.astype(np.int64) for blob in blobs]
    optimal_cost = sum(
        np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters
    )
    assert (
        sum(
            cost
            for *_, cost in rows(
                fit_kmeans(create_points_df(spark, np.vstack(clusters)))
            )
        )
        <= 2 * optimal_cost
    )


def test_kmeans_returns_one_centre_per_distinct_point_when_fewer_than_k(spark):
    result = rows(
        fit_kmeans(
            create_points_df(spark, [[0] * 6] * 9000 + [[1] * 6] * 9000 + [[2] * 6])
        )
    )
    assert sorted(row[1:] for row in result) == [
        ([0] * 6, 9000, 0),
        ([1] * 6, 9000, 0),
        ([2] * 6, 1, 0),
    ]
