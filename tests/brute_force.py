"""Naive reference implementations of the iterative algorithms, using dense arrays and Python integers."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

Cells = Iterable[Sequence[int | None]]
Points = Mapping[int, Sequence[int]]


def nonzero_cells(cells: Cells) -> dict[tuple[int, int], int]:
    totals = Counter()
    for i, j, a in cells:
        if None not in (i, j, a):
            totals[i, j] += a
    return {coordinate: a for coordinate, a in totals.items() if a}


def to_square_matrix(cells: Cells) -> tuple[list[int], np.ndarray]:
    """Return the sorted indices that occur in non-zero cells and the dense square matrix over them."""
    cell_values = nonzero_cells(cells)
    indices = sorted({index for coordinate in cell_values for index in coordinate})
    positions = {index: k for k, index in enumerate(indices)}
    dense = np.zeros((len(indices), len(indices)))
    for (i, j), a in cell_values.items():
        dense[positions[i], positions[j]] = a
    return indices, dense


def build_linear_system(
    cells: Cells, targets: Mapping[int, int]
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the column indices, dense matrix and target vector for rows with both a target and a non-zero cell."""
    indices, dense = to_square_matrix(cell for cell in cells if cell[0] in targets)
    nonzero_rows = np.flatnonzero(dense.any(axis=1))
    nonzero_cols = np.flatnonzero(dense.any(axis=0))
    target_vector = np.array([targets[indices[k]] for k in nonzero_rows], dtype=float)
    return (
        [indices[k] for k in nonzero_cols],
        dense[np.ix_(nonzero_rows, nonzero_cols)],
        target_vector,
    )


def power_iteration(a: np.ndarray, iterations: int) -> tuple[np.ndarray, float]:
    z, norm = np.ones(len(a)), 0.0
    for _ in range(iterations):
        norm = np.linalg.norm(a @ z)
        z = a @ z / (norm or 1)
    return z, norm


def pagerank(a: np.ndarray, iterations: int) -> np.ndarray:
    weights, n = np.abs(a), max(len(a), 1)
    weights[~weights.any(axis=1)] = 1
    scores = np.full(len(a), 1 / n)
    for _ in range(iterations):
        scores = 0.15 / n + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return scores


def simultaneous_solve(a: np.ndarray, b: np.ndarray, iterations: int) -> np.ndarray:
    z = np.zeros(a.shape[1])
    for _ in range(iterations):
        z += ((b - a @ z) / np.abs(a).sum(axis=1)) @ a / np.abs(a).sum(axis=0)
    return z


def singular_values(a: np.ndarray, k: int) -> np.ndarray:
    return np.pad(np.linalg.svd(a, compute_uv=False), (0, k))[:k]


def ridge_loss(
    a: np.ndarray, b: np.ndarray, penalty: float, w: np.ndarray | None = None
) -> float:
    """Return the ridge loss for weights ``w``, or the minimum loss if ``w`` is omitted."""
    if w is None:
        w = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ b)
    return np.square(a @ w - b).sum() + penalty * w @ w


def logistic_loss(
    a: np.ndarray, y: np.ndarray, penalty: float, w: np.ndarray | None = None
) -> float:
    """Return the logistic loss for weights ``w``, or the minimum found by Newton's method if ``w`` is omitted."""
    if w is None:
        w = np.zeros(a.shape[1])
        for _ in range(40):
            p = (1 + np.tanh(a @ w / 2)) / 2
            hessian = (a.T * (p * (1 - p))) @ a + 2 * penalty * np.eye(len(w))
            w = w - np.linalg.solve(hessian, a.T @ (p - y) + 2 * penalty * w)
    return (np.logaddexp(0, a @ w) - y * (a @ w)).sum() + penalty * w @ w


def components(cells: Cells) -> list[tuple[int, int, int]]:
    """Return each index with the smallest index and the size of its connected component."""
    members: dict[int, set[int]] = {}
    for i, j in nonzero_cells(cells):
        smaller, larger = sorted(
            (members.setdefault(i, {i}), members.setdefault(j, {j})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            members.update(dict.fromkeys(smaller, larger))
    return sorted(
        (index, min(component), len(component)) for index, component in members.items()
    )


def squared_distance(a: Sequence[int], b: Sequence[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def farthest_pair(points: Points) -> tuple[int, int, int]:
    neg_sq_dist, a, b = min(
        (-squared_distance(points[a], points[b]), a, b)
        for a in points
        for b in points
        if a < b
    )
    return a, b, -neg_sq_dist


def farthest_first(points: Points, max_centres: int) -> list[tuple]:
    """Return the step, ID, squared distance and cluster size of each centre in a farthest-first traversal."""
    centres = [(min(points), None)] if points else []

    def nearest_centre(point: int) -> tuple[int, int]:
        return min(
            (squared_distance(points[point], points[centre]), step)
            for step, (centre, _) in enumerate(centres)
        )

    while 0 < len(centres) < max_centres:
        neg_sq_dist, point = min((-nearest_centre(point)[0], point) for point in points)
        if neg_sq_dist == 0:
            break
        centres.append((point, -neg_sq_dist))
    cluster_sizes = Counter(nearest_centre(point)[1] for point in points)
    return [
        (step, centre, sq_dist, cluster_sizes[step])
        for step, (centre, sq_dist) in enumerate(centres)
    ]


def density_clusters(
    points: dict[int, list[int]], radius: int, min_points: int
) -> list[tuple]:
    """Return each point's ID, DBSCAN role and cluster, computed from all pairwise distances."""
    distances = {
        a: sorted((squared_distance(p, q), b) for b, q in points.items())
        for a, p in points.items()
    }
    neighbours = {
        a: [b for sq_dist, b in others if sq_dist <= radius**2]
        for a, others in distances.items()
    }
    cores = {a for a in points if len(neighbours[a]) >= min_points}
    core_labels = {}
    for seed in sorted(cores):
        frontier = [seed]
        while frontier:
            if (a := frontier.pop()) in cores and a not in core_labels:
                core_labels[a] = seed
                frontier += neighbours[a]
    labels = {
        a: next((core_labels[b] for b in neighbours[a] if b in cores), None)
        for a in sorted(points)
    }
    return [
        (a, "core" if a in cores else "noise" if label is None else "border", label)
        for a, label in labels.items()
    ]


def assert_most_similar(matches: list[tuple], cells: list[tuple], top_k: int) -> None:
    """Check ``(j, place, other_j, cosine)`` rows against the cosine similarities of all column pairs."""
    indices, a = to_square_matrix(cells)
    normalized = a / np.maximum(np.linalg.norm(a, axis=0), 1)
    cosines = normalized.T @ normalized - 2 * np.eye(len(indices))
    top_matches = [
        (j, k, c)
        for j, row in zip(indices, cosines)
        for k, c in enumerate(-np.sort(-row)[:top_k], 1)
        if c > 1e-12
    ]
    matches = [match for match in matches if match[3] > 1e-12]
    assert [match[:2] for match in matches] == [match[:2] for match in top_matches]
    assert len({(j, other) for j, _, other, _ in matches}) == len(matches)
    for (j, _, other, cosine), (*_, expected) in zip(matches, top_matches):
        assert np.allclose(
            [cosine, cosines[indices.index(j), indices.index(other)]],
            expected,
            rtol=1e-9,
            atol=1e-15,
        )
