"""A k-d tree over integer points with vectorised batch queries."""

import numpy as np

from tallygrid.spatial.metric import abs_differences, squared_distances

_INT64 = np.iinfo(np.int64)


class KdTree:
    """A k-d tree split at the median of the widest axis until a node has at most ``leaf_size`` points or only duplicates.

    Node k holds the points ``order[start[k]:end[k]]`` and has the children ``child[k]`` and ``child[k] + 1``.
    ``child[k]`` is 0 for a leaf, whose points keep their input order. A node's bounding box, ``low[k]`` to
    ``high[k]``, encloses its own points or, if ``sample`` is true, the entire region of space routed to the node.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, sample: bool = False):
        self.order = np.arange(len(points))
        queue = [
            (
                0,
                len(points),
                np.full(points.shape[1], _INT64.min),
                np.full(points.shape[1], _INT64.max),
            )
        ]
        nodes = []
        while len(nodes) < len(queue):
            start, end, region_low, region_high = queue[len(nodes)]
            members = self.order[start:end]
            node_coords = np.ascontiguousarray(points.take(members, axis=0).T)
            low = node_coords.min(axis=1)
            high = node_coords.max(axis=1)
            axis = abs_differences(high, low).argmax()
            threshold = 0
            child = 0
            if len(members) > leaf_size and low[axis] < high[axis]:
                median = np.partition(node_coords[axis], len(members) // 2)[
                    len(members) // 2
                ]
                threshold = max(median, low[axis] + 1)
                is_left = node_coords[axis] < threshold
                self.order[start:end] = np.concatenate(
                    [members[is_left], members[~is_left]]
                )
                split = start + np.count_nonzero(is_left)
                child = len(queue)
                left_high = region_high.copy()
                right_low = region_low.copy()
                left_high[axis], right_low[axis] = threshold - 1, threshold
                queue += [
                    (start, split, region_low, left_high),
                    (split, end, right_low, region_high),
                ]
            bounds = (region_low, region_high) if sample else (low, high)
            nodes.append((start, end, axis, threshold, child, *bounds))
        fields = map(np.array, zip(*nodes, strict=True))
        (
            self.start,
            self.end,
            self.axis,
            self.threshold,
            self.child,
            self.low,
            self.high,
        ) = fields

    def descend(self, queries: np.ndarray, min_points: int = 1) -> np.ndarray:
        """Return the deepest node on each query's search path that holds at least ``min_points`` points."""
        node = np.zeros(len(queries), dtype=np.int64)
        active = np.arange(len(queries))
        while len(active := active[self.child[node[active]] > 0]):
            current = node[active]
            child = self.child[current] + (
                queries[active, self.axis[current]] >= self.threshold[current]
            )
            can_descend = self.end[child] - self.start[child] >= min_points
            active = active[can_descend]
            node[active] = child[can_descend]
        return node

    def leaves_within(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, leaf) pairs where the leaf's bounding box intersects the query's search radius."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        matched_queries = [query[:0]]
        matched_leaves = [node[:0]]
        while len(query):
            query_coords = queries.take(query, axis=0)
            nearest_in_box = query_coords.clip(
                self.low.take(node, axis=0), self.high.take(node, axis=0)
            )
            in_range = (
                squared_distances(query_coords, nearest_in_box) <= squared_radii[query]
            )
            query, node = query[in_range], node[in_range]
            is_leaf = self.child[node] == 0
            matched_queries.append(query[is_leaf])
            matched_leaves.append(node[is_leaf])
            query = query[~is_leaf].repeat(2)
            node = (self.child[node[~is_leaf], None] + [0, 1]).ravel()
        return np.concatenate(matched_queries), np.concatenate(matched_leaves)

    def member_table(self) -> np.ndarray:
        """Return each node's point indices, truncated to the largest leaf size or padded by repeating the last index."""
        width = (self.end - self.start)[self.child == 0].max()
        return self.order[
            np.minimum(self.start[:, None] + np.arange(width), self.end[:, None] - 1)
        ]
