"""Finds maximal repeats among the suffixes of a single task, using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from dataclasses import dataclass

import numpy as np

from tallygrid.llm.arrays import CHUNK_SIZE, offsets, concat_ranges


@dataclass(frozen=True)
class PaddedStrings:
    """Byte strings of bounded length, stored as zero-padded rows of ``data`` with their unpadded ``lengths``."""

    data: np.ndarray
    lengths: np.ndarray

    def order(self) -> np.ndarray:
        """Return the indices that sort the strings lexicographically. Lengths distinguish padding from real zero bytes."""
        sort_keys = np.column_stack(
            [self.data, self.lengths.astype(">u2").view(np.uint8).reshape(-1, 2)]
        )
        return np.argsort(
            sort_keys.view(f"S{sort_keys.shape[1]}").ravel(), kind="stable"
        )

    def common_prefix(self, indices_a: np.ndarray, indices_b: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix (LCP) of each pair of strings."""
        lcp = np.minimum(self.lengths[indices_a], self.lengths[indices_b]).astype(
            np.int64
        )
        for start in range(0, len(lcp), CHUNK_SIZE):
            chunk = slice(start, start + CHUNK_SIZE)
            mismatches = self.data[indices_a[chunk]] != self.data[indices_b[chunk]]
            lcp[chunk] = np.where(
                mismatches.any(axis=1),
                np.minimum(mismatches.argmax(axis=1), lcp[chunk]),
                lcp[chunk],
            )
        return lcp


@dataclass(frozen=True)
class Repeats:
    """Repeat ``k`` has ``sizes[k]`` occurrences in ``members`` and extends ``before[k]`` bytes left, ``after[k]`` right."""

    before: np.ndarray
    after: np.ndarray
    sizes: np.ndarray
    members: np.ndarray


def find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the depth, start and size of every non-root node of the LCP interval tree, in post-order.

    ``lcp[k]`` is the length of the common prefix of sorted strings ``k`` and ``k + 1``. The stack holds the
    intervals that are still open; a decrease in ``lcp`` closes all deeper intervals.
    """
    heights = np.concatenate([[0], lcp, [0]])
    change_points = np.flatnonzero(np.diff(heights))
    stack, closed_intervals = [(0, 0)], []
    for position, height in zip(
        change_points.tolist(), heights[change_points + 1].tolist()
    ):
        start = position
        while height < stack[-1][0]:
            depth, start = stack.pop()
            closed_intervals += depth, start, position + 1 - start
        if height > stack[-1][0]:
            stack.append((height, start))
    depths, starts, sizes = np.array(closed_intervals, np.int64).reshape(-1, 3).T
    return depths, starts, sizes


def find_maximal_repeats(
    suffixes: PaddedStrings,
    left_contexts: PaddedStrings,
    min_after: int,
    min_length: int,
) -> Repeats:
    """Return every repeat of at least ``min_length`` bytes that cannot be extended either way, with all its occurrences.

    ``left_contexts`` holds the bytes before each suffix, reversed. Suffixes must share at least ``min_after`` bytes.

    Each LCP interval of the suffix array is right-maximal. Its members are then sorted by left context, and a second
    scan finds the depths at which those contexts diverge.
    """
    suffix_array = suffixes.order()
    lcp = suffixes.common_prefix(suffix_array[:-1], suffix_array[1:])
    right_lengths, starts, sizes = find_lcp_intervals(
        np.where(lcp >= min_after, lcp, 0)
    )

    ranks, interval_ids = concat_ranges(starts, sizes), np.repeat(
        np.arange(len(sizes)), sizes
    )
    is_long_enough = (
        left_contexts.lengths[suffix_array[ranks]] + right_lengths[interval_ids]
        >= min_length
    )
    ranks, interval_ids = ranks[is_long_enough], interval_ids[is_long_enough]
    ranks = ranks[
        np.lexsort(
            (np.argsort(left_contexts.order())[suffix_array[ranks]], interval_ids)
        )
    ]
    lengths = right_lengths[interval_ids[1:]] + left_contexts.common_prefix(
        suffix_array[ranks[:-1]], suffix_array[ranks[1:]]
    )
    lengths, starts, sizes = find_lcp_intervals(
        np.where((np.diff(interval_ids) == 0) & (lengths >= min_length), lengths, 0)
    )
    right_lengths, ranks = (
        right_lengths[interval_ids[starts]],
        ranks[concat_ranges(starts, sizes)],
    )

    # A repeat whose members all fall in one child interval is not right-maximal, and is reported for that child instead.
    boundary_suffixes = (
        suffix_array[ufunc.reduceat(ranks, offsets(sizes)[:-1])]
        for ufunc in (np.minimum, np.maximum)
    )
    is_maximal = suffixes.common_prefix(*boundary_suffixes) == right_lengths
    members = suffix_array[ranks[np.repeat(is_maximal, sizes)]]
    return Repeats(
        (lengths - right_lengths)[is_maximal],
        right_lengths[is_maximal],
        sizes[is_maximal],
        members,
    )
