"""Skew-safe window functions over a whole table or over groups of any size.

A standard window sends each group to a single task. A scan instead divides the sort order into balanced ranges,
splitting large groups into segments. Each range evaluates the window on its own segment of a group, then combines
the result with a small summary of the other segments. The rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from tallygrid.functions.predicates import all_of
from tallygrid.plans.ranges import Ranges, compute_balanced_ranges


@dataclass(frozen=True)
class ScanFunction:
    """A window function that can be computed segment by segment.

    ``within`` evaluates it inside one segment. ``summary`` aggregates a segment to a single value, and ``across``
    derives each segment's carry value from the group's ordered summaries. ``combine`` merges a row's segment-local
    result with the carry value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[str, str], Column]


def row_position() -> ScanFunction:
    """Return a scan for each row's 0-based position in its group; ties get consecutive positions."""
    return ScanFunction(
        lambda rows: row_number().over(rows) - 1, count("*"), _sum_preceding, _add
    )


def exclusive_prefix_sum(value: Column | str) -> ScanFunction:
    """Return a scan that sums ``value`` over the group's preceding rows; the first row gets 0."""
    return ScanFunction(
        lambda rows: _sum_preceding(value, rows), F.sum(value), _sum_preceding, _add
    )


def inclusive_prefix_sum(value: Column | str) -> ScanFunction:
    """Return a scan for the running total of ``value`` in the group, including the current row; nulls count as 0."""

    def within(rows: WindowSpec) -> Column:
        return F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return ScanFunction(within, F.sum(value), _sum_preceding, _add)


def group_aggregate(agg_fn: Callable[[str], Column], value: str) -> ScanFunction:
    """Return a scan that applies ``F.sum``, ``F.min`` or ``F.max`` to ``value`` over the whole group."""

    def aggregate_all(column: str, rows: WindowSpec) -> Column:
        return agg_fn(column).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def combine(segment_result: str, group_result: str) -> Column:
        return coalesce(group_result, segment_result)

    return ScanFunction(
        lambda rows: aggregate_all(value, rows), agg_fn(value), aggregate_all, combine
    )


def previous(value: str, order: str) -> ScanFunction:
    """Return a ``lag`` scan of ``value``. The scan's ``order`` column must be unique; neither column may be null."""
    return ScanFunction(
        lag(value).over,
        max_by(value, order),
        lambda last, w: lag(last).over(w),
        coalesce,
    )


def next_value(value: str, order: str) -> ScanFunction:
    """Return a ``lead`` scan of ``value``. The scan's ``order`` column must be unique; neither column may be null."""
    return ScanFunction(
        lead(value).over,
        min_by(value, order),
        lambda first, w: lead(first).over(w),
        coalesce,
    )


def _sum_preceding(value: Column | str, rows: WindowSpec) -> Column:
    return F.sum(value).over(rows.rowsBetween(Window.unboundedPreceding, -1))


def _add(within: str, carried: str) -> Column:
    return coalesce(within, lit(0)) + coalesce(carried, lit(0))


def apply_ordered_scan(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    ranges: Ranges | None = None,
    **scans: ScanFunction,
) -> DataFrame:
    """Add one column per named scan function, evaluated within each ``by`` group in ascending ``order``.

    Nulls sort first, and null keys form their own group. The result is sorted by ``by`` and ``order``, within and
    across partitions. ``df`` is read more than once, so checkpoint it if it is expensive or nondeterministic.
    Passing ``ranges`` sampled on the same keys from a cheaper table saves two of the reads.
    """
    if ranges is None:
        df, ranges = compute_balanced_ranges(df, [*by, *order])
    elif list(ranges.keys) != [*by, *order]:
        raise ValueError(
            f"the ranges are for {list(ranges.keys)}, not for {[*by, *order]}"
        )
    assigned_df = ranges.assign(df)
    segment_keys = [*by, "_range"]

    shuffled_df = ranges.shuffle(assigned_df)
    if not by:
        # Spark sorts fastest on the first sort key, but the window's first key is constant within a task.
        # Pre-sorting on the next key makes the window's own sort cheap.
        shuffled_df = shuffled_df.sortWithinPartitions(order[0])
    window = Window.partitionBy(*segment_keys).orderBy(*ranges.keys[len(by) :])
    scanned_df = shuffled_df.withColumns(
        {f"_within_{name}": f.within(window) for name, f in scans.items()}
    )

    carries = _compute_carries(ranges.on_edges(assigned_df, by), by, scans)
    join_condition = all_of(
        equal_null(column, f"_piece_{column}") for column in segment_keys
    )
    return (
        scanned_df.join(broadcast(carries), join_condition, "left")
        .withColumns(
            {
                name: f.combine(f"_within_{name}", f"_carried_{name}")
                for name, f in scans.items()
            }
        )
        .drop(
            "_range", "_copy", *carries.columns, *(f"_within_{name}" for name in scans)
        )
    )


def _compute_carries(
    boundary_df: DataFrame, by: Sequence[str], scans: Mapping[str, ScanFunction]
) -> DataFrame:
    """Compute each segment's carry values from the summaries of its group's segments.

    Only the first and last groups in a range can cross its boundaries. The result therefore has at most two rows
    per range regardless of table size, so it is safe to coalesce to one task and broadcast.
    """
    summaries = boundary_df.groupBy("_range", *by).agg(
        *(f.summary.alias(f"_of_{name}") for name, f in scans.items())
    )
    window = Window.partitionBy(*by or [lit(0)]).orderBy("_range")
    return summaries.coalesce(1).select(
        *(col(column).alias(f"_piece_{column}") for column in ("_range", *by)),
        *(
            f.across(f"_of_{name}", window).alias(f"_carried_{name}")
            for name, f in scans.items()
        ),
    )
