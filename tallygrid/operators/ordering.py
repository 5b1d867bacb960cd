"""Row positions and running totals. Sorting is ascending, with nulls first and strings in binary order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from tallygrid.functions.exact import safe_divide, to_wide_decimal
from tallygrid.plans.ranges import Ranges, sort_with_position
from tallygrid.plans.scans import (
    row_position,
    previous,
    apply_ordered_scan,
    exclusive_prefix_sum,
    inclusive_prefix_sum,
)
from tallygrid.plans.workspace import checkpoint, checkpoint_counted

MAX_WINDOW_BUCKETS = 200_000


def with_position(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), output: str = "pos"
) -> DataFrame:
    """Sort globally or within each group, and add consecutive zero-based row numbers.

    The result is range-partitioned in that order, so writing it produces sorted files.
    """
    if not by:
        return sort_with_position(df, order, output)
    return apply_ordered_scan(
        df, order, by, _position=row_position()
    ).withColumnRenamed("_position", output)


def assign_blocks(
    df: DataFrame, order: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Assign each row a ``block`` round-robin and add ``n_blocks``, by default the square root of the row count."""
    if blocks is None:
        blocks = max(1, math.isqrt(df.count()))
    if blocks < 1:
        raise ValueError("blocks must be at least 1")
    numbered_df = with_position(df, order, output="block")
    return numbered_df.withColumns(
        {"block": col("block") % blocks, "n_blocks": lit(blocks).cast("bigint")}
    )


def prefix_offsets(
    bucket_sizes: DataFrame, order: str, size: str = "n", max_rows: int | None = None
) -> DataFrame:
    """Add ``start_pos``, the total size of all preceding buckets, to a table with one row per bucket.

    Uses an unpartitioned window if the upper bound ``max_rows`` is small enough, and a distributed scan otherwise.
    """
    if max_rows is not None and max_rows <= MAX_WINDOW_BUCKETS:
        return bucket_sizes.withColumn(
            "start_pos", F.sum(size).over(Window.orderBy(order)) - col(size)
        )
    return apply_ordered_scan(
        checkpoint(bucket_sizes), [order], start_pos=exclusive_prefix_sum(size)
    )


def running_total(
    df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's position ``pos`` and the exact ``running_total`` of ``value``, including the current row."""
    return apply_ordered_scan(
        df,
        order,
        by,
        pos=row_position(),
        running_total=inclusive_prefix_sum(to_wide_decimal(value)),
    )


def moving_mean(
    df: DataFrame, value: str, order: Sequence[str], length: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's position ``pos`` and the ``moving_mean`` over a trailing window of up to ``length`` values.

    Rows with a null value are dropped. Each window sum is the difference of two exact running totals, so the cost
    is independent of ``length``, and a very large value causes no rounding error after it leaves the window.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    pos = col("pos")
    totals = checkpoint(
        running_total(df.where(isnotnull(value)), value, order, by), columnar=True
    )
    lagged_totals = totals.select(
        struct(*by, (pos + length).alias("pos")), "running_total"
    ).toDF("_place", "_left_behind")
    windows = totals.withColumn("_place", struct(*by, pos)).join(
        lagged_totals.hint("merge"), "_place", "left"
    )
    mean = safe_divide(
        col("running_total") - zeroifnull("_left_behind"), least(pos + 1, lit(length))
    )
    return windows.select(*df.columns, pos, mean.alias("moving_mean"))


def merge_sorted(
    existing_df: DataFrame, new_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Merge ``new_df`` into a table with positions ``pos`` and renumber the rows.

    ``old_pos`` is an existing row's previous position and is null for new rows. Tied existing rows keep their order.
    """
    existing_df = existing_df.drop("old_pos").withColumnRenamed("pos", "old_pos")
    return with_position(
        existing_df.unionByName(new_df, allowMissingColumns=True), [*order, "old_pos"]
    )


def measure_sortedness(
    df: DataFrame, value: str, sequence_col: str, by: Sequence[str]
) -> DataFrame:
    """Measure how far each group's values, ordered by the unique ``sequence_col``, are from ascending order.

    ``n_descents`` counts values smaller than their predecessor, and ``max_shift`` is the maximum displacement under
    a stable sort. Both are 0 if and only if the group is sorted. Null values are ignored.
    """
    non_null_df, n_rows = checkpoint_counted(
        df.where(isnotnull(value)).select(*by, sequence_col, value), columnar=True
    )
    input_ranges = Ranges.of_rows(non_null_df, [*by, sequence_col], n_rows)
    sorted_ranges = Ranges.of_rows(non_null_df, [*by, value, sequence_col], n_rows)

    with_input_pos = apply_ordered_scan(
        non_null_df,
        [sequence_col],
        by,
        input_ranges,
        _given=row_position(),
        _before=previous(value, sequence_col),
    )
    with_input_pos = with_input_pos.withColumn(
        "_descends", col(value) < col("_before")
    ).drop("_before")
    with_input_pos = checkpoint(with_input_pos, columnar=True)
    with_sorted_pos = apply_ordered_scan(
        with_input_pos, [value, sequence_col], by, sorted_ranges, _sorted=row_position()
    )
    return with_sorted_pos.groupBy(*by).agg(
        count("*").alias("n"),
        count_if("_descends").alias("n_descents"),
        F.max(F.abs(col("_sorted") - col("_given"))).alias("max_shift"),
    )
