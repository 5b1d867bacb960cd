"""Exact inversion counting without materializing the pairs.

Each row is mapped to the point (original position, sorted position), and the points are partitioned into a grid of
square blocks. Two points share a grid column, or else a grid row, or neither. The first two cases are counted within
a strip (one grid column or row) of bounded size, and the third is computed from the block sizes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from tallygrid.functions.exact import to_wide_decimal
from tallygrid.operators.ordering import with_position
from tallygrid.plans.workspace import checkpoint

BLOCK_ROWS = 1 << 20


def inversion_count(
    df: DataFrame,
    value: str,
    sequence: str,
    by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count each group's non-null values (``n``) and pairs whose larger value is first by ``sequence`` (``n_inversions``).

    ``sequence`` must be unique within a group. Ties are not inversions.
    """
    rows = checkpoint(
        df.where(isnotnull(value)).select(*by, sequence, value), columnar=True
    )
    rows = checkpoint(
        with_position(rows, [sequence], by, "_given").drop(sequence), columnar=True
    )
    rows = checkpoint(
        with_position(rows, [value, "_given"], by, "_sorted").drop(value), columnar=True
    )
    rows = rows.selectExpr(
        "*", f"_given div {block_rows} AS _column", f"_sorted div {block_rows} AS _row"
    )

    def count_strip_inversions(
        strip_col: str, order_col: str, value_col: str
    ) -> DataFrame:
        ordered_values = sort_array(collect_list(struct(order_col, value_col)))[
            value_col
        ].alias("_items")
        strips = rows.groupBy(*by, strip_col).agg(ordered_values)
        n_inversions = arrow_udf(_count_list_inversions, "bigint")("_items")
        return strips.select(
            *by, size("_items").alias("n"), n_inversions.alias("_pairs")
        )

    partial_counts = count_strip_inversions("_column", "_given", "_sorted")
    for counts in (
        count_strip_inversions("_row", "_sorted", "_column").drop("n"),
        _count_cross_block_inversions(rows, by),
    ):
        partial_counts = partial_counts.unionByName(counts, allowMissingColumns=True)
    return partial_counts.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum("_pairs").alias("n_inversions")
    )


def _count_cross_block_inversions(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Multiply each block's size by the number of points in earlier columns and higher rows, using a 2D prefix sum."""
    columns = (
        rows.select(*by, "_column")
        .distinct()
        .withColumn("_last", F.max("_column").over(Window.partitionBy(*by)))
    )
    grid = columns.selectExpr(
        *by, "_column", "explode(sequence(0L, _last)) AS _row", "0L AS _size"
    )
    grouped = grid.union(rows.select(*by, "_column", "_row", lit(1))).groupBy(
        *by, "_column", "_row"
    )
    column_window = (
        Window.partitionBy(*by, "_column")
        .orderBy(desc("_row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*by, "_row")
        .orderBy("_column")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = grouped.agg(F.sum("_size").alias("_size")).withColumn(
        "_higher", F.sum("_size").over(column_window)
    )
    return blocks.select(
        *by,
        (to_wide_decimal("_size") * F.sum("_higher").over(row_window)).alias("_pairs"),
    )


def _count_list_inversions(lists: pa.Array) -> pa.Array:
    """Count the inversions in each list of non-negative integers. A pair is counted at its highest differing bit.

    A stable partition on each bit, zeros before ones, keeps items with the same bit prefix contiguous and in order.
    """
    items = lists.flatten().to_numpy()
    list_indices = lists.value_parent_indices().to_numpy()
    counts = np.zeros(len(lists), np.int64)
    for bit in reversed(range(int(items.max(initial=0)).bit_length())):
        ones = items >> bit & 1
        is_run_start = (np.diff(list_indices, prepend=-1) != 0) | (
            np.diff(items >> bit + 1, prepend=-1) != 0
        )
        ones_before = np.cumsum(ones) - ones
        np.add.at(
            counts,
            list_indices,
            (1 - ones)
            * (ones_before - np.maximum.accumulate(ones_before * is_run_start)),
        )
        order = np.argsort(ones.astype(bool), kind="stable")
        items = items[order]
        list_indices = list_indices[order]
    return pa.array(counts)
