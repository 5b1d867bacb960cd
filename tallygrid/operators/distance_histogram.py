"""Histogram of a column's pairwise distances by order of magnitude, computed without materializing the pairs.

For each power of ten T, it counts the pairs that are less than T apart. The sorted values are split into blocks.
Shifted up by T, a block overlaps a few others, which it is joined to and compared with by binary search. Blocks below
those are entirely in range and are counted by their size. This gives about two block pairs per block and power.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from tallygrid.functions.exact import BIGINT_MAX, WIDE_DECIMAL
from tallygrid.operators.buckets import RangeBuckets
from tallygrid.operators.order_statistics import value_ranks
from tallygrid.plans.arrow import to_numpy
from tallygrid.plans.joins import KeyCensus
from tallygrid.plans.sizing import compute_task_count
from tallygrid.plans.workspace import checkpoint, checkpoint_counted

BLOCK_VALUES = 32_768

# Any two 64-bit integers differ by less than 10**20.
MAX_DIGITS = 20

_BLOCK_PAIRS_PER_TASK = 128


def count_pairs_by_magnitude(
    df: DataFrame, value: str, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Count row pairs exactly (``n_pairs``) by the number of decimal ``digits`` in their distance; 0 means equal."""
    blocks = checkpoint(
        _build_blocks(df.select(col(value).cast("bigint").alias("val")), block_values),
        columnar=True,
    )
    close_counts = _join_block_contents(_build_block_pairs(blocks), blocks).mapInArrow(
        _count_close_pairs, f"digits int, n_close {WIDE_DECIMAL}"
    )
    # The pairs with d digits are those closer than 10**d but not closer than 10**(d - 1).
    deltas = close_counts.selectExpr(
        "stack(2, digits, n_close, digits + 1, -n_close) AS (digits, n_pairs)"
    )
    return (
        deltas.groupBy("digits")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .where("n_pairs > 0")
    )


def _build_blocks(values: DataFrame, block_values: int) -> DataFrame:
    """Split the values into numbered blocks with bounds ``lo`` and ``hi`` and a ``content`` struct matching ``_Block``."""
    value_counts = sort_array(collect_list(struct("val", "n")))
    content = struct(
        F.min("start_pos").alias("start_pos"),
        value_counts["val"].alias("values"),
        value_counts["n"].alias("counts"),
    )
    blocks = value_ranks(values, "val").groupBy(
        expr(f"code div {block_values} AS block")
    )
    return blocks.agg(
        F.min("val").alias("lo"), F.max("val").alias("hi"), content.alias("content")
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each ``lower`` block with every ``upper`` block it overlaps when shifted, listing the matching ``powers``."""
    block_buckets = RangeBuckets(blocks.where("block > 0"), "lo")
    max_distances_sql = ", ".join(
        f"CAST({10**digits - 1} AS {WIDE_DECIMAL})" for digits in range(MAX_DIGITS + 1)
    )
    shifted = blocks.selectExpr(
        "block AS lower",
        "lo",
        "hi",
        f"posexplode(array({max_distances_sql})) AS (digits, reach)",
    )
    for bound_col, output_col in (("lo", "first"), ("hi", "last")):
        limits = shifted.withColumn(
            "limit", expr(f"bigint(least({bound_col} + reach, {BIGINT_MAX}))")
        )
        shifted = block_buckets.assign(limits, "limit", output_col)
    return (
        shifted.withColumn("upper", explode(sequence("first", "last")))
        .groupBy("lower", "upper")
        .agg(expr("collect_list(struct(digits, upper = first AS is_first)) AS powers"))
    )


def _join_block_contents(block_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join both blocks' contents to each pair. Joins are salted because all blocks pair with the last at high powers."""
    block_pairs, n_block_pairs = checkpoint_counted(block_pairs)
    n_tasks = compute_task_count(
        block_pairs.sparkSession, n_block_pairs, _BLOCK_PAIRS_PER_TASK
    )
    joined = block_pairs
    for side in ("lower", "upper"):
        salting = KeyCensus.take(block_pairs, [side]).salting(
            block_pairs.sparkSession, n_tasks
        )
        contents = salting.replicate(
            blocks.selectExpr(f"block AS {side}", f"content AS {side}_content")
        )
        salted = salting.scatter(joined).repartition(n_tasks, *salting.keys)
        joined = salted.join(contents.hint("merge"), salting.keys).drop("_salt")
    return joined.select("powers", "lower_content", "upper_content")


@dataclass(frozen=True)
class _Block:
    """A run-length encoded slice of the sorted table: distinct ``values`` and row ``counts``, starting at ``start_pos``."""

    start_pos: int
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, content: pa.StructScalar) -> "_Block":
        return cls(*map(to_numpy, content.values()))

    def rows_reached(self, upper: "_Block", max_distance: int) -> int:
        """Count the pairs of a row in this block and a row in ``upper`` that exceeds it by at most ``max_distance``."""
        headroom = (BIGINT_MAX - self.values).view(np.uint64)
        limits = self.values + np.minimum(
            headroom, np.uint64(min(max_distance, 2**64 - 1))
        ).view(np.int64)
        cumulative_counts = np.concatenate([[0], upper.counts.cumsum()])
        in_range_counts = cumulative_counts[
            np.searchsorted(upper.values, limits, side="right")
        ]
        safe_dtype = (
            np.int64
            if int(self.counts.sum()) * int(cumulative_counts[-1]) <= BIGINT_MAX
            else object
        )
        return int(self.counts.astype(safe_dtype) @ in_range_counts.astype(safe_dtype))

    def rows_passed(self, upper: "_Block") -> int:
        """Sum the offsets from each row's successor to the start of ``upper``; negative if it is the same block."""
        size = int(self.counts.sum())
        return size * (upper.start_pos - self.start_pos) - size * (size + 1) // 2


def _count_close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each power of ten, count the pairs of a row and a later row in sort order that are less than that far apart."""
    close_counts = [0] * (MAX_DIGITS + 1)
    for batch in batches:
        for powers, *contents in zip(*batch.columns, strict=True):
            lower, upper = map(_Block.of, contents)
            for power in powers.as_py():
                base_count = lower.rows_passed(upper) if power["is_first"] else 0
                close_counts[power["digits"]] += base_count + lower.rows_reached(
                    upper, 10 ** power["digits"] - 1
                )
    digits = pa.array(range(len(close_counts)), pa.int32())
    yield pa.record_batch(
        {"digits": digits, "n_close": pa.array(close_counts, pa.decimal128(38, 0))}
    )
