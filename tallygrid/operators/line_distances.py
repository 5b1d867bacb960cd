"""Distances between one-dimensional integer points. Null values are ignored.

In one dimension, pairwise statistics can be derived from the min, max and sort order, so only
``pairwise_distances``, which returns the pairs themselves, generates all pairs of points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallygrid.functions.exact import (
    value_range,
    abs_diff,
    safe_divide,
    to_wide_decimal,
)
from tallygrid.functions.predicates import all_not_null
from tallygrid.operators.order_statistics import (
    value_counts_with_positions,
    scan_value_counts,
)
from tallygrid.plans.scans import (
    next_value,
    previous,
    apply_ordered_scan,
    inclusive_prefix_sum,
    group_aggregate,
)
from tallygrid.plans.tiles import generate_unordered_pairs
from tallygrid.plans.workspace import checkpoint


def max_distance(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the largest distance ``max_dist`` per group or for the whole table: 0 for one value, null for none."""
    return df.groupBy(*by).agg(value_range(value).alias("max_dist"))


def cross_group_max_distance(df: DataFrame, value: str, group: str) -> DataFrame:
    """Return the largest distance ``max_dist`` between each pair of non-null groups ``<group>_a`` < ``<group>_b``."""
    non_null_df = df.where(all_not_null(value, group))
    group_bounds = checkpoint(
        non_null_df.groupBy(group).agg(
            F.min(value).alias("lo"), F.max(value).alias("hi")
        )
    )
    max_dist = greatest(abs_diff("hi_a", "lo_b"), abs_diff("hi_b", "lo_a"))
    return generate_unordered_pairs(group_bounds, group).select(
        f"{group}_a", f"{group}_b", max_dist.alias("max_dist")
    )


def pairwise_distances(
    df: DataFrame, id_col: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``dist`` for each pair of points ``id_a`` < ``id_b`` in a group: m * (m - 1) / 2 rows for m points."""
    points = df.where(all_not_null(*by, value)).select(
        *by, col(id_col).alias("id"), col(value).alias("at")
    )
    return generate_unordered_pairs(points, "id", by).select(
        "id_a", "id_b", *by, abs_diff("at_a", "at_b").alias("dist")
    )


def nearest_and_farthest(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value's distance to the ``nearest`` other row (0 if duplicated) and to the ``farthest``."""
    value_counts = scan_value_counts(
        df,
        value,
        by,
        _below=previous(value, value),
        _above=next_value(value, value),
        _lowest=group_aggregate(F.min, value),
        _highest=group_aggregate(F.max, value),
    )
    neighbour_dist = least(abs_diff(value, "_below"), abs_diff(value, "_above"))
    return value_counts.select(
        *by,
        value,
        when(col("n") > 1, 0).otherwise(neighbour_dist).alias("nearest"),
        greatest(abs_diff(value, "_lowest"), abs_diff(value, "_highest")).alias(
            "farthest"
        ),
    )


def count_within_radius(df: DataFrame, value: str, radius: int) -> DataFrame:
    """For each distinct value, count the other rows within ``radius`` (inclusive) of a row with it, as ``n_near``.

    Uses a sweep line: each value emits an event at both interval bounds, and one prefix sum counts the rows before each.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    value_counts = checkpoint(
        df.where(isnotnull(value)).groupBy(value).agg(count("*").alias("_rows")),
        columnar=True,
    )
    # Side 0 marks the data rows. On ties, they sort after the lower bound (-1) and before the upper bound (1).
    side = col("_side")
    events = value_counts.withColumn("_side", explode(lit([-1, 0, 1]))).withColumn(
        "_at", to_wide_decimal(value) + to_wide_decimal(side) * radius
    )
    cumulative_counts = apply_ordered_scan(
        events,
        ["_at", "_side"],
        _below=inclusive_prefix_sum(when(side == 0, col("_rows"))),
    )
    return (
        cumulative_counts.where(side != 0)
        .groupBy(value)
        .agg((F.sum(side * col("_below")) - 1).alias("n_near"))
    )


def missing_ranges(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each gap between consecutive distinct values as ``first_missing``, ``last_missing`` and ``n_missing``."""
    value_counts = scan_value_counts(df, value, by, _below=previous(value, value))
    n_missing = to_wide_decimal(value) - col("_below") - 1
    return value_counts.where(n_missing > 0).select(
        *by,
        (col("_below") + 1).alias("first_missing"),
        (col(value) - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
    )


def mean_pairwise_distance(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return ``n_pairs``, the exact ``total_dist`` and ``mean_dist`` (null if there are no row pairs) per group.

    The gap between two consecutive values contributes to the distance of every pair with one row on each side of it.
    """
    value_counts = value_counts_with_positions(
        df, value, by, _below=previous(value, value)
    )
    gap = to_wide_decimal(value) - to_wide_decimal(coalesce("_below", value))
    n, n_below = F.sum("n"), col("start_pos")
    totals = value_counts.groupBy(*by).agg(
        to_wide_decimal(to_wide_decimal(n) * (n - 1) / 2).alias("n_pairs"),
        F.sum(gap * n_below * (col("n_total") - n_below)).alias("total_dist"),
    )
    return totals.withColumn("mean_dist", safe_divide("total_dist", "n_pairs"))
