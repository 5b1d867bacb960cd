"""Exact order statistics over a column's non-null values.

All operators work on value counts (one row per distinct value), so a frequent value collapses to a single row
and a large group is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, lit, when

from tallygrid.functions.exact import (
    WIDE_DECIMAL,
    floor_sqrt,
    safe_divide,
    to_wide_decimal,
)
from tallygrid.plans.ranges import Ranges
from tallygrid.plans.scans import (
    ScanFunction,
    row_position,
    apply_ordered_scan,
    exclusive_prefix_sum,
    group_aggregate,
)


def scan_value_counts(
    df: DataFrame, value: str, by: Sequence[str] = (), **outputs: ScanFunction
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its count ``n`` and the named scan outputs."""
    keys = [*by, value]
    values = df.where(isnotnull(value)).select(*keys)
    value_counts = values.groupBy(*keys).agg(count("*").alias("n"))
    return apply_ordered_scan(
        value_counts,
        [value],
        by,
        Ranges.of_distinct(values, keys, df.count()),
        **outputs,
    )


def value_counts_with_positions(
    df: DataFrame, value: str, by: Sequence[str] = (), **outputs: ScanFunction
) -> DataFrame:
    """Return each distinct value's count ``n``, first sorted position ``start_pos`` and group size ``n_total``."""
    return scan_value_counts(
        df,
        value,
        by,
        start_pos=exclusive_prefix_sum("n"),
        n_total=group_aggregate(F.sum, "n"),
        **outputs,
    )


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Build an order-preserving dictionary of each value's count ``n``, dense ``code`` and first position ``start_pos``."""
    return scan_value_counts(
        df, value, by, code=row_position(), start_pos=exclusive_prefix_sum("n")
    )


def percentiles(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """For each ``pct`` from 0 to 100, return the value at ``pos`` = floor(pct * (n - 1) / 100)."""
    # The first and last percentiles that fall within a distinct value's range of positions.
    first_pct = "IF(start_pos = 0, 0, (100 * start_pos - 1) div (n_total - 1) + 1)"
    last_pct = "IF(start_pos + n = n_total, 100, (100 * (start_pos + n) - 1) div (n_total - 1))"
    return (
        value_counts_with_positions(df, value, by)
        .where(f"{first_pct} <= {last_pct}")
        .withColumn(
            "pct", expr(f"explode(sequence(int({first_pct}), int({last_pct})))")
        )
        .select(*by, "pct", expr("pct * (n_total - 1) div 100 AS pos"), value)
    )


def quartiles(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's count ``n`` and quartiles ``q1`` to ``q3``, taken at positions floor(k * (n - 1) / 4)."""

    def quartile(k: int) -> Column:
        return F.max(
            when(expr(f"start_pos <= {k} * (n_total - 1) div 4"), col(value))
        ).alias(f"q{k}")

    return (
        value_counts_with_positions(df, value, by)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *map(quartile, (1, 2, 3)))
    )


def trimmed_mean(
    df: DataFrame, value: str, by: Sequence[str], one_in: int = 20
) -> DataFrame:
    """Compute each group's mean excluding its lowest and highest n / ``one_in`` values, even if that splits ties.

    Returns ``n_kept``, the min ``lo`` and max ``hi`` of the retained values, and ``trimmed_mean``.
    """
    if one_in < 3:
        raise ValueError("one_in must be at least 3, or nothing might be kept")
    n_trimmed = f"n_total div {one_in}"
    n_kept = expr(
        f"least(start_pos + n, n_total - {n_trimmed}) - greatest(start_pos, {n_trimmed})"
    )
    return (
        value_counts_with_positions(df, value, by)
        .withColumn("_kept", n_kept)
        .where("_kept > 0")
        .groupBy(*by)
        .agg(
            F.sum("_kept").alias("n_kept"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            safe_divide(
                F.sum(to_wide_decimal(value) * col("_kept")), F.sum("_kept")
            ).alias("trimmed_mean"),
        )
    )


def equi_depth_histogram(
    df: DataFrame, value: str, buckets: int | None = None
) -> DataFrame:
    """Build an equi-depth histogram, assigning sorted position p of n to ``bucket`` floor(p * s / n).

    s is ``buckets``, which is capped at n and defaults to floor(sqrt(n)). A frequent value may span several buckets.
    Returns each bucket's ``n_values``, ``lo``, ``hi`` and ``n_distinct``.
    """

    def bucket_at(pos: str) -> str:
        return f"CAST({pos} AS {WIDE_DECIMAL}) * _s div n_total"

    def bucket_start(bucket: str) -> str:
        return f"(CAST({bucket} AS {WIDE_DECIMAL}) * n_total + _s - 1) div _s"

    return (
        value_counts_with_positions(df, value)
        .withColumn(
            "_s",
            (
                floor_sqrt("n_total")
                if buckets is None
                else least(lit(buckets), "n_total")
            ),
        )
        .withColumn(
            "bucket",
            expr(
                f"explode(sequence({bucket_at('start_pos')}, {bucket_at('start_pos + n - 1')}))"
            ),
        )
        .groupBy("bucket", "n_total", "_s")
        .agg(
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            count("*").alias("n_distinct"),
        )
        .selectExpr(
            "bucket",
            f"{bucket_start('bucket + 1')} - {bucket_start('bucket')} AS n_values",
            "lo",
            "hi",
            "n_distinct",
        )
    )
