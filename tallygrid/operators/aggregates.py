"""Exact aggregates of an integer column, per key or over the whole table if no keys are given.

Null values are skipped and null keys form their own group. Every aggregate uses map-side partial aggregation, so a
hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, zeroifnull

from tallygrid.functions.exact import (
    value_range,
    exact_mean,
    exact_sum,
    floor_sqrt,
    safe_divide,
    to_wide_decimal,
)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` and its integer square root ``s``, which is the default number of blocks."""
    return df.agg(count("*").alias("n")).withColumn("s", floor_sqrt("n"))


def count_by_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each key."""
    return df.groupBy(*by).agg(count("*").alias("n"))


def sum_by_key(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact sum for each key as ``total``, which may exceed 64 bits."""
    return df.groupBy(*by).agg(exact_sum(value).alias("total"))


def max_by_key(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum value for each key as ``max_<value>``."""
    return df.groupBy(*by).agg(F.max(value).alias(f"max_{value}"))


def mean_by_key(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-null count ``n`` and ``mean`` for each key, without precision loss when large values cancel."""
    return df.groupBy(*by).agg(count(value).alias("n"), exact_mean(value).alias("mean"))


def partial_sums(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return mergeable partial aggregates (count ``n`` and exact ``total``) for each key with a non-null value."""
    return (
        df.where(isnotnull(value))
        .groupBy(*by)
        .agg(count(value).alias("n"), exact_sum(value).alias("total"))
    )


def merge_partial_sums(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``partial_sums`` to coarser keys, returning ``n_partials``, ``n``, ``total`` and ``mean``."""
    merged = partials.groupBy(*by).agg(
        count("*").alias("n_partials"),
        zeroifnull(F.sum("n")).alias("n"),
        F.sum("total").alias("total"),
    )
    return merged.withColumn("mean", safe_divide("total", "n"))


def profile(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_null``, ``mean``, ``n_distinct`` and ``max_dist`` in one pass.

    Rows are pre-aggregated by value, so the shuffle needed for the distinct count carries one count per value.
    """
    frequency = col("_copies")
    counts = df.groupBy(*by, value).agg(count("*").alias("_copies"))
    n = zeroifnull(F.sum(when(isnotnull(value), frequency)))
    return counts.groupBy(*by).agg(
        n.alias("n"),
        zeroifnull(F.sum(when(isnull(value), frequency))).alias("n_null"),
        safe_divide(F.sum(to_wide_decimal(value) * frequency), n).alias("mean"),
        count(value).alias("n_distinct"),
        value_range(value).alias("max_dist"),
    )
