"""Approximate aggregates from fixed-size mergeable sketches: HyperLogLog for distinct counts and KLL for quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallygrid.functions.dates import utc_date
from tallygrid.functions.predicates import all_not_null

# 2**15 registers give a standard error of 0.6% and use at most 32 KiB.
HLL_LOG_REGISTERS = 15

# Gives a rank error of about 0.04% of the group size and retains at most three times this many values.
KLL_SIZE = 8192


def estimate_distinct(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact non-null count ``n`` and approximate distinct count ``est_distinct``."""
    sketch = hll_sketch_agg(value_col, HLL_LOG_REGISTERS)
    return df.groupBy(*by).agg(
        count(value_col).alias("n"), hll_sketch_estimate(sketch).alias("est_distinct")
    )


def build_daily_sketches(
    df: DataFrame, value_col: str, timestamp_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """A distinct-count ``sketch`` for each group and UTC date ``<timestamp>_date`` that has a value."""
    valid_df = df.where(all_not_null(value_col, timestamp_col))
    daily_groups = valid_df.groupBy(
        *by, utc_date(timestamp_col).alias(f"{timestamp_col}_date")
    )
    return daily_groups.agg(
        hll_sketch_agg(value_col, HLL_LOG_REGISTERS).alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, date_col: str, by: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """Compute ``est_distinct`` over the ``days`` calendar days ending at each row from ``build_daily_sketches``."""
    return (
        sketches.withColumn("_age", expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(*by, date_add(date_col, "_age").alias(date_col))
        .agg(
            F.min("_age").alias("_age"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        )
        .where("_age = 0")
        .drop("_age")
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Return the count ``n`` and approximate quantile ``est_<value_col>`` for each group and percentile ``pct``.

    Each estimate is an actual value from the group. The sketch stores 64-bit integers exactly, whereas
    ``percentile_approx`` would convert them to doubles.
    """
    groups = df.where(isnotnull(value_col)).groupBy(*by)
    sketches = groups.agg(
        count("*").alias("n"),
        kll_sketch_agg_bigint(value_col, KLL_SIZE).alias("_sketch"),
    )
    estimates = kll_sketch_get_quantile_bigint(
        "_sketch", lit([pct / 100 for pct in percents])
    )
    quantile_cols = inline(arrays_zip(lit(list(percents)), estimates)).alias(
        "pct", f"est_{value_col}"
    )
    return (
        sketches.where("n > 0")
        .select(*by, "n", quantile_cols)
        .select(*by, "pct", "n", f"est_{value_col}")
    )
